"""Test cross-site boilerplate removal against exact distinct site counts."""

from faregate.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import make_df, collect_sorted_rows


def test_boilerplate_threshold_counts_distinct_sites(spark):
    rows = [
        (0, "shared\nown\n\npair\n\tshared \r\nShared", None, "a"),
        *((1, "own\nown\n\nshared", None, "a") for _ in range(2)),
        (2, "pair\n\nshared\n", None, "b"),
        (3, "shared", None, None),
        (4, None, None, "c"),
    ]
    cleaned_df = remove_boilerplate_lines(
        make_df(spark, DOCUMENT_SCHEMA, rows), min_sites=3
    )
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "removed_lines")
    ) == [
        (0, "own\n\npair\nShared", [0, 4]),
        (1, "own\nown\n", [3]),
        (1, "own\nown\n", [3]),
        (2, "pair\n\n", [2]),
        (3, "", [0]),
        (4, "", []),
    ]


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [1, 50, *range(390, 411), 3000]
    rows = [
        (num_sites, num_sites * 10_000 + site)
        for num_sites in site_counts
        for site in [*range(num_sites), 0]
    ]
    lines_df = make_df(spark, "line_hash BIGINT, site BIGINT", rows)
    *exact_rows, estimated_row = collect_sorted_rows(
        find_boilerplate_lines(lines_df, min_sites=400, sketch_bits=7)
    )
    assert exact_rows == [(num_sites, num_sites, True) for num_sites in range(400, 411)]
    assert (estimated_row[0], estimated_row[2]) == (
        3000,
        False,
    ) and 2000 < estimated_row[1] < 4000
