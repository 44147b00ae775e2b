"""Test queries and the pipeline on nulls, extreme texts, duplicates, column conflicts and empty input."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from faregate.llm import queries
from faregate.llm.corpus import read_corpus_table
from faregate.sources.scratch import materialize
from tests.llm.support import (
    brute_force_links_and_clusters,
    edge_case_documents,
    edge_case_tables,
    generate_text,
    run_reference_query,
)
from tests.support import assert_same_rows, physical_plan, run_concurrently

ROWS = [row[:2] for row in edge_case_documents()]
REFERENCE_QUERIES = {
    "document_quality": "text_base_counts",
    "exact_copies": "exact_copies",
    "url_verdicts": "url_verdicts",
    "texts_without_boilerplate": "texts_without_boilerplate",
}


def near_copy_rows() -> list[tuple]:
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    link_counts, cluster_ids = brute_force_links_and_clusters(
        [text for _, text in sorted_rows]
    )
    return [
        (doc_id, sorted_rows[cluster_id][0], link_count, cluster_id == i)
        for i, ((doc_id, _), link_count, cluster_id) in enumerate(
            zip(sorted_rows, link_counts, cluster_ids)
        )
    ]


# For queries without reference SQL: the columns to check and expected rows on the edge-case corpus.
EXPECTED = {
    "near_copies": ("doc_id class_id n_links kept", near_copy_rows),
    "page_main_texts": (
        "page_id text",
        lambda: [
            (
                page_id,
                (
                    generate_text(1, 40).replace("\n", " ")
                    if "article" in (html or "")
                    else ""
                ),
            )
            for page_id, _, html in edge_case_tables()["pages"]
        ],
    ),
    "toxicity_scores": (
        "doc_id predicted",
        lambda: [(doc_id, int(doc_id in range(60, 100))) for doc_id, _ in ROWS],
    ),
    "document_licences": (
        "doc_id licence",
        lambda: [
            (doc_id, "MIT" if "MIT" in (text or "") else None) for doc_id, text in ROWS
        ],
    ),
    "byte_pair_round_trip": (
        "doc_id decoded_sha256",
        lambda: [
            (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in ROWS
        ],
    ),
}


@pytest.fixture(scope="class")
def runs(request, spark):
    """Run the queries concurrently on the fixture named by the test class's `corpus` attribute."""
    data_dir = request.getfixturevalue(request.cls.corpus)

    def run_query(name: str):
        query = corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        return query(spark, data_dir).toArrow()

    yield from run_concurrently(request, run_query)


class TestOddCorpus:
    corpus = "odd_corpus"

    @pytest.mark.parametrize("name", REFERENCE_QUERIES)
    def test_matches_reference_query(self, runs, odd_corpus, name):
        expected = run_reference_query(REFERENCE_QUERIES[name], odd_corpus)
        assert_same_rows(runs[name].result().select(expected.column_names), expected)

    @pytest.mark.parametrize("name", EXPECTED)
    def test_returns_expected_rows(self, runs, name):
        columns, get_expected_rows = EXPECTED[name]
        actual = runs[name].result().select(columns.split()).to_pydict()
        assert Counter(zip(*actual.values())) == Counter(get_expected_rows())


@pytest.mark.tables
class TestSampleCorpus:
    corpus = "sample_dir"

    @pytest.mark.parametrize("name", REFERENCE_QUERIES)
    def test_matches_reference_query(self, runs, sample_dir, name):
        expected = run_reference_query(REFERENCE_QUERIES[name], sample_dir)
        assert_same_rows(runs[name].result().select(expected.column_names), expected)


class TestEmptyCorpus:
    corpus = "empty_corpus"

    @pytest.mark.parametrize(
        "name", ["pipeline", "packed_sequences", *REFERENCE_QUERIES, *EXPECTED]
    )
    def test_returns_no_rows(self, runs, name):
        assert runs[name].result().num_rows == 0


@pytest.mark.parametrize(
    "name", ["exact_copies", "url_verdicts", "texts_without_boilerplate"]
)
def test_native_query_plans_have_no_python_or_cartesian_nodes(
    spark, empty_corpus, monkeypatch, name
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    write_spy = property(
        lambda df: plans.append(physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    plans.append(physical_plan(getattr(queries, name)(spark, empty_corpus)))
    assert len(plans) > 1
    assert not any(
        node in "".join(plans) for node in ("Python", "Arrow", "RDD", "Cartesian")
    )


def test_each_stage_drops_only_expected_rows(spark, odd_corpus):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    rows_before, dropped_ids = Counter(docs_df.collect()), {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, odd_corpus))
        rows_after = Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and rows_after <= rows_before
        dropped_ids[name] = Counter(
            row.doc_id for row in (rows_before - rows_after).elements()
        )
        docs_df, rows_before = filtered_df, rows_after
    assert dropped_ids == {
        "quality_rules": Counter([100, 101, 102, 103, 104, 106, 107, None]),
        "toxicity": Counter(range(60, 100)),
        "exact_dedup": Counter([108, 110, 110, None]),
        "ngram_jaccard_join": Counter([2**63 - 1]),
    }
    first_pieces = pack_stage(spark, docs_df, odd_corpus).filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row.doc_id for row in rows_before
    )
