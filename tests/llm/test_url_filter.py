"""Test the prefix join and URL rules against brute-force matching."""

from itertools import product
from random import Random

import pytest

from faregate.llm.prefix_join import join_on_prefix
from faregate.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_nested_prefixes_match_across_partitions(spark):
    strings = [
        "".join(s) for size in range(6) for s in product("a\x00\U0010ffff", repeat=size)
    ]
    keys = strings + ["aa"] * 300
    prefixes = {"", "a", "aa", *Random(0).sample(strings, 80)}
    joined_df = join_on_prefix(
        make_df(spark, "id INT, key STRING", enumerate(keys)),
        make_df(spark, "prefix STRING, found STRING", zip(prefixes, prefixes)),
    )
    expected = [
        (n, prefix)
        for n, key in enumerate(keys)
        for prefix in prefixes
        if key.startswith(prefix)
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)


def test_longest_matching_rule_takes_precedence(spark):
    rng = Random(1)
    hosts = [
        ".".join(h)
        for size in (1, 2, 3)
        for h in product(["a", "ab", "a-b"], repeat=size)
    ]
    host_paths = list(product(hosts, ["", "/", "/x", "/x/", "/x/long/path", "/xy"]))
    rules = [
        (*host_path, rng.choice(["allow", "block"]))
        for host_path in rng.sample(host_paths, 60)
    ]

    def build_expected_row(host: str, path: str) -> tuple:
        matches = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return host, path, *max(matches, default=(0, 0, None, "block"))[2:]

    pages_df = make_df(
        spark, "url STRING", [(f"http://{h.upper()}{p}?q",) for h, p in host_paths]
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULE_SCHEMA, rules), default="block"
    ).drop("url")
    assert collect_sorted_rows(result_df) == [
        build_expected_row(*host_path) for host_path in sorted(host_paths)
    ]


def test_handles_conflicting_and_invalid_rules(spark):
    rules = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("b.com", "/", "maybe"),
    ]
    pages_df = make_df(spark, "url STRING", [(None,), ("x://a.com",), ("x://b.com/",)])
    assert collect_sorted_rows(
        apply_url_rules(pages_df, make_df(spark, RULE_SCHEMA, rules)).drop(
            "host", "path"
        )
    ) == [
        (None, None, "allow"),
        ("x://a.com", "a.com", "block"),
        ("x://b.com/", None, "allow"),
    ]
