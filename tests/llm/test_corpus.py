"""Test filtering by row key and text sanitization."""

import re

from pyspark.sql.functions import col, count

from faregate.llm import corpus
from faregate.llm.corpus import (
    filter_kept_rows,
    row_key,
    split_by_bloom_filter,
    text_or_empty,
)
from tests.llm.support import DOCUMENT_SCHEMA, make_documents_df
from tests.support import evaluate, make_df, physical_plan, collect_sorted_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = make_documents_df(spark, list(map(str, range(5000))))
    keys_df = docs_df.filter("doc_id % 10 = 0").select(row_key().alias("row"))
    candidate_ids, unmatched_ids = (
        {row[0] for row in collect_sorted_rows(df)}
        for df in split_by_bloom_filter(docs_df, keys_df)
    )
    assert set(range(0, 5000, 10)) <= candidate_ids and len(candidate_ids) < 510
    assert unmatched_ids == set(range(5000)) - candidate_ids


def test_filter_kept_rows_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", 4)
    docs_df = make_df(
        spark, DOCUMENT_SCHEMA, [(i, "text") for i in [*range(300), *[0, 1] * 75]]
    )
    counts_df = docs_df.groupBy(row_key().alias("row")).agg(count("*").alias("rows"))
    filtered_df = filter_kept_rows(
        docs_df, counts_df.withColumn("kept", col("row.doc_id") % 3 > 0)
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        i for i in range(300) if i % 3
    ]
    assert re.search("WindowGroupLimit.*Partial", physical_plan(filtered_df))


def test_text_or_empty_replaces_null_and_invalid_utf8(spark, value):
    texts = evaluate(
        spark, text_or_empty(value.cast("string")), [None, b"a\xffb"], "BINARY"
    )
    assert texts == ["", "a�b"]
