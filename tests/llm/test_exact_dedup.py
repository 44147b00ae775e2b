"""Test block-based exact deduplication against direct text comparison."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from faregate.llm import exact_dedup
from faregate.llm.exact_dedup import mark_exact_duplicates
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_rows


def assert_exact_duplicate_groups(spark, texts: list[str], block_bytes: int) -> None:
    marked_df = mark_exact_duplicates(make_documents_df(spark, texts), block_bytes)
    group_sizes = Counter(texts)
    assert collect_sorted_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == [
        (i, texts.index(text), group_sizes[text], texts.index(text) == i)
        for i, text in enumerate(texts)
    ]


def test_prefixes_and_reordered_blocks_are_not_duplicates(spark):
    texts = [
        "".join(letters) for size in range(7) for letters in product("aé", repeat=size)
    ]
    assert_exact_duplicate_groups(spark, texts + texts[::3], block_bytes=3)


def test_salting_hot_keys_preserves_duplicate_groups(spark, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", 5)
    monkeypatch.setattr(exact_dedup, "_ROWS_PER_SLICE", 4)
    hot_text = generate_text(0)
    texts = [
        (hot_text, hot_text[:-1] + str(i), generate_text(i))[i % 3] for i in range(90)
    ]
    assert_exact_duplicate_groups(spark, texts, block_bytes=128)

    salted_df = exact_dedup._salt_hot_keys(
        exact_dedup._split_into_blocks(make_documents_df(spark, texts), 128)
    )
    assert (
        salted_df.groupBy("value", "slice").count().agg(F.max("count")).first()[0] <= 20
    )
