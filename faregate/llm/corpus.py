"""Helpers for reading corpus tables and joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from faregate.sources.scratch import materialize
from faregate.sources.tables import table_path

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast size.
_FILTER_WORDS = 1 << 22


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str | Column = "text") -> Column:
    """Sanitize text for all operators: replace null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key() -> Column:
    """Build a key that identifies a document row even if its `doc_id` is null or duplicated.

    Keys sort by `doc_id`, nulls last. They depend only on the row, so they are stable across task
    retries. Rows with the same ID and text share a key.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("digest")
    )


def join_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join `results_df`, which must be unique on the join key `row`, onto `docs_df`.

    Result columns replace existing columns of the same name. If the results include `kept`, it
    stays true for only one row per key.
    """
    key_col = _unique_column_name(docs_df, "row")
    result_cols = [name for name in results_df.columns if name != "row"]
    keyed_df = docs_df.withColumn(key_col, row_key()).drop(*result_cols)
    joined_df = keyed_df.join(
        results_df.withColumnRenamed("row", key_col), key_col, "left"
    )
    if "kept" in result_cols:
        joined_df = joined_df.withColumn(
            "kept", col("kept") & (_row_number_within_key(keyed_df, key_col) == 1)
        )
    return joined_df.drop(key_col)


def filter_kept_rows(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the rows that `join_results` would mark as `kept`, with their columns unchanged.

    `results_df` must also have the row count per key in `rows`. Rows that are definitely kept skip
    the shuffle, and each task emits only one row per duplicated key.
    """
    key_col = _unique_column_name(docs_df, "row")
    row_num_col = _unique_column_name(docs_df, "number")
    is_dropped = ~col("kept")
    affected_keys_df = materialize(
        results_df.filter(is_dropped | (col("rows") > 1)).select("row", "kept")
    )
    candidates_df, unaffected_df = split_by_bloom_filter(docs_df, affected_keys_df)
    keyed_df = candidates_df.withColumn(key_col, row_key())
    deduped_df = keyed_df.withColumn(
        row_num_col, _row_number_within_key(keyed_df, key_col)
    ).filter(col(row_num_col) == 1)
    retained_df = deduped_df.join(
        affected_keys_df.filter(is_dropped).select(col("row").alias(key_col)),
        key_col,
        "left_anti",
    )
    return unaffected_df.union(retained_df.drop(key_col, row_num_col))


def split_by_bloom_filter(
    docs_df: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs_df` into possible matches and definite non-matches for the `row` keys in `wanted`.

    A broadcast Bloom filter avoids shuffling the documents. Above roughly 30 million keys, its
    rising false positive rate slows the job but does not affect correctness.
    """
    slot_col, bits_col = (
        _unique_column_name(docs_df, name) for name in ("slot", "bits")
    )

    def hash_to_slot(key: Column) -> Column:
        return pmod(xxhash64(key), lit(_FILTER_WORDS))

    def hash_to_mask(key: Column) -> Column:
        one = lit(1).cast("bigint")
        a, b, c = (
            call_function("shiftleft", one, F.hash(key, lit(n))) for n in range(3)
        )
        return a.bitwiseOR(b).bitwiseOR(c)

    lookup_key = col("row")
    mask = hash_to_mask(row_key())
    bloom_df = wanted.groupBy(hash_to_slot(lookup_key).alias(slot_col)).agg(
        bit_or(hash_to_mask(lookup_key)).alias(bits_col)
    )
    joined_df = docs_df.withColumn(slot_col, hash_to_slot(row_key())).join(
        broadcast(bloom_df), slot_col, "left"
    )
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop(slot_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(slot_col, bits_col)


def _row_number_within_key(keyed_df: DataFrame, key: str) -> Column:
    """Number the rows of each key from 1, ordered deterministically by hashing their other columns."""
    other_cols = (
        "`" + name.replace("`", "``") + "`"
        for name in keyed_df.drop(key, "text").columns
    )
    sort_key = xxhash64(struct(*other_cols).cast("string"))
    return row_number().over(Window.partitionBy(key).orderBy(sort_key))


def _unique_column_name(df: DataFrame, name: str) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name
