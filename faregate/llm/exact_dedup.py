"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID
(the `name` column). Adjacent IDs are paired and assigned new IDs in the same way, level by level,
until each text has one ID. Two texts have the same final level and ID if and only if they are equal.
Equality does not rely on hashing, so there are no collisions. Only the first level shuffles text,
and each later level halves the row count. Everything uses native Spark expressions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from faregate.llm.corpus import join_results, filter_kept_rows, row_key, text_or_empty
from faregate.operators.groups import with_group_values
from faregate.sources.scratch import materialize

BLOCK_BYTES = 1024

# Values that occur more often than this are hot keys and are salted across slices. `_MAX_HOT_KEYS`
# caps their number to limit the broadcast size; any other value has less than 1/65,536 of the rows.
_ROWS_PER_SLICE = 256
_MAX_HOT_KEYS = 1 << 16

# Sentinel that pads the last pair when a text has an odd number of IDs.
_MISSING_ID = -1

# Each item is a block or ID. `row` is its document key, `rows` the number of input rows it
# represents, `place` its position in the document, and `width` the document's item count.
_ITEM_COLUMNS = ("row", "rows", "place", "width")


def normalize_whitespace(text: str | Column = "text") -> Column:
    """Collapse each run of spaces and U+0009 to U+000D into one space, treating null as empty."""
    single_line = replace(text_or_empty(text), lit("\n"), lit(" "))
    # Substring checks are much cheaper than the regex, so run it only where needed.
    needs_regex = reduce(or_, map(single_line.contains, ["  ", "\t", "\v", "\f", "\r"]))
    collapsed = regexp_replace(single_line, r"\s(?:\s+|(?<! ))", " ")
    return when(needs_regex, collapsed).otherwise(single_line)


def mark_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, replacing columns of those names.

    Rows with equal text after `normalize_whitespace` form a group, in which exactly one row is kept:
    the one with the smallest `doc_id`, nulls last. Null and empty texts form one group. Identical
    rows each count toward `group_size`, and rows that share only an ID are distinguished by text.
    """
    return join_results(
        docs_df, _find_duplicate_groups(docs_df, block_bytes).drop("rows")
    )


def drop_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as `kept`, with their columns unchanged."""
    return filter_kept_rows(docs_df, _find_duplicate_groups(docs_df, block_bytes))


def assign_content_ids(docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each `row` key with its row count (`rows`) and content ID (`level`, `name`)."""
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    level_dfs = [_named(_split_into_blocks(docs_df, block_bytes))]
    max_width = level_dfs[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        level_dfs.append(
            _named(_pair_adjacent_ids(level_dfs[-1].filter(col("width") > 1)))
        )
    final_id_dfs = (
        ids_df.filter(col("width") == 1).withColumn("level", lit(level))
        for level, ids_df in enumerate(level_dfs)
    )
    grouped_ids = reduce(DataFrame.union, final_id_dfs).groupBy("row", "level", "name")
    return materialize(grouped_ids.agg(F.sum("rows").alias("rows")))


def _find_duplicate_groups(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    content_ids_df = assign_content_ids(docs_df, block_bytes)
    aggregations = {"keeper": F.min("row"), "group_size": F.sum("rows")}
    return with_group_values(content_ids_df, ["level", "name"], **aggregations).select(
        "row",
        "rows",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper")).alias("kept"),
    )


def _split_into_blocks(docs_df: DataFrame, size: int) -> DataFrame:
    """Explode texts into items whose `value` is a byte block. Empty text yields one empty block."""
    texts_df = docs_df.select(
        row_key().alias("row"), normalize_whitespace().cast("binary").alias("bytes")
    )
    width = greatest(ceil(length("bytes") / size), lit(1)).cast("int")
    positions = sequence(lit(0), width - 1)
    blocks = transform(
        positions, lambda position: substring("bytes", position * size + 1, size)
    )
    with_counts_df = texts_df.withColumns(
        {"rows": lit(1).cast("bigint"), "width": width}
    )
    return with_counts_df.select(
        "row", "rows", "width", posexplode(blocks).alias("place", "value")
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Build the next level's items, each with a pair of adjacent IDs as its `value`."""
    is_left = col("place") % 2 == 0
    left_id = F.max(when(is_left, col("name")).otherwise(_MISSING_ID))
    right_id = F.max(when(is_left, _MISSING_ID).otherwise(col("name")))
    position = shiftright("place", 1)
    width = shiftright(col("width") + 1, 1)
    return ids_df.groupBy("row", position.alias("place"), width.alias("width")).agg(
        F.sum(when(is_left, col("rows"))).alias("rows"),
        array(left_id, right_id).alias("value"),
    )


def _named(items_df: DataFrame) -> DataFrame:
    """Replace each `value` with an ID (`name`): the position of its first occurrence when sorted.

    Hot keys are salted across slices, each of which initially gets its own ID. One item per slice
    retains the value, which is then used to map all slices of that key to their minimum ID.
    """
    window = Window.partitionBy("value", "slice").orderBy("place")
    run_offset = col("in_run")
    is_hot = col("slice").isNotNull()
    ids_df = materialize(
        _salt_hot_keys(items_df)
        .withColumn("in_run", row_number().over(window) - 1)
        .select(
            *_ITEM_COLUMNS,
            "slice",
            (monotonically_increasing_id() - run_offset).alias("name"),
            when(is_hot & (run_offset == 0), col("value")).alias("value"),
        )
    )
    min_id = F.min("name").over(Window.partitionBy("value"))
    id_mapping_df = ids_df.filter(col("value").isNotNull()).select(
        "name", min_id.alias("agreed")
    )
    remapped_df = (
        ids_df.filter(is_hot)
        .join(id_mapping_df, "name")
        .select(*_ITEM_COLUMNS, col("agreed").alias("name"))
    )
    return ids_df.filter(~is_hot).select(*_ITEM_COLUMNS, "name").union(remapped_df)


def _salt_hot_keys(items_df: DataFrame) -> DataFrame:
    """Add a salt column, `slice`, which is null except for hot keys. Hashing only distributes work."""
    num_partitions = int(items_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = items_df.withColumn("hash", xxhash64("value"))
    hot_keys_df = (
        hashed_df.groupBy("hash")
        .count()
        .filter(col("count") > _ROWS_PER_SLICE)
        .orderBy(desc("count"), "hash")
        .limit(_MAX_HOT_KEYS)
    )
    num_slices = least(ceil(col("count") / _ROWS_PER_SLICE), lit(num_partitions))
    salt = when(col("count").isNotNull(), pmod(xxhash64("row", "place"), num_slices))
    with_counts_df = hashed_df.join(broadcast(hot_keys_df), "hash", "left")
    return with_counts_df.select(*_ITEM_COLUMNS, "value", salt.alias("slice"))
