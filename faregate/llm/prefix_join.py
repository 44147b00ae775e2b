"""Sweep-line join of keys to all their matching prefixes, using native Spark expressions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    stack,
    struct,
    when,
    xxhash64,
)

from faregate.sources.scratch import materialize

# Change in stack height per event. At the same position, a push sorts before a key lookup.
_PUSH, _LOOK, _POP = 1, 0, -1

# This byte never occurs in UTF-8, so it sorts after anything that can follow a prefix.
_UPPER_BOUND_BYTE = b"\xff"


def join_on_prefix(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Inner join `keys` to `prefixes` on the condition that `key` starts with `prefix`.

    Returns the remaining columns of both inputs. Keys and prefixes must be non-null strings, and
    prefixes must be unique. Neither side is broadcast, so both can be arbitrarily large.

    The keys that match a prefix form an interval in byte order, and any two intervals are either
    nested or disjoint. When keys and interval endpoints are swept in that order, the open intervals
    therefore form a stack. Its height is the running sum of pushes and pops, and each level holds
    the prefix most recently pushed to it.
    """
    key_payload = struct(*keys.drop("key").columns).alias("looked_up")
    prefix_payload = struct(*prefixes.drop("prefix").columns).alias("pushed")
    events = _range_partition_events(
        keys.select("key", key_payload), prefixes.select("prefix", prefix_payload)
    )

    def running_window(*partition_cols: str):
        window = Window.partitionBy("slice", *partition_cols).orderBy(
            "position", desc("step")
        )
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    step, height = col("step"), col("height")
    levels = sequence(when(step == _PUSH, height).otherwise(1), height)
    return (
        events.withColumn("height", F.sum(step).over(running_window()))
        .filter((step != _POP) & (height > 0))
        .withColumn("level", explode(levels))
        .withColumn(
            "active", last("pushed", ignorenulls=True).over(running_window("level"))
        )
        .filter(step == _LOOK)
        .select("looked_up.*", "active.*")
    )


def _range_partition_events(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Build the events and split them into balanced ranges that can be swept independently.

    An interval that spans several partitions is pushed again at the start of each. Equal keys may
    land in different partitions, which prevents a hot key from skewing a single task.
    """
    start = col("prefix").cast("binary")
    bounds = stack(
        lit(2), start, lit(_PUSH), concat(start, lit(_UPPER_BOUND_BYTE)), lit(_POP)
    )
    lookups = keys.select(col("key").cast("binary").alias("position"), "looked_up")
    events = prefixes.select("*", bounds.alias("position", "step")).unionByName(
        lookups.withColumn("step", lit(_LOOK)), allowMissingColumns=True
    )
    partitioned = events.repartitionByRange(
        "position", desc("step"), xxhash64("looked_up")
    )
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    pops = sliced.filter(col("step") == _POP).select(
        "prefix", col("slice").alias("last_slice")
    )
    pushes = sliced.filter(col("step") == _PUSH).join(pops, "prefix")
    replicated_pushes = pushes.withColumn(
        "slice", explode(sequence("slice", "last_slice"))
    )
    return sliced.filter(col("step") != _PUSH).unionByName(
        replicated_pushes.drop("last_slice")
    )
