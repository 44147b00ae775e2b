"""Order statistics for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from faregate.functions.numbers import zero_if_null
from faregate.sources.scratch import materialize

_VALUES_PER_BUCKET = 1 << 16


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based `rank`. `order_by` must be a total order.

    Spark limits each group to `n` rows per task before the shuffle, but only for `n` up to a
    configured threshold. A larger `n` raises ValueError, as it would send whole groups to one task.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(threshold_key)):
        raise ValueError(f"raise {threshold_key} to take {n} rows per group")
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 0-based global row `number`. `order_by` must be a total order.

    To avoid a single-task sort, rows are range-partitioned and numbered within each partition. Only
    the partition sizes are gathered in one task, to compute the offsets.
    """
    position_cols = {
        "range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    sizes_df = sorted_df.groupBy("range").agg(
        count("*").alias("rows"), F.min("number").alias("first")
    )
    offset = F.sum("rows").over(Window.orderBy("range")) - col("rows") - col("first")
    joined_df = sorted_df.join(sizes_df.select("range", offset.alias("shift")), "range")
    return joined_df.select(*df.columns, (col("number") + col("shift")).alias("number"))


def cumulative_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count `rows`, cumulative `rows_up_to` and total `group_rows` per group and integer value.

    A running sum over a whole group would run in one task. Instead, values are split into
    fixed-width buckets, with running sums within each bucket and across the bucket totals.
    """
    counts_df = (
        df.groupBy(group_col, value_col).agg(count("*").alias("rows"))
        # A non-nullable bucket avoids a null filter on one side of the join, so both share one scan.
        .withColumn("band", zero_if_null(floor(col(value_col) / _VALUES_PER_BUCKET)))
    )
    group_window = Window.partitionBy(group_col)
    buckets_df = (
        counts_df.groupBy(group_col, "band")
        .agg(F.sum("rows").alias("band_rows"))
        .select(
            group_col,
            "band",
            (
                F.sum("band_rows").over(group_window.orderBy("band")) - col("band_rows")
            ).alias("below"),
            F.sum("band_rows").over(group_window).alias("group_rows"),
        )
    )
    bucket_running_sum = F.sum("rows").over(
        Window.partitionBy(group_col, "band").orderBy(value_col)
    )
    cumulative_count = (col("below") + col("in_band")).alias("rows_up_to")
    joined_df = counts_df.withColumn("in_band", bucket_running_sum).join(
        buckets_df, [group_col, "band"]
    )
    return joined_df.select(
        group_col, value_col, "rows", cumulative_count, "group_rows"
    )


def exact_quantiles(value_col: str, quantiles: Mapping[str, Fraction]) -> list[Column]:
    """Return nearest-rank quantile aggregates for the output of `cumulative_counts`."""
    cumulative_count = col("rows_up_to")
    total = col("group_rows")

    def mask_values_below(quantile: Fraction) -> Column:
        return when(
            cumulative_count * quantile.denominator >= total * quantile.numerator,
            col(value_col),
        )

    return [
        F.min(mask_values_below(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
