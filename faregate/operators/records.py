"""Deduplicate and aggregate hour-level records from raw lines or the typed feed.

Deduplication is keyed by hour, so even the busiest station is spread across the cluster. Raw lines
and sums are partially aggregated before the shuffle. Feed rows, which are stored far more densely,
are first repartitioned to a fixed target size per task.
"""

from collections.abc import Collection
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from faregate.functions.clock import floor_hour, in_year, month_start
from faregate.functions.text import is_missing
from faregate.operators.validation import filter_valid_lines
from faregate.schemas import DEFAULT_YEAR, HOURLY_KEY, RECORD_COLUMNS, STATION
from faregate.sources.tables import read_table

# Bounds memory use: each task holds all distinct records of its partition in memory.
_FEED_ROWS_PER_TASK = 500_000


def line_records(
    lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)
) -> DataFrame:
    """Return deduplicated records from the valid raw lines."""
    return filter_valid_lines(lines, years).select(*RECORD_COLUMNS).distinct()


def filter_valid_counts(fare_counts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the valid feed rows, including duplicates, with `hour_start` added."""
    event_time = col("transit_timestamp")
    return fare_counts.filter(
        in_year(event_time, year)
        & (col("ridership") > 0)
        & ~is_missing(col(STATION))
        & ~is_missing(col("payment_method"))
        & ~is_missing(col("fare_class_category"))
    ).withColumn("hour_start", floor_hour(event_time))


def partition_counts_by_station_hour(
    fare_counts: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Apply `filter_valid_counts` to a stored feed and repartition it by station and hour.

    Nearly every row is unique, so map-side deduplication would hold a whole input split in memory
    and barely shrink the shuffle. Here a larger feed gets more tasks instead of larger ones. Rows
    are counted eagerly, which reads no columns for an unfiltered Parquet table.
    """
    parallelism = fare_counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(fare_counts.count() / _FEED_ROWS_PER_TASK))
    return filter_valid_counts(fare_counts, year).repartition(
        num_partitions, STATION, "hour_start"
    )


def feed_records(fare_counts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return deduplicated records from the valid feed rows."""
    return (
        partition_counts_by_station_hour(fare_counts, year)
        .select(*RECORD_COLUMNS)
        .distinct()
    )


def sum_ridership_by(records_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ridership by `keys` into a 64-bit `total_ridership`."""
    return records_df.groupBy(*keys).agg(F.sum("ridership").alias("total_ridership"))


def hourly_totals(records_df: DataFrame) -> DataFrame:
    """Sum ridership per hour, station and payment method, across all fare classes."""
    return sum_ridership_by(records_df, *HOURLY_KEY)


def station_hourly_totals(records_df: DataFrame) -> DataFrame:
    """Sum ridership for each station and hour that has records."""
    return sum_ridership_by(records_df, STATION, "hour_start")


def station_daily_totals(records_df: DataFrame) -> DataFrame:
    """Return `day_ridership` for each station and `service_date` that has records."""
    return records_df.groupBy(STATION, service_date()).agg(
        F.sum("ridership").alias("day_ridership")
    )


def service_date() -> Column:
    """Return the date of `hour_start` as `service_date`."""
    return col("hour_start").cast("date").alias("service_date")


def service_month() -> Column:
    """Return the first day of the month of `hour_start` as `month`."""
    return month_start(col("hour_start")).alias("month")


def with_hour_as_text(records_df: DataFrame) -> DataFrame:
    """Replace `hour_start` with the `timestamp` string of cleaned lines, `yyyy-MM-dd HH:00:00`."""
    formatted_df = records_df.withColumn("hour_start", col("hour_start").cast("string"))
    return formatted_df.withColumnRenamed("hour_start", "timestamp")


def clean_fare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's valid, deduplicated records, the input to the reports and models."""
    return feed_records(read_table(spark, data_dir, "fare_counts"))
