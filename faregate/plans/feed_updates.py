"""Incrementally update stored tables as new rows arrive from the live feed.

Each run writes only what its new rows change, and commits its data and progress atomically. Runs
are idempotent and can be restarted after an interruption at any point.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from faregate.functions.clock import between, in_year
from faregate.operators.records import feed_records, hourly_totals
from faregate.operators.statements import select_count_updates
from faregate.schemas import DEFAULT_YEAR, HOURLY_KEY, HOURLY_SCHEMA
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_table
from faregate.sources.versioned import VersionedTable


def open_count_table(
    spark: SparkSession, location: str, period: PartitionPeriod = DEFAULT_PERIOD
) -> VersionedTable:
    """Open or create the table holding the latest update per count, including tombstones."""
    schema = (
        "transit_timestamp TIMESTAMP_NTZ, station_complex_id STRING, payment_method STRING, "
        "fare_class_category STRING, ridership INT, received_at TIMESTAMP_NTZ"
    )
    merge_exprs = {
        "ridership": "max(struct(received_at, ridership)).ridership",
        "received_at": "max(received_at)",
    }
    layout = schema, "transit_timestamp", period
    return VersionedTable.create_if_missing(
        spark, location, *layout, aggregates=merge_exprs
    )


def upsert_counts(count_table: VersionedTable, fare_counts: DataFrame) -> None:
    """Upsert a batch of feed rows, keeping the latest update per key; highest ridership breaks ties.

    Tombstones stay in the table, so batches may arrive in any order and replaying one cannot
    restore a retracted count.
    """
    count_table.append(select_count_updates(fare_counts))


def get_current_counts(count_table: VersionedTable) -> DataFrame:
    """Return the current counts, excluding tombstones."""
    return count_table.read().filter(col("ridership") > 0)


def open_hourly_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open or create the table of hourly feed totals, partitioned by date."""
    layout = HOURLY_SCHEMA, "hour_start", PartitionPeriod.DAY
    return VersionedTable.create_if_missing(spark, location, *layout)


def refresh_hourly_totals(
    hourly_table: VersionedTable,
    fare_counts: DataFrame,
    received_before: datetime | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Rebuild the date partitions with new rows since the last refresh, and return the changes.

    `fare_counts` is the full, append-only feed; `received_before` filters it by arrival time. A date
    is rebuilt if its row count has changed, which scans only the timestamp column and detects new
    rows regardless of `received_at`. Existing rows for that date are read too, since new rows must
    be deduplicated against them.
    """
    event_time = col("transit_timestamp")
    received_df = fare_counts.filter(
        in_year(event_time, year) & between("received_at", None, received_before)
    )
    row_counts = {
        str(day): count
        for day, count in received_df.groupBy(event_time.cast("date")).count().collect()
    }
    previous_row_counts = hourly_table.note.get("rows_per_date", {})
    changed_dates = sorted(
        {day for day, _ in row_counts.items() ^ previous_row_counts.items()}
    )
    old_df = hourly_table.read(changed_dates)
    if changed_dates:
        totals_df = hourly_totals(
            feed_records(received_df.filter(_on_dates(changed_dates)), year)
        )
        hourly_table.replace(changed_dates, totals_df, rows_per_date=row_counts)
    return _diff_totals(old_df, hourly_table.read(changed_dates))


def _on_dates(dates: Sequence[str]) -> Column:
    """Check whether a count falls on one of `dates`, with a range filter for predicate pushdown."""
    if not dates:
        return lit(False)
    days = [date.fromisoformat(day) for day in dates]
    in_range = between("transit_timestamp", min(days), max(days) + timedelta(days=1))
    return in_range & col("transit_timestamp").cast("date").isin(days)


def _diff_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_total = col("old_total")
    return (
        new_df.withColumnRenamed("total_ridership", "new_total")
        .join(
            old_df.withColumnRenamed("total_ridership", "old_total"),
            list(HOURLY_KEY),
            "left",
        )
        .filter(~old_total.eqNullSafe(col("new_total")))
        .select(
            *HOURLY_KEY,
            "old_total",
            "new_total",
            when(old_total.isNull(), "inserted")
            .otherwise("updated")
            .alias("change_kind"),
        )
    )


def upsert_restated_counts(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 2, 1), datetime(2024, 4, 1)),
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert the feed in batches by arrival time, and return the current counts after restatements."""
    feed_df = read_table(spark, data_dir, "fare_counts")
    count_table = open_count_table(
        spark, create_scratch_folder(spark, "counts"), period
    )
    for start, end in pairwise((None, *cutoffs, None)):
        upsert_counts(count_table, feed_df.filter(between("received_at", start, end)))
    return get_current_counts(count_table)


def refresh_changed_hours(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Build the hourly totals as of `initial_cutoff`, refresh them, and return those that changed."""
    feed_df = read_table(spark, data_dir, "fare_counts")
    hourly_table = open_hourly_table(spark, create_scratch_folder(spark, "hourly"))
    refresh_hourly_totals(hourly_table, feed_df, initial_cutoff)
    return refresh_hourly_totals(hourly_table, feed_df)
