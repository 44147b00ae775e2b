"""Streaming versions of the cleaning and hourly aggregation jobs over raw files.

Each `start_*` function maintains a `VersionedTable` in `settings.folder`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from faregate.operators.records import with_hour_as_text
from faregate.operators.validation import classify, filter_valid_lines
from faregate.schemas import HOURLY_KEY, HOURLY_SCHEMA, RECORD_SCHEMA
from faregate.sources.streams import stream_raw_lines
from faregate.sources.versioned import VersionedTable, sum_aggregates
from faregate.streaming.updates import (
    StreamSettings,
    deduplicate_records,
    one_off_settings,
    start_appending,
    start_updates,
)

_COUNTER_SCHEMA = "landed_date DATE, outcome STRING, line_count BIGINT, share DOUBLE"


def start_cleaning(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Validate incoming lines and append the deduplicated records to the table."""
    table = VersionedTable.create_if_missing(
        lines.sparkSession,
        settings.folder,
        RECORD_SCHEMA,
        "hour_start",
        settings.period,
    )
    return start_appending(
        deduplicate_records(filter_valid_lines(lines, [settings.year])), table, settings
    )


def start_counting(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Count lines by landing date and outcome. The table (seven rows per day) is the only state."""
    table = VersionedTable.create_if_missing(
        lines.sparkSession, settings.folder, _COUNTER_SCHEMA
    )
    share = col("line_count") / F.sum("line_count").over(
        Window.partitionBy("landed_date")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.unionByName(table.read().drop("share")).groupBy(
            "landed_date", "outcome"
        )
        counters = grouped.agg(F.sum("line_count").alias("line_count"))
        table.overwrite(counters.withColumn("share", share), batch_id=batch_id)

    outcomes = classify(lines, [settings.year]).select(
        col("landed_at").cast("date").alias("landed_date"),
        "outcome",
        lit(1).alias("line_count"),
    )
    return start_updates(outcomes, table, write_batch, settings)


def start_totalling(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Validate and deduplicate incoming lines, then update hourly ridership totals by event time."""
    table_spec = (
        HOURLY_SCHEMA,
        "hour_start",
        settings.period,
        sum_aggregates("total_ridership"),
    )
    table = VersionedTable.create_if_missing(
        lines.sparkSession, settings.folder, *table_spec
    )
    records = deduplicate_records(filter_valid_lines(lines, [settings.year]))
    changes = records.select(*HOURLY_KEY, col("ridership").alias("total_ridership"))
    return start_appending(changes, table, settings)


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines and return the cleaned records."""
    settings = one_off_settings(spark)
    start_cleaning(stream_raw_lines(spark, data_dir), settings).awaitTermination()
    return with_hour_as_text(VersionedTable(spark, settings.folder).read())


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines and return the validation outcome counts per landing date."""
    settings = one_off_settings(spark)
    start_counting(stream_raw_lines(spark, data_dir), settings).awaitTermination()
    return VersionedTable(spark, settings.folder).read()


def stream_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and aggregate all raw lines in one stream and return the hourly totals per station."""
    settings = one_off_settings(spark)
    start_totalling(stream_raw_lines(spark, data_dir), settings).awaitTermination()
    return VersionedTable(spark, settings.folder).read()
