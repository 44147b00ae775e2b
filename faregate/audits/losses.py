"""Audits for ridership that is silently dropped, misattributed or double-counted after validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    pmod,
    size,
    substring,
    substring_index,
    when,
)

from faregate.functions.numbers import sum_where
from faregate.functions.text import sha256_digest
from faregate.functions.timestamps import rolls_over
from faregate.operators.cleaned_text import (
    is_key_complete,
    format_record_line,
    aggregate_cleaned_lines,
    with_key_and_count,
)
from faregate.operators.projection import with_columns_no_pushdown
from faregate.operators.records import (
    feed_records,
    line_records,
    station_daily_totals,
    filter_valid_counts,
    with_hour_as_text,
)
from faregate.operators.statements import get_latest_count_updates, select_count_updates
from faregate.operators.validation import filter_valid_lines, with_parsed_time
from faregate.schemas import RECORD_COLUMNS, STATION
from faregate.sources.tables import read_raw_lines, read_table

# The hourly job drops lines flagged with these reasons; other malformed lines are only misparsed.
_DROP_REASONS = ("too_few_fields", "not_an_integer", "key_too_short")


def summarize_dedup_losses(lines: DataFrame) -> DataFrame:
    """Count valid lines, distinct lines and records per station, with the ridership of each."""
    ridership = col("ridership")
    return (
        filter_valid_lines(lines)
        .withColumn("digest", sha256_digest("line"))
        .groupBy(*RECORD_COLUMNS, "digest")
        .count()
        .groupBy(*RECORD_COLUMNS)
        .agg(F.sum("count").alias("lines"), count("*").alias("texts"))
        .groupBy(STATION)
        .agg(
            F.sum("lines").alias("valid_lines"),
            F.sum("texts").alias("distinct_lines"),
            count("*").alias("records"),
            F.sum(ridership * col("lines")).alias("riders_valid"),
            F.sum(ridership * col("texts")).alias("riders_distinct_lines"),
            F.sum(ridership).alias("riders_records"),
        )
    )


def find_conflicting_counts(records: DataFrame) -> DataFrame:
    """Find conflicting counts for the same hour, station, payment method and fare class."""
    return (
        records.groupBy(*RECORD_COLUMNS[:-1])
        .agg(
            count("*").alias("value_count"),
            F.min("ridership").alias("min_ridership"),
            F.max("ridership").alias("max_ridership"),
            F.sum("ridership").alias("summed_ridership"),
        )
        .filter(col("value_count") > 1)
    )


def reconcile_stages(lines: DataFrame) -> DataFrame:
    """Reconcile monthly rows and ridership across validation, deduplication and text aggregation.

    Each stage's metrics are propagated through the next, so the raw lines are parsed only once.
    """
    cleaned = (
        filter_valid_lines(lines)
        .groupBy(format_record_line(), col("ridership").alias("riders"))
        .count()
    )
    metrics = {
        "valid_lines": F.sum("count"),
        "valid_riders": F.sum(col("count") * col("riders")),
        "cleaned_records": count("*"),
        "cleaned_riders": F.sum("riders"),
    }
    is_written = col("total").isNotNull() & is_key_complete()
    return (
        with_key_and_count(cleaned)
        .groupBy("key")
        .agg(
            F.sum("ridership").alias("total"),
            *(c.alias(name) for name, c in metrics.items()),
        )
        .groupBy(substring("key", 1, len("yyyy-MM")).alias("month"))
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            count_if(is_written).alias("hourly_rows"),
            sum_where(is_written, "total").alias("hourly_riders"),
        )
        .withColumn("balanced", col("cleaned_riders") == col("hourly_riders"))
    )


def find_malformed_lines(cleaned_lines: DataFrame) -> DataFrame:
    """Find cleaned lines the hourly job drops or may misparse, with the first matching reason."""
    field_count = size("fields")
    reason = (
        when(field_count < len(RECORD_COLUMNS), "too_few_fields")
        .when(col("ridership").isNull(), "not_an_integer")
        .when(~is_key_complete(), "key_too_short")
        .when(field_count > len(RECORD_COLUMNS), "extra_fields")
        .when(substring_index("key", "|", 3) != col("key"), "pipe_in_key")
    )
    return (
        with_key_and_count(cleaned_lines)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "line_id",
            "reason",
            col("reason").isin(*_DROP_REASONS).alias("dropped"),
            "ridership",
        )
    )


def find_rollover_lines(lines: DataFrame) -> DataFrame:
    """Find valid lines whose out-of-range timestamp rolls over, with the resulting hour."""
    flagged = with_columns_no_pushdown(
        with_parsed_time(lines), rolled=rolls_over(col("time_parts"))
    )
    valid_rollovers = filter_valid_lines(
        flagged.filter("rolled").select(*lines.columns)
    )
    return with_hour_as_text(
        valid_rollovers.select(*lines.columns, "hour_start", "ridership")
    )


def find_overflowing_totals(cleaned_lines: DataFrame) -> DataFrame:
    """Find hourly totals of cleaned lines that overflow int32, with their wrapped values."""
    total = col("total_ridership")
    wrapped = (pmod(total + 2**31, 2**32) - 2**31).cast("int")
    overflowing = aggregate_cleaned_lines(cleaned_lines).filter(total != wrapped)
    return overflowing.drop("key").withColumn("wrapped_total", wrapped)


def find_overcounts(fare_counts: DataFrame) -> DataFrame:
    """Find station-days where the sum of all records differs from the sum of the latest counts.

    `overcount` is positive when superseded or retracted values remain in the sum, and negative
    when equal counts from different minutes of an hour are deduplicated into one record.
    """
    record_totals = station_daily_totals(feed_records(fare_counts))
    latest_totals = station_daily_totals(
        filter_valid_counts(get_latest_count_updates(select_count_updates(fare_counts)))
    )
    join_keys = [STATION, "service_date"]
    return (
        record_totals.toDF(*join_keys, "record_ridership")
        .join(latest_totals.toDF(*join_keys, "standing_ridership"), join_keys, "left")
        .fillna(0, ["standing_ridership"])
        .withColumn("overcount", col("record_ridership") - col("standing_ridership"))
        .filter(col("overcount") != 0)
    )


def duplicate_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplication losses per station: exact duplicates and lines that parse identically."""
    return summarize_dedup_losses(read_raw_lines(spark, data_dir))


def conflicting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting counts in the raw lines, all of which are included in the totals."""
    return with_hour_as_text(
        find_conflicting_counts(line_records(read_raw_lines(spark, data_dir)))
    )


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly ridership from the raw lines through to the hourly text output."""
    return reconcile_stages(read_raw_lines(spark, data_dir))


def dropped_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored cleaned lines that the hourly job silently drops or may misparse."""
    return find_malformed_lines(read_table(spark, data_dir, "cleaned_lines"))


def rolled_over_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw lines that pass validation only because an out-of-range timestamp rolls over."""
    return find_rollover_lines(read_raw_lines(spark, data_dir).drop("landed_at"))


def overflowing_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hourly totals that would overflow in a consumer using 32-bit integers."""
    return find_overflowing_totals(read_table(spark, data_dir, "cleaned_lines"))


def restatement_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaned feed's count error per station-day, relative to the restated counts."""
    return find_overcounts(read_table(spark, data_dir, "fare_counts"))
