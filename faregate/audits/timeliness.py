"""Live feed timeliness checks: arrival delays, daily completeness and reporting gaps."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct

from faregate.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    in_year,
    add_hours,
    seconds_between,
)
from faregate.functions.numbers import sum_where
from faregate.operators.ranking import cumulative_counts, exact_quantiles
from faregate.operators.records import (
    partition_counts_by_station_hour,
    service_date,
    filter_valid_counts,
)
from faregate.schemas import DEFAULT_YEAR, RECORD_COLUMNS, STATION
from faregate.sources.tables import read_table


def compute_arrival_delays(
    fare_counts: DataFrame, year: int = DEFAULT_YEAR, late_after_hours: int = 48
) -> DataFrame:
    """Compute early and late row counts and exact delay quantiles (seconds) per service date."""
    event_time = col("transit_timestamp")
    delay = col("delay")
    delays = fare_counts.filter(in_year(event_time, year)).select(
        event_time.cast("date").alias("service_date"),
        seconds_between(event_time, col("received_at")).alias("delay"),
    )
    quantiles = {"median_delay_s": Fraction(1, 2), "p99_delay_s": Fraction(99, 100)}
    return (
        cumulative_counts(delays, "service_date", "delay")
        .groupBy("service_date")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(delay < 0, "rows").alias("early_rows"),
            sum_where(delay > late_after_hours * 3600, "rows").alias("late_rows"),
            *exact_quantiles("delay", quantiles),
            F.max(delay).alias("max_delay_s"),
        )
    )


def compute_completeness_by_deadline(
    fare_counts: DataFrame,
    year: int = DEFAULT_YEAR,
    deadlines: Sequence[int] = (3, 24, 48, 168),
) -> DataFrame:
    """Compute the ridership received per service date by each deadline (hours after end of day)."""
    day_end = (col("service_date") + 1).cast("timestamp_ntz")
    deadline_aggs = [
        struct(
            lit(hours).alias("hours_after"),
            sum_where(col("known_at") <= add_hours(day_end, hours), "ridership").alias(
                "known"
            ),
        )
        for hours in deadlines
    ]
    return (
        partition_counts_by_station_hour(fare_counts, year)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("received_at").alias("known_at"))
        .select(service_date(), "ridership", "known_at")
        .groupBy("service_date")
        .agg(
            F.sum("ridership").alias("total_ridership"),
            array(*deadline_aggs).alias("checks"),
        )
        .select("service_date", inline("checks"), "total_ridership")
        .withColumnRenamed("known", "known_ridership")
        .withColumn("known_share", col("known_ridership") / col("total_ridership"))
    )


def find_reporting_gaps(records: DataFrame, min_gap_hours: int = 24) -> DataFrame:
    """Find gaps of at least `min_gap_hours` hours between a station's consecutive reported hours."""
    hour = col("hour")
    next_hour = col("next_hour")
    return (
        records.select(STATION, to_epoch_hour(col("hour_start")).alias("hour"))
        .distinct()
        .withColumn(
            "next_hour", lead(hour).over(Window.partitionBy(STATION).orderBy(hour))
        )
        .select(
            STATION,
            from_epoch_hour(hour + 1).alias("gap_start"),
            from_epoch_hour(next_hour).alias("gap_end"),
            (next_hour - hour - 1).alias("silent_hours"),
        )
        .filter(col("silent_hours") >= min_gap_hours)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day, to help decide when daily totals can be finalized."""
    return compute_arrival_delays(read_table(spark, data_dir, "fare_counts"))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each day's final ridership received by each reporting deadline."""
    return compute_completeness_by_deadline(read_table(spark, data_dir, "fare_counts"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station reporting gaps of a day or more, which indicate closures or data loss."""
    return find_reporting_gaps(
        filter_valid_counts(read_table(spark, data_dir, "fare_counts"))
    )
