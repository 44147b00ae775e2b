"""Per-station ridership time series.

Records are pre-aggregated by hour, day or month before window functions run. Each window partition
is therefore bounded by the number of calendar periods, regardless of the station's ridership.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    lead,
    lit,
    max_by,
    median,
    month,
    sequence,
    unix_date,
    weekday,
    when,
    year,
)

from faregate.functions.clock import to_epoch_hour, iso_weekday, add_hours
from faregate.operators.records import (
    clean_fare_counts,
    line_records,
    service_date,
    station_daily_totals,
    station_hourly_totals,
    sum_ridership_by,
)
from faregate.schemas import HISTORY_YEARS, STATION
from faregate.sources.tables import read_raw_lines


def peak_hours(hourly_totals: DataFrame) -> DataFrame:
    """Return each station's daily peak hour (earliest on ties) and its share of the day's total."""
    ridership = col("total_ridership")
    hour = F.hour("hour_start")
    return (
        hourly_totals.groupBy(STATION, service_date())
        .agg(
            max_by(hour, ridership * 24 - hour).alias("peak_hour"),
            F.max(ridership).alias("peak_ridership"),
            F.sum(ridership).alias("day_ridership"),
        )
        .withColumn("peak_share", col("peak_ridership") / col("day_ridership"))
    )


def weekly_profile(hourly_totals: DataFrame) -> DataFrame:
    """Compute mean ridership per station, weekday and hour over the dates the station reported."""
    day = col("hour_start").cast("date")
    weekday_window = Window.partitionBy(STATION, "weekday")
    return (
        hourly_totals.withColumn("weekday", iso_weekday(day))
        .withColumn("nth_date", dense_rank().over(weekday_window.orderBy(day)))
        .withColumn("open_days", F.max("nth_date").over(weekday_window))
        .groupBy(STATION, "weekday", F.hour("hour_start").alias("hour_of_day"))
        .agg(
            F.sum("total_ridership").alias("total_ridership"),
            F.max("open_days").alias("open_days"),
        )
        .withColumn("mean_ridership", col("total_ridership") / col("open_days"))
    )


def daily_trend(daily_totals: DataFrame) -> DataFrame:
    """Add a rolling seven-day sum, week-over-week comparison and running total per station."""
    ridership = col("day_ridership")
    date_window = Window.partitionBy(STATION).orderBy(unix_date("service_date"))
    week_ago = F.sum(ridership).over(date_window.rangeBetween(-7, -7))
    return daily_totals.withColumns(
        {
            "last_7_days": F.sum(ridership).over(date_window.rangeBetween(-6, 0)),
            "week_ago": week_ago,
            "week_ratio": ridership / week_ago,
            "year_to_date": F.sum(ridership).over(date_window),
        }
    )


def fill_missing_hours(hourly_totals: DataFrame) -> DataFrame:
    """Fill missing hours between each station's first and last report with zero ridership."""
    hour = to_epoch_hour(col("hour_start"))
    hours_since_report = col("hours_since_report")
    next_hour = lead(hour).over(Window.partitionBy(STATION).orderBy("hour_start"))
    return (
        hourly_totals.withColumn("silence", coalesce(next_hour - hour - 1, lit(0)))
        .withColumn("hours_since_report", explode(sequence(lit(0), "silence")))
        .select(
            STATION,
            add_hours(col("hour_start"), hours_since_report).alias("hour_start"),
            when(hours_since_report == 0, col("total_ridership"))
            .otherwise(0)
            .alias("total_ridership"),
            hours_since_report,
        )
    )


def yearly_growth(records: DataFrame) -> DataFrame:
    """Compare each station's monthly ridership with the same month of the previous year."""
    period_cols = year("hour_start").alias("year"), month("hour_start").alias("month")
    previous_year_window = (
        Window.partitionBy(STATION, "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        sum_ridership_by(records, STATION, *period_cols)
        .withColumn("year_before", F.sum("total_ridership").over(previous_year_window))
        .withColumn("growth_ratio", col("total_ridership") / col("year_before"))
    )


def find_outlier_days(
    daily_totals: DataFrame, min_dates: int = 8, mad_threshold: float = 6
) -> DataFrame:
    """Return days over `mad_threshold` median absolute deviations from the station-weekday median."""
    weekday_window = Window.partitionBy(STATION, "weekday")
    deviation = col("day_ridership") - col("median_ridership")
    mad = col("mad")
    return (
        daily_totals.withColumn("weekday", weekday("service_date"))
        .withColumn("median_ridership", median("day_ridership").over(weekday_window))
        .withColumn("mad", median(F.abs(deviation)).over(weekday_window))
        .withColumn("dates", count("*").over(weekday_window))
        .filter(
            (col("dates") >= min_dates)
            & (mad > 0)
            & (F.abs(deviation) > mad_threshold * mad)
        )
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .drop("weekday", "dates")
    )


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's busiest hour of every day."""
    return peak_hours(station_hourly_totals(clean_fare_counts(spark, data_dir)))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's mean ridership by hour of the week."""
    return weekly_profile(station_hourly_totals(clean_fare_counts(spark, data_dir)))


def station_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ridership per station with its short-term and year-to-date trend."""
    return daily_trend(station_daily_totals(clean_fare_counts(spark, data_dir)))


def dense_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series per station."""
    return fill_missing_hours(station_hourly_totals(clean_fare_counts(spark, data_dir)))


def year_over_year_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year monthly ridership per station across the full raw history."""
    return yearly_growth(line_records(read_raw_lines(spark, data_dir), HISTORY_YEARS))


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a station's ridership was a high or low outlier for that weekday."""
    return find_outlier_days(station_daily_totals(clean_fare_counts(spark, data_dir)))
