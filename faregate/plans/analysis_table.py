"""Build the final analysis table of ridership, weather and crime per station and day."""

from pyspark.sql import DataFrame, SparkSession

from faregate.reports.crime import (
    read_reports_and_stations,
    station_reports,
    with_daily_reports,
)
from faregate.reports.weather import read_weather_days
from faregate.schemas import STATION
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod, publish


def build_analysis_table(
    weather_days_df: DataFrame, station_reports_df: DataFrame
) -> DataFrame:
    """Return one row per station and day with its borough, ridership, weather and nearby crime."""
    return with_daily_reports(weather_days_df, station_reports_df).selectExpr(
        STATION,
        "service_date",
        "borough",
        "day_ridership AS total_ridership",
        "min_temperature_c",
        "max_temperature_c",
        "max_precipitation_mm",
        "reports",
        "reports_prior_week",
    )


def station_day_analysis_table(
    spark: SparkSession,
    data_dir: str,
    name: str = "faregate_station_days",
    location: str | None = None,
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish ridership, weather and nearby crime per station and day for SQL analysis.

    Without a `location`, the table and its files last only as long as the session.
    """
    station_reports_df = station_reports(*read_reports_and_stations(spark, data_dir))
    analysis_df = build_analysis_table(
        read_weather_days(spark, data_dir), station_reports_df
    )
    return publish(analysis_df, name, location, period)
