"""Typed hourly tables for SQL users, built directly from raw lines."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from faregate.operators.records import hourly_totals, line_records, service_date
from faregate.schemas import (
    DEFAULT_YEAR,
    HISTORY_YEARS,
    HOURLY_KEY,
    HOURLY_SCHEMA,
    STATION,
)
from faregate.sources.parquet import (
    DEFAULT_PERIOD,
    PartitionPeriod,
    publish,
    write_table,
)
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_raw_lines, read_table
from faregate.sources.versioned import VersionedTable


def publish_hourly(
    lines: DataFrame,
    name: str,
    location: str | None,
    years: Collection[int] = (DEFAULT_YEAR,),
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the hourly totals of `lines` as table `name`, overwriting any existing rows."""
    totals_df = (
        line_records(lines, years)
        .groupBy(*HOURLY_KEY)
        .agg(F.sum("ridership").alias("total_ridership"), count("*").alias("records"))
        .select(*HOURLY_KEY, service_date(), "total_ridership", "records")
    )
    return publish(totals_df, name, location, period)


def open_history_table(spark: SparkSession, location: str) -> VersionedTable:
    """Open or create the table of historical hourly totals, partitioned by year."""
    schema = f"year INT, {HOURLY_SCHEMA}"
    return VersionedTable.create_if_missing(
        spark, location, schema, "hour_start", PartitionPeriod.YEAR
    )


def rebuild_years(
    history_table: VersionedTable, lines: DataFrame, years: Collection[int]
) -> None:
    """Recompute the partitions for `years` from `lines` in one pass, leaving the others unchanged."""
    totals_df = hourly_totals(line_records(lines, years))
    with_year_df = totals_df.select(F.year("hour_start").alias("year"), "*")
    history_table.replace([str(date(year, 1, 1)) for year in years], with_year_df)


def with_station_details(totals_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add each station's name, borough and coordinates, and whether it is `listed` in `stations_df`."""
    detail_cols = ["station_complex", "borough", "latitude", "longitude"]
    joined_df = totals_df.join(
        stations_df.withColumn("listed", lit(True)), STATION, "left"
    )
    return joined_df.select(
        *totals_df.columns, col("listed").isNotNull().alias("listed"), *detail_cols
    )


def publish_hourly_table(
    spark: SparkSession,
    data_dir: str,
    name: str = "faregate_station_hourly",
    location: str | None = None,
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish hourly totals to the catalog, and return the published table.

    Without a `location`, the table and its files last only as long as the session.
    """
    return publish_hourly(
        read_raw_lines(spark, data_dir), name, location, period=period
    )


def backfill_all_years(
    spark: SparkSession, data_dir: str, year_to_rebuild: int = 2023
) -> DataFrame:
    """Backfill the hourly totals for all years, then rebuild a single year's partition."""
    lines = read_raw_lines(spark, data_dir)
    history_table = open_history_table(spark, create_scratch_folder(spark, "history"))
    rebuild_years(history_table, lines, HISTORY_YEARS)
    rebuild_years(history_table, lines, [year_to_rebuild])
    return history_table.read()


def hourly_with_station_details(
    spark: SparkSession, data_dir: str, period: PartitionPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Write and return hourly totals enriched with each station's name, borough and coordinates."""
    totals_df = hourly_totals(line_records(read_raw_lines(spark, data_dir)))
    enriched_df = with_station_details(
        totals_df, read_table(spark, data_dir, "station_complexes")
    )
    return write_table(
        enriched_df,
        f"{create_scratch_folder(spark, 'details')}/hourly",
        "hour_start",
        period,
    )
