"""Network-wide ridership reports: borough rollups, routes, top stations and load percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_distinct,
    array_size,
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    explode_outer,
    greatest,
    grouping_id,
    hour,
    lit,
    percentile_approx,
    struct,
)

from faregate.functions.clock import month_label
from faregate.operators.ranking import top_n_per_group
from faregate.operators.records import (
    clean_fare_counts,
    service_month,
    station_daily_totals,
    station_hourly_totals,
    sum_ridership_by,
)
from faregate.schemas import STATION
from faregate.sources.scratch import materialize
from faregate.sources.tables import read_table

# Rollup level names, indexed by the number of rolled-up grouping columns.
_LEVELS = ("station", "borough", "month", "total")


def rollup_by_borough(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up ridership and distinct station counts by month, borough and station."""
    level = array(*map(lit, _LEVELS))[bit_count(grouping_id())]
    return (
        sum_ridership_by(records, service_month(), STATION)
        .withColumn("month", month_label(col("month")))
        .join(stations.select(STATION, "borough"), STATION, "left")
        .rollup("month", "borough", STATION)
        .agg(
            level.alias("level"),
            F.sum("total_ridership").alias("total_ridership"),
            count_distinct(STATION).alias("stations"),
        )
        .select("level", "month", "borough", STATION, "total_ridership", "stations")
    )


def busiest_stations(
    records: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` stations per borough and month, with their previous month's rank.

    The previous rank may fall outside the top N. It is computed by counting the stations ranked
    ahead of each top station, which avoids ranking the entire borough.
    """
    boroughs = stations.filter(col("borough").isNotNull()).select(STATION, "borough")
    totals = materialize(
        sum_ridership_by(records, service_month(), STATION).join(boroughs, STATION)
    )
    ridership = col("total_ridership")
    previous_month = totals.select(
        add_months("month", 1).alias("month"),
        "borough",
        STATION,
        struct((-ridership).alias("fewer"), STATION).alias("standing"),
    )
    top_stations = top_n_per_group(
        totals, ["month", "borough"], [ridership.desc(), col(STATION)], top_n
    ).join(previous_month, ["month", "borough", STATION], "left")
    # Safe to broadcast: at most `top_n` rows per borough and month, regardless of station count.
    previous_ranks = (
        previous_month.select("month", "borough", col("standing").alias("rival"))
        .join(broadcast(top_stations), ["month", "borough"])
        .filter(col("rival") <= col("standing"))
        .groupBy("month", STATION)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_stations.join(previous_ranks, ["month", STATION], "left").select(
        month_label(col("month")).alias("month"),
        "borough",
        col("rank").alias("station_rank"),
        STATION,
        ridership,
        "previous_rank",
    )


def allocate_to_routes(daily_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily ridership per route, splitting each station's total evenly across its routes.

    Stations without a known route are grouped under a null route to preserve total ridership.
    """
    routes = stations.select(
        STATION, array_distinct(array_compact("routes")).alias("routes")
    )
    route_count = greatest(array_size("routes"), lit(1))
    return (
        daily_totals.join(routes, STATION, "left")
        .withColumn("allocated", col("day_ridership") / route_count)
        .withColumn("route", explode_outer("routes"))
        .groupBy("route", "service_date")
        .agg(
            count("*").alias("stations"),
            F.sum("day_ridership").alias("served_ridership"),
            F.sum("allocated").alias("allocated_ridership"),
        )
    )


def load_percentiles(hourly_totals: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the count and approximate percentiles of station loads per month and hour of day.

    Mergeable quantile sketches avoid a sort; the relative rank error is at most 1 / `accuracy`.
    """
    percents = (50, 90, 99)
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx("total_ridership", quantiles, accuracy)
    return (
        hourly_totals.groupBy(service_month(), hour("hour_start").alias("hour_of_day"))
        .agg(count("*").alias("loads"), estimates.alias("estimates"))
        .select(
            month_label(col("month")).alias("month"),
            "hour_of_day",
            "loads",
            *(
                col("estimates")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ridership by month, borough and station, with subtotals and a grand total."""
    stations = read_table(spark, data_dir, "station_complexes")
    return rollup_by_borough(clean_fare_counts(spark, data_dir), stations)


def top_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest stations per borough and month."""
    stations = read_table(spark, data_dir, "station_complexes")
    return busiest_stations(clean_fare_counts(spark, data_dir), stations)


def route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ridership per route."""
    stations = read_table(spark, data_dir, "station_complexes")
    return allocate_to_routes(
        station_daily_totals(clean_fare_counts(spark, data_dir)), stations
    )


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 hourly station loads for capacity planning."""
    return load_percentiles(station_hourly_totals(clean_fare_counts(spark, data_dir)))
