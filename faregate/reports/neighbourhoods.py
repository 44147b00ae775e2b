"""Grouping and ridership spillover for stations within walking distance of each other."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from faregate.functions.numbers import zero_if_null
from faregate.operators.groups import with_group_values
from faregate.operators.records import (
    clean_fare_counts,
    station_daily_totals,
    sum_ridership_by,
)
from faregate.operators.spatial import linked_groups, pairs_within, station_positions
from faregate.schemas import STATION
from faregate.sources.scratch import materialize
from faregate.sources.tables import read_table


def walkable_groups(
    records: DataFrame, stations: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Return every listed station with the ID, size and ridership of its connected group."""
    # A station without a position has a null group, so its own ID serves as the grouping key.
    group_key = struct(
        "group", when(col("group").isNull(), col(STATION)).alias("loner")
    )
    members = materialize(
        stations.select(STATION)
        .join(linked_groups(stations, radius_m), STATION, "left")
        .join(sum_ridership_by(records, STATION), STATION, "left")
        .withColumn("group", group_key)
    )
    grouped = with_group_values(
        members,
        ["group"],
        group_id=F.min(STATION),
        group_size=count("*"),
        group_ridership=zero_if_null(F.sum("total_ridership")),
    )
    return grouped.drop("group", "total_ridership")


def find_closed_days(daily_totals: DataFrame) -> DataFrame:
    """Return the missing dates between each station's first and last reported date."""
    day = col("service_date")
    next_open_day = col("reopened")
    return (
        daily_totals.withColumn(
            "reopened", lead(day).over(Window.partitionBy(STATION).orderBy(day))
        )
        .filter(next_open_day > day + 1)
        .select(
            STATION, explode(sequence(day + 1, next_open_day - 1)).alias("service_date")
        )
    )


def spillover(
    daily_totals: DataFrame, stations: DataFrame, radius_m: float = 800
) -> DataFrame:
    """Compare each open neighbour's ridership with its baseline for every day a station is closed.

    The baseline is the neighbour's mean on that weekday when both stations were open. Daily totals
    are collected into one small map per station and weekday to avoid repeating pairs for each date.
    """
    daily_totals = materialize(daily_totals)
    positions = station_positions(stations)
    weekday = F.weekday("service_date").alias("weekday")
    ridership_map = map_from_entries(
        collect_list(struct("service_date", "day_ridership"))
    )
    weekday_ridership = daily_totals.groupBy(STATION, weekday).agg(
        ridership_map.alias("riders")
    )
    closures = (
        find_closed_days(daily_totals)
        .groupBy(STATION, weekday)
        .agg(collect_list("service_date").alias("closed_on"))
        .join(weekday_ridership, [STATION, "weekday"], "left")
        .select(
            col(STATION).alias("closed_station_id"),
            "weekday",
            "closed_on",
            map_keys("riders").alias("open_on"),
        )
        .join(positions.toDF("closed_station_id", "position"), "closed_station_id")
    )
    neighbours = weekday_ridership.join(positions, STATION).withColumnRenamed(
        STATION, "neighbour_id"
    )
    ridership = col("riders")
    baseline_counts = col("shared")
    baseline_total = aggregate(
        baseline_counts, lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        pairs_within(closures, neighbours, radius_m, also_on=["weekday"])
        .filter(col("neighbour_id") != col("closed_station_id"))
        .withColumn(
            "shared", array_compact(transform("open_on", lambda day: ridership[day]))
        )
        .withColumn(
            "usual_ridership", try_divide(baseline_total, array_size(baseline_counts))
        )
        .withColumn(
            "service_date", explode(array_intersect("closed_on", map_keys(ridership)))
        )
        .select(
            "closed_station_id",
            "service_date",
            "neighbour_id",
            ridership[col("service_date")].alias("neighbour_ridership"),
            "usual_ridership",
        )
        .withColumn("uplift", col("neighbour_ridership") / col("usual_ridership"))
    )


def walkable_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations transitively by walking distance and report each group's ridership."""
    stations = read_table(spark, data_dir, "station_complexes")
    return walkable_groups(clean_fare_counts(spark, data_dir), stations)


def closure_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ridership uplift at nearby stations on days when a station is closed."""
    stations = read_table(spark, data_dir, "station_complexes")
    return spillover(station_daily_totals(clean_fare_counts(spark, data_dir)), stations)
