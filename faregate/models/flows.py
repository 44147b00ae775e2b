"""Origin-destination flow estimation from station entry counts.

Fare gates record entries but not exits. Most riders make a return trip, so a station's evening
entries are a proxy for its morning arrivals. A gravity model distributes each station's morning
entries in proportion to those arrivals, favouring short trips and trips without a transfer. The
destination weights are then balanced until arrivals are proportional to evening entries.

Every trip has a positive weight regardless of distance. To avoid a cross join of stations, each
origin's destinations are grouped into zones that double in width as the distance doubles, as in the
fast multipole method. Every other station belongs to exactly one of an origin's zones, and an
origin has a few dozen zones of each width regardless of network density.
"""

from dataclasses import dataclass
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    nullifzero,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
)

from faregate.functions.clock import day_type
from faregate.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    distance_m,
    in_space,
    on_surface,
    position,
)
from faregate.functions.numbers import zero_if_null, sum_where
from faregate.operators.groups import with_group_values
from faregate.operators.records import clean_fare_counts, service_date
from faregate.schemas import STATION
from faregate.sources.scratch import materialize, materialized
from faregate.sources.tables import read_table

_ORIGIN = ["period", "origin_id"]
_ZONE = ["period", "zone"]


@dataclass(frozen=True)
class GravityModel:
    """Parameters of the gravity model."""

    morning_hours: tuple[int, int] = (5, 11)
    evening_hours: tuple[int, int] = (15, 21)
    # Distance decay scale: a trip of this length has a quarter of the weight of a zero-length trip.
    typical_trip_m: float = 5000
    shared_route_factor: float = 2.0
    smallest_zone_m: int = 125
    # Balancing converges when an iteration changes arrivals by less than this share of their total.
    tolerance: float = 0.005
    max_sweeps: int = 200


class Flows(NamedTuple):
    """Estimated flows. Join the DataFrames on `period` and `zone` for station-to-station ridership.

    `trips` contains `riders_per_day` from `origin_id` to a `zone`, the zone's number of `stations`,
    and `destination_id` when that number is 1. `members` contains the `weight` of each station in a
    zone. A zone's riders are allocated by weight to its stations, excluding the origin.
    """

    trips: DataFrame
    members: DataFrame


def estimate_flows(
    records: DataFrame,
    stations: DataFrame,
    model: GravityModel = GravityModel(),
    period: Column | None = None,
) -> Flows:
    """Estimate morning flows, assuming evening return trips. Raise if balancing does not converge.

    Days are averaged per `period`, an expression over `service_date`. It defaults to weekday versus
    weekend; pass the date itself for daily estimates. Morning entry totals are preserved: a station
    with no coordinates or no possible destination gets one row with a null zone.
    """
    period = day_type(col("service_date")) if period is None else period
    locations = stations.select(STATION, in_space(position()).alias("place"), "routes")
    entries = materialize(
        _mean_daily_entries(records, model, period).join(locations, STATION, "left")
    )
    located = entries.filter(col("place").isNotNull()).withColumn(
        "cells", _grid_cells(model)
    )
    origins = located.filter(col("morning") > 0).withColumnRenamed(STATION, "origin_id")
    destinations = located.filter(col("evening") > 0)
    trips = materialize(_build_candidate_trips(origins, destinations, model))
    zones = array_append(
        transform("cells", _zone_name), _single_station_zone(STATION)
    ).alias("zones")
    destinations = _balance_weights(
        trips, destinations.select("period", STATION, "evening", zones), model
    )

    members = destinations.select(
        "period", explode("zones").alias("zone"), STATION, "weight"
    )
    origin_weights = destinations.select(
        "period", col(STATION).alias("origin_id"), col("weight").alias("own")
    )
    weight_excluding_origin = col("weight") - when(
        col("holds_origin"), col("own")
    ).otherwise(0)
    shares = (
        trips.drop("morning")
        .join(_zone_weights(destinations), _ZONE)
        .join(origin_weights, _ORIGIN, "left")
        .withColumn("draw", col("appeal") * weight_excluding_origin)
        .transform(with_group_values, _ORIGIN, all_draws=F.sum("draw"))
    )
    riders = col("morning") * coalesce(col("draw") / col("all_draws"), lit(1.0))
    detail_columns = "zone", "stations", "destination_id", "distance_m", "route_share"
    all_origins = entries.filter(col("morning") > 0).withColumnRenamed(
        STATION, "origin_id"
    )
    flows = all_origins.join(shares, _ORIGIN, "left")
    return Flows(
        flows.select(*_ORIGIN, *detail_columns, riders.alias("riders_per_day")), members
    )


def _mean_daily_entries(
    records: DataFrame, model: GravityModel, period: Column
) -> DataFrame:
    """Average `morning` and `evening` entries per station and period, over days with data."""
    hour = F.hour("hour_start")
    return (
        records.groupBy(STATION, service_date())
        .agg(
            sum_where(hour.between(*model.morning_hours), "ridership").alias("morning"),
            sum_where(hour.between(*model.evening_hours), "ridership").alias("evening"),
        )
        .groupBy(STATION, period.alias("period"))
        .agg(avg("morning").alias("morning"), avg("evening").alias("evening"))
    )


def _grid_cells(model: GravityModel) -> Column:
    """Return the 3D grid cell containing `place` at each cell width.

    Widths stop one doubling short of the level at which all cells on Earth are adjacent.
    """
    num_levels = ceil(log2(EARTH_RADIUS_M / model.smallest_zone_m))
    widths = lit([model.smallest_zone_m << level for level in range(num_levels)])

    def build_cell(width: Column) -> Column:
        indices = (floor(col("place")[axis] / width).alias(axis) for axis in AXES)
        return struct(width.alias("width"), *indices)

    return transform(widths, build_cell)


def _zone_name(cell: Column) -> Column:
    return format_string("%dm/%d/%d/%d", cell["width"], *(cell[axis] for axis in AXES))


def _single_station_zone(station_col: str) -> Column:
    """Return a single-station zone name, used to subtract an origin from its enclosing zone."""
    return concat(lit("station/"), station_col)


def _build_candidate_trips(
    origins: DataFrame, destinations: DataFrame, model: GravityModel
) -> DataFrame:
    """Pair each origin with its zones and compute attractiveness (`appeal`) before balancing."""
    origin_cells = origins.withColumn("from", explode("cells"))
    members = destinations.withColumn("cell", explode("cells"))
    zones = materialize(
        members.groupBy("period", "cell").agg(
            count("*").alias("members"),
            array(F.min(STATION), F.max(STATION)).alias("outermost_ids"),
            struct(*(F.sum(col("place")[axis]).alias(axis) for axis in AXES)).alias(
                "sum"
            ),
        )
    )
    contains_origin = (col("from") == col("cell")) & (col("evening") > 0)
    origin_indicator = col("holds_origin").cast("int")
    trips = materialize(
        origin_cells.drop("cells")
        .join(_build_interaction_lists(origin_cells, zones), ["period", "from"])
        .withColumn("holds_origin", contains_origin)
        .withColumn("stations", col("members") - origin_indicator)
        .filter(col("stations") > 0)
    )

    route = explode(array_distinct("routes")).alias("route")
    stop_counts = (
        members.select("period", "cell", route)
        .groupBy("period", "cell", "route")
        .count()
    )
    direct_stop_counts = (
        trips.select(*_ORIGIN, "cell", "holds_origin", route)
        .join(stop_counts, ["period", "cell", "route"])
        .groupBy(*_ORIGIN, "cell")
        .agg(F.max(col("count") - origin_indicator).alias("on_best_route"))
    )
    centroid = on_surface(
        *(col("sum")[axis] - origin_indicator * col("place")[axis] for axis in AXES)
    )
    destination_id = when(
        col("stations") == 1, array_remove("outermost_ids", col("origin_id"))[0]
    )
    distance_decay = F.pow(1 + col("distance_m") / model.typical_trip_m, -2)
    route_factor = 1 + (model.shared_route_factor - 1) * col("route_share")
    return (
        trips.join(direct_stop_counts, [*_ORIGIN, "cell"], "left")
        .select(
            *_ORIGIN,
            "morning",
            _zone_name(col("cell")).alias("zone"),
            "holds_origin",
            "stations",
            destination_id.alias("destination_id"),
            distance_m(col("place"), centroid).alias("distance_m"),
            (zero_if_null(col("on_best_route")) / col("stations")).alias("route_share"),
        )
        .withColumn("appeal", distance_decay * route_factor)
    )


def _build_interaction_lists(origins: DataFrame, zones: DataFrame) -> DataFrame:
    """Pair each `from` cell with non-adjacent zones of the same width whose parent cells touch.

    A parent cell is twice as wide. Cells at the finest level are also paired with their own and
    adjacent zones.
    """

    def parent_cell_key(cell: str, *offsets: Column | int) -> Column:
        indices = (
            shiftright(col(cell)[axis], 1) + offset
            for axis, offset in zip(AXES, offsets)
        )
        return array(col(cell)["width"], *indices)

    origin_cells = origins.select(
        "period", "from", col("cells")[0]["width"].alias("finest")
    ).distinct()
    for axis in AXES:
        origin_cells = origin_cells.withColumn(axis, explode(lit([-1, 0, 1])))
    cell_distance = greatest(
        *(F.abs(col("from")[axis] - col("cell")[axis]) for axis in AXES)
    )
    return (
        origin_cells.withColumn("doubled", parent_cell_key("from", *map(col, AXES)))
        .join(
            zones.withColumn("doubled", parent_cell_key("cell", 0, 0, 0)),
            ["period", "doubled"],
        )
        .filter((cell_distance > 1) | (col("cell.width") == col("finest")))
        .select("from", *zones.columns)
    )


def _zone_weights(destinations: DataFrame) -> DataFrame:
    members = destinations.withColumn("zone", explode("zones"))
    return members.groupBy(*_ZONE).agg(F.sum("weight").alias("weight"))


def _balance_weights(
    trips: DataFrame, destinations: DataFrame, model: GravityModel
) -> DataFrame:
    """Fit each destination's `weight` so that arrivals are proportional to evening entries.

    Each iteration reads `trips` without rewriting it and writes only one row per station or zone.
    """
    appeal = col("appeal")
    weight = col("weight")
    arrivals = col("arrivals")
    self_trip_correction = {
        "zone": _single_station_zone("origin_id"),
        "appeal": -appeal,
    }
    trips = trips.union(trips.filter("holds_origin").withColumns(self_trip_correction))
    destinations = destinations.withColumns(
        {"weight": col("evening"), "arrivals": lit(0.0)}
    )
    for _ in range(model.max_sweeps):
        with materialized(
            _zone_weights(destinations), destinations.sparkSession
        ) as zones:
            rate = (F.max("morning") / F.sum(appeal * weight)).alias("rate")
            rates = materialize(trips.join(zones, _ZONE).groupBy(*_ORIGIN).agg(rate))
        trips_by_zone = trips.join(rates, _ORIGIN).groupBy(*_ZONE)
        demand = col("demand")
        updated_columns = {
            "weight": col("evening") / coalesce(demand, lit(1.0)),
            "arrivals": zero_if_null(weight * demand),
            "moved": F.abs(zero_if_null(weight * demand) - arrivals),
        }
        destinations = materialize(
            destinations.withColumn("zone", explode("zones"))
            .join(
                trips_by_zone.agg(F.sum(appeal * col("rate")).alias("demand")),
                _ZONE,
                "left",
            )
            .groupBy("period", STATION, "evening", "weight", "arrivals")
            .agg(
                collect_list("zone").alias("zones"),
                nullifzero(F.sum(demand)).alias("demand"),
            )
            .withColumns(updated_columns)
            .drop("demand")
        )
        relative_change = destinations.agg(
            try_divide(F.sum("moved"), F.sum(arrivals))
        ).first()[0]
        if relative_change is None or relative_change < model.tolerance:
            return destinations
    raise RuntimeError(f"the flows are still moving after {model.max_sweeps} sweeps")


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily riders from each station to nearby stations and progressively wider zones."""
    stations = read_table(spark, data_dir, "station_complexes")
    return estimate_flows(clean_fare_counts(spark, data_dir), stations).trips
