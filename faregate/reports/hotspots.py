"""Crime hotspot detection on a latitude/longitude grid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, min_by

from faregate.functions.geo import position
from faregate.functions.numbers import zero_if_null
from faregate.operators.components import connected_components
from faregate.operators.spatial import station_positions
from faregate.reports.crime import read_reports_and_stations
from faregate.sources.scratch import materialize

_CELL_KEY = ["cell_y", "cell_x"]

# Offsets to the four of a cell's eight neighbours that sort after it.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(
    reports: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 1024,
    min_reports: int = 3,
) -> DataFrame:
    """Cluster adjacent cells with at least `min_reports` each, keyed by the cluster's first cell."""

    def count_by_cell(points: DataFrame, count_name: str) -> DataFrame:
        cell_cols = (
            floor(col("position")[coordinate] * cells_per_degree)
            .cast("int")
            .alias(axis)
            for axis, coordinate in zip(_CELL_KEY, ("latitude", "longitude"))
        )
        return points.groupBy(*cell_cols).agg(count("*").alias(count_name))

    report_positions = reports.select("report_id", position()).dropna().distinct()
    dense_cells = materialize(
        count_by_cell(report_positions, "reports")
        .filter(col("reports") >= min_reports)
        .join(count_by_cell(station_positions(stations), "stations"), _CELL_KEY, "left")
        .withColumn("node", _cell_node_id())
    )
    neighbour = explode(
        array(*(_cell_node_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidate_edges = dense_cells.select(col("node").alias("a"), neighbour.alias("b"))
    edges = candidate_edges.join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("hotspot"))
        .agg(
            *(min_by(axis, "node").alias(axis) for axis in _CELL_KEY),
            count("*").alias("cells"),
            F.sum("reports").alias("reports"),
            zero_if_null(F.sum("stations")).alias("stations"),
        )
        .drop("hotspot")
    )


def _cell_node_id(y_offset: int = 0, x_offset: int = 0) -> Column:
    """Encode the cell at the given offset as a 64-bit node ID that sorts in row-major order."""
    return (col("cell_y") + y_offset).cast("long") * 2**32 + col("cell_x") + x_offset


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with many crime reports and count the stations in each."""
    return find_hotspots(*read_reports_and_stations(spark, data_dir))
