"""Live feed consistency checks: label variants, station name history and station list mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, struct, when

from faregate.functions.clock import in_year
from faregate.functions.numbers import finite_or_null, most_frequent
from faregate.functions.text import is_missing, normalize_label
from faregate.operators.groups import with_group_values
from faregate.schemas import DEFAULT_YEAR, STATION
from faregate.sources.tables import read_table


def find_spelling_variants(fare_counts: DataFrame) -> DataFrame:
    """Find payment method and fare class labels that differ only in case or whitespace."""
    spelling = col("spelling")
    spelling_counts = (
        fare_counts.groupBy("payment_method", "fare_class_category")
        .count()
        .unpivot(
            "count", ["payment_method", "fare_class_category"], "field", "spelling"
        )
        .filter(~is_missing(spelling))
        .groupBy("field", "spelling")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("plain_form", normalize_label(spelling))
    )
    variants = with_group_values(
        spelling_counts,
        ["field", "plain_form"],
        spellings=count("*"),
        preferred=most_frequent(spelling, col("row_count")),
    ).filter(col("spellings") > 1)
    return variants.select("field", "spelling", "plain_form", "row_count", "preferred")


def count_station_mismatches(
    fare_counts: DataFrame, stations: DataFrame, tolerance_degrees: float = 0.005
) -> DataFrame:
    """Count feed rows that do not match the station list, by station and `issue`."""

    def exceeds_tolerance(coordinate: str) -> Column:
        return (
            F.abs(finite_or_null(coordinate) - finite_or_null(f"listed.{coordinate}"))
            > tolerance_degrees
        )

    location_cols = ["borough", "latitude", "longitude"]
    issues = {
        "unlisted": col("listed").isNull(),
        "borough_differs": col("borough") != col("listed.borough"),
        "position_differs": exceeds_tolerance("latitude")
        | exceeds_tolerance("longitude"),
    }
    reported = (
        fare_counts.filter(~is_missing(col(STATION)))
        .groupBy(STATION, *location_cols)
        .count()
    )
    station_lookup = stations.select(STATION, struct(*location_cols).alias("listed"))
    return (
        reported.join(station_lookup, STATION, "left")
        .unionByName(station_lookup, allowMissingColumns=True)
        .groupBy(STATION)
        .agg(
            when(count("count") == 0, 0).cast("long").alias("no_rows"),
            *(
                F.sum(when(flag, col("count"))).alias(name)
                for name, flag in issues.items()
            ),
        )
        .unpivot(STATION, ["no_rows", *issues], "issue", "row_count")
        .filter(col("row_count").isNotNull())
    )


def build_station_name_history(
    fare_counts: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build an SCD Type 2 history of station names, each version valid until the next one starts.

    Uses the most frequent name per day, so occasional misspellings do not create new versions.
    """
    event_time = col("transit_timestamp")
    name = col("station_complex")
    station_window = Window.partitionBy(STATION).orderBy("valid_from")
    return (
        fare_counts.filter(
            in_year(event_time, year) & ~is_missing(col(STATION)) & ~is_missing(name)
        )
        .groupBy(STATION, event_time.cast("date").alias("valid_from"), name)
        .count()
        .groupBy(STATION, "valid_from")
        .agg(most_frequent(name, col("count")).alias("station_complex"))
        .withColumn("renamed", ~name.eqNullSafe(lag(name).over(station_window)))
        .filter("renamed")
        .select(
            STATION,
            row_number().over(station_window).alias("version"),
            name,
            "valid_from",
            lead("valid_from").over(station_window).alias("valid_to"),
        )
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List label variants that split the feed's aggregates, each with its preferred spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "fare_counts"))


def station_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown ids, unused stations, and borough or coordinate mismatches in the feed."""
    return count_station_mismatches(
        read_table(spark, data_dir, "fare_counts"),
        read_table(spark, data_dir, "station_complexes"),
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each station's name history from the feed."""
    return build_station_name_history(read_table(spark, data_dir, "fare_counts"))
