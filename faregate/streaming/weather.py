"""Join the live ridership feed with the live weather feed.

A stream-stream outer join requires a watermark and drops late data. Instead, both feeds are
upserted into the same table row, so they can arrive in any order and with any delay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.clock import floor_hour, in_year
from faregate.functions.numbers import finite_or_null
from faregate.operators.records import filter_valid_counts
from faregate.reports.weather import placed_observations, with_borough
from faregate.schemas import RECORD_COLUMNS, STATION
from faregate.sources.streams import stream_table
from faregate.sources.tables import read_table
from faregate.sources.versioned import VersionedTable
from faregate.streaming.updates import (
    StreamSettings,
    deduplicate_stream,
    one_off_settings,
    start_updates,
)

_BOROUGH_HOUR_SCHEMA = (
    "borough STRING, hour_start TIMESTAMP_NTZ, total_ridership BIGINT, observations INT, "
    "max_temperature_c DOUBLE, max_precipitation_mm DOUBLE"
)
_AGGREGATES = {
    "total_ridership": "sum(total_ridership)",
    "observations": "int(coalesce(sum(observations), 0))",
    "max_temperature_c": "max(max_temperature_c)",
    "max_precipitation_mm": "max(max_precipitation_mm)",
}


def start_weather_join(
    fare_counts: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain ridership and weather per borough and hour. `stations` is a static borough lookup."""
    spark = fare_counts.sparkSession
    table = VersionedTable.create_if_missing(
        spark,
        settings.folder,
        _BOROUGH_HOUR_SCHEMA,
        "hour_start",
        settings.period,
        _AGGREGATES,
    )
    records = filter_valid_counts(fare_counts, settings.year).select(*RECORD_COLUMNS)
    readings = _prepare_observations(observations, settings.year)
    reading_keys = readings.select("observed_in", "observed_at", "hour_start")
    deduplicated = deduplicate_stream(
        records.unionByName(reading_keys, allowMissingColumns=True)
    ).selectExpr(
        STATION,
        "observed_in",
        "hour_start",
        "ridership AS total_ridership",
        "int(observed_at IS NOT NULL) AS observations",
    )
    # Duplicates cannot change a maximum, so the measurements need no deduplication state.
    changes = deduplicated.unionByName(
        readings.drop("observed_at"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_map_to_boroughs(batch_df, stations), batch_id=batch_id)

    return start_updates(changes, table, write_batch, settings)


def read_borough_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `start_weather_join`, excluding hours that have no ridership data yet."""
    return (
        VersionedTable(spark, folder).read().filter(col("total_ridership").isNotNull())
    )


def _prepare_observations(observations: DataFrame, year: int) -> DataFrame:
    return (
        placed_observations(observations)
        .filter(in_year(col("observed_at"), year))
        .select(
            col("borough").alias("observed_in"),
            "observed_at",
            floor_hour(col("observed_at")).alias("hour_start"),
            finite_or_null("temperature_c").alias("max_temperature_c"),
            finite_or_null("precipitation_mm").alias("max_precipitation_mm"),
        )
    )


def _map_to_boroughs(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve each row's borough and drop unmatched rows, leaving aggregation to the table.

    Records for a station and hour are spread across tasks, so aggregating them first would need an
    extra shuffle. Once the borough is known, each task partially aggregates to one row per borough
    and hour.
    """
    borough = coalesce("borough", "observed_in").alias("borough")
    enriched_df = with_borough(changes, stations).select(
        borough, "hour_start", *_AGGREGATES
    )
    return enriched_df.filter(col("borough").isNotNull())


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return ridership and weather per borough and hour."""
    settings = one_off_settings(spark)
    start_weather_join(
        stream_table(spark, data_dir, "fare_counts"),
        stream_table(spark, data_dir, "weather_observations"),
        read_table(spark, data_dir, "station_complexes"),
        settings,
    ).awaitTermination()
    return read_borough_hours(spark, settings.folder)
