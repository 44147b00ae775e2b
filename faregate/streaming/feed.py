"""Streaming jobs over the live feed: on-time totals, crowding alerts and station status.

Each `start_*` function maintains a `VersionedTable` in `settings.folder`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.clock import to_epoch_hour, add_hours
from faregate.operators.records import station_hourly_totals, filter_valid_counts
from faregate.schemas import HOURLY_KEY, HOURLY_KEY_SCHEMA, RECORD_COLUMNS, STATION
from faregate.sources.scratch import materialized
from faregate.sources.streams import stream_table
from faregate.sources.versioned import VersionedTable, sum_aggregates
from faregate.streaming.updates import (
    StreamSettings,
    await_streams,
    deduplicate_stream,
    is_batch_applied,
    deduplicate_records,
    one_off_settings,
    start,
    start_appending,
    start_updates,
)

_ON_TIME_SCHEMA = (
    f"{HOURLY_KEY_SCHEMA}, on_time_ridership BIGINT, late_ridership BIGINT"
)
_WINDOW_SCHEMA = (
    "station_complex_id STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
    "total_ridership BIGINT"
)
_STATUS_SCHEMA = (
    "station_complex_id STRING, last_hour TIMESTAMP_NTZ, last_hour_ridership BIGINT, "
    "total_ridership BIGINT, silent_hours INT, is_silent BOOLEAN"
)


def start_on_time_totals(
    fare_counts: DataFrame, settings: StreamSettings, close_after_hours: int = 48
) -> tuple[StreamingQuery, StreamingQuery]:
    """Aggregate hourly ridership into on-time and late totals, with `close_after_hours` as cutoff.

    Lateness is based on a row's own timestamps, not processing time: a record first counted as late
    is reclassified if an on-time duplicate arrives. A second query writes the late rows as Parquet
    to the subfolder `late_rows`.
    """
    aggregates = sum_aggregates("on_time_ridership", "late_ridership")
    table_spec = _ON_TIME_SCHEMA, "hour_start", settings.period, aggregates
    table = VersionedTable.create_if_missing(
        fare_counts.sparkSession, settings.folder, *table_spec
    )
    valid_counts = filter_valid_counts(fare_counts, settings.year)
    is_on_time = col("received_at") <= add_hours(col("hour_start"), close_after_hours)
    # Every record emits an event that counts it as late. An on-time record emits a second event
    # that reclassifies it, and deduplication applies each only once. Unlike false and true, these
    # markers do not affect Spark's hash, so both events are shuffled to the same task, which
    # partially aggregates them before the next shuffle.
    seen_marker = lit(None)
    on_time_marker = struct()
    event = explode(
        when(col("on_time"), array(seen_marker, on_time_marker)).otherwise(
            array(seen_marker)
        )
    )
    records = valid_counts.select(*RECORD_COLUMNS, is_on_time.alias("on_time"))
    is_reclassified = col("moves").isNotNull()
    ridership = col("ridership")
    changes = deduplicate_stream(
        records, [event.alias("moves"), *RECORD_COLUMNS]
    ).select(
        *HOURLY_KEY,
        when(is_reclassified, ridership).otherwise(0).alias("on_time_ridership"),
        when(is_reclassified, -ridership).otherwise(ridership).alias("late_ridership"),
    )
    late_folder = f"{settings.folder}/late_rows"
    late_rows = valid_counts.filter(~is_on_time).select(*fare_counts.columns)
    late_writer = late_rows.writeStream.format("parquet").option("path", late_folder)
    return (
        start_appending(changes, table, settings),
        start(late_writer, late_folder, settings.interval),
    )


def start_crowding_alerts(
    fare_counts: DataFrame,
    settings: StreamSettings,
    window_hours: int = 3,
    threshold: int = 2000,
) -> StreamingQuery:
    """Maintain one alert per station and sliding window whose ridership reaches `threshold`.

    Late data can increase any window's total, so all totals are stored in the subfolder `windows`.
    """
    spark = fare_counts.sparkSession
    table_spec = (_WINDOW_SCHEMA, "window_start", settings.period)
    # Totals only increase, so the maximum is also a window's latest value.
    max_aggregates = {"total_ridership": "max(total_ridership)"}
    alerts_table = VersionedTable.create_if_missing(
        spark, settings.folder, *table_spec, max_aggregates
    )
    windows_table = VersionedTable.create_if_missing(
        spark,
        f"{settings.folder}/windows",
        *table_spec,
        sum_aggregates("total_ridership"),
    )
    window = F.window("hour_start", f"{window_hours} hours", "1 hour")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(station_hourly_totals(batch_df), spark) as hourly_totals:
            if not is_batch_applied(windows_table, batch_id):
                window_totals = _window_totals(hourly_totals, window_hours)
                windows_table.append(window_totals, combined=True, batch_id=batch_id)
            window_starts = hourly_totals.select(window["start"].alias("window_start"))
            updated_df = windows_table.read_last_written(
                windows_table.partitions_of(window_starts)
            )
            alerts_table.append(
                updated_df.filter(col("total_ridership") >= threshold),
                batch_id=batch_id,
            )

    records = deduplicate_records(filter_valid_counts(fare_counts, settings.year))
    return start_updates(records, alerts_table, write_batch, settings)


def _window_totals(hourly_totals: DataFrame, window_hours: int) -> DataFrame:
    """Sum materialized hourly totals per station and non-empty sliding window, in one shuffle.

    Each hour emits the windows in which it is the first hour with ridership. A station's row count
    is bounded by the number of calendar hours, regardless of its traffic.
    """
    # Rows are exploded after the shuffle, so preserve the parallelism of the upstream write.
    by_station = hourly_totals.repartition(
        max(1, len(hourly_totals.inputFiles())), STATION
    )
    hour_start = col("hour_start")
    epoch_hour = col("hour")
    offset = col("earlier")
    station_window = Window.partitionBy(STATION).orderBy(epoch_hour)
    frames = (
        station_window.rangeBetween(0, window_hours - 1 - n)
        for n in range(window_hours)
    )
    totals_df = by_station.withColumn("hour", to_epoch_hour(hour_start)).select(
        STATION,
        hour_start,
        coalesce(
            epoch_hour - lag(epoch_hour).over(station_window), lit(window_hours)
        ).alias("gap"),
        array(*(F.sum("total_ridership").over(frame) for frame in frames)).alias(
            "totals"
        ),
    )
    return (
        totals_df.select("*", posexplode("totals").alias("earlier", "total_ridership"))
        .filter(offset < col("gap"))
        .select(
            STATION,
            add_hours(hour_start, -offset).alias("window_start"),
            add_hours(hour_start, window_hours - offset).alias("window_end"),
            "total_ridership",
        )
    )


def start_station_status(
    fare_counts: DataFrame, settings: StreamSettings, silent_after_hours: int = 24
) -> StreamingQuery:
    """Maintain each station's latest hour, ridership totals and lag behind the feed's latest hour.

    A newer hour at any station changes every station's lag, so each batch overwrites the table.
    """
    spark = fare_counts.sparkSession
    table = VersionedTable.create_if_missing(spark, settings.folder, _STATUS_SCHEMA)
    last_hour = to_epoch_hour(col("last_hour"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = _latest_and_total(
            batch_df.unionByName(table.read().select(*batch_df.columns))
        )
        with materialized(merged_df, spark) as status_df:
            max_hour = status_df.agg(F.max(last_hour)).first()[0]
            lag_hours = lit(max_hour).cast("int") - last_hour
            lag_columns = {
                "silent_hours": lag_hours,
                "is_silent": lag_hours > silent_after_hours,
            }
            table.overwrite(status_df.withColumns(lag_columns), batch_id=batch_id)

    changes = deduplicate_records(
        filter_valid_counts(fare_counts, settings.year)
    ).selectExpr(
        STATION,
        "hour_start AS last_hour",
        "ridership AS last_hour_ridership",
        "ridership AS total_ridership",
    )
    return start_updates(changes, table, write_batch, settings)


def _latest_and_total(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(STATION, "last_hour")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("last_hour_ridership", "total_ridership")
            )
        )
        .groupBy(STATION)
        .agg(
            F.max("last_hour").alias("last_hour"),
            max_by("last_hour_ridership", "last_hour").alias("last_hour_ridership"),
            F.sum("total_ridership").alias("total_ridership"),
        )
    )


def stream_on_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return hourly ridership split into on-time and late totals."""
    settings = one_off_settings(spark)
    await_streams(
        *start_on_time_totals(stream_table(spark, data_dir, "fare_counts"), settings)
    )
    return VersionedTable(spark, settings.folder).read()


def stream_crowding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the three-hour windows in which a station was crowded."""
    settings = one_off_settings(spark)
    start_crowding_alerts(
        stream_table(spark, data_dir, "fare_counts"), settings
    ).awaitTermination()
    return VersionedTable(spark, settings.folder).read()


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each station's final status."""
    settings = one_off_settings(spark)
    start_station_status(
        stream_table(spark, data_dir, "fare_counts"), settings
    ).awaitTermination()
    return VersionedTable(spark, settings.folder).read()
