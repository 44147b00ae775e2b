"""Shared streaming helpers for deduplication and exactly-once micro-batch writes.

No job sets a watermark, because duplicates and late rows can arrive months after their event time
and must still be counted correctly. State is one small entry per distinct record in the year that
a job covers, and it is stored on disk in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faregate.schemas import DEFAULT_YEAR, RECORD_COLUMNS
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.versioned import VersionedTable

_ADAPTIVE = "spark.sql.adaptive.enabled"
_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# State store defaults, applied unless already set on the session.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    `folder` holds the output table and the checkpoint that the job resumes from. `interval` is the
    trigger interval, such as "5 minutes"; without one, the job processes all available files and
    then stops.
    """

    folder: str
    year: int = DEFAULT_YEAR
    interval: str | None = None
    period: PartitionPeriod = DEFAULT_PERIOD


def one_off_settings(spark: SparkSession) -> StreamSettings:
    """Return settings for streaming an input table once into scratch space."""
    return StreamSettings(create_scratch_folder(spark, "stream"))


def deduplicate_stream(
    df: DataFrame, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Select `columns` from a stream and emit only the first occurrence of each distinct row.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task. Each Arrow batch is
    deduplicated first, so skew from a fare gate that keeps resending one row cannot stall the job.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            groups = table.group_by(table.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema).select(*columns).dropDuplicates()
    )


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Select `RECORD_COLUMNS` from a stream and deduplicate across micro-batches."""
    return deduplicate_stream(df.select(*RECORD_COLUMNS))


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether `table` already holds this batch. Spark may replay the last one on restart."""
    last_batch_id = table.note.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            "the table is ahead of its stream, whose saved progress must be lost"
        )
    return last_batch_id == batch_id


def start_appending(
    changes: DataFrame, table: VersionedTable, settings: StreamSettings
) -> StreamingQuery:
    """Append each micro-batch of `changes` to `table`, which merges rows using its aggregates."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id=batch_id)

    return start_updates(changes, table, write_batch, settings)


def start_updates(
    changes: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call `write_batch` for each unapplied micro-batch. It must record `batch_id` in `table.note`."""
    spark = changes.sparkSession
    # Spark disables AQE for stateful streams, but batch writes need it to size files and plan joins.
    aqe_conf = {_ADAPTIVE: spark.conf.get(_ADAPTIVE)}
    # Let AQE use a shuffled hash join when one side's partitions are small, to avoid sorting the batch.
    aqe_conf[_HASH_JOIN_LIMIT] = spark.conf.get(
        _HASH_JOIN_LIMIT, spark.conf.get(_PARTITION_SIZE)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            # Spark only commits a batch's state when the batch is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with _override_conf(batch_df.sparkSession, aqe_conf):
            write_batch(batch_df, batch_id)

    writer = changes.writeStream.foreachBatch(process_batch)
    state_conf = {
        key: v
        for key, v in _STATE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with _override_conf(spark, state_conf):
        return start(writer, settings.folder, settings.interval)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in `folder`, alongside its output."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a `with` block. Queries started in it retain the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
