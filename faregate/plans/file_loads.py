"""Incrementally load newly landed raw files into a record table.

A ledger next to the table assigns a load ID to each delivery (a file name and its landing time).
The table commits that ID atomically with the load's records, so loads are idempotent and can be
restarted after an interruption at any point.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from faregate.functions.clock import between
from faregate.operators.records import with_hour_as_text
from faregate.operators.validation import filter_valid_lines
from faregate.schemas import DEFAULT_YEAR, RECORD_COLUMNS, RECORD_SCHEMA
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod
from faregate.sources.scratch import materialized, create_scratch_folder
from faregate.sources.tables import read_raw_lines, read_table
from faregate.sources.versioned import VersionedTable

_DELIVERY_KEY = ["file_name", "landed_at"]
_LEDGER_SCHEMA = "file_name STRING, landed_at TIMESTAMP_NTZ, load INT"


def open_record_table(
    spark: SparkSession, location: str, period: PartitionPeriod = DEFAULT_PERIOD
) -> VersionedTable:
    """Open or create the table of deduplicated records.

    `first_landed_at` is a record's earliest landing time within the load that inserted it.
    """
    schema = f"{RECORD_SCHEMA}, first_landed_at TIMESTAMP_NTZ"
    return VersionedTable.create_if_missing(
        spark, location, schema, "hour_start", period
    )


def load_deliveries(
    record_table: VersionedTable,
    deliveries_df: DataFrame,
    lines: DataFrame,
    year: int = DEFAULT_YEAR,
) -> None:
    """Append records from unprocessed deliveries, skipping those already in the table.

    Only the `lines` of those deliveries are parsed, and the scan skips anything that landed before
    the earliest of them.
    """
    load_id = record_table.note.get("load", 0) + 1
    pending_df = _register_deliveries(record_table, deliveries_df, load_id)
    min_landed_at = pending_df.agg(F.min("landed_at")).first()[0]
    if min_landed_at is None:
        return
    recent_df = lines.filter(between("landed_at", min_landed_at, None))
    incoming_df = (
        filter_valid_lines(
            recent_df.join(pending_df, _DELIVERY_KEY, "left_semi"), [year]
        )
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    if not record_table.folders():
        record_table.append(incoming_df, load=load_id)
        return
    with materialized(incoming_df, record_table.spark) as staged_df:
        existing_df = record_table.read(record_table.partitions_of(staged_df))
        record_table.append(
            staged_df.join(existing_df, list(RECORD_COLUMNS), "left_anti"), load=load_id
        )


def _register_deliveries(
    record_table: VersionedTable, deliveries_df: DataFrame, load_id: int
) -> DataFrame:
    """Assign `load_id` to the deliveries that no committed load has processed, and return them."""
    location = f"{record_table.location}/deliveries"
    ledger = VersionedTable.create_if_missing(
        record_table.spark, location, _LEDGER_SCHEMA
    )
    processed_df = ledger.read().filter(col("load") < load_id)
    incoming_df = deliveries_df.select(*_DELIVERY_KEY, lit(load_id).alias("load"))
    ledger.overwrite(
        processed_df.union(incoming_df)
        .groupBy(*_DELIVERY_KEY)
        .agg(F.min("load").alias("load"))
    )
    return ledger.read().filter(col("load") == load_id)


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 7, 1), datetime(2024, 11, 1)),
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Load raw files in batches by landing time, without reloading files or duplicating records."""
    deliveries_df = read_table(spark, data_dir, "ridership_lines").select(
        *_DELIVERY_KEY
    )
    lines = read_raw_lines(spark, data_dir)
    record_table = open_record_table(
        spark, create_scratch_folder(spark, "records"), period
    )
    for cutoff in (*cutoffs, None):
        has_landed = between("landed_at", None, cutoff)
        load_deliveries(
            record_table, deliveries_df.filter(has_landed), lines.filter(has_landed)
        )
    return with_hour_as_text(record_table.read())
