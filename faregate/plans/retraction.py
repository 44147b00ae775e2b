"""Retract incorrectly delivered files from stored records and totals without a full rerun.

Each record is stored once per source file and is retained while any of those files remains, so a
retraction never has to reread the raw lines.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from faregate.functions.clock import between
from faregate.functions.numbers import zero_if_null
from faregate.operators.validation import filter_valid_lines
from faregate.schemas import (
    DEFAULT_YEAR,
    HOURLY_KEY,
    HOURLY_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod
from faregate.sources.scratch import materialized, create_scratch_folder
from faregate.sources.tables import read_raw_lines, read_table
from faregate.sources.versioned import VersionedTable


class LineageTables(NamedTuple):
    """Records with source file lineage, and their hourly totals."""

    records: VersionedTable
    totals: VersionedTable


def open_lineage_tables(
    spark: SparkSession, base_dir: str, period: PartitionPeriod = DEFAULT_PERIOD
) -> LineageTables:
    """Open the records and totals tables under `base_dir`, creating them if needed."""

    def open_table(name: str, schema: str) -> VersionedTable:
        table_spec = schema, "hour_start", period
        return VersionedTable.create_if_missing(
            spark, f"{base_dir}/{name}", *table_spec
        )

    return LineageTables(
        open_table("records", f"{RECORD_SCHEMA}, file_name STRING"),
        open_table("totals", f"{HOURLY_SCHEMA}, records BIGINT"),
    )


def write_with_lineage(
    tables: LineageTables, lines: DataFrame, year: int = DEFAULT_YEAR
) -> None:
    """Overwrite both tables with the records and totals from the valid raw `lines`."""
    tables.records.overwrite(
        filter_valid_lines(lines, [year])
        .select(*RECORD_COLUMNS, "file_name")
        .distinct()
    )
    tables.totals.overwrite(_aggregate_hourly(tables.records.read()))


def retract_files(tables: LineageTables, files: DataFrame) -> None:
    """Remove data sourced only from the `file_name`s in `files`, rewriting affected partitions.

    The records table is updated last, so an interrupted retraction can be completed by rerunning it.
    """
    records, totals = tables
    with materialized(
        files.select("file_name").distinct(), records.spark
    ) as file_names:
        affected_partitions = records.partitions_of(
            records.read().join(file_names, "file_name", "left_semi")
        )
        if affected_partitions:
            remaining = records.read(affected_partitions).join(
                file_names, "file_name", "left_anti"
            )
            totals.replace(affected_partitions, _aggregate_hourly(remaining))
            records.replace(affected_partitions, remaining)


def _aggregate_hourly(lineage_records: DataFrame) -> DataFrame:
    grouped = lineage_records.select(*RECORD_COLUMNS).distinct().groupBy(*HOURLY_KEY)
    return grouped.agg(
        F.sum("ridership").alias("total_ridership"), count("*").alias("records")
    )


def retract_delivered_files(
    spark: SparkSession,
    data_dir: str,
    landed: tuple[datetime, datetime] = (datetime(2024, 6, 1), datetime(2024, 7, 1)),
) -> DataFrame:
    """Load all files, retract those in the `landed` range, and return totals before and after."""
    tables = open_lineage_tables(spark, create_scratch_folder(spark, "retraction"))
    write_with_lineage(tables, read_raw_lines(spark, data_dir))
    old_totals = tables.totals.read().toDF(*HOURLY_KEY, "old_total", "old_records")
    deliveries = read_table(spark, data_dir, "ridership_lines")
    retract_files(tables, deliveries.filter(between("landed_at", *landed)))
    return old_totals.join(tables.totals.read(), list(HOURLY_KEY), "left").select(
        *HOURLY_KEY,
        "old_total",
        col("total_ridership").alias("new_total"),
        (col("old_records") - zero_if_null(col("records"))).alias("removed_records"),
    )
