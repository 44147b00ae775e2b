"""Write typed, time-partitioned Parquet tables and publish them as views for SQL users."""

import re
from enum import StrEnum

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, trunc

from faregate.sources.files import (
    UNIQUE_NAME_PATTERN,
    StoragePath,
    generate_unique_name,
)
from faregate.sources.scratch import create_scratch_folder


class PartitionPeriod(StrEnum):
    """Time granularity of a table's partitions."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return "service_date" if self is PartitionPeriod.DAY else f"service_{self}"

    def start(self, time_col: str) -> Column:
        """Truncate `time_col` to the first date of its period."""
        day = col(time_col).cast("date")
        return day if self is PartitionPeriod.DAY else trunc(day, self.value)


# Monthly partitions avoid small files. Daily ones suit feeds that fill at least one file per day.
DEFAULT_PERIOD = PartitionPeriod.MONTH


def partitioned_writer(
    df: DataFrame, partition_col: str, value: Column, rebalance: bool = True
) -> DataFrameWriter:
    """Return a Parquet writer partitioned by `partition_col`, which is computed from `value`.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    df = df.withColumn(partition_col, value)
    if rebalance and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        df = df.hint("rebalance", partition_col)
    return df.write.format("parquet").partitionBy(partition_col)


def write_table(
    df: DataFrame, folder: str, time_col: str, period: PartitionPeriod
) -> DataFrame:
    """Write a new table partitioned by the `period` of `time_col` and read it back."""
    partitioned_writer(df, period.column, period.start(time_col)).save(str(folder))
    return (
        df.sparkSession.read.schema(df.schema).parquet(str(folder)).select(*df.columns)
    )


def publish(
    df: DataFrame,
    name: str,
    location: str | None,
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish `df` as the view `name` and return it. Requires a `service_date` column.

    Each call writes a new table version to its own folder under `location`. The view is repointed
    only after the write completes, so readers see an atomic swap and a failed run changes nothing.
    Previous versions are then dropped from the catalog, but their files are retained for running
    queries.

    Without a `location`, the files go to scratch space and `name` is a session-scoped temp view.
    """
    spark = df.sparkSession
    if location is None:
        stored_df = write_table(
            df, f"{create_scratch_folder(spark, 'view')}/rows", "service_date", period
        )
        stored_df.createOrReplaceTempView(_quote_identifier(name))
        return spark.table(_quote_identifier(name))
    version = generate_unique_name()
    table = _quote_identifier(f"{name}_{version}")
    writer = partitioned_writer(df, period.column, period.start("service_date"))
    writer.saveAsTable(table, path=(StoragePath(spark, location) / version).qualified())
    columns = ", ".join(_quote_identifier(column) for column in df.columns)
    spark.catalog.dropTempView(name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS SELECT {columns} FROM {table}"
    )
    _drop_other_versions(spark, name, version)
    return spark.table(_quote_identifier(name))


def _drop_other_versions(spark: SparkSession, name: str, version: str) -> None:
    """Drop all versions of `name` except `version`. The tables are external, so files remain."""
    database, dot, short_name = name.lower().rpartition(".")
    is_other_version = re.compile(
        f"{re.escape(short_name)}_(?!{version}){UNIQUE_NAME_PATTERN}"
    ).fullmatch
    for table in spark.catalog.listTables(database or None, f"{short_name}_*"):
        if is_other_version(table.name) and table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {_quote_identifier(database + dot + table.name)}")


def _quote_identifier(identifier: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in identifier.split(".")
    )
