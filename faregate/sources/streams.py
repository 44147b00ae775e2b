"""Structured Streaming file sources for landing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from faregate.schemas import TABLE_SCHEMAS
from faregate.sources.files import StoragePath
from faregate.sources.tables import repartition_if_small, table_path
from faregate.sources.text import with_file_metadata

# Micro-batch size limit per shuffle partition, so that a backlog is committed incrementally.
_BATCH_BYTES_PER_PARTITION = 256 << 20

# By default Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files as they land in `folder`."""
    return with_file_metadata(_create_stream_reader(spark).text(str(folder)))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's Parquet files using its declared schema."""
    path = table_path(data_dir, name)
    if StoragePath(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return _create_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `ridership_lines`, repartitioning a small table for parallel parsing."""
    return repartition_if_small(
        stream_table(spark, data_dir, "ridership_lines"), data_dir
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batch_bytes = num_partitions * _BATCH_BYTES_PER_PARTITION
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
