"""Readers for the six input tables, stored in one directory as `<name>.parquet` files or folders."""

from pyspark.sql import DataFrame, SparkSession

from faregate.schemas import TABLE_SCHEMAS
from faregate.sources.files import StoragePath

# Spark's minimum input split size. A small table yields few splits and leaves most cores idle.
_MIN_SPLIT_BYTES = 4 << 20

# A feed row takes about 8 bytes on disk but 100 in a wide shuffle, where each task buffers its
# entire split. Spark's default 128 MB split would need over a gigabyte of memory.
_FEED_SPLIT_BYTES = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. The highly compressed feed uses small splits."""
    if name == "fare_counts":
        return _scan_in_splits(spark, data_dir, name, _FEED_SPLIT_BYTES)
    return _scan(spark, data_dir, name)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `ridership_lines`, repartitioning a small table for parallel parsing."""
    return repartition_if_small(
        read_table(spark, data_dir, "ridership_lines"), data_dir
    )


def repartition_if_small(raw_lines: DataFrame, data_dir: str) -> DataFrame:
    """Repartition a small raw lines table across all cores, as parsing costs far more than a shuffle.

    A large table is returned unchanged and parsed without a shuffle.
    """
    spark = raw_lines.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size = StoragePath(spark, table_path(data_dir, "ridership_lines")).size()
    if size.files < num_cores and size.bytes < num_cores * _MIN_SPLIT_BYTES:
        return raw_lines.repartition(num_cores, "line_id")
    return raw_lines


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _scan_in_splits(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int
) -> DataFrame:
    """Read a table in input splits of at most `max_bytes`, where row group sizes allow.

    A scan takes its split size from the session that opened the files, so they are opened in a
    copy of `spark` to avoid affecting other scans.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    scan_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(max_bytes, configured_bytes)
    )
    # A union uses the session of its left side, which Spark optimizes away because it is empty.
    empty_df = spark.range(0).drop("id").filter("false")
    return empty_df.unionByName(
        _scan(scan_session, data_dir, name), allowMissingColumns=True
    )
