"""Folders of plain text lines. The writers refuse a folder that already exists."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, unix_millis

from faregate.functions.timestamps import from_epoch_seconds
from faregate.sources.files import StoragePath
from faregate.sources.scratch import materialize

# Part files are numbered with five digits, so beyond this limit their names no longer sort in order.
_MAX_SORTED_FILES = 100_000

# Write a _SUCCESS marker and one file per task, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "maxRecordsPerFile": "0",
}


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select `file_name`, `landed_at` and `line` from a batch or streaming text scan."""
    return text_df.select(*_file_metadata_columns(), col("value").alias("line"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file_name` and `landed_at` for the files `read_lines` would read, without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(str(path))
        .select(*_file_metadata_columns())
    )


def _file_metadata_columns() -> list[Column]:
    """Return file path and modification time columns. Uses UTC, as local time is not monotonic."""
    mtime = unix_millis("_metadata.file_modification_time").cast("decimal(18,0)") / 1000
    return [
        col("_metadata.file_path").alias("file_name"),
        from_epoch_seconds(mtime).alias("landed_at"),
    ]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and their file metadata from a file, folder or glob."""
    return with_file_metadata(spark.read.text(str(path)))


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines and their file metadata from only the `part-*` files in `folder`."""
    return with_file_metadata(spark.read.text(str(folder), pathGlobFilter="part-*"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `line_id`, `file_name` and `line`, with consecutive IDs from 1 in file name order.

    A first pass counts the lines in each input split, and only those counts move to a single
    partition to compute offsets. The lines are not shuffled as long as the offsets, one row per
    split, fit within the session's broadcast threshold.
    """
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(str(path)).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    counts = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.min("read_order").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy(*split_keys)) - col("n") - col("first") + 1
    joined = lines.join(
        materialize(counts.select(*split_keys, offset.alias("shift"))), split_keys
    )
    return joined.selectExpr("read_order + shift AS line_id", "file_name", "line")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the column `line` as part files, without header or quoting."""
    if StoragePath(lines.sparkSession, folder).exists():
        raise FileExistsError(f"output folder {folder} already exists")
    lines.select("line").write.options(**_WRITE_OPTIONS).text(str(folder))


def sort_for_output(lines: DataFrame, sort_key: str) -> DataFrame:
    """Sort by the UTF-8 bytes of `sort_key`, so part files read in name order are globally sorted."""
    if (
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_SORTED_FILES
    ):
        return lines.orderBy(sort_key)
    return lines.repartitionByRange(_MAX_SORTED_FILES, sort_key).sortWithinPartitions(
        sort_key
    )


def is_write_complete(folder: StoragePath) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed `write_lines` call."""
    return (folder / "_SUCCESS").exists()
