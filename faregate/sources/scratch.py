"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from faregate.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder shared by all executors for the lifetime of the application."""
    return str(_create_temp_folder(spark, purpose))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint. Using Parquet also enables column pruning downstream
    and lets Spark choose join strategies from the actual data size.
    """
    return _materialize(
        df, _create_temp_folder(df.sparkSession, "step"), df.sparkSession
    )


@contextmanager
def materialized(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize `df`, read it back through `spark`, and delete the files on exit."""
    with _create_temp_folder(spark, "step") as folder:
        yield _materialize(df, folder, spark)


def _materialize(
    df: DataFrame, folder: TemporaryFolder, spark: SparkSession
) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, root, f"faregate_{purpose}")
