"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from faregate.llm.corpus import text_or_empty

# Intermediate arrays use about 20x the memory of their text, so process text in slices of this size.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a byte limit.

    By default Spark sends 10,000 rows per batch and holds several copies of them off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each smaller than `limit` plus the size of one item."""
    return iter_group_slices((np.cumsum(sizes) - sizes) // limit)


def iter_group_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal `keys`."""
    if num_rows := len(keys[0]):
        boundaries = (
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        )
        yield from (
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), num_rows])
        )


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield non-null `texts` in slices of about `SLICE_BYTES`, never splitting a single text."""
    sizes = pc.binary_length(texts).to_numpy()
    return (texts[span] for span in chunk_by_size(sizes, SLICE_BYTES))


def apply_text_udf(
    column: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch))
        release_memory()

    configure_arrow_batch_size(SparkSession.active())
    return text_udf(text_or_empty(column))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by the integer `keys` and apply `func` to each group. The caller must limit group size.

    Unlike `applyInArrow`, this transfers thousands of small groups to and from Python per batch.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            *complete_groups, last_group = iter_group_slices(
                *(rows[key].to_numpy() for key in keys)
            )
            if complete_groups:
                yield pa.concat_batches([func(rows[span]) for span in complete_groups])
            pending = [rows[last_group]]
        yield from map(func, pending)
        release_memory()

    configure_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


class WorkerCachedValue[T]:
    """A value that is lazily built once per Python worker and cached across tasks.

    `build` is broadcast along with everything it references, so those objects must be bounded in size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        state = self._shared.value
        if "value" not in state:
            state["value"] = pickle.loads(state["build"])()
        return state["value"]
