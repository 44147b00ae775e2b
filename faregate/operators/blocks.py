"""Aggregation of small dense matrices over a DataFrame's Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `summarize(batch)` over all Arrow batches of `df`.

    Each task computes a partial sum and Spark aggregates them, so the driver collects only one
    matrix of `shape`, regardless of the number of rows or partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(summarize, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "entry BIGINT, value DOUBLE")
    indices, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
