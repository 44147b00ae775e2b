"""Approximate nearest neighbour search that scales linearly with the number of vectors.

Vectors are sorted along several Z-order curves, each using a different random projection, so nearby
vectors are likely to be close in at least one ordering (Tao et al., "Quality and Efficiency in
High Dimensional Nearest Neighbor Search", 2009). Each ordering is split into blocks of bounded size
regardless of the data distribution, and each block emits only the top k matches per vector.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from faregate.operators.blocks import as_matrix
from faregate.operators.ranking import with_global_row_number, top_n_per_group
from faregate.sources.scratch import materialize

_CURVE_AXES = 12
_BITS_PER_AXIS = 16

# True neighbours fall further apart on a curve as the dataset grows, so the target block size is
# this factor times the square root of the number of vectors.
_BLOCK_FACTOR = 6


def nearest_neighbours(
    vectors: DataFrame, k: int, num_curves: int = 12, block_size: int = 2048
) -> DataFrame:
    """Return `rank`, `neighbour` and `distance` for each id's approximate nearest neighbours.

    Input rows have a string `id` and a `vector` with norm at most 1. Each id gets `k` neighbours,
    or all other ids if there are fewer, with exact Euclidean distances. Increasing `num_curves`
    improves recall. Each block contains at most `block_size` vectors.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("blocks must hold at least 2 * (k + 1) vectors")
    vectors = materialize(vectors.select("id", "vector"))
    count = max(vectors.count(), 1)
    target_block_size = max(_BLOCK_FACTOR * sqrt(count), 2 * (k + 1))
    blocks_per_curve = ceil(count / min(target_block_size, block_size))
    compute_keys = partial(_compute_z_order_keys, num_curves)
    z_order_keys = vectors.mapInArrow(
        compute_keys, "id STRING, curve BIGINT, place BINARY"
    )
    block_id = expr(f"number * {blocks_per_curve} div {count}").alias("block")
    candidates = (
        with_global_row_number(z_order_keys, ["curve", "place", "id"])
        .select("id", block_id)
        .join(vectors, "id")
        .groupBy("block")
        .applyInArrow(
            lambda block: _best_matches(block, k),
            "id STRING, neighbour STRING, distance DOUBLE",
        )
        .groupBy("id", "neighbour")
        .agg(F.min("distance").alias("distance"))
    )
    ranked = top_n_per_group(candidates, ["id"], [col("distance"), col("neighbour")], k)
    return ranked.select("id", "rank", "neighbour", "distance")


def _compute_z_order_keys(
    num_curves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a Z-order key (`place`) per vector and curve by bit-interleaving its projection."""
    for batch in batches:
        points = as_matrix(batch["vector"])
        for curve in range(num_curves):
            rng = np.random.default_rng(curve)
            axes = np.linalg.qr(rng.normal(size=(points.shape[1], _CURVE_AXES))).Q
            shifted = (points @ axes + 1) / 4 + rng.random(axes.shape[1]) / 2
            quantized = (shifted * 2**_BITS_PER_AXIS).astype(np.int32)
            bits = (quantized[:, None, :] >> np.arange(_BITS_PER_AXIS)[::-1, None]) & 1
            z_order_keys = np.packbits(bits.reshape(len(points), -1), axis=1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "curve": np.full(len(points), curve),
                    "place": pa.array(map(bytes, z_order_keys), pa.binary()),
                }
            )


def _best_matches(block: pa.Table, k: int) -> pa.Table:
    """Find each vector's `k` nearest neighbours within a block."""
    block = block.sort_by("id")
    points = as_matrix(block["vector"].combine_chunks())
    k = min(k, len(points) - 1)
    centred = points - points.mean(axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    query_indices = np.repeat(np.arange(len(points)), k)
    neighbour_indices = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
    return pa.table(
        {
            "id": block["id"].take(query_indices),
            "neighbour": block["id"].take(neighbour_indices),
            "distance": np.linalg.norm(
                points[query_indices] - points[neighbour_indices], axis=1
            ),
        }
    )
