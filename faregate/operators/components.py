"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from faregate.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

_LOCAL_ROOTS_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node id connected to it.

    `edges` has 64-bit node ids in `a` and `b`. Each task computes local components for one range
    partition. Nodes in multiple partitions link those components, and these links form a much
    smaller graph for the next pass. A long chain therefore does not need one pass per edge, and
    neither a large component nor a high-degree node has to fit in a single task.
    """
    # Range partitioning by the larger endpoint co-locates a node's edges, removing that node from
    # the next pass.
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    edges = materialize(edges.select(*endpoints).distinct())
    num_partitions = ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return (
            edges.coalesce(1)
            .mapInArrow(_compute_local_components, _LOCAL_ROOTS_SCHEMA)
            .toDF("node", "component")
        )
    partitioned = edges.repartitionByRange(num_partitions, "a", "b")
    return merge_components(
        materialize(
            partitioned.mapInArrow(_compute_local_components, _LOCAL_ROOTS_SCHEMA)
        ),
        edges_per_task,
    )


def merge_components(
    local_roots: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Merge partition-local components, returning the same output as `connected_components`.

    `local_roots` has one row per `node` per partition, with its smallest connected node as `root`.
    """
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = local_roots.join(labels, "node").filter(
        col("root") != col("component")
    )
    merged = connected_components(
        root_edges.selectExpr("root AS a", "component AS b"), edges_per_task
    )
    joined = labels.join(merged.toDF("component", "merged"), "component", "left")
    return joined.select("node", coalesce("merged", "component").alias("component"))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to `num_nodes` - 1."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = find_component_roots(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[root]})
