"""Jaccard similarity self-join on word shingles, using an LSH forest (Bawa et al., 2005).

1. Collapse texts with identical shingles into one node with a MinHash label per tree.
2. Represent the tries as sorted labels, so nodes that share a prefix are adjacent.
3. Match on full labels first. A node with more matches is more likely to have missed one, so it
   backs off to shorter prefixes until the probability of any miss satisfies the target recall.
4. Verify candidates against the original texts and merge linked nodes into clusters.

Pairs are never materialized as rows. Nodes that are close in the tries are grouped into blocks of
bounded size. A tile compares two blocks as matrices and receives only the nodes with candidates in
it. A very large cluster is therefore spread over many tiles, each returning one row per node.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from faregate.llm.batches import apply_text_udf, map_groups
from faregate.llm.corpus import (
    join_results,
    filter_kept_rows,
    row_key,
    split_by_bloom_filter,
    text_or_empty,
)
from faregate.llm.minhash import SKETCH_SCHEMA, LSHForest
from faregate.operators.blocks import as_matrix
from faregate.operators.components import merge_components, find_component_roots
from faregate.operators.groups import with_group_values
from faregate.sources.scratch import materialize

BLOCK_NODES = 512

# When sizing blocks, a text counts as one node per this many shingles.
_SHINGLES_PER_NODE = 512


def mark_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Add or replace the `class_id`, `class_size`, `n_links` and `kept` columns.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold.
    `n_links` is the number of other rows linked to a row, including exact duplicates. A cluster is
    a connected component of linked rows. Its `class_id` is its smallest `doc_id` (nulls last), and
    only that row is kept.

    Words are split on ASCII whitespace and are not normalized. A text with too few words is treated
    as one shingle, so it links only to exact duplicates. Null and blank texts form one cluster.
    Repeated rows count as duplicates, while rows that only share an id are distinguished by text.
    """
    return join_results(
        docs, _find_duplicate_clusters(docs, forest, block_nodes).drop("rows")
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, unchanged."""
    return filter_kept_rows(docs, _find_duplicate_clusters(docs, forest, block_nodes))


def _find_duplicate_clusters(
    docs: DataFrame, forest: LSHForest, block_nodes: int
) -> DataFrame:
    sketch = apply_text_udf("text", forest.sketch, SKETCH_SCHEMA).alias("sketch")
    sketches = materialize(
        docs.select(row_key().alias("row"), sketch).select("row", "sketch.*")
    )
    nodes = materialize(
        sketches.groupBy("fingerprint", "shingles", "labels")
        .agg(F.min("row").alias("row"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches = _find_matching_blocks(
        nodes.select("node", "shingles", "labels"), forest, block_nodes
    )
    candidate_nodes = materialize(
        matches.join(nodes.select("node", "row", "copies"), "node")
    )
    candidate_docs, _ = split_by_bloom_filter(docs, candidate_nodes)
    texts = candidate_docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    node_texts = texts.join(candidate_nodes, "row").dropDuplicates(["row"]).drop("row")
    verify = partial(_verify_tile, forest)
    linked = materialize(
        _map_tiles(node_texts, verify, "node BIGINT, root BIGINT, links BIGINT")
    )

    members = materialize(
        nodes.join(merge_components(linked.select("node", "root")), "node", "left")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "fingerprint",
            "row",
            "copies",
            coalesce("component", "node").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    aggregates = {"keeper": F.min("row"), "class_size": F.sum("copies")}
    clusters = with_group_values(members, ["component"], **aggregates).drop("row")
    row_counts = sketches.groupBy("row", "fingerprint").agg(count("*").alias("rows"))
    return row_counts.join(clusters, "fingerprint").select(
        "row",
        "rows",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("row") == col("keeper")).alias("kept"),
    )


def _find_matching_blocks(
    nodes: DataFrame, forest: LSHForest, block_nodes: int
) -> DataFrame:
    """Return each matched `node`, its own `block`, and the `blocks` that contain its matches.

    A link is covered once either endpoint reaches the target recall, so shorter prefixes are only
    compared among the nodes that have not reached it yet.
    """
    entries = _trie_entries(nodes, forest, forest.height)
    active = materialize(_with_blocks(nodes, entries, block_nodes))
    results = []
    min_equal = forest.least_equal_digits()
    for depth in range(forest.height, 0, -1):
        match = partial(_match_tile, forest, depth, min_equal)
        schema = "node BIGINT, block BIGINT, other BIGINT, partners BIGINT"
        results.append(
            materialize(
                _map_tiles(_with_candidate_blocks(active, entries), match, schema)
            )
        )
        below_recall = (F.sum("partners") + 1) * forest.miss_chance(
            depth
        ) > 1 - forest.recall
        unresolved = (
            results[-1]
            .groupBy("node")
            .agg(below_recall.alias("unsure"))
            .filter("unsure")
        )
        active = materialize(active.join(unresolved, "node", "left_semi"))
        if depth == 1 or active.isEmpty():
            break
        entries = _trie_entries(active, forest, depth - 1)
    matches = reduce(DataFrame.union, results)
    return matches.groupBy("node", "block").agg(collect_set("other").alias("blocks"))


def _trie_entries(nodes: DataFrame, forest: LSHForest, depth: int) -> DataFrame:
    """Return each `node` with its `prefix` in every tree, dropping prefixes known to be unique.

    Rows at batch boundaries are always kept because an adjacent batch may share their prefix.
    """

    def drop_singletons(batches):
        for batch in filter(len, batches):
            same_prefix = np.concatenate(
                [[True], np.diff(batch["prefix"].to_numpy()) == 0, [True]]
            )
            yield batch.filter(same_prefix[:-1] | same_prefix[1:])

    labels = nodes.select("node", explode("labels").alias("label"))
    prefix = shiftright("label", forest.bits_below(depth)).alias("prefix")
    tries = labels.select(prefix, "node").orderBy("prefix", "node")
    return materialize(tries.mapInArrow(drop_singletons, "prefix BIGINT, node BIGINT"))


def _with_blocks(nodes: DataFrame, entries: DataFrame, block_nodes: int) -> DataFrame:
    """Assign a `block` to each node that shares a prefix, grouping by minimum colliding node id."""
    buckets = with_group_values(
        entries, ["prefix"], first=F.min("node"), size=count("*")
    )
    anchors = (
        buckets.filter(col("size") > 1)
        .groupBy("node")
        .agg(F.min("first").alias("anchor"))
    )
    weighted_size = F.sum(ceil(col("shingles") / _SHINGLES_PER_NODE))
    anchored = materialize(nodes.join(anchors, "node"))
    sized = with_group_values(
        anchored, ["anchor"], parts=ceil(weighted_size / block_nodes)
    )
    block = xxhash64("anchor", pmod(xxhash64("node"), col("parts")))
    return sized.select("node", "labels", block.alias("block"))


def _with_candidate_blocks(nodes: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocks` column listing the blocks of all nodes that share a prefix with each node."""
    block_entries = materialize(entries.join(nodes.select("node", "block"), "node"))
    buckets = with_group_values(block_entries, ["prefix"], blocks=collect_set("block"))
    blocks = array_distinct(flatten(collect_list("blocks"))).alias("blocks")
    return nodes.join(buckets.groupBy("node").agg(blocks), "node")


def _map_tiles(
    nodes: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Pair each node's `block` with each of its `blocks`, and apply `compare` to every tile."""
    exploded = nodes.withColumn("other", explode("blocks")).drop("blocks")
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return map_groups(exploded.withColumns(tile_keys), list(tile_keys), compare, schema)


def _find_matching_pairs(
    tile: pa.RecordBatch, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs across the tile that satisfy `predicate`, in both directions."""
    block = tile["block"].to_numpy()
    other = tile["other"].to_numpy()
    left = np.flatnonzero(block <= other)
    right = np.flatnonzero(block >= other)
    is_match = np.zeros((len(tile), len(tile)), bool)
    is_match[np.ix_(left, right)] = predicate(left, right)
    np.fill_diagonal(is_match, False)
    return np.nonzero(is_match | is_match.T)


def _match_tile(
    forest: LSHForest, depth: int, min_equal: int, tile: pa.RecordBatch
) -> pa.RecordBatch:
    labels = as_matrix(tile["labels"])
    src, _ = _find_matching_pairs(
        tile, lambda a, b: forest.matches(labels[a], labels[b], depth, min_equal)
    )
    degrees = np.bincount(src, minlength=len(tile))
    matched = tile.select(["node", "block", "other"]).append_column(
        "partners", pa.array(degrees)
    )
    return matched.filter(degrees > 0)


def _verify_tile(forest: LSHForest, tile: pa.RecordBatch) -> pa.RecordBatch:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = _find_matching_pairs(tile, partial(forest.links, tile["text"]))
    links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = nodes[find_component_roots(len(tile), src, dst)]
    return pa.record_batch({"node": nodes, "root": roots, "links": links}).filter(
        links > 0
    )
