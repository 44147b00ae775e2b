"""Test LSH forest near-duplicate detection against brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from faregate.llm import near_dedup
from faregate.llm.minhash import LSHForest
from faregate.llm.near_dedup import mark_near_duplicates
from faregate.operators.blocks import as_matrix
from tests.llm.support import (
    make_documents_df,
    brute_force_links_and_clusters,
    generate_text,
)
from tests.support import collect_sorted_rows


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_links_and_clusters_match_brute_force(spark, monkeypatch, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    dense_cluster = [
        apply_random_edits(generate_text(0, 150), i, 1 + i % 2) for i in range(70)
    ]
    transitive_chain = [numbered_words(9 * i, 9 * i + 100, "c") for i in range(25)]
    partial_overlaps = [
        f"{generate_text(1)} {generate_text(i, 30)}" for i in range(2, 40)
    ]
    near_threshold = [
        numbered_words(0, 104),
        numbered_words(0, 84),
        numbered_words(21, 104),
    ]
    texts = (
        dense_cluster
        + dense_cluster[:1] * 40
        + transitive_chain
        + partial_overlaps
        + near_threshold
    )
    Random(1).shuffle(texts)
    nodes_per_depth = {}
    original_trie_entries = near_dedup._trie_entries

    def trie_entries_spy(nodes, forest, depth):
        nodes_per_depth[depth] = nodes.count()
        return original_trie_entries(nodes, forest, depth)

    monkeypatch.setattr(near_dedup, "_trie_entries", trie_entries_spy)
    marked_df = mark_near_duplicates(make_documents_df(spark, texts), block_nodes=8)
    link_counts, cluster_ids = brute_force_links_and_clusters(texts)
    assert collect_sorted_rows(
        marked_df.select("doc_id", "n_links", "class_id", "class_size", "kept")
    ) == [
        (i, link_counts[i], cluster_id, cluster_ids.count(cluster_id), cluster_id == i)
        for i, cluster_id in enumerate(cluster_ids)
    ]
    assert list(nodes_per_depth) == [5, 4] and len(dense_cluster) <= nodes_per_depth[
        4
    ] < nodes_per_depth[5] == len(set(texts))


def test_prefix_collision_rate_matches_recall_bound_assumption():
    forest = LSHForest()
    word_prefixes = [f"s{i}_" for i in range(2000)]
    long_labels, short_labels = (
        as_matrix(
            forest.sketch(
                pa.array(
                    numbered_words(0, num_words, prefix) for prefix in word_prefixes
                )
            ).field("labels")
        )
        for num_words in (54, 44)
    )
    for depth in range(1, forest.height + 1):
        collisions = long_labels >> forest.bits_below(
            depth
        ) == short_labels >> forest.bits_below(depth)
        assert collisions.mean() == pytest.approx(0.8**depth, abs=0.01)
        assert collisions.any(axis=1).all()
    match_matrix = forest.matches(
        long_labels[:300],
        short_labels[:300],
        forest.height,
        forest.least_equal_digits(),
    )
    assert (match_matrix == np.eye(300)).all()


def test_verification_uses_all_shingles_of_long_texts():
    texts = pa.array(
        numbered_words(0, num_shingles + 4) for num_shingles in (20_000, 16_000, 15_999)
    )
    assert LSHForest().links(texts, np.array([0]), np.array([1, 2])).tolist() == [
        [True, False]
    ]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)
