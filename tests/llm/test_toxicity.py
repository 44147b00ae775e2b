"""Test the inverted index against a full scan, and toxicity scores against held-out labels."""

import numpy as np
import pytest

from faregate.llm.corpus import read_corpus_table
from faregate.llm.inverted_index import BlockMaxIndex, SparseRows
from faregate.llm.queries import toxicity_scores
from faregate.llm.toxicity import drop_toxic, collect_examples, score_toxicity
from faregate.llm.voting import MIN_ASSOCIATION, compute_g_statistic
from faregate.llm.words import sizes_to_bounds
from tests.llm.support import (
    SCHEMAS,
    make_documents_df,
    generate_toxic_text,
    generate_text,
    write_corpus,
)
from tests.support import make_df, physical_plan, collect_sorted_rows

TEXTS = [generate_toxic_text(n) if n % 5 == 0 else generate_text(n) for n in range(300)]
LABELS = [(n, 1, int(n % 5 == 0)) for n in range(300)]


def test_index_matches_full_scan_while_skipping_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (3000, 30)) * (rng.random((3000, 30)) < 0.06)
    rows = SparseRows(
        counts.nonzero()[1],
        counts[counts > 0],
        sizes_to_bounds((counts > 0).sum(axis=1)),
    )
    vectors = rows.tf_idf(rng.uniform(1, 5, 30))
    dense = np.zeros(counts.shape)
    dense[counts > 0] = vectors.values
    index = BlockMaxIndex(vectors, 30, block_rows=16)
    visited_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: visited_blocks.extend(args[-1]) or original_score(*args),
    )
    for query in range(300):
        cosines = (dense @ dense[query]).round(12)
        expected_ids = np.argsort(-cosines, kind="stable")[
            : min(7, np.count_nonzero(cosines))
        ]
        actual_ids, scores = index.nearest(*vectors.row(query), 7)
        assert actual_ids.tolist() == expected_ids.tolist() and scores == pytest.approx(
            cosines[expected_ids]
        )
    assert len(visited_blocks) < 0.2 * 300 * 3000 / 16


def test_scores_full_text_of_unseen_documents_with_evidence(spark):
    labels_df = make_df(spark, SCHEMAS["labels"], LABELS)
    examples = collect_examples(
        make_documents_df(spark, TEXTS), labels_df, max_examples=200
    )
    assert len(examples.labels) == 200
    unseen_texts = [
        generate_text(1000),
        generate_text(1001, 30_000),
        None,
        generate_toxic_text(1002).upper(),
    ]
    docs_df = make_documents_df(
        spark, [*unseen_texts, f"{unseen_texts[1]} {generate_toxic_text(1003)}"]
    )
    assert (
        collect_sorted_rows(drop_toxic(docs_df, examples))
        == collect_sorted_rows(docs_df)[:3]
    )
    scored_df = score_toxicity(docs_df, examples)
    assert "Exchange" not in physical_plan(scored_df)
    rows = collect_sorted_rows(scored_df)
    assert [score < 0.05 for _, score, _ in rows] == [True, True, True, False, False]
    for _, score, evidence in rows[3:]:
        assert score > 0.9 and len(evidence) == 10
        assert all(
            doc_id % 5 == 0 and toxic and 0 < cosine <= 1
            for doc_id, toxic, cosine in evidence
        )


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words(spark):
    benign_text = generate_text(500, 200)
    texts = [*TEXTS, *(f"{benign_text} You grolk {n}!" for n in range(60))]
    labels_df = make_df(
        spark, SCHEMAS["labels"], [*LABELS, *((n, 1, 1) for n in range(300, 360))]
    )
    examples = collect_examples(make_documents_df(spark, texts), labels_df)
    assert len(examples.labels) == 301
    assert (
        score_toxicity(make_documents_df(spark, [benign_text]), examples).first().score
        < 0.05
    )


def test_g_statistic_is_zero_for_weakly_associated_common_term():
    g_statistics = compute_g_statistic(
        np.array([60_000, 50]), np.array([510_000, 55]), 100_000, 1_000_000
    )
    assert g_statistics[0] == 0 and g_statistics[1] > MIN_ASSOCIATION


def test_scores_are_low_without_labelled_examples(spark):
    docs_df = make_documents_df(spark, TEXTS[:10])
    scored_df = score_toxicity(
        docs_df, collect_examples(docs_df, make_df(spark, SCHEMAS["labels"], []))
    )
    assert all(
        score < 0.02 and not evidence
        for _, score, evidence in collect_sorted_rows(scored_df)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(labels: list[tuple]) -> list[tuple]:
        tables = {"documents": list(enumerate(TEXTS)), "labels": labels}
        return collect_sorted_rows(
            toxicity_scores(spark, write_corpus(tmp_path_factory.mktemp("t"), **tables))
        )

    baseline = compute_scores(LABELS)
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert 50 < len(held_out_ids) < 100
    assert (
        compute_scores([(n, 1, toxic ^ (n in held_out_ids)) for n, _, toxic in LABELS])
        == baseline
    )


@pytest.mark.tables
def test_held_out_scores_are_accurate_and_calibrated(spark, larger_sample_dir):
    labels_df = read_corpus_table(spark, larger_sample_dir, "labels")
    scored_df = (
        toxicity_scores(spark, larger_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        scored_df.select("score", "predicted", "toxic").collect()
    ).T
    assert 2 * (predicted * toxic).sum() / (predicted + toxic).sum() >= 0.95
    assert ((score - toxic) ** 2).mean() <= 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.01)
