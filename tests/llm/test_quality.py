"""Tests for the quality signals and the label model. All low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from faregate.llm.corpus import read_corpus_table
from faregate.llm.quality import (
    RULES,
    assess_quality,
    drop_low_quality,
    estimate_accuracies,
)
from faregate.llm.queries import document_quality
from tests.llm.support import make_documents_df, generate_text
from tests.support import physical_plan, collect_sorted_rows


def test_signal_counts_at_base_check_boundaries(spark):
    eight_words = "a b c d e f g h"
    filler_words = [f"w{n}" for n in range(60)]
    texts = [
        None,
        "a#\u00a0b <|>\n \n \nx\nx\nx \n",
        "z " * 8,
        "z " * 9,
        " ".join(filler_words[:19]),
        " ".join(filler_words[:20]),
        " ".join([eight_words, "i", *filler_words[:42], eight_words, "i"]),
        " ".join([eight_words, "i", *filler_words[:41], eight_words, "i"]),
    ]
    signal_names = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assessed_df = assess_quality(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        assessed_df.select(
            "doc_id", *(f"signals.{n}" for n in signal_names), "base_failed"
        )
    ) == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 5, 10, 4, 1, 0, True),
        (2, 8, 8, 0, 0, 0, True),
        (3, 9, 9, 0, 0, 9, True),
        (4, 19, 47, 0, 0, 0, True),
        (5, 20, 50, 0, 0, 0, False),
        (6, 60, 134, 0, 0, 18, False),
        (7, 59, 131, 0, 0, 18, True),
    ]


def test_label_model_recovers_accuracies_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.99, 0.95, 0.9, 0.7, 0.5], [0.6, 0.9, 0.8, 0.7, 0.5]]
    )
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_tolerates_one_wrong_vote_and_drops_low_quality_documents(spark):
    clean_texts = [generate_text(n) for n in range(200)]
    without_stop_words = " ".join(
        word for word in generate_text(200, 120).split() if len(word) > 4
    )
    low_quality_texts = [
        *(" | ".join(generate_text(n).split()) for n in range(300, 305)),
        *("!! ".join(generate_text(n).upper().split()) for n in range(305, 310)),
        *("### ".join(generate_text(n).split()) for n in range(310, 315)),
    ]
    assessed_df = assess_quality(
        make_documents_df(spark, [*clean_texts, without_stop_words, *low_quality_texts])
    )
    rows = assessed_df.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 201 + [False] * 15
    assert -1 in rows[200].votes and not any(row.base_failed for row in rows)


def test_keeps_all_clean_documents_without_a_shuffle(spark):
    filtered_df = drop_low_quality(
        make_documents_df(spark, [generate_text(n, 20 + 7 * n) for n in range(300)])
    )
    assert filtered_df.count() == 300
    plan = physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("per_slice(") == 1


@pytest.mark.tables
def test_predictions_match_held_out_labels(spark, sample_dir):
    assessed_df = document_quality(spark, sample_dir).filter(~col("base_failed"))
    labelled_df = assessed_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
