"""Quality filtering with weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. No ground truth is needed:
expectation-maximisation estimates each rule's accuracy from how often the rules agree (Dawid and
Skene, 1979). Texts are then scored by their posterior probability of being good, so one incorrect
vote can be outweighed, whereas requiring every rule to pass would drop the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from faregate.llm.quality_signals import compute_text_signals
from faregate.operators.blocks import as_matrix
from faregate.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Vote pattern counts are collected to the driver. This limit allows at most 531,441 patterns.
MAX_RULES = 12

# Priors and their weight as a pseudo-count of texts. They prevent a very small or uniformly clean
# corpus from being split into two spurious classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.97
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_TEXTS = 20

# Rules are not fully independent, so their estimated error rates are floored at this value.
_MIN_ERROR_RATE = 0.005
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes on the ratio of the signals named by `count` and `per`.

    It votes good at or beyond the `good` threshold, bad at or beyond `bad`, and abstains in
    between. It also abstains when the `per` signal is below `least`, as the ratio is too noisy.
    """

    name: str
    count: str
    good: float
    bad: float
    per: str = "n_words"
    least: int = 10

    def vote(self, signals: Column) -> Column:
        sign = 1 if self.good > self.bad else -1
        ratio = sign * try_divide(signals[self.count], signals[self.per])
        return (
            when(signals[self.per] < self.least, ABSTAIN)
            .when(ratio >= sign * self.good, GOOD)
            .when(ratio <= sign * self.bad, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", good=0.05, bad=0.25),
    Rule("letterless words", "n_letterless", good=0.1, bad=0.3),
    Rule("capitals", "n_capitals", good=0.1, bad=0.4),
    Rule("exclamations", "n_exclaimed", good=0.05, bad=0.25),
    Rule("plain words", "n_plain", good=0.8, bad=0.65),
    Rule("stop words", "n_stop_words", good=0.15, bad=0.05, least=30),
    Rule("sentences", "n_sentence_ends", good=0.04, bad=0.01, least=50),
    Rule("word length", "word_chars", good=7, bad=12),
    Rule("stutter", "n_stutters", good=0.1, bad=0.25),
    Rule("variety", "n_different", good=0.5, bad=0.15),
    Rule("repeated passages", "n_repeat_words", good=0.1, bad=0.3, least=50),
    Rule("repeated lines", "n_dup_lines", good=0.1, bad=0.4, per="n_lines", least=4),
)


@dataclass(frozen=True)
class QualityModel:
    """The fraction of good texts and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and each rule's good and bad vote weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a text with these signals is good."""
        prior, w_good, w_bad = self.log_odds()
        evidence = (
            array(lit(bad_weight), lit(0.0), lit(good_weight))[rule.vote(signals) - BAD]
            for rule, good_weight, bad_weight in zip(
                self.rules, w_good.tolist(), w_bad.tolist()
            )
        )
        return 1 / (1 + exp(-reduce(add, evidence, lit(prior))))


def fit_quality_model(
    df: DataFrame, signals: Column, rules: Sequence[Rule]
) -> QualityModel:
    """Estimate the rules' accuracies from their votes on all rows of `df`.

    The model depends only on vote pattern counts, so one aggregation serves every EM iteration.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    signals_df = df.select(signals.alias("signals"))
    patterns = (
        signals_df.groupBy(_apply_rules(col("signals"), rules).alias("votes"))
        .count()
        .toArrow()
    )
    if not len(patterns):
        return estimate_accuracies(rules, np.zeros((0, len(rules))), np.zeros(0))
    votes = as_matrix(patterns["votes"].combine_chunks())
    order = np.lexsort(votes.T)
    return estimate_accuracies(rules, votes[order], patterns["count"].to_numpy()[order])


def estimate_accuracies(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
) -> QualityModel:
    """Fit by expectation-maximisation, where `counts[i]` texts have vote pattern `votes[i]`."""
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def estimate_rate(successes, failures, prior: float):
        estimate = (successes + _PRIOR_TEXTS * prior) / (
            successes + failures + _PRIOR_TEXTS
        )
        return np.clip(estimate, _MIN_ERROR_RATE, 1 - _MIN_ERROR_RATE)

    num_good = num_bad = np.zeros(len(counts))
    while True:
        model = QualityModel(
            rules,
            estimate_rate(num_good.sum(), num_bad.sum(), _PRIOR_GOOD_SHARE),
            estimate_rate(
                num_good @ good_votes, num_good @ bad_votes, _PRIOR_ACCURACY_ON_GOOD
            ),
            estimate_rate(
                num_bad @ bad_votes, num_bad @ good_votes, _PRIOR_ACCURACY_ON_BAD
            ),
        )
        prior, w_good, w_bad = model.log_odds()
        expected = counts / (
            1 + np.exp(-(prior + good_votes @ w_good + bad_votes @ w_bad))
        )
        delta = (
            np.abs(expected - num_good).sum()
            + np.abs(counts - expected - num_bad).sum()
        )
        if delta <= _TOLERANCE * counts.sum():
            return model
        num_good, num_bad = expected, counts - expected


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `signals`, `base_failed`, `kept`, `probability` and `votes` for each row.

    A text fails the base check if it has fewer than 20 words or over 30% of its words are in
    repeated n-grams. Otherwise it is kept if its probability is at least `min_probability`. Texts
    are scanned once.

    Null and empty texts have no words and fail. Each row is scored on its own text regardless of
    id, and duplicate rows each count towards the model fit. Other columns are ignored.
    """
    signals_df = materialize(
        docs.select("doc_id", compute_text_signals().alias("signals"))
    )
    signals = col("signals")
    probability = fit_quality_model(signals_df, signals, rules).probability(signals)
    return signals_df.withColumn("probability", probability).select(
        "doc_id",
        "signals",
        _fails_base_check(signals).alias("base_failed"),
        _passes_quality_filter(signals, col("probability"), min_probability).alias(
            "kept"
        ),
        "probability",
        _apply_rules(signals, rules).alias("votes"),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, unchanged.

    Texts are scanned twice and never shuffled.
    """
    signals = compute_text_signals()
    probability = fit_quality_model(docs, signals, rules).probability(signals)
    return docs.filter(_passes_quality_filter(signals, probability, min_probability))


def _apply_rules(signals: Column, rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote(signals).cast("tinyint") for rule in rules))


def _fails_base_check(signals: Column) -> Column:
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _passes_quality_filter(
    signals: Column, probability: Column, min_probability: float
) -> Column:
    return ~_fails_base_check(signals) & (probability >= min_probability)
