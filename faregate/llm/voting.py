"""A weighted k-nearest-neighbours classifier fitted on the term counts of labelled examples."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from faregate.llm.inverted_index import BlockMaxIndex, SparseRows
from faregate.llm.words import sizes_to_bounds

# About one term in 20,000 is this strongly associated with the positive class by chance.
MIN_ASSOCIATION = 15.0

# In large samples, even a common word's weak association is significant without being predictive.
MIN_LIFT = 3.0

_FOLDS = 5
_NEWTON_STEPS = 100

# Weight of a constant negative vote, which limits the influence of a few distant neighbours.
_REGULARIZATION = 1.0

# Prior mean of the calibration weights, and the strength of that prior.
_PRIOR_LINE = (-4.0, 5.0, 8.0)
_PRIOR_WEIGHT = 0.05


def compute_g_statistic(
    pos_freq: np.ndarray, doc_freq: np.ndarray, n_positive: float, n_examples: float
) -> np.ndarray:
    """Compute the G statistic of terms found in `doc_freq` examples, `pos_freq` of them positive.

    Returns 0 unless a term is over `MIN_LIFT` times as common in positive as in negative examples.
    """

    def sum_xlogx(*counts):
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    cells = sum_xlogx(
        pos_freq,
        doc_freq - pos_freq,
        n_positive - pos_freq,
        n_examples - doc_freq - n_positive + pos_freq,
    )
    margins = sum_xlogx(
        doc_freq, n_examples - doc_freq, n_positive, n_examples - n_positive
    ) - sum_xlogx(n_examples)
    exceeds_min_lift = (
        pos_freq * (n_examples - n_positive)
        > MIN_LIFT * (doc_freq - pos_freq) * n_positive
    )
    return np.where(exceeds_min_lift, 2 * (cells - margins), 0)


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier that indexes labelled examples by TF-IDF over discriminative terms.

    With all terms, similarity mostly reflects topic and language. Selecting only the terms associated
    with the label (Yang and Pedersen, 1997) makes similarity relevant to the classification.
    """

    labels: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    neighbours: int

    @classmethod
    def of(
        cls, counts: SparseRows, labels: np.ndarray, idf: np.ndarray, neighbours: int
    ) -> Self:
        pos_freq = np.bincount(counts.terms, labels[counts.owners()], len(idf))
        doc_freq = np.bincount(counts.terms, minlength=len(idf))
        idf = idf * (
            compute_g_statistic(pos_freq, doc_freq, labels.sum(), len(labels))
            >= MIN_ASSOCIATION
        )
        return cls(labels, idf, BlockMaxIndex(counts.tf_idf(idf), len(idf)), neighbours)

    def vote(self, counts: SparseRows) -> tuple[np.ndarray, SparseRows]:
        """Return each row's vote features, and its neighbours' indices and cosine similarities.

        A neighbour at cosine distance `d` has weight `(1 - d) ** 2`. The features are an intercept of
        1, the weighted share of positive neighbours, and that share scaled by `1 - 1 / n`, where `n`
        counts the text's occurrences of discriminative terms. The last feature is needed because
        cosine similarity cannot distinguish one incidental occurrence from many.
        """
        vectors = counts.tf_idf(self.idf)
        nearest = np.zeros((len(counts), self.neighbours), np.int64)
        cosines = np.zeros(nearest.shape)
        for row in np.flatnonzero(np.diff(vectors.bounds)):
            indices, scores = self.index.nearest(*vectors.row(row), self.neighbours)
            nearest[row, : len(indices)], cosines[row, : len(indices)] = indices, scores
        is_match = cosines > 0
        matches = SparseRows(
            nearest[is_match], cosines[is_match], sizes_to_bounds(is_match.sum(axis=1))
        )
        positive_votes = matches.values**2 * self.labels[matches.terms]
        share = np.bincount(matches.owners(), positive_votes, len(counts)) / (
            (cosines**2).sum(1) + _REGULARIZATION
        )
        selected_counts = counts.values * (self.idf[counts.terms] > 0)
        scaled_share = share * (
            1 - 1 / np.bincount(counts.owners(), selected_counts, len(counts)).clip(1)
        )
        return np.column_stack([np.ones(len(share)), share, scaled_share]), matches


def fit_platt_scaling(
    counts: SparseRows, labels: np.ndarray, idf: np.ndarray, neighbours: int
) -> np.ndarray:
    """Fit logistic regression weights that map vote features to log odds (Platt, 1999).

    Voting and term selection are done out of fold, so each example is scored like unseen text.
    """
    weights = np.zeros(len(_PRIOR_LINE))
    folds = np.arange(len(labels)) % _FOLDS
    features = np.zeros((len(labels), len(weights)))
    for in_fold in (folds == fold for fold in range(_FOLDS)):
        classifier = KnnClassifier.of(
            counts.take(~in_fold), labels[~in_fold], idf, neighbours
        )
        features[in_fold] = classifier.vote(counts.take(in_fold))[0]
    for _ in range(_NEWTON_STEPS):
        probs = probability(weights, features)
        gradient = features.T @ (labels - probs) + _PRIOR_WEIGHT * (
            _PRIOR_LINE - weights
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max() / 2)
    return weights


def probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Convert vote features to probabilities using weights from `fit_platt_scaling`."""
    return 1 / (1 + np.exp(-(features * weights).sum(axis=1)))
