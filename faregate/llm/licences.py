"""Detect licences in text using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so each template is compared with its best-matching
passage. Sets of sizes `a` and `b` can only reach the coefficient `t` if their overlap is at least
`b t / (2 - t)` and `a` is at most `b (2 - t) / t`. The first bound prunes nearly every template
before any passage is scored, and the second limits the passage length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from faregate.llm.batches import apply_text_udf, iter_group_slices
from faregate.llm.licence_templates import TEMPLATES, Template
from faregate.llm.words import TokenizedTexts

MIN_DICE = 0.8

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<licence: STRING, dice: DOUBLE, first_word: BIGINT, n_words: BIGINT>>"
)

# Spellings that the SPDX matching guidelines treat as equivalent.
_SPELLINGS = {"licenc": "licens", "https": "http", "acknowledgement": "acknowledgment"}
_EPSILON = 1e-9


class Match(NamedTuple):
    """A passage matching a `licence` template, located by zero-based offset in normalised words."""

    licence: str
    dice: float
    first_word: int
    n_words: int


_ScoredMatch = tuple[float, Match]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add or replace a `licences` column listing the `Match`es in each document's full text.

    Case, punctuation, line breaks and British spelling are ignored. Matches are ranked by Dice
    coefficient times shared bigram count, then by position and licence. A match that overlaps a
    higher-ranked one is dropped. Null and empty texts have no matches. Every row is scanned
    independently, including duplicates, so no shuffle is needed.
    """
    matcher = LicenceMatcher(templates, min_dice)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    matches_col = apply_text_udf(
        "text", lambda texts: pa.array(matcher.scan(texts), arrow_type), _MATCHES_SCHEMA
    )
    return docs.withColumn("licences", matches_col)


def tokenize_and_normalise(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens and normalise spelling variants."""
    tokens = TokenizedTexts.terms(texts)
    normalised = tokens.distinct
    for variant, standard in _SPELLINGS.items():
        normalised = pc.replace_substring(normalised, variant, standard)
    encoded = normalised.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)[tokens.codes]
    return TokenizedTexts(encoded.dictionary, codes, tokens.bounds)


class LicenceMatcher:
    """Matches texts against licence templates, each stored as a set of token ID bigrams."""

    def __init__(self, templates: Sequence[Template], min_dice: float = MIN_DICE):
        texts = [template.text for template in templates] + [t.must for t in templates]
        tokens = tokenize_and_normalise(pa.array(texts, pa.string()))
        sequences = np.split(tokens.codes, tokens.bounds[1:-1])
        self._licences = [template.licence for template in templates]
        self._vocabulary = tokens.distinct
        self._musts = sequences[len(templates) :]
        self._sets = [
            np.unique(_bigrams(sequence)) for sequence in sequences[: len(templates)]
        ]
        sizes = np.array([len(bigrams) for bigrams in self._sets])
        if not (templates and sizes.all() and 0 < min_dice <= 1):
            raise ValueError(
                "templates of two or more words and a threshold in (0, 1] are needed"
            )
        self._min_dice = min_dice - _EPSILON
        self._least_shared = sizes * self._min_dice / (2 - self._min_dice)
        self._longest = (sizes * (2 - self._min_dice) / self._min_dice).astype(int)
        # A template with repeated bigrams matches a passage longer than its distinct bigram count.
        self._longest += tokens.sizes[: len(templates)] - 1 - sizes
        self._known = np.unique(np.concatenate(self._sets))
        self._has = np.column_stack(
            [np.isin(self._known, bigrams) for bigrams in self._sets]
        )

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the licence matches for each text."""
        tokens = tokenize_and_normalise(texts)
        token_ids = tokens.numbers_in(self._vocabulary)
        text_indices = tokens.owners()
        positions = np.flatnonzero(
            (token_ids[:-1] >= 0) & (token_ids[1:] >= 0) & (np.diff(text_indices) == 0)
        )
        token_ids = np.where(
            token_ids >= 0, token_ids, len(self._vocabulary) + tokens.codes
        )
        bigrams = _bigrams(token_ids)
        positions = positions[np.isin(bigrams[positions], self._known)]
        bigram_indices = np.searchsorted(self._known, bigrams[positions])
        matches = [[] for _ in range(len(texts))]
        for span in iter_group_slices(text_indices[positions]):
            shared_counts = self._has[np.unique(bigram_indices[span])].sum(axis=0)
            if len(candidates := np.flatnonzero(shared_counts >= self._least_shared)):
                text_idx = text_indices[positions[span.start]]
                text_token_ids = token_ids[
                    tokens.bounds[text_idx] : tokens.bounds[text_idx + 1]
                ]
                matches[text_idx] = self._best_matches(text_token_ids, candidates)
        return matches

    def _best_matches(
        self, token_ids: np.ndarray, candidates: np.ndarray
    ) -> list[Match]:
        scored_matches = []
        for template_idx in candidates:
            passages = sorted(
                self._passages(token_ids, template_idx),
                key=lambda scored: -scored[1].dice,
            )
            scored_matches += _remove_overlaps(passages, len(token_ids))
        scored_matches.sort(
            key=lambda scored: (-scored[0], scored[1].first_word, scored[1].licence)
        )
        return [match for _, match in _remove_overlaps(scored_matches, len(token_ids))]

    def _passages(
        self, token_ids: np.ndarray, template_idx: int
    ) -> Iterator[_ScoredMatch]:
        """Yield the best match, if any, starting at each run of the template's bigrams."""
        bigrams = _bigrams(token_ids)
        template_set = self._sets[template_idx]
        max_len = self._longest[template_idx]
        is_shared = np.isin(bigrams, template_set)
        hits = np.flatnonzero(is_shared)
        hits_in_window = np.searchsorted(hits, hits + max_len) - np.arange(len(hits))
        is_run_start = np.diff(hits, prepend=-2) > 1
        for start in hits[
            is_run_start & (hits_in_window >= self._least_shared[template_idx])
        ].tolist():
            unique_offsets = np.sort(
                np.unique(bigrams[start : start + max_len], return_index=True)[1]
            )
            shared_counts = np.cumsum(is_shared[start + unique_offsets])
            dice = (
                2
                * shared_counts
                / (np.arange(1, len(unique_offsets) + 1) + len(template_set))
            )
            best = dice.argmax()
            match = Match(
                self._licences[template_idx],
                float(dice[best]),
                start,
                int(unique_offsets[best]) + 2,
            )
            passage = token_ids[start : start + match.n_words]
            if match.dice >= self._min_dice and _contains_phrase(
                passage, self._musts[template_idx]
            ):
                yield match.dice * shared_counts[best], match


def _remove_overlaps(
    scored_matches: list[_ScoredMatch], n_tokens: int
) -> Iterator[_ScoredMatch]:
    covered = np.zeros(n_tokens, bool)
    for score, match in scored_matches:
        passage_mask = covered[match.first_word : match.first_word + match.n_words]
        if not passage_mask.any():
            passage_mask[:] = True
            yield score, match


def _bigrams(token_ids: np.ndarray) -> np.ndarray:
    return token_ids[:-1] << 32 | token_ids[1:]


def _contains_phrase(token_ids: np.ndarray, phrase: np.ndarray) -> bool:
    is_long_enough = len(phrase) <= len(token_ids)
    return (
        is_long_enough
        and (sliding_window_view(token_ids, len(phrase)) == phrase).all(axis=1).any()
    )
