"""Tokenized texts as flat, dictionary-encoded arrays, so each distinct word is processed only once."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers and shifts of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets into a flat array, including the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` given by `starts` and `sizes`."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to evenly distributed 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `width` hashes, ordered by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset, factor in enumerate(mix64(np.arange(1, width + 1)) | np.uint64(1)):
        windows += hashes[offset : offset + n_windows] * factor
    return windows


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, where text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace (U+0009 to U+000D and space)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def terms(cls, texts: pa.Array) -> Self:
        """Tokenize texts into lowercase alphanumeric terms."""
        words = cls.split(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " "
        )
        parts = cls.split(normalized)
        return cls(parts.distinct, *words.expand(parts.codes, parts.bounds))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Dictionary-encode lists of strings, dropping empty strings."""
        strings = lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(non_empty).dictionary_encode()
        bounds = sizes_to_bounds(non_empty)[
            sizes_to_bounds(lists.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches and processes."""
        strings = self.distinct.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(strings, categorize=False)[self.codes]

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 if it is out of vocabulary."""
        indices = pc.index_in(
            self.distinct, vocabulary.cast(self.distinct.type)
        ).fill_null(-1)
        return indices.to_numpy().astype(np.int64)[self.codes]

    def per_text(self, per_word: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans within each text."""
        totals = np.zeros(len(self.sizes), np.int64)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            per_word, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return totals

    def total(self, per_distinct: pa.Array) -> np.ndarray:
        """Like `per_text`, but takes one value per distinct word."""
        return self.per_text(per_distinct.to_numpy(zero_copy_only=False)[self.codes])

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each text's distinct words, ordered by code, and their counts in that text."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        bounds = np.searchsorted(pairs >> 32, np.arange(len(self.bounds)))
        return type(self)(self.distinct, pairs & 0xFFFFFFFF, bounds), counts

    def within(self, vocabulary: pa.Array) -> Self:
        """Drop out-of-vocabulary words and re-encode the rest by their index in `vocabulary`."""
        indices = self.numbers_in(vocabulary)
        return type(self)(
            vocabulary,
            indices[indices >= 0],
            sizes_to_bounds(self.per_text(indices >= 0)),
        )

    def expand(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace every occurrence of distinct word `i` with `values[bounds[i]:bounds[i + 1]]`.

        Returns a flat array of values for all texts, and the per-text offsets into it.
        """
        sizes = np.diff(bounds)[self.codes]
        return values[concat_ranges(bounds[self.codes], sizes)], sizes_to_bounds(
            self.per_text(sizes)
        )
