"""Word shingling, MinHash labels for an LSH forest, and pairwise comparison of blocks of texts."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from faregate.llm.batches import chunk_by_size
from faregate.llm.words import (
    TokenizedTexts,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    window_hashes,
)

SKETCH_SCHEMA = "fingerprint ARRAY<BIGINT>, shingles BIGINT, labels ARRAY<BIGINT>"

# A label is packed into 64 bits: the tree index followed by one-byte MinHash digits.
_MAX_TREES, _MAX_DIGITS = 128, 7

# Batch sizes that keep working arrays small, ideally within the CPU cache.
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 14
_COLUMNS_PER_BATCH = 1 << 12

# Probability that the digit prefilter rejects a pair at the threshold before exact verification.
_PREFILTER_MISS_PROBABILITY = 1e-12


@dataclass(frozen=True)
class LSHForest:
    """Similarity threshold and LSH search parameters for linking near-duplicate texts.

    `recall` is the minimum probability of finding all of a text's links, however many it has.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.99999

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.trees <= _MAX_TREES
        ):
            raise ValueError(
                f"a threshold in (0, 1] and at most {_MAX_TREES} trees are needed"
            )
        if self.miss_chance(1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides in no tree at `depth`."""
        return (1 - self.threshold**depth) ** self.trees

    @property
    def height(self) -> int:
        """Digits per label. Longer prefixes would miss the target recall even for a single link."""
        depths = range(1, _MAX_DIGITS + 1)
        return max(
            depth for depth in depths if self.miss_chance(depth) <= 1 - self.recall
        )

    def bits_below(self, depth: int) -> int:
        """Return the right shift, in bits, that truncates a label to its first `depth` digits."""
        return 8 * (self.height - depth)

    def least_equal_digits(self) -> int:
        """Return the minimum number of digits on which two linked texts almost certainly agree."""
        n, p = self.trees * self.height, self.threshold
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= _PREFILTER_MISS_PROBABILITY for cdf in accumulate(pmf))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's 128-bit shingle fingerprint, shingle count and MinHash labels."""
        words, starts, bounds = self._shingled(texts)
        hashes = mix64(window_hashes(words.hashes(), self.shingle_words)[starts])
        sums = np.stack(
            [np.add.reduceat(part, bounds[:-1]) for part in (hashes, mix64(hashes))]
        )
        digits = self._digits(hashes, bounds).reshape(self.height, self.trees, -1)
        labels = np.arange(self.trees)[:, None]
        for digit in digits:
            labels = labels << 8 | digit
        columns = (
            _to_list_array(sums.view(np.int64).T),
            np.diff(bounds),
            _to_list_array(labels.T),
        )
        return pa.StructArray.from_arrays(
            columns, ["fingerprint", "shingles", "labels"]
        )

    def matches(
        self, left: np.ndarray, right: np.ndarray, depth: int, min_equal: int
    ) -> np.ndarray:
        """Return a mask of pairs that share a label prefix and at least `min_equal` digits."""
        shift = self.bits_below(depth)
        left_digits = self._digits_of(left)
        right_digits = self._digits_of(right)
        is_match = np.zeros((len(left), len(right)), bool)
        for rows in chunk_by_size(np.full(len(left), len(right)), _PAIRS_PER_BATCH):
            share_prefix = (left[rows, None] >> shift == right >> shift).any(axis=2)
            num_equal = (left_digits[rows, None] == right_digits).sum(
                axis=2, dtype=np.uint16
            )
            is_match[rows] = share_prefix & (num_equal >= min_equal)
        return is_match

    def links(self, texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose exact Jaccard similarity meets the threshold.

        `left` and `right` are indices into `texts`.
        """
        shingle_ids, text_ids = self._shingle_sets(texts)
        sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1
        columns = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
        text_ids = text_ids[is_shared[shingle_ids]]
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
            batch = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH])
            )
            incidence = np.zeros(
                (len(texts), columns[batch][-1] - start + 1), np.float32
            )
            incidence[text_ids[batch], columns[batch] - start] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        threshold = Fraction(self.threshold).limit_denominator()
        return intersection * threshold.denominator >= union * threshold.numerator

    def _shingled(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the words, each shingle's start index, and each text's offsets into the shingles.

        Texts shorter than one shingle are padded with empty words.
        """
        words = TokenizedTexts.split(texts)
        padding = np.maximum(self.shingle_words - words.sizes, 0)
        words = TokenizedTexts(
            pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
            np.insert(
                words.codes, np.repeat(words.bounds[1:], padding), len(words.distinct)
            ),
            sizes_to_bounds(words.sizes + padding),
        )
        counts = words.sizes - self.shingle_words + 1
        return words, concat_ranges(words.bounds[:-1], counts), sizes_to_bounds(counts)

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (shingle id, text index) pairs. Ids are exact, not hashes."""
        words, starts, bounds = self._shingled(texts)
        ids = words.codes[starts]
        for offset in range(1, self.shingle_words):
            ids = np.unique(
                ids << 32 | words.codes[starts + offset], return_inverse=True
            )[1]
        pairs = np.sort(ids << 32 | np.repeat(np.arange(len(texts)), np.diff(bounds)))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _digits(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a one-byte MinHash digit for each permutation and text."""
        multipliers = (
            mix64(np.arange(1, self.trees * self.height + 1)).astype(np.uint32) | 1
        )
        min_hashes = np.empty((len(multipliers), len(bounds) - 1), np.uint32)
        for batch in chunk_by_size(np.diff(bounds), _SHINGLES_PER_BATCH):
            batch_hashes = hashes[bounds[batch.start] : bounds[batch.stop]].astype(
                np.uint32
            )
            starts = bounds[batch] - bounds[batch.start]
            for row, multiplier in enumerate(multipliers):
                min_hashes[row, batch] = np.minimum.reduceat(
                    batch_hashes * multiplier, starts
                )
        return mix64(min_hashes).astype(np.uint8)

    def _digits_of(self, labels: np.ndarray) -> np.ndarray:
        return np.hstack(
            [(labels >> 8 * i).astype(np.uint8) for i in range(self.height)]
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
