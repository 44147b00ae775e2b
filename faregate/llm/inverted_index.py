"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Indexed rows are split into blocks, and the index stores each term's maximum weight per block (Ding
and Suel, 2011). These maxima give an upper bound on the scores in a block, so a search can prune
blocks that cannot improve the current top k and still return the same results as a full scan.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from faregate.llm.words import sizes_to_bounds, concat_ranges

BLOCK_ROWS = 128

# Round scores to preserve ties, and pad upper bounds to allow for a different summation order.
_DIGITS, _SLACK = 12, 1e-14


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of positive values in compressed sparse row (CSR) format.

    Row `i` is stored in the slice `bounds[i]:bounds[i + 1]` of `terms` and `values`.
    """

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, row_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[row_id], self.bounds[row_id + 1])
        return self.terms[span], self.values[span]

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> Self:
        sizes = np.diff(self.bounds)[rows]
        entry_indices = concat_ranges(self.bounds[:-1][rows], sizes)
        return type(self)(
            self.terms[entry_indices],
            self.values[entry_indices],
            sizes_to_bounds(sizes),
        )

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Convert counts to L2-normalised `(1 + log(count)) * idf` vectors, dropping zero-IDF terms."""
        has_idf = idf[self.terms] > 0
        terms = self.terms[has_idf]
        row_ids = self.owners()[has_idf]
        weights = (1 + np.log(self.values[has_idf])) * idf[terms]
        norms = np.sqrt(np.bincount(row_ids, weights**2))
        sizes = np.bincount(row_ids, minlength=len(self))
        return type(self)(terms, weights / norms[row_ids], sizes_to_bounds(sizes))


class BlockMaxIndex:
    """An inverted index of `rows` over `n_terms` terms, with postings sorted by term and block."""

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = BLOCK_ROWS):
        row_ids = rows.owners()
        nonempty_rows = np.flatnonzero(np.diff(rows.bounds))
        # Cluster rows by their highest-weighted term so that upper bounds vary between blocks.
        top_entries = np.lexsort([-rows.values, row_ids])[rows.bounds[nonempty_rows]]
        nonempty_rows = nonempty_rows[
            np.lexsort([rows.values[top_entries], rows.terms[top_entries]])
        ]
        n_blocks = len(nonempty_rows) // block_rows + 1
        self._rows = np.full((n_blocks, block_rows), len(rows))
        self._rows.flat[: len(nonempty_rows)] = nonempty_rows
        self._first_rows = self._rows.min(axis=1)
        row_slots = np.zeros(len(rows), np.int64)
        row_slots[nonempty_rows] = np.arange(len(nonempty_rows))
        blocks, offsets = np.divmod(row_slots[row_ids], block_rows)
        term_block_keys = rows.terms * n_blocks + blocks
        order = np.argsort(term_block_keys, kind="stable")
        self._offsets = offsets[order]
        self._weights = rows.values[order]
        self._bounds = sizes_to_bounds(
            np.bincount(term_block_keys, minlength=n_terms * n_blocks)
        )
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima.ravel(), term_block_keys, rows.values)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and scores of the top `k` rows by dot product.

        Only positive scores are returned. Ties are broken by lowest row index.
        """
        upper_bounds = (weights @ self._maxima[terms] + _SLACK).round(_DIGITS)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        batch_size = 4
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            rows = np.concatenate([rows, self._rows[blocks].ravel()])
            scores = np.concatenate([scores, self._score(terms, weights, blocks)])
            candidates = np.flatnonzero(
                (scores > 0) & (scores >= np.sort(scores)[-k:][0])
            )
            top_k = candidates[np.lexsort([rows[candidates], -scores[candidates]])[:k]]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                wins_tie = self._first_rows[pending_blocks] < rows[-1]
                margin = upper_bounds[pending_blocks] - scores[-1]
                pending_blocks = pending_blocks[(margin > 0) | (margin == 0) & wins_tie]
            batch_size *= 4
        return rows, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product with the query for every row slot in `blocks`."""
        n_blocks, block_rows = self._rows.shape
        term_block_keys = blocks[:, None] + terms * n_blocks
        sizes = self._bounds[term_block_keys + 1] - self._bounds[term_block_keys]
        postings = concat_ranges(self._bounds[term_block_keys].ravel(), sizes.ravel())
        products = self._weights[postings] * np.tile(weights, len(blocks)).repeat(
            sizes.ravel()
        )
        block_starts = (np.arange(len(blocks)) * block_rows).repeat(sizes.sum(axis=1))
        scores = np.bincount(
            block_starts + self._offsets[postings], products, len(blocks) * block_rows
        )
        return scores.round(_DIGITS)
