"""Per-worker cache of token ids, stored in Arrow arrays at about 35 bytes per string."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregate.llm.batches import release_memory
from faregate.llm.words import sizes_to_bounds

MAX_STRINGS = 1_500_000

_STRINGS_PER_CALL = 256

Ids = tuple[np.ndarray, np.ndarray]


class TokenIdCache:
    """Caches the output of `encode`: a flat array of token ids and each string's offsets into it.

    Cache misses are encoded in sorted order. The cache is cleared once it exceeds `MAX_STRINGS`.
    """

    def __init__(self, encode: Callable[[list[str]], Ids]):
        self._encode = encode
        self._forget()

    def look_up(self, distinct_strings: pa.Array) -> Ids:
        """Return token ids and offsets for `distinct_strings`, encoding any cache misses."""
        if len(self._known) > MAX_STRINGS:
            self._forget()
        strings = distinct_strings.cast(pa.large_string())
        query_indices = pc.index_in(self._known, strings).fill_null(-1).to_numpy()
        cache_indices = np.full(len(strings), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(strings.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(strings.take(misses))
        release_memory()
        id_lists = self._ids.take(cache_indices)
        return id_lists.flatten().to_numpy(), sizes_to_bounds(
            id_lists.value_lengths().to_numpy()
        )

    def _learn(self, new: pa.Array) -> None:
        id_chunks = [self._ids]
        for start in range(0, len(new), _STRINGS_PER_CALL):
            strings = new[start : start + _STRINGS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            ids, bounds = self._encode(strings.tolist())
            id_chunks.append(
                pa.LargeListArray.from_arrays(bounds, ids.astype(np.int32))
            )
        release_memory()
        self._known = pa.concat_arrays([self._known, new])
        self._ids = pa.concat_arrays(id_chunks)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
