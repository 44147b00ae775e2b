"""Byte-level BPE as column functions: encoding, decoding, and incremental re-encoding after edits."""

from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from faregate.llm.batches import (
    SLICE_BYTES,
    WorkerCachedValue,
    apply_text_udf,
    chunk_by_size,
)
from faregate.llm.memo import TokenIdCache, Ids
from faregate.llm.prefix_bpe import Merges, PrefixTable
from faregate.llm.words import TokenizedTexts, sizes_to_bounds

# Pre-tokens, each encoded independently: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte pairs with a pre-token boundary between or before them, regardless of context.
_SPLIT_BETWEEN_PATTERN = rb"[!-~][\t-\r ]|[A-Za-z][!-/:-@]"
_SPLIT_BEFORE_PATTERN = rb" [!-~\xC3]"


class BytePairCodec:
    """BPE column functions for a rank file, which has one base64 token and its rank per line.

    The functions work row by row without a shuffle, so duplicate rows and other columns have no
    effect. The file is read on the driver and broadcast. There are no special tokens.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        self._encoder = WorkerCachedValue(
            spark, partial(TextEncoder, read_ranks(rank_file))
        )

    def encode(self, text: str | Column = "text") -> Column:
        """Encode text as token IDs in linear time. Null or empty text produces an empty array."""
        encoder = self._encoder
        return apply_text_udf(
            text, lambda texts: encoder.get().encode(texts), "ARRAY<INT>"
        )

    def round_trip(self, text: str | Column = "text") -> Column:
        """Encode and decode in a single UDF, returning a struct of `ids` and `decoded` bytes."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encoder.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, encoder.get().decode(ids)], ["ids", "decoded"]
            )

        return apply_text_udf(text, encode_and_decode, "ids ARRAY<INT>, decoded BINARY")

    def decode(self, ids: str | Column) -> Column:
        """Decode `ids` to bytes. Return null if the array is null or has a null or unknown ID."""
        encoder = self._encoder

        @arrow_udf("BINARY")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                sizes = id_lists.value_lengths().fill_null(0).to_numpy()
                for span in chunk_by_size(sizes, SLICE_BYTES):
                    yield encoder.get().decode(id_lists[span])

        return decode_udf(ids)

    def edit(
        self, ids: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        """Return the token IDs after replacing the byte range `[start, end)` with `replacement`.

        Only the words around the edit are re-encoded. Offsets are zero-based and clamped to the
        text. The result is null if any argument is null, if `ids` cannot be decoded, or if the
        edit splits a multi-byte character.
        """
        encoder = self._encoder

        @arrow_udf("ARRAY<INT>")
        def edit_udf(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns))
            results = (
                None if None in row else encoder.get().edit(*row) for row in rows
            )
            return pa.array(results, pa.list_(pa.int32()))

        return edit_udf(ids, start, end, replacement)

    def append(self, ids: Column, suffix: Column) -> Column:
        """Return the token IDs after appending `suffix`. The last few existing tokens may change."""
        max_offset = lit(np.iinfo(np.int64).max)
        return self.edit(ids, max_offset, max_offset, suffix)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read a rank file into a mapping from token to rank. The rank is also the token ID."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


class TextEncoder:
    """Per-worker encoder for `BytePairCodec`, holding the merges and cached IDs of recent words."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = Merges(ranks)
        self._ranks = ranks
        self._table = PrefixTable(merges)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(merges.id_limit)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cut_between, self._cut_before = map(
            _build_byte_pair_mask, (_SPLIT_BETWEEN_PATTERN, _SPLIT_BEFORE_PATTERN)
        )
        self._memo = TokenIdCache(self._encode_stretches)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = self._stretches(texts.cast(pa.large_string()))
        ids, offsets = segments.expand(*self._memo.look_up(segments.distinct))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        offsets = sizes_to_bounds(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        tokens = self._spell(id_lists.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def edit(
        self, ids: list[int], start: int, end: int, replacement: str
    ) -> list[int] | None:
        tokens = self._spell(pa.array(ids, pa.int64())).to_pylist()
        if None in tokens:
            return None
        data = b"".join(tokens)
        offsets = sizes_to_bounds(list(map(len, tokens)))
        start = min(max(start, 0), len(data))
        end = min(max(end, start), len(data))
        prev_split = regex.search(
            _SPLIT_BEFORE_PATTERN, data, regex.REVERSE, endpos=start
        )
        next_split = regex.search(_SPLIT_BEFORE_PATTERN, data, pos=end)
        low = prev_split.start() if prev_split else 0
        high = next_split.start() if next_split else len(data)
        try:
            edited_segment = (
                data[low:start].decode() + replacement + data[end:high].decode()
            )
        except UnicodeDecodeError:
            return None
        token_start, token_end = np.searchsorted(offsets, [low, high])
        return [
            *ids[:token_start],
            *self._encode_stretches([edited_segment])[0].tolist(),
            *ids[token_end:],
        ]

    def _stretches(self, texts: pa.LargeStringArray) -> TokenizedTexts:
        """Split texts at guaranteed pre-token boundaries, so only uncached segments need the regex."""
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets - offsets[0]] = True
        in_same_text = ~is_boundary[1:-1]
        is_boundary[1:-1] |= self._cut_between[byte_pairs]
        is_boundary[:-2] |= self._cut_before[byte_pairs] & in_same_text
        boundaries = np.flatnonzero(is_boundary) + offsets[0]
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        )
        return TokenizedTexts.of_lists(
            pa.LargeListArray.from_arrays(
                np.searchsorted(boundaries, offsets), segments
            )
        )

    def _encode_stretches(self, segments: list[str]) -> Ids:
        ids, offsets = [], [0]
        for segment in segments:
            for pretoken in self._split(segment):
                ids += self._encode_piece(pretoken.encode())
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def _encode_piece(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token. A vocabulary match stays one token, even if merges cannot produce it."""
        if pretoken in self._ranks:
            return [self._ranks[pretoken]]
        self._table.change_to(pretoken)
        return self._table.tokens()

    def _spell(self, ids: pa.Array) -> pa.BinaryArray:
        indices = ids.fill_null(-1).to_numpy()
        is_unknown = (indices < 0) | (indices >= len(self._tokens))
        return self._tokens.take(pa.array(indices, mask=is_unknown))


def _build_byte_pair_mask(pattern: bytes) -> np.ndarray:
    """Build a mask of the byte pairs matching `pattern`, indexed by their big-endian 16-bit value."""
    matches = regex.compile(pattern).fullmatch
    return np.array([bool(matches(pair.to_bytes(2))) for pair in range(1 << 16)])
