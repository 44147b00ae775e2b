"""Incremental byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). So among the tokens that end at a given byte, exactly
one is compatible with the last token of the preceding prefix. Storing that token for each prefix
determines every prefix's encoding, and appending bytes never invalidates existing entries.
"""

from collections.abc import Mapping

import ahocorasick

_MAX_CACHED_PAIRS = 1 << 19


class Merges:
    """BPE merge rules derived from a ranked vocabulary.

    Bytes are stored as Latin-1 strings because the Aho-Corasick automaton requires strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.id_limit = max(ranks.values()) + 1
        self.sizes = [0] * self.id_limit
        self._halves: list[tuple[int, int] | None] = [None] * self.id_limit
        self._merged: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        self.finder = ahocorasick.Automaton()
        for token, rank in sorted(
            ranks.items(), key=lambda item: (len(item[0]) > 1, item[1])
        ):
            if len(token) == 1 or self._add_merge(token, ranks):
                self.sizes[rank] = len(token)
                self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self.longest = max(self.sizes)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens."""
        pair_key = left * self.id_limit + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[pair_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge across the token boundary precedes the tokens' own merges.

        Merges are undone in reverse order. When ranks tie, the leftmost merge applies first.
        """
        children, rank_limit = self._halves, self.id_limit
        while self._merged.get(left * self.id_limit + right, rank_limit) >= rank_limit:
            if children[left] and (left > right or not children[right]):
                rank_limit, left = left, children[left][1]
            elif children[right]:
                rank_limit, right = right + 1, children[right][0]
            else:
                return True
        return False

    def _add_merge(self, token: bytes, ranks: Mapping[bytes, int]) -> bool:
        """Record the two earlier tokens that merge into `token`, or return False if unreachable."""
        for split in range(1, len(token)):
            pair = left, right = ranks.get(token[:split]), ranks.get(token[split:])
            if None not in pair and self.sizes[left] and self.sizes[right]:
                if self._stay_apart(left, right):
                    self._halves[ranks[token]] = pair
                    self._merged[left * self.id_limit + right] = ranks[token]
                    return True
        return False


class PrefixTable:
    """A byte buffer that tracks the last token in the encoding of each of its prefixes."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._data = ""
        self._last: list[int] = []

    def append(self, data: bytes) -> None:
        """Append `data` without re-encoding the existing bytes."""
        merges = self._merges
        last_tokens = self._last
        num_encoded = len(self._last)
        sizes = merges.sizes
        compatible = merges.compatible
        scan_start = max(0, num_encoded - merges.longest)
        self._data += data.decode("latin-1")
        for end, token in merges.finder.iter(self._data[scan_start:]):
            if scan_start + end == num_encoded:
                prev_end = num_encoded - sizes[token]
                if prev_end < 0 or compatible(last_tokens[prev_end], token):
                    last_tokens.append(token)
                    num_encoded += 1

    def truncate(self, size: int) -> None:
        """Keep only the first `size` bytes. No re-encoding is needed."""
        self._data = self._data[:size]
        del self._last[size:]

    def change_to(self, data: bytes) -> None:
        """Replace the buffer with `data`, encoding only the bytes after the common prefix."""
        prefix_length = 0
        for old, new in zip(self._data, data.decode("latin-1")):
            if old != new:
                break
            prefix_length += 1
        self.truncate(prefix_length)
        self.append(data[prefix_length:])

    def tokens(self) -> list[int]:
        """Return the token ids for the whole buffer by backtracking from the last byte."""
        token_ids = []
        end = len(self._last) - 1
        sizes = self._merges.sizes
        while end >= 0:
            token_ids.append(token := self._last[end])
            end -= sizes[token]
        return token_ids[::-1]
