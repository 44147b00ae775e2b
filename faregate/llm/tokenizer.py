"""Batch tokenization with a `tokenizers` model, encoding each distinct word only once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from faregate.llm.memo import TokenIdCache, Ids
from faregate.llm.words import TokenizedTexts

# Split only after these letters: some others normalize to a letter plus an accent that joins the punctuation.
_TRAILING_PUNCTUATION = "([A-Za-zÀ-ÖØ-öø-ÿ])([!#$%&*,.:;?]+)$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class WordTokenizer:
    """Caching wrapper for tokenizers that discard whitespace and split on punctuation.

    These tokenizers encode a word identically in any context. Other tokenizers are rejected.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = TokenIdCache(self._encode_words)
        probe = " One, two.\n\nThree's  4?!\t(five) six; "
        expected = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != expected:
            raise ValueError(
                "this tokenizer's ids depend on the white space around words"
            )

    def encode(self, texts: pa.Array) -> Ids:
        """Encode `texts` into a flat array of token ids and per-text offsets."""
        words = TokenizedTexts.split(texts)
        parts = TokenizedTexts.split(
            pc.replace_substring_regex(words.distinct, _TRAILING_PUNCTUATION, r"\1 \2")
        )
        return words.expand(*parts.expand(*self._memo.look_up(parts.distinct)))

    def _encode_words(self, words: list[str]) -> Ids:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
