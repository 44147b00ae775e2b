"""Document-level text statistics used as inputs to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from faregate.llm.batches import apply_text_udf
from faregate.llm.words import TokenizedTexts, mix64, window_hashes

REPEAT_WINDOW = 8

SIGNALS = {
    "n_words": "runs of characters other than U+0009 to U+000D and the space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letterless": "words without a letter",
    "n_capitals": "words of two or more characters that are all in upper case",
    "n_exclaimed": "words that end in an exclamation mark",
    "n_plain": "words spelled and punctuated as in running text",
    "n_stop_words": "function words of English, German, French or Spanish",
    "n_sentence_ends": "words that end in a single closing mark",
    "n_stutters": "words that equal the word before",
    "n_different": "different words",
}

# The most common stop words in English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this have from or are not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de un une et en du est que dans pour qui pas au sur
    el los las y del se por con no una su para es al lo
""".split()

_PLAIN_WORD = (
    r"^[\p{Ps}\p{Pi}\"'¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\p{Pe}\p{Pf}\"]?[.,;:!?]?[”»\"]?$"
)
_SENTENCE_END = r"[^.!?][.!?。؟।][\p{Pe}\p{Pf}\"']?$"


def compute_text_signals(text: str | Column = "text") -> Column:
    """Return a struct column of the `SIGNALS` counts. All counts are 0 for null or empty text."""
    return apply_text_udf(
        text, _compute_batch_signals, ", ".join(f"{name} BIGINT" for name in SIGNALS)
    )


def _compute_batch_signals(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    distinct_words = words.distinct
    lengths = pc.utf8_length(words.distinct)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]")
    # Composite key that uniquely identifies each (text index, word code) pair.
    text_word_keys = words.owners() << 32 | words.codes

    def count_matches(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(distinct_words, pattern))

    signals = {
        "n_words": words.sizes,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(
            pc.count_substring_regex(distinct_words, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.total(has_word) - lines.counted()[0].total(has_word),
        "n_repeat_words": words.per_text(_flag_repeated_windows(text_word_keys)),
        "n_lines": lines.total(has_word),
        "n_letterless": words.sizes - count_matches(r"\pL"),
        "n_capitals": words.total(
            pc.and_(pc.utf8_is_upper(distinct_words), pc.greater(lengths, 1))
        ),
        "n_exclaimed": words.total(pc.ends_with(distinct_words, "!")),
        "n_plain": count_matches(_PLAIN_WORD),
        "n_stop_words": words.per_text(words.numbers_in(pa.array(_STOP_WORDS)) >= 0),
        "n_sentence_ends": count_matches(_SENTENCE_END),
        "n_stutters": words.per_text(np.diff(text_word_keys, prepend=-1) == 0),
        "n_different": words.counted()[0].sizes,
    }
    return pa.StructArray.from_arrays(
        [signals[name] for name in SIGNALS], list(SIGNALS)
    )


def _flag_repeated_windows(text_word_keys: np.ndarray) -> np.ndarray:
    """Flag words that are part of a repeated n-gram. An n-gram spanning two texts is always unique."""
    ngram_hashes = window_hashes(mix64(text_word_keys), REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_repeated = np.zeros(len(text_word_keys), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated
