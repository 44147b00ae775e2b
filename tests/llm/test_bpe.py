"""Test BPE prefix tables against naive pairwise merging, and text encoding against tiktoken."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from faregate.llm.bpe import SPLIT_PATTERN, BytePairCodec, TextEncoder, read_ranks
from faregate.llm.prefix_bpe import Merges, PrefixTable
from faregate.llm.queries import BYTE_PAIR_RANKS
from faregate.llm.tokenizer import resolve_tokenizer_path
from tests.support import evaluate, make_df, collect_sorted_rows

FRAGMENTS = [
    *"aabZé1'.=!😀中   \n\t\x00\x1c\x85\u00a0\u0301",
    "'ll",
    "<|endoftext|>",
    "the",
    "ing",
]
TEXTS = ["".join(Random(n).choices(FRAGMENTS, k=n % 40)) for n in range(2000)]


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("own", **options).encode_ordinary


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    tokens = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def merges(ranks) -> Merges:
    return Merges(ranks)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("aeinrst0=-é ", max_size=40), st.integers(0, 90)), max_size=6
    )
)
def test_append_and_truncate_match_full_reencoding(ranks, merges, steps):
    table, data = PrefixTable(merges), b""
    for text, size in steps:
        table.append(text.encode())
        data += text.encode()
        assert table.tokens() == reference_bpe_encode(data, ranks)
        table.truncate(size)
        data = data[:size]
        assert table.tokens() == reference_bpe_encode(data, ranks)


@pytest.mark.parametrize("name", [BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    long_runs = [
        "a" * 5001,
        "=" * 3000,
        " " * 999,
        "".join(Random(0).choices("abcde", k=5000)),
    ]
    unicode_text = " ".join(
        f"a{chr(code_point)}1{chr(code_point)} " for code_point in range(0x530)
    )
    texts = [*TEXTS, *long_runs, unicode_text]
    encoder = TextEncoder(ranks)
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert encoder.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_edit_matches_full_reencoding(ranks):
    encoder = TextEncoder(ranks)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    for i, text in enumerate(TEXTS):
        start, end = sorted(Random(i).choices(range(len(text) + 1), k=2))
        replacement = TEXTS[-i][:3]
        byte_span = (len(text[:offset].encode()) for offset in (start, end))
        assert encoder.edit(
            tiktoken_encode(text), *byte_span, replacement
        ) == tiktoken_encode(text[:start] + replacement + text[end:])


def test_column_functions_handle_valid_null_and_invalid_input(spark, value, ranks):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS))
    tiktoken_encode = make_tiktoken_encoder(ranks)
    rows = [(0, "it is unbeliev", "able"), (1, None, "new"), (2, "é", None)]
    token_ids, offset = codec.encode("text"), lit(1)
    edited_df = make_df(spark, "n INT, text STRING, more STRING", rows).select(
        "n",
        codec.append(token_ids, col("more")),
        codec.edit(token_ids, offset, offset, lit("x")),
    )
    assert collect_sorted_rows(edited_df) == [
        (0, tiktoken_encode("it is unbelievable"), tiktoken_encode("ixt is unbeliev")),
        (1, tiktoken_encode("new"), tiktoken_encode("x")),
        (2, None, None),
    ]
    token_id_lists = [tiktoken_encode("né"), [], None, [None], [-1], [10**6]]
    decoded = evaluate(spark, codec.decode(value), token_id_lists, "ARRAY<INT>")
    assert decoded == ["né".encode(), b"", None, None, None, None]
