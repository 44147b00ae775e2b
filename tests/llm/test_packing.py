"""Test sequence packing against a naive greedy planner, and token IDs against `tokenizers`."""

from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faregate.llm import memo
from faregate.llm.packing import CostModel, Piece, pack_documents, plan_sequences
from faregate.llm.queries import PACKING_TOKENIZER
from faregate.llm.tokenizer import WordTokenizer, resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, edge_case_documents, generate_text
from tests.support import make_df, physical_plan, collect_sorted_rows

FRAGMENTS = [*"aZé1'.,!<| \n\x0b\x1c\x85\u00a0\u0301Σİ", "'s", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def definition() -> str:
    return resolve_tokenizer_path(PACKING_TOKENIZER).read_text()


def reference_packing_plan(
    lengths: list[int], capacity: int, cost_model: CostModel
) -> list[Piece]:
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    sequences = [[0.0, 0, i] for i in range(ceil(sum(lengths) / capacity))]
    pieces = []
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            sequence for sequence in sequences if sequence[1] - neg_length <= capacity
        ]
        target = (
            min(candidates)
            if candidates
            else min(sequences, key=lambda s: (s[1], s[0], s[2]))
        )
        length = min(-neg_length, capacity - target[1])
        if length < -neg_length:
            pending.append((neg_length + length, doc_index, start + length))
        pieces.append(Piece(doc_index, start, length, target[2], target[1]))
        target[:2] = target[0] + cost_model(length), target[1] + length
    return pieces


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_plan_sequences_matches_greedy_reference(lengths, capacity):
    cost_model = CostModel(quadratic=0.25)
    assert plan_sequences(lengths, capacity, cost_model) == reference_packing_plan(
        lengths, capacity, cost_model
    )


def test_quadratic_cost_assigns_document_to_fuller_sequence():
    def get_last_sequence(quadratic: float) -> int:
        return plan_sequences([7, 4, 4, 2], 10, CostModel(quadratic=quadratic))[
            -1
        ].sequence

    assert (get_last_sequence(0), get_last_sequence(1)) == (0, 1)


def test_per_word_tokenization_matches_full_text_tokenization(definition, monkeypatch):
    monkeypatch.setattr(memo, "MAX_STRINGS", 4000)
    word_tokenizer = WordTokenizer(definition)
    reference_tokenizer = Tokenizer.from_str(definition)
    texts = ["".join(Random(i).choices(FRAGMENTS, k=i % 30)) for i in range(3000)]
    for batch in (texts[:1000], texts, texts[:50], [""]):
        token_ids, offsets = word_tokenizer.encode(pa.array(batch))
        actual = [row.tolist() for row in np.split(token_ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json").read_text())


def test_packs_every_token_exactly_once_without_gaps(spark, definition):
    texts = [row[1] for row in edge_case_documents()]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    options = {"capacity": 256, "pool_bytes": 50_000}
    packed_df = pack_documents(docs_df, tokenizer_path, **options)
    assert physical_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.toPandas()
    reference_tokenizer = Tokenizer.from_str(definition)
    assert set(pieces.doc_id) == set(range(len(texts)))
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        expected_ids = [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            2,
        ]
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == expected_ids
        assert doc_pieces.start.equals(doc_pieces.length.cumsum() - doc_pieces.length)
        assert set(doc_pieces.doc_tokens) == {len(expected_ids)}
    end_offsets = (
        pieces.sort_values("offset").groupby("sequence_id").length.cumsum().sort_index()
    )
    assert (
        end_offsets.equals(pieces.offset + pieces.length) and end_offsets.max() == 256
    )
    assert pieces.length.sum() >= 0.98 * 256 * pieces.sequence_id.nunique()
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(5), tokenizer_path, **options)
    ) == collect_sorted_rows(packed_df)


def test_heavily_duplicated_row_is_packed_in_bounded_batches(spark):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [(1, generate_text(1))] * 400)
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), pool_bytes=10_000
    ).toPandas()
    docs_per_batch = (pieces.start == 0).groupby(pieces.sequence_id // 2**32).sum()
    assert docs_per_batch.sum() == 400 and docs_per_batch.max() <= 45
