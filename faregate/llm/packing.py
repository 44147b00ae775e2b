"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a sequence holding one long document costs more than one
holding many short ones, and each training step waits for its most expensive sequence. Documents are
therefore assigned longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from faregate.llm.batches import WorkerCachedValue, configure_arrow_batch_size
from faregate.llm.corpus import text_or_empty
from faregate.llm.tokenizer import WordTokenizer
from faregate.llm.words import sizes_to_bounds

CAPACITY = 4096
END_OF_DOCUMENT = 2

# A pool of this size fills about 270 sequences and wastes less than one sequence of capacity.
BYTES_PER_POOL = 4 << 20

# Per-row overhead, which bounds a pool's row count even when texts are empty.
_BYTES_PER_ROW = 32
_PIECES_SCHEMA = """doc_id BIGINT, start BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT,
    doc_tokens BIGINT, cost DOUBLE, ids BINARY"""


@dataclass(frozen=True)
class CostModel:
    """Models the cost of `n` tokens that attend to each other as `linear * n + quadratic * n^2`.

    A transformer layer of hidden size `h` takes `24 n h^2 + 4 n^2 h` FLOPs. Defaults use h = 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, num_tokens):
        return num_tokens * (self.linear + self.quadratic * num_tokens)


class Piece(NamedTuple):
    """A span of `length` tokens at `start` in `document`, placed at `offset` in `sequence`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def plan_sequences(
    lengths: list[int], capacity: int, cost: CostModel = CostModel()
) -> list[Piece]:
    """Assign documents of the given `lengths` to the minimum number of sequences.

    A document is split only if it fits in no sequence. It then fills the sequence with the most
    free capacity, and the remainder is requeued like any other document.
    """
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapify(pending)
    # Sequences move from `by_cost` to `by_tokens` when a document does not fit, until one does.
    by_cost = [(0.0, 0, sequence) for sequence in range(ceil(sum(lengths) / capacity))]
    by_tokens, pieces = [], []
    while pending:
        neg_length, document, start = heappop(pending)
        length = -neg_length
        while by_tokens and by_tokens[0][0] + length <= capacity:
            used, total_cost, sequence = heappop(by_tokens)
            heappush(by_cost, (total_cost, used, sequence))
        while by_cost and by_cost[0][1] + length > capacity:
            total_cost, used, sequence = heappop(by_cost)
            heappush(by_tokens, (used, total_cost, sequence))
        if by_cost:
            total_cost, used, sequence = heappop(by_cost)
        else:
            used, total_cost, sequence = heappop(by_tokens)
            heappush(
                pending, (capacity - used - length, document, start + capacity - used)
            )
            length = capacity - used
        pieces.append(Piece(document, start, length, sequence, used))
        heappush(by_cost, (total_cost + cost(length), used + length, sequence))
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    eod_token_id: int = END_OF_DOCUMENT,
    cost: CostModel = CostModel(),
    pool_bytes: int = BYTES_PER_POOL,
) -> DataFrame:
    """Tokenize each text, append `eod_token_id`, and pack the token ids into sequences.

    Returns one row per piece: `doc_id`, the document's total `doc_tokens`, the piece's `start` and
    `length` in the document, its `sequence_id` and `offset` in that sequence, its `cost`, and its
    `ids` as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    Rows are hash-partitioned into pools by id and text, which mixes sources and is the only
    shuffle. The result is independent of input order and partitioning. A null or blank text yields
    only `eod_token_id`. All rows are packed, including duplicates and rows with a null id. Ties in
    length are broken by hash. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    build_tokenizer = partial(
        WordTokenizer, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenizer = WorkerCachedValue(docs.sparkSession, build_tokenizer)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("hash")
        ids, bounds = tokenizer.get().encode(pool["text"].combine_chunks())
        ids, lengths = (
            np.insert(ids, bounds[1:], eod_token_id).astype("<u4"),
            np.diff(bounds) + 1,
        )
        pieces = Piece(*np.array(plan_sequences(lengths.tolist(), capacity, cost)).T)
        starts = sizes_to_bounds(lengths)[pieces.document] + pieces.start
        group_id = key[1].as_py() * num_pools + key[0].as_py()
        columns = {
            "doc_id": pool["doc_id"].take(pieces.document),
            "start": pieces.start,
            "length": pieces.length,
            "sequence_id": (group_id << 32) + pieces.sequence,
            "offset": pieces.offset,
            "doc_tokens": lengths[pieces.document],
            "cost": cost(pieces.length.astype(float)),
            "ids": [
                ids[start : start + n].tobytes()
                for start, n in zip(starts, pieces.length)
            ],
        }
        return pa.table(columns)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    row_bytes = octet_length("text").cast("bigint") + _BYTES_PER_ROW
    num_pools = ceil((texts.agg(F.sum(row_bytes)).first()[0] or 1) / pool_bytes)
    # Split skewed pools (e.g. from a heavily duplicated row) into parts that are packed separately.
    window = (
        Window.partitionBy("pool")
        .orderBy("hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        texts.withColumn("hash", xxhash64("doc_id", "text"))
        .withColumn("pool", pmod("hash", lit(num_pools)))
        .withColumn(
            "part", floor(zeroifnull(F.sum(row_bytes).over(window)) / (2 * pool_bytes))
        )
        .groupBy("pool", "part")
        .applyInArrow(pack_pool, _PIECES_SCHEMA)
    )
