"""Toxicity scoring with k-nearest neighbours by TF-IDF cosine similarity.

The examples are a bounded sample of the labelled texts, so their index can be sent to every task
and the corpus is never shuffled. Document frequencies are computed over the whole corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    count_if,
    crc32,
    desc,
    explode_outer,
    xxhash64,
)

from faregate.llm.batches import apply_text_udf, iter_text_slices
from faregate.llm.corpus import text_or_empty
from faregate.llm.inverted_index import SparseRows
from faregate.llm.minhash import SKETCH_SCHEMA, LSHForest
from faregate.llm.voting import (
    KnnClassifier,
    compute_g_statistic,
    fit_platt_scaling,
    probability,
)
from faregate.llm.words import TokenizedTexts, sizes_to_bounds
from faregate.sources.scratch import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 2048
NEIGHBOURS = 10
THRESHOLD = 0.3

_TERM_COUNTS_SCHEMA = "ARRAY<STRUCT<term: BIGINT, count: BIGINT>>"
_PREDICTION_SCHEMA = (
    "score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, toxic: INT, cosine: DOUBLE>>"
)


@dataclass(frozen=True)
class Examples:
    """Labelled examples as term counts over `vocabulary`, deterministically ordered by text hash."""

    doc_ids: np.ndarray
    labels: np.ndarray
    counts: SparseRows
    vocabulary: pa.Array


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% evaluation holdout. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Examples:
    """Collect training examples from `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Samples up to `max_examples` by id hash and selects the `max_terms` terms most associated with
    the toxic class. Other label values and null ids are ignored. Exact duplicates become one example,
    which is toxic if any of them is labelled toxic. Near-duplicates with the same label are also
    deduplicated; otherwise all of their terms would appear correlated with that label.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    toxic = F.max("toxic").cast("int").alias("toxic")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(materialize(sampled_labels)), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").cast("bigint").alias("doc_id"), toxic)
        .withColumn("order", xxhash64("text"))
    )
    # Limit again, since many texts sharing one id could otherwise exceed `max_examples`.
    deduplicated = materialize(
        _deduplicate_examples(texts).orderBy("order").limit(max_examples)
    )
    texts = texts.join(broadcast(deduplicated), "order")
    vocabulary = _select_discriminative_terms(texts, max_terms)
    table = (
        texts.withColumn("text", _term_counts_column(vocabulary))
        .toArrow()
        .sort_by("order")
    )
    counts = _to_sparse_rows(table["text"].combine_chunks())
    return Examples(
        table["doc_id"].to_numpy(), table["toxic"].to_numpy(), counts, vocabulary
    )


def score_toxicity(
    docs: DataFrame, examples: Examples, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each row's `doc_id`, toxicity probability (`score`) and nearest neighbours (`evidence`).

    Scores depend only on the full text, so duplicate rows get the same score and other columns are
    ignored. A text that shares no discriminative term with any example, such as a null or empty
    one, has no evidence and gets the baseline score of examples without neighbours. With no
    examples, all texts score below 0.02. Similarity ties are broken by the smaller text hash.
    """
    term_counts = materialize(
        docs.select("doc_id", _term_counts_column(examples.vocabulary).alias("counts"))
    )
    score_udf = arrow_udf(
        _build_scorer(term_counts, col("counts"), examples, neighbours),
        _PREDICTION_SCHEMA,
    )
    return term_counts.select("doc_id", score_udf("counts").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame,
    examples: Examples,
    threshold: float = THRESHOLD,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Scans the texts twice."""
    vocabulary = examples.vocabulary
    scorer = _build_scorer(docs, _term_counts_column(vocabulary), examples, neighbours)
    prediction = apply_text_udf(
        "text",
        lambda texts: scorer(_count_terms(vocabulary, texts)),
        _PREDICTION_SCHEMA,
    )
    return docs.filter(prediction["score"] < threshold)


def _explode_once(array_col: str) -> Column:
    """Explode an array column. Plain `explode` would evaluate each array twice to skip empty ones."""
    return explode_outer(array_col)


def _deduplicate_examples(texts: DataFrame) -> DataFrame:
    """Return the `order` of each text that ranks first for its class in all of its MinHash buckets."""
    forest = LSHForest()
    sketched = texts.withColumn(
        "sketch", apply_text_udf("text", forest.sketch, SKETCH_SCHEMA)
    )
    buckets = sketched.select(
        "order", "toxic", _explode_once("sketch.labels").alias("label")
    )
    first_per_bucket = buckets.groupBy("label", "toxic").agg(
        F.min("order").alias("order")
    )
    return (
        first_per_bucket.groupBy("order")
        .count()
        .filter(col("count") == forest.trees)
        .select("order")
    )


def _select_discriminative_terms(texts: DataFrame, max_terms: int) -> pa.Array:
    n_examples, n_positive = texts.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for text_slice in iter_text_slices(
                    batch["text"].filter(batch["toxic"].to_numpy() == label)
                ):
                    terms, _ = TokenizedTexts.terms(text_slice).counted()
                    doc_freq = np.bincount(terms.codes)
                    yield pa.record_batch(
                        [terms.distinct, doc_freq, doc_freq * label], list(columns)
                    )

    @arrow_udf("double")
    def g_statistic_udf(pos_freq: pa.Array, doc_freq: pa.Array) -> pa.Array:
        return pa.array(
            compute_g_statistic(
                pos_freq.to_numpy(), doc_freq.to_numpy(), n_positive, n_examples
            )
        )

    columns = {"term": "STRING", "texts": "BIGINT", "hits": "BIGINT"}
    ranked = (
        texts.select("text", "toxic")
        .mapInArrow(count_doc_frequencies, ", ".join(map(" ".join, columns.items())))
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("texts").alias("texts"))
        .filter(col("hits") > 1)
        .select("term", g_statistic_udf("hits", "texts").alias("lean"))
        .orderBy(desc("lean"), "term")
    )
    return pa.array(
        [row.term for row in ranked.take(max_terms) if row.lean > 0], pa.string()
    )


def _term_counts_column(vocabulary: pa.Array) -> Column:
    return apply_text_udf(
        "text", partial(_count_terms, vocabulary), _TERM_COUNTS_SCHEMA
    )


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.ListArray:
    terms, counts = TokenizedTexts.terms(texts).within(vocabulary).counted()
    entries = pa.StructArray.from_arrays([terms.codes, counts], ["term", "count"])
    return pa.ListArray.from_arrays(terms.bounds.astype(np.int32), entries)


def _to_sparse_rows(counts: pa.ListArray) -> SparseRows:
    terms, values = (field.to_numpy() for field in counts.flatten().flatten())
    return SparseRows(terms, values, sizes_to_bounds(counts.value_lengths().to_numpy()))


def _compute_idf(corpus: DataFrame, counts: Column, n_terms: int) -> np.ndarray:
    """Compute each term's smoothed IDF. A sentinel term added to every text gives the corpus size."""
    terms = corpus.select(array_append(counts["term"], n_terms).alias("terms"))
    doc_freq = np.zeros(n_terms + 1)
    for term, count in (
        terms.select(_explode_once("terms")).groupBy("col").count().collect()
    ):
        doc_freq[term] = count
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _build_scorer(
    corpus: DataFrame, counts: Column, examples: Examples, neighbours: int
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps term counts to predictions, using IDF weights from `corpus`."""
    idf = _compute_idf(corpus, counts, len(examples.vocabulary))
    classifier = KnnClassifier.of(examples.counts, examples.labels, idf, neighbours)
    weights = fit_platt_scaling(examples.counts, examples.labels, idf, neighbours)
    doc_ids = examples.doc_ids

    def score_batch(batch: pa.Array) -> pa.Array:
        features, matches = classifier.vote(_to_sparse_rows(batch))
        evidence_fields = (
            doc_ids[matches.terms],
            classifier.labels[matches.terms],
            matches.values,
        )
        entries = pa.StructArray.from_arrays(
            evidence_fields, ["doc_id", "toxic", "cosine"]
        )
        evidence = pa.ListArray.from_arrays(matches.bounds.astype(np.int32), entries)
        scores = probability(weights, features)
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    return score_batch
