"""Queries that run each operator on its full table, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    get,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from faregate.llm.bpe import BytePairCodec
from faregate.llm.corpus import read_corpus_table
from faregate.llm.exact_dedup import mark_exact_duplicates, normalize_whitespace
from faregate.llm.licences import scan_licences
from faregate.llm.line_dedup import remove_boilerplate_lines
from faregate.llm.main_text import extract_main_text
from faregate.llm.near_dedup import mark_near_duplicates
from faregate.llm.packing import pack_documents
from faregate.llm.quality import assess_quality
from faregate.llm.tokenizer import resolve_tokenizer_path
from faregate.llm.toxicity import (
    THRESHOLD,
    Examples,
    collect_examples,
    is_held_out,
    score_toxicity,
)
from faregate.llm.url_filter import ALLOW, BLOCK, apply_url_rules

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

# The crawl's URL policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signal counts, quality probability and filter result."""
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"signals.{name}" for name in signal_names),
        "base_failed",
        "kept",
        "probability",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    digest = sha2(normalize_whitespace(), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    marked = mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "class_id", "n_links", "class_size", "kept")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding navigation, ads, comments and markup."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rule_array).alias("host", "path", "verdict"))
    classified = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack `docs` into training sequences and add a checksum of each chunk's `ids`."""
    chunks = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    placement_cols = "doc_tokens", "sequence_id", "offset"
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, *placement_cols, "cost", "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def load_toxicity_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Load the labelled training examples, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return collect_examples(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its nearest examples as evidence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, load_toxicity_examples(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned = remove_boilerplate_lines(read_corpus_table(spark, data_dir, "documents"))
    removed_count = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return cleaned.select("doc_id", "text", removed_count, "removed_lines")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all matching passages."""
    scanned = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    best_match = get("licences", 0)
    return scanned.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "licences",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", codec.round_trip("text").alias("tokens"))
    return encoded.select("doc_id", "tokens.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        document_quality,
        exact_copies,
        near_copies,
        page_main_texts,
        url_verdicts,
        packed_sequences,
        toxicity_scores,
        texts_without_boilerplate,
        document_licences,
        byte_pair_round_trip,
    )
}
