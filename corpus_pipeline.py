"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input data directory.
The first four stages only filter rows and preserve the input schema; see each operator for how it
handles nulls, empty text and duplicate rows. Empty input produces empty output.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from faregate.llm.corpus import read_corpus_table
from faregate.llm.exact_dedup import drop_exact_duplicates
from faregate.llm.near_dedup import drop_near_duplicates
from faregate.llm.quality import drop_low_quality
from faregate.llm.queries import pack_with_checksums, load_toxicity_examples
from faregate.llm.toxicity import drop_toxic
from faregate.sources.scratch import materialize, materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents. Examples come from the unfiltered table, which the labels reference."""
    return drop_toxic(docs, load_toxicity_examples(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the sequence segments with their ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage reads its input from Parquet on shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in filter_stages:
            # Release each stage's materialized input as soon as its output is written.
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(stage(spark, docs, data_dir), spark)
                )
        return materialize(final_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    session = SparkSession.builder.appName("faregate corpus pipeline").getOrCreate()
    run(session, args.data_dir).write.parquet(args.output)
