"""Validation metrics: counts of accepted and rejected raw lines, by reason and by file."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    xxhash64,
)

from faregate.operators.projection import with_columns_no_pushdown
from faregate.operators.ranking import top_n_per_group
from faregate.operators.validation import (
    Outcome,
    rule_violation_flags,
    classify,
    has_outcome,
    is_header,
    with_parsed_fields,
    with_parsed_time,
)
from faregate.schemas import DEFAULT_YEAR
from faregate.sources.scratch import materialize
from faregate.sources.tables import read_raw_lines

TOTAL_RECORDS = "TOTAL_RECORDS"


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Return the eight quality counters as (`counter`, `value`) rows, including zeros.

    Uses an aggregation instead of accumulators, so task retries cannot double-count.
    """
    return classified.agg(*_counter_aggregates()).unpivot(
        [], [TOTAL_RECORDS, *Outcome], "counter", "value"
    )


def quality_counters(
    lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)
) -> dict[str, int]:
    """Collect the eight quality counters for raw lines into a dict keyed by name."""
    return dict(count_outcomes(classify(lines, years)).collect())


def format_counters(counters: Mapping[str, int]) -> str:
    """Format each counter as a `name: value` line."""
    return "\n".join(f"{name}: {value}" for name, value in counters.items())


def outcomes_by_file(
    lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)
) -> DataFrame:
    """Compute the header count, quality counters and reject rate for each file."""
    # Headers pass through as empty lines, so that the same scan can count them.
    header = col("header")
    header_exprs = {
        "header": is_header(),
        "line": when(is_header(), "").otherwise(col("line")),
    }
    file_counts = (
        classify(lines.withColumns(header_exprs), years)
        .withColumn("outcome", when(~header, col("outcome")))
        .groupBy("file_name")
        .agg(count_if(header).alias("header_lines"), *_counter_aggregates())
    )
    total = col("total_records")
    invalid_count = total - col("valid_records") - col("filtered_wrong_year")
    renamed = file_counts.toDF(*(name.lower() for name in file_counts.columns))
    return renamed.withColumn("reject_rate", try_divide(invalid_count, total))


def _counter_aggregates() -> list[Column]:
    outcome_counts = (
        count_if(has_outcome(outcome)).alias(outcome) for outcome in Outcome
    )
    return [count("outcome").alias(TOTAL_RECORDS), *outcome_counts]


def count_rule_combinations(
    lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)
) -> DataFrame:
    """Count complete lines by the full set of rules they violate, not just the first."""
    rules = rule_violation_flags(years)
    parsed = with_columns_no_pushdown(
        with_parsed_fields(with_parsed_time(lines)), judged=col("complete"), **rules
    )
    return parsed.filter("judged").groupBy(*rules).agg(count("*").alias("line_count"))


def sample_by_outcome(
    lines: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` lines per outcome, with each outcome's line count.

    Selects the lines with the lowest id hashes, so the sample is independent of row order.
    Only ids are ranked; the text is joined back afterwards for the sampled lines.
    """
    outcomes = materialize(classify(lines).select("line_id", "outcome"))
    counts = outcomes.groupBy("outcome").agg(count("*").alias("outcome_lines"))
    sort_keys = [xxhash64(lit(seed), "line_id"), col("line_id")]
    sampled_ids = top_n_per_group(outcomes, ["outcome"], sort_keys, sample_size).join(
        counts, "outcome"
    )
    # Safe to broadcast: at most `sample_size` rows for each of the seven outcomes.
    sampled_lines = lines.join(broadcast(sampled_ids), "line_id")
    return sampled_lines.select("line_id", "outcome", "line", "outcome_lines")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines read, accepted, and rejected for each reason."""
    return count_outcomes(classify(read_raw_lines(spark, data_dir)))


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality counters per input file, to trace rejected lines to their source exports."""
    return outcomes_by_file(read_raw_lines(spark, data_dir))


def rule_failure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which validation rules fail together on the same raw lines."""
    return count_rule_combinations(read_raw_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of raw lines, stratified by outcome, for manual review."""
    return sample_by_outcome(read_raw_lines(spark, data_dir))
