"""Stage one: validate and deduplicate raw export lines into a folder of hour-level records."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, shiftright, size, xxhash64

from faregate.audits.outcomes import TOTAL_RECORDS, format_counters
from faregate.functions.numbers import zero_if_null, sum_where
from faregate.operators.cleaned_text import split_cleaned_line, format_record_line
from faregate.operators.records import line_records, with_hour_as_text
from faregate.operators.validation import (
    Outcome,
    classify,
    has_outcome,
    is_header,
    filter_valid_lines,
)
from faregate.schemas import DEFAULT_YEAR, LABEL_COLUMNS, RECORD_COLUMNS
from faregate.sources.files import StoragePath
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_raw_lines
from faregate.sources.text import (
    sort_for_output,
    read_numbered_lines,
    read_part_files,
    write_lines,
)

log = logging.getLogger(__name__)

# The last file written to a cleaned folder. Holds the quality counters and the input fingerprint.
REPORT_FILE = "_report.json"


def write_cleaned(
    lines: DataFrame,
    folder: str,
    years: Collection[int] = (DEFAULT_YEAR,),
    ordered: bool = False,
) -> dict[str, int]:
    """Write the deduplicated records from raw `lines` as text, and return the quality counters.

    Both share one scan and one shuffle: rejected lines are aggregated to one count per outcome
    alongside the records. With `ordered`, a second shuffle sorts the output globally in byte order.
    The counts are summed in the final stage, where Spark counts each task once regardless of
    retries, so the counters stay exact when executors are lost.
    """
    grouped_lines = classify(lines, years).groupBy("outcome", format_record_line())
    counts_df = grouped_lines.agg(count("*").alias("count"), _checksum())
    observation = Observation()
    observed_df = (
        sort_for_output(counts_df, "line") if ordered else counts_df
    ).observe(
        observation,
        zero_if_null(F.sum("checksum")).alias("checksum"),
        *(
            sum_where(has_outcome(outcome), "count").alias(outcome)
            for outcome in Outcome
        ),
    )
    write_lines(observed_df.filter(has_outcome(Outcome.VALID_RECORDS)), folder)
    metrics = observation.get
    outcome_counts = {
        outcome.value: metrics.get(outcome.value, 0) for outcome in Outcome
    }
    counters = {TOTAL_RECORDS: sum(outcome_counts.values()), **outcome_counts}
    fingerprint = _build_fingerprint(
        counters[TOTAL_RECORDS], metrics.get("checksum", 0), years, ordered
    )
    report = {"counters": counters, "origin": fingerprint}
    (StoragePath(lines.sparkSession, folder) / REPORT_FILE).write_json(report)
    log.info("cleaned records written to %s\n%s", folder, format_counters(counters))
    return counters


def compute_input_fingerprint(
    lines: DataFrame, years: Collection[int], ordered: bool
) -> dict:
    """Compute the `origin` fingerprint of `write_cleaned` by scanning `lines` without parsing them."""
    line_count, checksum = (
        lines.filter(~is_header()).agg(count("*"), _checksum()).first()
    )
    return _build_fingerprint(line_count, checksum or 0, years, ordered)


def _build_fingerprint(
    lines: int, checksum: int, years: Collection[int], ordered: bool
) -> dict:
    return {
        "lines": lines,
        "checksum": checksum,
        "years": sorted(set(years)),
        "ordered": ordered,
    }


def _checksum() -> Column:
    """Return an order-independent checksum of raw lines, overflow-safe up to eight trillion lines."""
    return F.sum(shiftright(xxhash64("line"), 43)).alias("checksum")


def export_sorted_records(
    lines: DataFrame, folder: str, years: Collection[int] = (DEFAULT_YEAR,)
) -> None:
    """Write the deduplicated cleaned lines in global byte order, without quality counters."""
    cleaned_df = (
        filter_valid_lines(lines, years).select(format_record_line()).distinct()
    )
    write_lines(sort_for_output(cleaned_df, "line"), folder)


def clean_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines into a text folder, and return the deduplicated records."""
    lines = read_raw_lines(spark, data_dir)
    folder = f"{create_scratch_folder(spark, 'clean')}/cleaned"
    write_cleaned(lines, folder)
    # The output is unquoted, so records with a comma in a label must be reparsed from the raw lines.
    reparsed_df = with_hour_as_text(
        line_records(lines).filter(concat(*LABEL_COLUMNS).contains(","))
    )
    fields = col("fields")
    stored_df = read_part_files(spark, folder).select(
        split_cleaned_line().alias("fields")
    )
    typed_cols = (
        fields[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(reparsed_df.dtypes)
    )
    return (
        stored_df.filter(size(fields) == len(RECORD_COLUMNS))
        .select(*typed_cols)
        .union(reparsed_df)
    )


def cleaned_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned lines in byte order, and return each with its position in the files."""
    folder = f"{create_scratch_folder(spark, 'export')}/cleaned"
    export_sorted_records(read_raw_lines(spark, data_dir), folder)
    return read_numbered_lines(spark, folder).selectExpr("line_id AS position", "line")
