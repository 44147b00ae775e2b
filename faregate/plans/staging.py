"""Line-level staging views: each raw line's fields, parsed timestamp and validation outcome."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, size, substring, when

from faregate.functions.text import clean_fields
from faregate.functions.timestamps import YEAR, from_epoch_seconds, within_years
from faregate.operators.validation import (
    Outcome,
    classify,
    has_outcome,
    is_header,
    with_parsed_time,
)
from faregate.schemas import DEFAULT_YEAR, RAW_FIELDS
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_raw_lines

# Timestamps are displayed only if both the raw year and the year after rollover are in this range.
_DISPLAY_YEAR_RANGE = (1900, 9999)


def stage_fields(lines: DataFrame) -> DataFrame:
    """Return each line's `field_count` and twelve cleaned fields, padding short lines with nulls."""
    fields = lines.filter(~is_header()).withColumn("fields", clean_fields(col("line")))
    field_cols = (get("fields", i).alias(name) for i, name in enumerate(RAW_FIELDS))
    return fields.select("line_id", size("fields").alias("field_count"), *field_cols)


def stage_times(lines: DataFrame) -> DataFrame:
    """Return each line's `parsable` flag, `parsed` time and `timestamp` truncated to the hour."""
    seconds = col("seconds")
    raw_year = col("time_parts")[YEAR].cast("int")
    in_range = raw_year.between(*_DISPLAY_YEAR_RANGE) & within_years(
        seconds, *_DISPLAY_YEAR_RANGE
    )
    times = with_parsed_time(lines).select(
        "line_id",
        seconds.isNotNull().alias("parsable"),
        when(in_range, from_epoch_seconds(seconds).cast("string")).alias("parsed"),
    )
    return times.withColumn(
        "timestamp", concat(substring("parsed", 1, 13), lit(":00:00"))
    )


def quarantine(
    lines: DataFrame, output_dir: str, years: Collection[int] = (DEFAULT_YEAR,)
) -> DataFrame:
    """Write each line's validation outcome to Parquet, partitioned by outcome, and read it back.

    Rejected lines keep their raw text for inspection; the text is null for valid lines.
    """
    rejected_text = when(~has_outcome(Outcome.VALID_RECORDS), col("line")).alias("line")
    outcomes = classify(lines, years).select(
        "line_id", "file_name", rejected_text, "outcome"
    )
    outcomes.write.partitionBy("outcome").parquet(str(output_dir))
    return lines.sparkSession.read.schema(outcomes.schema).parquet(str(output_dir))


def split_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into twelve named, unquoted string fields without validating them."""
    return stage_fields(read_raw_lines(spark, data_dir))


def parse_transit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's timestamp leniently, without filtering by year."""
    return stage_times(read_raw_lines(spark, data_dir))


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected raw lines, and return the outcome of every line."""
    output_dir = f"{create_scratch_folder(spark, 'quarantine')}/outcomes"
    return quarantine(read_raw_lines(spark, data_dir), output_dir).drop("line")
