"""Parsing and validation rules for raw export lines.

Every transformation takes a DataFrame with a string column `line` and passes its other columns
through. None of them shuffles, so they also work on streaming DataFrames.
"""

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    size,
    substring_index,
    when,
)

from faregate.functions.clock import from_epoch_hour
from faregate.functions.text import (
    clean_field,
    is_missing,
    extract_fields,
    parse_strict_int,
)
from faregate.functions.timestamps import (
    in_any_year,
    to_lenient_epoch_seconds,
    extract_timestamp_parts,
)
from faregate.operators.projection import with_columns_no_pushdown
from faregate.schemas import (
    DEFAULT_YEAR,
    LABEL_COLUMNS,
    RAW_FIELDS,
    RECORD_COLUMNS,
    STATION,
)


class Outcome(StrEnum):
    """Validation outcomes for a line, named as they appear in the quality report."""

    VALID_RECORDS = "VALID_RECORDS"
    FILTERED_WRONG_YEAR = "FILTERED_WRONG_YEAR"
    INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
    INVALID_STATION_ID = "INVALID_STATION_ID"
    INVALID_RIDERSHIP = "INVALID_RIDERSHIP"
    NULL_PAYMENT_METHOD = "NULL_PAYMENT_METHOD"
    NULL_FARE_CLASS_CATEGORY = "NULL_FARE_CLASS_CATEGORY"


# Rules in evaluation order. The first rule that a line violates determines its outcome.
RULE_OUTCOMES = {
    "bad_timestamp": Outcome.INVALID_TIMESTAMP,
    "wrong_year": Outcome.FILTERED_WRONG_YEAR,
    "bad_station": Outcome.INVALID_STATION_ID,
    "bad_ridership": Outcome.INVALID_RIDERSHIP,
    "bad_payment": Outcome.NULL_PAYMENT_METHOD,
    "bad_fare_class": Outcome.NULL_FARE_CLASS_CATEGORY,
}

# The columns that `with_parsed_fields` extracts, mapped to their field indexes in the line.
_LABEL_INDEXES = {name: RAW_FIELDS.index(name) for name in LABEL_COLUMNS}
_LABEL_INDEXES["count_text"] = RAW_FIELDS.index("ridership")


def is_header() -> Column:
    """Check whether `line` is a header. Headers may appear anywhere in a file and are never counted."""
    return col("line").startswith(RAW_FIELDS[0])


def has_outcome(outcome: Outcome) -> Column:
    """Check whether a classified line has the given `outcome`."""
    return col("outcome") == outcome.value


def time_text() -> Column:
    """Return the cleaned first field of `line`. Timestamps have no commas, so no split is needed."""
    return clean_field(substring_index("line", ",", 1))


def with_parsed_time(lines: DataFrame) -> DataFrame:
    """Drop headers and add `time_parts` and `seconds`, both null if the timestamp is unparseable."""
    return (
        lines.filter(~is_header())
        .withColumn("time_text", time_text())
        .withColumn("time_parts", extract_timestamp_parts(col("time_text")))
        .withColumn("seconds", to_lenient_epoch_seconds(col("time_parts")))
    )


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add `complete` (twelve fields or more), the three labels, `count_text` and `ridership`."""
    cleaned_fields = {
        name: clean_field(get("picked", index))
        for name, index in _LABEL_INDEXES.items()
    }
    return (
        lines.withColumn(
            "picked",
            extract_fields(col("line"), _LABEL_INDEXES.values(), len(RAW_FIELDS)),
        )
        .withColumns({"complete": size("picked") == len(RAW_FIELDS), **cleaned_fields})
        .withColumn("ridership", parse_strict_int(col("count_text")))
    )


def rule_violation_flags(years: Collection[int]) -> dict[str, Column]:
    """Return a non-null flag per rule, for use after `with_parsed_time` and `with_parsed_fields`."""
    seconds = col("seconds")
    ridership = col("ridership")
    return {
        "bad_timestamp": ~col("complete") | seconds.isNull(),
        "wrong_year": seconds.isNotNull() & ~in_any_year(seconds, years),
        "bad_station": is_missing(col(STATION)),
        "bad_ridership": ridership.isNull() | (ridership <= 0),
        "bad_payment": is_missing(col("payment_method")),
        "bad_fare_class": is_missing(col("fare_class_category")),
    }


def with_outcome(
    parsed_df: DataFrame, passthrough_cols: Collection[str], years: Collection[int]
) -> DataFrame:
    """Select `passthrough_cols`, `outcome` and the five record columns (null for invalid lines)."""
    violations = rule_violation_flags(years)
    violation_outcomes = [
        when(violations[rule], outcome.value) for rule, outcome in RULE_OUTCOMES.items()
    ]
    outcome = coalesce(*violation_outcomes, lit(Outcome.VALID_RECORDS.value))
    values = {name: col(name) for name in RECORD_COLUMNS}
    values["hour_start"] = from_epoch_hour(floor(col("seconds") / 3600))
    is_valid = has_outcome(Outcome.VALID_RECORDS)
    record_cols = (when(is_valid, value).alias(name) for name, value in values.items())
    return with_columns_no_pushdown(parsed_df, outcome=outcome).select(
        *passthrough_cols, "outcome", *record_cols
    )


def classify(lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)) -> DataFrame:
    """Return each non-header line with its `outcome` and, if valid, its parsed record."""
    return with_outcome(
        with_parsed_fields(with_parsed_time(lines)), lines.columns, years
    )


def filter_valid_lines(
    lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)
) -> DataFrame:
    """Return the valid lines, including duplicates, with their parsed records.

    No rejection reason is needed here, so lines from other years are dropped before field parsing.
    """
    timestamped_df = with_columns_no_pushdown(
        with_parsed_time(lines), wanted=in_any_year(col("seconds"), years)
    )
    classified_df = with_outcome(
        with_parsed_fields(timestamped_df.filter("wanted")), lines.columns, years
    )
    return classified_df.filter(has_outcome(Outcome.VALID_RECORDS)).drop("outcome")
