"""Text format for cleaned records: `timestamp,station,payment,fare class,ridership`.

The format has no quoting, and totals are grouped by a pipe-delimited key of the first three fields.
A comma inside a label therefore shifts the fields, and a pipe truncates or shifts the key.
Downstream consumers of the text output depend on these exact totals, so the text jobs preserve this
behaviour. The typed jobs (`faregate.operators.records`) treat neither character as a delimiter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, get, split

from faregate.functions.text import join_with_commas, parse_strict_int
from faregate.operators.projection import with_columns_no_pushdown
from faregate.operators.records import sum_ridership_by
from faregate.schemas import RECORD_COLUMNS, STATION

TOTAL_FIELDS = ("timestamp", STATION, "payment_method", "total_ridership")


def format_record_line() -> Column:
    """Format a cleaned record as a comma-separated `line`."""
    return join_with_commas(*RECORD_COLUMNS).alias("line")


def format_total_line() -> Column:
    """Format a row from `aggregate_cleaned_lines` as a comma-separated `line`."""
    return join_with_commas(*TOTAL_FIELDS).alias("line")


def split_cleaned_line() -> Column:
    """Split `line` on commas, keeping anything after the fifth field as a single sixth field."""
    return split("line", ",", len(RECORD_COLUMNS) + 1)


def with_key_and_count(lines: DataFrame) -> DataFrame:
    """Add `fields`, the pipe-delimited `key`, and `ridership` if the fifth field is an integer."""
    return with_columns_no_pushdown(
        lines.withColumn("fields", split_cleaned_line()),
        key=concat_ws("|", *(get("fields", i) for i in range(3))),
        ridership=parse_strict_int(get("fields", 4)),
    )


def is_key_complete() -> Column:
    """Check whether `key` has at least three parts, ignoring trailing empty ones."""
    return col("key").rlike(r"\A[^|]*\|[^|]*\|+[^|]")


def aggregate_cleaned_lines(lines: DataFrame) -> DataFrame:
    """Sum the ridership of cleaned lines by key, returning `key` and `TOTAL_FIELDS`.

    Malformed lines are skipped. Duplicate lines and zero or negative counts are included.
    """
    valid_lines = with_key_and_count(lines).filter(
        col("ridership").isNotNull() & is_key_complete()
    )
    totals = sum_ridership_by(valid_lines, "key").withColumn(
        "pieces", split("key", r"\|", 4)
    )
    key_columns = (
        col("pieces")[i].alias(name) for i, name in enumerate(TOTAL_FIELDS[:3])
    )
    return totals.select("key", *key_columns, "total_ridership")
