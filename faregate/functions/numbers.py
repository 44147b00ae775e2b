"""Numeric column expressions and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, col(col_name))))


def most_frequent(value: Column, count: Column) -> Column:
    """Return the group's non-null `value` with the highest `count`, taking the smallest on ties."""
    sort_key = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
