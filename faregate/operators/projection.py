"""A projection that blocks predicate pushdown so its expressions are evaluated once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without downstream filters re-evaluating them.

    Spark pushes a filter through a regular projection by inlining a column's expression at every
    reference, which would parse a line dozens of times. Columns produced by a single-row generator
    are not inlined, and the generator still supports whole-stage code generation.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))
