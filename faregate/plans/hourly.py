"""Stage two: aggregate cleaned text into totals per hour, station and payment method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from faregate.operators.cleaned_text import (
    TOTAL_FIELDS,
    aggregate_cleaned_lines,
    format_total_line,
)
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_table
from faregate.sources.text import (
    sort_for_output,
    read_numbered_lines,
    read_part_files,
    write_lines,
)


def write_hourly(cleaned_lines: DataFrame, folder: str, ordered: bool = False) -> None:
    """Aggregate cleaned lines and write `timestamp,station,payment,total` lines.

    With `ordered`, output is sorted bytewise by the pipe-delimited key, so station 10 precedes 1.
    """
    totals_df = aggregate_cleaned_lines(cleaned_lines).select(
        "key", format_total_line()
    )
    write_lines(sort_for_output(totals_df, "key") if ordered else totals_df, folder)


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the output of `write_hourly` into columns. None of its fields can contain a comma."""
    fields_df = read_part_files(spark, folder).select(
        split("line", ",").alias("fields")
    )
    totals_df = fields_df.select(
        [col("fields")[i].alias(name) for i, name in enumerate(TOTAL_FIELDS)]
    )
    return totals_df.withColumn("total_ridership", col("total_ridership").cast("long"))


def station_hourly_from_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored cleaned lines per hour, station and payment method into a text folder."""
    folder = f"{create_scratch_folder(spark, 'hourly')}/station_hourly"
    write_hourly(read_table(spark, data_dir, "cleaned_lines"), folder)
    return read_hourly(spark, folder)


def hourly_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly totals in key order, and return each with its position in the files."""
    folder = f"{create_scratch_folder(spark, 'export')}/station_hourly"
    write_hourly(read_table(spark, data_dir, "cleaned_lines"), folder, ordered=True)
    return read_numbered_lines(spark, folder).selectExpr("line_id AS position", "line")
