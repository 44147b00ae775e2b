"""Compact the text output of overlapping cleaning runs into one typed, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_distinct, get, size

from faregate.functions.clock import in_year
from faregate.functions.text import parse_strict_int
from faregate.functions.timestamps import parse_hour_timestamp
from faregate.operators.cleaned_text import split_cleaned_line
from faregate.operators.projection import with_columns_no_pushdown
from faregate.schemas import DEFAULT_YEAR, RECORD_COLUMNS
from faregate.sources.parquet import DEFAULT_PERIOD, PartitionPeriod, write_table
from faregate.sources.scratch import create_scratch_folder
from faregate.sources.tables import read_table


def compact(
    cleaned_lines: DataFrame,
    base: str,
    year: int = DEFAULT_YEAR,
    period: PartitionPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Write the deduplicated records to `base/records`, and return the written table.

    Each record includes its number of occurrences (`copies`) and of source files (`files`). Lines
    that are malformed or outside `year` are written unchanged to `base/quarantine`.
    """
    flagged_df = _with_validity_flag(cleaned_lines, year)
    flagged_df.filter(~col("sound")).select(*cleaned_lines.columns).write.parquet(
        f"{base}/quarantine"
    )
    records_df = (
        flagged_df.filter("sound")
        .groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("copies"), count_distinct("file_name").alias("files"))
    )
    return write_table(records_df, f"{base}/records", "hour_start", period)


def _with_validity_flag(cleaned_lines: DataFrame, year: int) -> DataFrame:
    record_cols = {name: get("fields", i) for i, name in enumerate(RECORD_COLUMNS)}
    record_cols["hour_start"] = parse_hour_timestamp(record_cols["hour_start"])
    record_cols["ridership"] = parse_strict_int(record_cols["ridership"])
    is_valid = (
        (size("fields") == len(RECORD_COLUMNS))
        & ~array_contains("fields", "")
        & in_year(col("hour_start"), year)
        & (col("ridership") > 0)
    )
    parsed_df = cleaned_lines.withColumn("fields", split_cleaned_line()).withColumns(
        record_cols
    )
    return with_columns_no_pushdown(parsed_df, sound=is_valid.eqNullSafe(True))


def compact_cleaned_lines(
    spark: SparkSession, data_dir: str, period: PartitionPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compact the stored cleaned lines into a typed, deduplicated table."""
    cleaned_lines = read_table(spark, data_dir, "cleaned_lines")
    return compact(
        cleaned_lines, create_scratch_folder(spark, "compact"), period=period
    )
