"""Pre-ingestion checks on raw files: field profiling, resend detection and cardinality estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from faregate.functions.clock import month_label, month_start
from faregate.functions.numbers import most_frequent, zero_if_null, sum_where
from faregate.functions.text import (
    clean_field,
    sha256_digest,
    split_fields,
    null_if_missing,
)
from faregate.operators.validation import is_header, filter_valid_lines
from faregate.schemas import RAW_FIELDS, RECORD_COLUMNS, STATION
from faregate.sources.tables import read_raw_lines, read_table

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute each field's present, null-like and distinct counts, maximum length and mode."""
    fields = F.slice(split_fields(col("line")), 1, len(RAW_FIELDS))
    value, count = col("value"), col("count")
    value_counts = (
        lines.filter(~is_header())
        .select(posexplode(fields).alias("field_index", "field"))
        .withColumn("text", clean_field(col("field")))
        .groupBy("field_index", null_if_missing(col("text")).alias("value"))
        .count()
    )
    # Add a null-count placeholder per field so that fields absent from every line still appear.
    field_indices = lines.sparkSession.range(len(RAW_FIELDS), numPartitions=1)
    placeholders = field_indices.select(col("id").cast("int").alias("field_index"))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_index")
        .agg(
            zero_if_null(F.sum(count)).alias("present"),
            sum_where(value.isNull(), "count").alias("null_like"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
        )
    )


def compute_file_overlap(lines: DataFrame, resend_threshold_pct: int = 80) -> DataFrame:
    """Count each file's distinct lines already seen in earlier files and find their main source.

    Each line is attributed to the first file that contained it, avoiding pairwise file comparisons.
    """
    occurrences = (
        lines.filter((col("line") != "") & ~is_header())
        .groupBy(sha256_digest("line").alias("digest"), "file_name")
        .agg(F.min(struct("landed_at", "line_id")).alias("arrival"))
    )
    first_occurrences = (
        occurrences.groupBy("digest")
        .agg(
            F.min(struct("arrival", "file_name")).alias("first"),
            F.count("*").alias("files"),
        )
        .filter(col("files") > 1)
    )
    source_file = when(col("arrival") != col("first.arrival"), col("first.file_name"))
    file_stats = (
        occurrences.join(first_occurrences, "digest", "left")
        .groupBy("file_name", source_file.alias("source"))
        .count()
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("distinct_lines"),
            sum_where(col("source").isNotNull(), "count").alias("seen_before"),
            most_frequent(col("source"), col("count")).alias("main_source"),
        )
    )
    is_resend = col("seen_before") * 100 >= col("distinct_lines") * resend_threshold_pct
    return file_stats.withColumn("is_resend", is_resend)


def estimate_distinct_records(lines: DataFrame) -> DataFrame:
    """Estimate distinct records and station-hours per month and overall (`all`) in one pass.

    Only fixed-size HLL sketches are shuffled; the yearly estimate merges the monthly sketches.
    """
    hashes = {
        "approx_records": xxhash64(*RECORD_COLUMNS),
        "approx_station_hours": xxhash64(STATION, "hour_start"),
    }
    sketches = (
        hll_sketch_agg(expr, _SKETCH_BITS).alias(name) for name, expr in hashes.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes
    )
    return (
        filter_valid_lines(lines)
        .groupBy(month_start(col("hour_start")).alias("month"))
        .agg(F.count("*").alias("valid_lines"), *sketches)
        .withColumn("period", explode(array(month_label(col("month")), lit("all"))))
        .groupBy("period")
        .agg(F.sum("valid_lines").alias("valid_lines"), *estimates)
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twelve raw fields across all lines, including invalid ones."""
    return profile_fields(read_raw_lines(spark, data_dir))


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files fully or partially duplicate earlier deliveries."""
    return compute_file_overlap(read_table(spark, data_dir, "ridership_lines"))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct records and station-hours in the raw lines without deduplicating them."""
    return estimate_distinct_records(read_raw_lines(spark, data_dir))
