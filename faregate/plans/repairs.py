"""Data repairs beyond strict validation: value formats, label variants and missing station data."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

from faregate.functions.clock import EPOCH, seconds_between, timestamp_ntz_literal
from faregate.functions.geo import position
from faregate.functions.numbers import most_frequent
from faregate.functions.text import (
    clean_field,
    is_missing,
    normalize_label,
    split_fields,
    parse_strict_int,
    null_if_missing,
)
from faregate.functions.timestamps import parse_iso_timestamp
from faregate.operators.projection import with_columns_no_pushdown
from faregate.operators.records import feed_records, hourly_totals, with_hour_as_text
from faregate.operators.validation import (
    Outcome,
    has_outcome,
    with_parsed_fields,
    with_outcome,
    with_parsed_time,
)
from faregate.schemas import DEFAULT_YEAR, RECORD_COLUMNS, STATION
from faregate.sources.tables import read_raw_lines, read_table

_STATION_DETAILS = ("station_complex", "borough", "position")


def recover(lines: DataFrame, years: Collection[int] = (DEFAULT_YEAR,)) -> DataFrame:
    """Recover records rejected only for an ISO timestamp or a count like `1,234` or `5.0`."""
    first_field = when(col("seconds").isNull(), split_fields(col("line"))[0])
    candidates = with_columns_no_pushdown(
        with_parsed_fields(with_parsed_time(lines)).withColumn(
            "first_field", first_field
        ),
        repaired_time=parse_iso_timestamp(clean_field(col("first_field"))),
        repaired_count=when(
            col("ridership").isNull(), _normalize_count(col("count_text"))
        ),
    )
    time = col("repaired_time")
    count = col("repaired_count")
    flags = {"fixed_timestamp": time.isNotNull(), "fixed_ridership": count.isNotNull()}
    values = {
        "seconds": coalesce(
            "seconds", seconds_between(timestamp_ntz_literal(EPOCH), time)
        ),
        "ridership": coalesce("ridership", parse_strict_int(count)),
    }
    repaired = candidates.filter(time.isNotNull() | count.isNotNull()).withColumns(
        flags | values
    )
    classified = with_outcome(repaired, ["line_id", *flags], years)
    recovered = classified.filter(has_outcome(Outcome.VALID_RECORDS))
    return with_hour_as_text(recovered.select("line_id", *RECORD_COLUMNS, *flags))


def _normalize_count(count: Column) -> Column:
    """Strip thousands separators or an all-zero fraction; return null if the count has neither."""
    has_separators = count.rlike(r"\A[0-9]{1,3}(?:,[0-9]{3})++\z")
    has_zero_fraction = count.rlike(r"\A[0-9]+\.0+\z")
    return when(
        has_separators | has_zero_fraction,
        replace(substring_index(count, ".", 1), lit(",")),
    )


def normalize_records(fare_counts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return feed records with normalized payment method and fare class labels.

    A row resent with a different spelling is deduplicated, whereas the strict rules count it twice.
    Labels are normalized before validation, so a whitespace-padded `null` also counts as missing.
    """
    labels = {
        name: normalize_label(col(name))
        for name in ("payment_method", "fare_class_category")
    }
    return feed_records(fare_counts.withColumns(labels), year)


def backfill_stations(stations: DataFrame, fare_counts: DataFrame) -> DataFrame:
    """Return all stations in the station list or feed, backfilling missing details from the feed.

    Existing names, boroughs and positions are preserved. Missing ones take the station's most
    frequent value in the feed, and `filled_in` lists the backfilled fields.
    """
    listed = stations.select(STATION, struct(*_valid_detail_columns()).alias("list"))
    details = {name: coalesce(f"list.{name}", name) for name in _STATION_DETAILS}
    backfilled_fields = [
        when(col(f"list.{name}").isNull() & col(name).isNotNull(), name)
        for name in details
    ]
    return listed.join(_most_frequent_details(fare_counts), STATION, "full").select(
        STATION,
        details["station_complex"].alias("station_complex"),
        details["borough"].alias("borough"),
        details["position"]["latitude"].alias("latitude"),
        details["position"]["longitude"].alias("longitude"),
        col("list").isNotNull().alias("listed"),
        concat_ws(",", *backfilled_fields).alias("filled_in"),
    )


def _valid_detail_columns() -> list[Column]:
    text_cols = [
        null_if_missing(col(name)).alias(name)
        for name in ("station_complex", "borough")
    ]
    return [*text_cols, position()]


def _most_frequent_details(fare_counts: DataFrame) -> DataFrame:
    """Return the most frequent valid name, borough and position for each station in the feed."""
    return (
        fare_counts.filter(~is_missing(col(STATION)))
        .groupBy(STATION, "station_complex", "borough", "latitude", "longitude")
        .count()
        .select(STATION, *_valid_detail_columns(), "count")
        .groupingSets(
            [[STATION, name] for name in _STATION_DETAILS], STATION, *_STATION_DETAILS
        )
        .agg(F.sum("count").alias("count"))
        .groupBy(STATION)
        .agg(
            *(
                most_frequent(col(name), col("count")).alias(name)
                for name in _STATION_DETAILS
            )
        )
    )


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from raw lines that were rejected only for their value formats."""
    return recover(read_raw_lines(spark, data_dir))


def harmonized_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's hourly totals after normalizing label case and whitespace."""
    return hourly_totals(normalize_records(read_table(spark, data_dir, "fare_counts")))


def completed_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station list with missing stations and details backfilled from the feed."""
    stations = read_table(spark, data_dir, "station_complexes")
    return backfill_stations(stations, read_table(spark, data_dir, "fare_counts"))
