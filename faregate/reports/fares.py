"""Ridership shares by payment method, fare class and transfers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from faregate.functions.clock import month_label
from faregate.functions.numbers import sum_where
from faregate.operators.groups import with_group_values
from faregate.operators.records import (
    clean_fare_counts,
    service_month,
    sum_ridership_by,
    filter_valid_counts,
)
from faregate.operators.statements import get_latest_count_updates, select_count_updates
from faregate.schemas import DEFAULT_YEAR, STATION
from faregate.sources.tables import read_table


def payment_shares(records: DataFrame) -> DataFrame:
    """Compute each payment method's share per station and week, and its previous week's share."""

    def lag_one_week(value: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("week_start")
        is_consecutive = lag("week_start").over(window) == date_sub("week_start", 7)
        return when(is_consecutive, lag(value).over(window))

    ridership = col("total_ridership")
    week = trunc(col("hour_start").cast("date"), "week").alias("week_start")
    method_totals = sum_ridership_by(records, STATION, week, "payment_method")
    weekly_totals = (
        method_totals.groupBy(STATION, "week_start")
        .agg(F.sum(ridership).alias("week_total"))
        .withColumn("previous_week_total", lag_one_week(col("week_total"), STATION))
    )
    previous_ridership = coalesce(
        lag_one_week(ridership, STATION, "payment_method"), lit(0)
    )
    return (
        method_totals.withColumn("previous_riders", previous_ridership)
        .join(weekly_totals, [STATION, "week_start"])
        .select(
            *method_totals.columns,
            (ridership / col("week_total")).alias("share"),
            (col("previous_riders") / col("previous_week_total")).alias(
                "previous_share"
            ),
        )
    )


def fare_class_shares(records: DataFrame) -> DataFrame:
    """Compute each fare class's monthly station share, network share and their ratio (lift)."""
    ridership = col("total_ridership")
    class_total = col("class_total")
    month_class_key = ["month", "fare_class_category"]
    totals = sum_ridership_by(records, service_month(), STATION, "fare_class_category")
    network_totals = (
        totals.groupBy(*month_class_key)
        .agg(F.sum(ridership).alias("class_total"))
        .transform(with_group_values, ["month"], network_total=F.sum(class_total))
    )
    return (
        with_group_values(totals, ["month", STATION], station_total=F.sum(ridership))
        .join(network_totals, month_class_key)
        .select(
            month_label(col("month")).alias("month"),
            STATION,
            "fare_class_category",
            ridership,
            (ridership / col("station_total")).alias("share"),
            (class_total / col("network_total")).alias("network_share"),
        )
        .withColumn("lift", col("share") / col("network_share"))
    )


def transfer_shares(fare_counts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute the transfer share per station and month from the latest version of each count.

    Rows whose transfers are null, negative or above ridership are excluded and counted separately.
    """
    is_valid = col("transfers").between(0, col("ridership"))
    return (
        filter_valid_counts(
            get_latest_count_updates(select_count_updates(fare_counts, "transfers")),
            year,
        )
        .groupBy(STATION, service_month())
        .agg(
            sum_where(is_valid, "ridership").alias("total_ridership"),
            sum_where(is_valid, "transfers").alias("transfers"),
            (count("*") - count_if(is_valid)).alias("unusable_counts"),
        )
        .withColumn("month", month_label(col("month")))
        .withColumn("transfer_share", try_divide("transfers", "total_ridership"))
    )


def payment_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week payment method shares for each station."""
    return payment_shares(clean_fare_counts(spark, data_dir))


def fare_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's fare class distribution with the whole network's."""
    return fare_class_shares(clean_fare_counts(spark, data_dir))


def transfer_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's transfer share from the feed, since cleaning drops `transfers`."""
    return transfer_shares(read_table(spark, data_dir, "fare_counts"))
