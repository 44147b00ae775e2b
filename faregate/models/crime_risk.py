"""Predict the probability that a reported crime occurs near a station on a given day.

A logistic regression is trained on historical data, with the weekday, the station's ridership and
its past report rate as features. The report rate is always computed from the other six weekdays to
avoid target leakage.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sequence,
    stack,
    weekday,
)

from faregate.functions.clock import between, timestamp_ntz_literal
from faregate.operators.records import feed_records, sum_ridership_by
from faregate.operators.spatial import station_positions
from faregate.reports.crime import read_reports_and_stations, station_reports
from faregate.schemas import STATION
from faregate.sources.scratch import materialize
from faregate.sources.tables import read_table


def score_risk(
    records: DataFrame,
    reports: DataFrame,
    stations: DataFrame,
    train_start: date,
    start: date,
    end: date,
) -> DataFrame:
    """Predict a `probability` for each station with coordinates and each date in `[start, end)`.

    Training uses only events that occurred and were reported before `start`. `had_report` holds
    the observed outcome.
    """
    if not train_start < start < end:
        raise ValueError("the learning and the scoring period must each hold a date")
    day = col("service_date")
    occurred_at = col("occurred_at")
    reports_in_range = reports.filter(between(occurred_at, train_start, end))
    report_days = materialize(
        station_reports(reports_in_range, stations, "reported_at")
        .groupBy(STATION, occurred_at.cast("date").alias("service_date"))
        .agg(F.min("reported_at").alias("known_at"))
    )
    train_report_days = report_days.filter(
        (day < start) & (col("known_at") < timestamp_ntz_literal(start))
    )
    ridership = sum_ridership_by(
        records.filter(col("hour_start") < timestamp_ntz_literal(start)), STATION
    )
    station_ridership = (
        station_positions(stations).select(STATION).join(ridership, STATION, "left")
    )
    history = materialize(
        _build_weekday_history(station_ridership, train_report_days, train_start, start)
    )
    first_weekday_date = lit(start) + pmod(col("weekday") - start.weekday(), 7)
    weekday_dates = sequence(
        first_weekday_date, lit(end + timedelta(7)), expr("INTERVAL 7 DAYS")
    )
    return (
        history.withColumn("probability", _fit_probability(history))
        .select(STATION, explode(weekday_dates).alias("service_date"), "probability")
        .filter(day < end)
        .join(report_days, [STATION, "service_date"], "left")
        .select(
            STATION, day, col("known_at").isNotNull().alias("had_report"), "probability"
        )
    )


def _build_weekday_history(
    station_ridership: DataFrame, report_days: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute total days (`dates`), report days (`hits`) and features (`inputs`) per station and weekday."""
    n_days = (end - start).days
    weekday_counts = Counter((start + timedelta(n)).weekday() for n in range(n_days))
    weekdays = posexplode(lit([weekday_counts[n] for n in range(7)])).alias(
        "weekday", "dates"
    )
    positive_counts = report_days.groupBy(
        STATION, weekday("service_date").alias("weekday")
    ).agg(count("*").alias("hits"))
    other_positives = F.sum("hits").over(Window.partitionBy(STATION)) - col("hits")
    other_negatives = n_days - col("dates") - other_positives
    features = array(
        log((other_positives + 0.5) / (other_negatives + 0.5)),
        log1p("total_ridership"),
        *((col("weekday") == n).cast("double") for n in range(1, 7)),
    )
    return (
        station_ridership.select("*", weekdays)
        .join(positive_counts, [STATION, "weekday"], "left")
        .fillna(0)
        .select(STATION, "weekday", "dates", "hits", features.alias("inputs"))
    )


def _fit_probability(history: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Each station and weekday contributes a positive and a negative row, weighted by day count.
    """
    if history.isEmpty():
        return lit(0.0)
    outcomes = stack(lit(2), lit(1), "hits", lit(0), col("dates") - col("hits"))
    training = history.select(
        array_to_vector("inputs").alias("features"), outcomes.alias("label", "weight")
    ).filter(col("weight") > 0)
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = regression.fit(training)
    # `model.transform` would serialize the session into tasks, which fails once it has used `observe`.
    terms = (
        float(coef) * col("inputs")[i] for i, coef in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def crime_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2024, 1, 1),
    start: date = date(2024, 4, 1),
    end: date = date(2024, 5, 1),
) -> DataFrame:
    """Return each station's daily probability of a nearby crime report and the observed outcome.

    The scoring period defaults to one month.
    """
    records = feed_records(read_table(spark, data_dir, "fare_counts"), train_start.year)
    return score_risk(
        records, *read_reports_and_stations(spark, data_dir), train_start, start, end
    )
