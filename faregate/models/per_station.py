"""Per-station models, fitted for all stations at once with aggregations and window functions."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    log,
    sqrt,
    struct,
    when,
)

from faregate.functions.clock import is_weekend
from faregate.operators.records import clean_fare_counts, station_daily_totals
from faregate.reports.weather import read_weather_days
from faregate.schemas import STATION

# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def detect_level_shifts(
    daily_totals: DataFrame, min_segment_days: int = 14
) -> DataFrame:
    """Find each station's change point that minimizes squared error around the two segment means.

    This is equivalent to maximizing the between-segment variance, which cumulative sums give for
    all candidate splits at once.
    """
    station_window = Window.partitionBy(STATION)
    preceding_window = station_window.orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        "days_before": count("*").over(preceding_window),
        "riders_before": F.sum("day_ridership").over(preceding_window),
        "all_days": count("*").over(station_window),
        "all_riders": F.sum("day_ridership").over(station_window),
    }
    days_before, riders_before, total_days, total_riders = map(col, sums)
    days_after = total_days - days_before
    # Use integer arithmetic for the imbalance so that tied splits compare as equal.
    imbalance = riders_before * total_days - total_riders * days_before
    split = struct(
        (-F.pow(imbalance, 2) / (days_before * days_after)).alias("cost"),
        col("service_date").alias("shift_date"),
        (riders_before / days_before).alias("mean_before"),
        ((total_riders - riders_before) / days_after).alias("mean_after"),
    )
    return (
        daily_totals.withColumns(sums)
        .filter(least(days_before, days_after) >= min_segment_days)
        .groupBy(STATION)
        .agg(F.min(split).alias("best"))
        .select(STATION, "best.shift_date", "best.mean_before", "best.mean_after")
        .withColumn("shift_ratio", col("mean_after") / col("mean_before"))
    )


def fit_weather_regressions(weather_days: DataFrame, min_days: int = 28) -> DataFrame:
    """Fit a per-station OLS regression of log ridership on weekend, rain and temperature.

    A single aggregation computes the covariances, and Cramer's rule solves the three normal
    equations. The coefficients are null when the predictors are collinear.
    """
    variables = {
        "weekend": is_weekend(col("service_date")).cast("double"),
        "rain": col("max_precipitation_mm"),
        "temperature": col("max_temperature_c"),
        "log_riders": log("day_ridership"),
    }
    *predictors, response = variables
    moments = (
        weather_days.withColumns(variables)
        .dropna(subset=predictors)
        .groupBy(STATION)
        .agg(
            count("*").cast("int").alias("days_used"),
            *(avg(name).alias(name) for name in variables),
            *(
                covar_pop(a, b).alias(_covariance_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(col("days_used") >= min_days)
    )

    def determinant(columns: Sequence[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [col(_covariance_name(row, column)) for column in columns]
            for row in predictors
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    covariance_det = determinant(predictors)
    divisor = when(
        covariance_det
        > _COLLINEARITY_TOLERANCE * prod(map(_variance_or_null, predictors)),
        covariance_det,
    )
    slopes = {
        f"b_{name}": determinant([response if p == name else p for p in predictors])
        / divisor
        for name in predictors
    }
    intercept = col(response) - sum(col(f"b_{name}") * col(name) for name in predictors)
    return moments.withColumns(slopes).select(
        STATION, "days_used", intercept.alias("intercept"), *slopes
    )


def _variance_or_null(name: str) -> Column:
    """Return a predictor's variance, or null if the predictor is constant up to rounding error."""
    variance = col(_covariance_name(name, name))
    return when(sqrt(variance) > _COLLINEARITY_TOLERANCE * F.abs(col(name)), variance)


def _covariance_name(a: str, b: str) -> str:
    return "_with_".join(sorted((a, b)))


def ridership_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest level shift in each station's daily ridership."""
    return detect_level_shifts(station_daily_totals(clean_fare_counts(spark, data_dir)))


def weather_response_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of weekends, rain and temperature on each station's daily ridership."""
    return fit_weather_regressions(read_weather_days(spark, data_dir))
