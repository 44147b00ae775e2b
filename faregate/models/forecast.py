"""Daily ridership forecasts per station from calendar and weather features.

    log ridership = station's weekday or weekend level + station's recent drift + shared effects

The shared effects of rain, temperature and day of week come from a pooled regression over all
stations, since no single station has enough rainy days to estimate them. Levels are medians and
outliers are excluded or clipped, making the fit robust to holidays and partial outages.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_diff,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    weekday,
    when,
)

from faregate.functions.clock import is_weekend
from faregate.functions.numbers import finite_or_null, zero_if_null
from faregate.operators.records import clean_fare_counts, station_daily_totals
from faregate.reports.weather import placed_observations, with_borough
from faregate.schemas import STATION
from faregate.sources.scratch import materialize
from faregate.sources.tables import read_table

# Outlier threshold: a day this far from the median log ridership is treated as a holiday or outage.
_ORDINARY_DEVIATION = 0.5

# Clip shared effects to this magnitude so a faulty weather reading cannot cause extreme forecasts.
_MAX_EFFECT = 2.0

_DRIFT_HALF_LIFE_DAYS = 7


def forecast_days(
    daily_totals: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    start: date,
    end: date,
    min_training_days: int = 28,
) -> DataFrame:
    """Train on dates before `start` and forecast from `start` (inclusive) to `end` (exclusive).

    Each row includes actual ridership and a `baseline`, the station's mean for that day of week.
    """
    day = col("service_date")
    train_ridership = col("known")
    station_window = Window.partitionBy(STATION)
    day_type_window = Window.partitionBy(STATION, "weekend")
    weather_days, weather_features = _with_weather(
        daily_totals.filter(day < end), stations, observations
    )
    weekday_indicators = {
        f"weekday_{n}": (weekday(day) == n).cast("double") for n in range(7)
    }
    features = [*weather_features, *weekday_indicators]

    def centre_feature(name: str) -> Column:
        return zero_if_null(
            col(name) - avg(when(day < start, col(name))).over(day_type_window)
        )

    # Avoid target leakage: the model only trains on `known`, which is null from `start` onwards.
    features_df = materialize(
        weather_days.withColumns(weekday_indicators)
        .withColumn("weekend", is_weekend(day))
        .withColumn("known", when(day < start, col("day_ridership")))
        .select(
            *daily_totals.columns,
            "weekend",
            train_ridership,
            (
                log(train_ridership)
                - median(log(train_ridership)).over(day_type_window)
            ).alias("deviation"),
            *(centre_feature(name).alias(name) for name in features),
        )
    )
    effect = col("effect")
    level = col("level")
    base_level = col("norm")
    age_days = date_diff(
        F.max(when(train_ridership.isNotNull(), day)).over(station_window), day
    )
    recency_weight = when(
        train_ridership.isNotNull(), F.pow(0.5, age_days / _DRIFT_HALF_LIFE_DAYS)
    )
    weighted_residual = col("recency") * _clip(level - base_level, _ORDINARY_DEVIATION)
    drift = F.sum(weighted_residual).over(station_window) / F.sum("recency").over(
        station_window
    )
    weekday_mean = avg(train_ridership).over(Window.partitionBy(STATION, weekday(day)))
    return (
        features_df.withColumn(
            "effect", _clip(_fit_shared_effects(features_df, features), _MAX_EFFECT)
        )
        .withColumn("level", log(train_ridership) - effect)
        .withColumns(
            {
                "recency": recency_weight,
                "training_days": count(train_ridership).over(station_window),
            }
        )
        .filter(col("training_days") >= min_training_days)
        .withColumn(
            "norm",
            coalesce(
                median(level).over(day_type_window), avg(level).over(station_window)
            ),
        )
        .select(
            STATION,
            day,
            col("day_ridership").alias("actual_ridership"),
            coalesce(weekday_mean, avg(train_ridership).over(station_window)).alias(
                "baseline"
            ),
            exp(base_level + drift + effect).alias("predicted_ridership"),
        )
        .filter(day >= start)
    )


def _with_weather(
    daily_totals: DataFrame, stations: DataFrame, observations: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Join daily borough weather, falling back to the citywide average.

    Return the enriched DataFrame and the names of the weather feature columns.
    """
    aggregates = {
        "peak_rain": F.max(finite_or_null("precipitation_mm")),
        "mean_rain": avg(finite_or_null("precipitation_mm")),
        "temperature": avg(finite_or_null("temperature_c")),
    }
    borough_weather = (
        placed_observations(observations)
        .groupBy("borough", col("observed_at").cast("date").alias("service_date"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    city_weather = borough_weather.groupBy("service_date").agg(
        *(avg(n).alias(f"city_{n}") for n in aggregates)
    )
    weather_days = (
        with_borough(daily_totals, stations)
        .join(borough_weather, ["borough", "service_date"], "left")
        .join(city_weather, "service_date", "left")
        .withColumns({name: coalesce(name, f"city_{name}") for name in aggregates})
    )
    return weather_days, list(aggregates)


def _fit_shared_effects(features_df: DataFrame, features: list[str]) -> Column:
    """Fit the effect of the centred `features` on log ridership and return it as an expression."""
    inliers = features_df.filter(F.abs("deviation") < _ORDINARY_DEVIATION)
    if inliers.filter(col("deviation") != 0).isEmpty():
        return lit(0.0)
    # The weekday indicators are collinear; light regularization makes their coefficients unique.
    model = LinearRegression(labelCol="deviation", regParam=1e-4, solver="normal").fit(
        inliers.select("deviation", array_to_vector(array(*features)).alias("features"))
    )
    return sum(
        float(slope) * col(name) for slope, name in zip(model.coefficients, features)
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def daily_ridership_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 4, 1),
    end: date = date(2024, 5, 1),
) -> DataFrame:
    """Return predicted and actual daily ridership per station, for one month by default."""
    return forecast_days(
        station_daily_totals(clean_fare_counts(spark, data_dir)),
        read_table(spark, data_dir, "station_complexes"),
        read_table(spark, data_dir, "weather_observations"),
        start,
        end,
    )
