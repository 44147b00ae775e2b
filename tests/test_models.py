"""Test the models against brute-force results, their invariants and held-out days."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sin

from faregate.models.crime_risk import crime_risk_model
from faregate.models.forecast import daily_ridership_forecast
from faregate.models.panel import fit_fixed_effects_slope, impute_days
from faregate.models.per_station import (
    detect_level_shifts,
    weather_response_by_station,
    fit_weather_regressions,
)
from faregate.models.rhythms import (
    cluster_profiles,
    similar_stations,
    station_profile_clusters,
    build_station_profiles,
)
from faregate.schemas import STATION
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_df,
    collect_sorted_rows,
    write_tables,
)

STATION_DAY_SCHEMA = (
    "station_complex_id STRING, service_date DATE, day_ridership BIGINT"
)
PROFILE_SCHEMA = "station_complex_id STRING, profile ARRAY<DOUBLE>"
APRIL = datetime(2024, 4, 1)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(int(offset))


def compute_reference_profiles(data_dir: str, by_day_type: bool) -> pd.DataFrame:
    hourly_pdf = run_reference_query("station_hour_totals", data_dir).to_pandas()
    times = hourly_pdf.hour_start.dt
    slots = times.hour + 24 * (by_day_type & (times.weekday >= 5))
    riders = hourly_pdf.pivot_table(
        "total_ridership", STATION, slots, "sum", fill_value=0
    )
    riders = riders[times.date.groupby(hourly_pdf[STATION]).nunique() >= 28]
    return riders.div(riders.sum(axis=1), axis=0)


@pytest.fixture(scope="module")
def other_april_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables with counts altered and crime reports removed from April onwards."""
    rows = generate_edge_case_rows()
    rows["fare_counts"] = [
        (
            (*row[:7], 1, *row[8:])
            if row[0] and row[0] >= APRIL and (row[7] or 0) > 0
            else row
        )
        for row in rows["fare_counts"]
    ]
    rows["crime_reports"] = [row for row in rows["crime_reports"] if row[2] < APRIL]
    return write_tables(tmp_path_factory.mktemp("other_april"), **rows)


def test_imputed_days_match_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(1)
    observed = rng.random((12, 20)) < 0.6
    observed[:, [0, -1]], observed[:, 7] = True, False
    riders = (
        rng.integers(1, 10 ** rng.integers(1, 8, (12, 1)), observed.shape) * observed
    )
    date_factors = np.ones(20)
    for _ in range(20_000):
        station_factors = riders.sum(axis=1) / (observed @ date_factors)
        date_factors = riders.sum(axis=0) / np.maximum(
            station_factors @ observed, 1e-300
        )

    daily_df = make_df(
        spark,
        STATION_DAY_SCHEMA,
        [(f"{s:02}", day(d), riders[s, d]) for s, d in np.argwhere(observed)],
    )
    assert collect_sorted_rows(impute_days(daily_df)) == [
        (
            f"{s:02}",
            day(d),
            None if d == 7 else pytest.approx(station_factors[s] * date_factors[d]),
        )
        for s, d in np.argwhere(~observed)
    ]


def test_imputes_only_dates_in_same_connected_component_as_station(spark):
    observed = {"a": {0: 10, 3: 20}, "b": {0: 1, 1: 3}, "alone": {2: 50}}
    rows = [
        (s, day(d), riders)
        for s, series in observed.items()
        for d, riders in series.items()
    ]
    imputed = collect_sorted_rows(impute_days(make_df(spark, STATION_DAY_SCHEMA, rows)))
    assert imputed == [("a", day(1), pytest.approx(30)), ("a", day(2), None)]


@pytest.mark.parametrize("x", ["0", "id % 5 * 0.1", "id % 5 + id div 5"])
def test_slope_is_null_when_regressor_is_collinear_with_fixed_effects(spark, x):
    daily_df = spark.range(3, 40).selectExpr(
        "id",
        f"string(id % 5) AS {STATION}",
        "date'2024-01-01' + int(id div 5) AS service_date",
    )
    assert collect_sorted_rows(
        fit_fixed_effects_slope(daily_df, expr(x), sin("id"))
    ) == [(None, 37, 5, 8)]


def test_weather_coefficients_match_least_squares(spark, awkward_dir):
    daily_pdf = run_reference_query("station_day_weather", awkward_dir).to_pandas()
    daily_pdf = daily_pdf.dropna(subset=["max_precipitation_mm", "max_temperature_c"])
    daily_pdf = daily_pdf.assign(
        one=1, weekend=pd.to_datetime(daily_pdf.service_date).dt.weekday >= 5
    )
    expected = []
    for station, station_pdf in daily_pdf.groupby(STATION):
        design_matrix = station_pdf[
            ["one", "weekend", "max_precipitation_mm", "max_temperature_c"]
        ].astype(float)
        coefficients = np.linalg.lstsq(
            design_matrix, np.log(station_pdf.day_ridership)
        )[0]
        expected.append((station, len(station_pdf), *map(pytest.approx, coefficients)))
    actual = collect_sorted_rows(weather_response_by_station(spark, awkward_dir))
    assert actual and actual == [row for row in expected if row[1] >= 28]


def test_collinear_weather_gives_null_coefficients(spark):
    rain = {f"steady {tenths:02}": [tenths / 10] * 30 for tenths in range(40)}
    rain["with the heat"] = [0.3 * n + 1 for n in range(30)]
    rows = [
        (s, day(n), 10 + n % 3, mm[n], n / 7)
        for s, mm in rain.items()
        for n in range(30)
    ]
    daily_df = make_df(
        spark,
        f"{STATION_DAY_SCHEMA}, max_precipitation_mm DOUBLE, max_temperature_c DOUBLE",
        rows,
    )
    coefficients_df = fit_weather_regressions(daily_df.repartition(9, "service_date"))
    assert collect_sorted_rows(coefficients_df) == [
        (station, 30, *[None] * 4) for station in rain
    ]


def test_level_shift_ties_resolve_to_earliest_split(spark):
    series = {"flat": [7] * 40, "short": [1] * 27, "step": [10] * 20 + [30] * 15}
    rows = [
        (s, day(2 * n), riders)
        for s, counts in series.items()
        for n, riders in enumerate(counts)
    ]
    shifts = collect_sorted_rows(
        detect_level_shifts(make_df(spark, STATION_DAY_SCHEMA, rows))
    )
    assert shifts == [("flat", day(28), 7, 7, 1), ("step", day(40), 10, 30, 3)]


def test_profiles_count_distinct_dates_across_hours_months_and_years(spark):
    dates_by_station = {
        "one month": [day(n) for n in range(3, 31)],
        "month starts": [date(2022 + n // 12, n % 12 + 1, 1) for n in range(28)],
        "one short": [day(n) for n in range(20, 47)],
    }
    rows = [
        (
            station,
            datetime(service_date.year, service_date.month, service_date.day, hour),
            2**31 - 1,
        )
        for station, dates in dates_by_station.items()
        for service_date in dates
        for hour in (0, 2, 2, 2)
    ]
    records_df = make_df(
        spark, f"{STATION} STRING, hour_start TIMESTAMP_NTZ, ridership INT", rows
    )
    profiles_df = build_station_profiles(
        records_df.repartition(5), F.hour("hour_start"), 3
    )
    assert collect_sorted_rows(profiles_df) == [
        ("month starts", [0.25, 0, 0.75]),
        ("one month", [0.25, 0, 0.75]),
    ]


def test_similar_stations_match_brute_force(spark, awkward_dir):
    profiles = compute_reference_profiles(awkward_dir, by_day_type=True)
    expected = []
    for station, profile in profiles.iterrows():
        nearest = (
            ((profiles.drop(station) - profile) ** 2).sum(axis=1).pow(0.5).nsmallest(5)
        )
        for rank, (neighbour, distance) in enumerate(nearest.items(), 1):
            expected.append((station, rank, neighbour, pytest.approx(distance)))
    assert collect_sorted_rows(similar_stations(spark, awkward_dir)) == expected


def run_and_check_clustering(spark, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    profiles = compute_reference_profiles(data_dir, by_day_type=False)
    assignments = (
        station_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index(STATION)
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index)
    assert set(assignments.cluster_id) == {0, 1, 2, 3}
    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    )
    assert list(centroid_distances.argmin(axis=1)) == list(assignments.cluster_id)
    assert assignments.distance.to_numpy() == pytest.approx(
        centroid_distances.min(axis=1)
    )
    return profiles, assignments


def test_stations_are_assigned_to_nearest_centroid(spark, awkward_dir, configure):
    _, assignments = run_and_check_clustering(spark, awkward_dir)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert list(run_and_check_clustering(spark, awkward_dir)[1].cluster_id) == list(
        assignments.cluster_id
    )


@pytest.mark.tables
def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    profiles, assignments = run_and_check_clustering(spark, sample_dir)
    assert (assignments.distance**2).sum() <= 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_cluster_count_is_limited_by_distinct_profiles(spark, distinct):
    shares = [0.5] * 60 + [0.5001, 0.5003, 1.0][: distinct - 1]
    rows = [(str(n), [share, 1 - share]) for n, share in enumerate(shares)]
    assignments = cluster_profiles(make_df(spark, PROFILE_SCHEMA, rows)).toPandas()
    assert set(assignments.cluster_id) == set(range(distinct))
    assert assignments.distance.max() < 1e-9


def test_forecasts_cover_april_without_target_leakage(
    spark, awkward_dir, other_april_dir
):
    daily_pdf = run_reference_query("station_day_totals", awkward_dir).to_pandas()
    dates = pd.to_datetime(daily_pdf.service_date)
    daily_pdf["weekday"] = dates.dt.weekday
    weekday_means = (
        daily_pdf[dates < APRIL].groupby([STATION, "weekday"]).day_ridership.mean()
    )
    expected = [
        (station, service_date, riders, pytest.approx(weekday_means[station, weekday]))
        for station, service_date, riders, weekday in sorted(
            daily_pdf[dates.dt.month == 4].to_numpy().tolist()
        )
    ]
    forecast_df = daily_ridership_forecast(spark, awkward_dir)
    rows = collect_sorted_rows(forecast_df)
    assert [row[:4] for row in rows] == expected
    assert all(0 <= row[4] < np.inf for row in rows)
    other_forecast_df = daily_ridership_forecast(spark, other_april_dir)
    assert_same_rows(
        other_forecast_df.drop("actual_ridership"),
        forecast_df.drop("actual_ridership").toArrow(),
    )


@pytest.mark.tables
def test_forecasts_outperform_weekday_mean_baseline(spark, sample_dir):
    forecast_pdf = daily_ridership_forecast(spark, sample_dir).toPandas()
    errors = (
        forecast_pdf[["predicted_ridership", "baseline"]]
        .sub(forecast_pdf.actual_ridership, axis=0)
        .abs()
    )
    assert errors.predicted_ridership.sum() <= 0.95 * errors.baseline.sum()


def test_crime_risk_is_low_without_reports(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, station_complexes=generate_edge_case_rows()["station_complexes"]
    )
    risks = crime_risk_model(spark, data_dir).toPandas()
    assert len(risks) and risks.probability.between(0, 0.01).all()
