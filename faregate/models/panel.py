"""Panel models with station and date fixed effects.

There are many more stations than dates. Given the date effects, each station effect has a closed
form, so tasks eliminate it per station, leaving a linear system with one equation per date. Spark
sums this small system over all stations; the cost of solving it depends only on the date range.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    explode,
    inline,
    lit,
    log,
    sequence,
    split,
    struct,
    transform,
    when,
)

from faregate.functions.numbers import zero_if_null
from faregate.operators.blocks import sum_over_batches
from faregate.operators.components import find_component_roots
from faregate.operators.records import clean_fare_counts, station_daily_totals
from faregate.operators.spatial import station_positions
from faregate.reports.crime import (
    read_reports_and_stations,
    station_reports,
    with_daily_reports,
)
from faregate.schemas import STATION
from faregate.sources.scratch import materialize

_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class Panel:
    """One row per station, with parallel arrays of `days` (offsets from `start`) and values."""

    stations: DataFrame
    start: date
    span: int


def _build_panel(daily_df: DataFrame, **values: Column) -> Panel:
    entries = struct(
        "service_date", *(v.cast("double").alias(n) for n, v in values.items())
    )
    stations = materialize(
        daily_df.groupBy(STATION).agg(collect_list(entries).alias("entries"))
    )
    dates = col("entries.service_date")
    start, end = stations.agg(F.min(array_min(dates)), F.max(array_max(dates))).first()
    if start is None:
        start = end = date(1970, 1, 1)
    span = (end - start).days + 1
    offsets = transform(dates, lambda day: date_diff(day, lit(start))).alias("days")
    return Panel(
        stations.select(STATION, offsets, *(f"entries.{n}" for n in values)),
        start,
        span,
    )


def _to_station_date_matrix(
    batch: pa.RecordBatch, span: int, value_col: str | None = None
) -> np.ndarray:
    """Build a station-by-date matrix of `value_col` (ones if omitted), with 0 for missing days."""
    days = batch["days"]
    row_indices = np.repeat(np.arange(len(days)), days.value_lengths())
    matrix = np.zeros((len(days), span))
    matrix[row_indices, days.flatten()] = batch[value_col].flatten() if value_col else 1
    return matrix


def _solve_date_effects(
    overlap: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the date effects that absorb `residuals`, and each date's reference date.

    `overlap[i, j]` is the edge weight between two dates, based on the stations they share. Effects
    are only identified within a connected component, so the first date of each component is the
    reference and its effect is fixed at 0.
    """
    dates = np.arange(len(overlap))
    adjacency = np.where(dates[:, None] == dates, 0, overlap)
    reference_dates = find_component_roots(len(dates), *np.nonzero(adjacency))
    is_free = reference_dates != dates
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros_like(residuals)
    effects[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], residuals[is_free]
    )
    return effects, reference_dates


def impute_days(daily_totals: DataFrame) -> DataFrame:
    """Impute ridership for missing dates between each station's first and last observation.

    The estimate is a station factor times a date factor, fitted to match every station total and
    date total over the observed days. It is null if the date and the station are in different
    connected components of the observed data.
    """
    panel = _build_panel(daily_totals, riders=col("day_ridership"))
    factors, reference_dates = (
        _array_literal(values) for values in _fit_date_factors(panel)
    )
    day, observed = col("day"), col("days")
    total = aggregate("riders", lit(0.0), lambda acc, riders: acc + riders)
    exposure = aggregate(observed, lit(0.0), lambda acc, offset: acc + factors[offset])
    missing = array_except(sequence(array_min(observed), array_max(observed)), observed)
    estimate = when(reference_dates[day] == col("anchor"), col("size") * factors[day])
    return (
        panel.stations.withColumns(
            {"size": total / exposure, "anchor": reference_dates[observed[0]]}
        )
        .withColumn("day", explode(missing))
        .select(
            STATION,
            date_add(lit(panel.start), day).alias("service_date"),
            estimate.alias("estimated_ridership"),
        )
    )


def _fit_date_factors(panel: Panel) -> tuple[np.ndarray, np.ndarray]:
    """Fit date factors by Newton's method in log space, with one pass over the stations per step.

    This converges to the iterative proportional fitting solution in a few passes, even when
    stations overlap so little that proportional fitting would need thousands.
    """
    span = panel.span
    observed, factors = np.zeros(span), np.ones(span)
    entries = panel.stations.select(inline(arrays_zip("days", "riders")))
    for day, total, mean in (
        entries.groupBy("days").agg(F.sum("riders"), avg("riders")).collect()
    ):
        observed[day], factors[day] = total, mean

    for _ in range(_MAX_NEWTON_STEPS):
        overlap = sum_over_batches(
            panel.stations, partial(_fitted_overlap, factors), (span, span)
        )
        residuals = observed - overlap.sum(axis=1)
        step, reference_dates = _solve_date_effects(overlap, residuals)
        step_range = np.ptp(step)
        # Damp the step to log1p of its range so that every iteration improves the fit.
        factors *= np.exp(
            step * (np.log1p(step_range) / step_range if step_range else 1)
        )
        if step_range < 1e-6 or (np.abs(residuals) <= 1e-14 * observed).all():
            return factors, reference_dates
    raise RuntimeError("the date factors did not converge")


def _fitted_overlap(factors: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Compute the date overlap matrix for `factors`. Rows sum to each date's fitted ridership."""
    shares = _to_station_date_matrix(batch, len(factors)) * factors
    shares /= shares.sum(axis=1, keepdims=True)
    return (
        shares.T * _to_station_date_matrix(batch, len(factors), "riders").sum(axis=1)
    ) @ shares


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a string, which takes one JVM call instead of one per element."""
    return split(lit(" ".join(map(repr, values.tolist()))), " ").cast("array<double>")


def fit_fixed_effects_slope(daily_df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Fit `y = station effect + date effect + beta * x` by exact least squares.

    Return one row with `beta` and sample sizes. `beta` is null if the effects fully explain `x`.
    """
    panel = _build_panel(daily_df, x=x, y=y)
    size = panel.span + 2
    sums = sum_over_batches(
        panel.stations, partial(_within_station_sums, panel.span), (size, size)
    )
    overlap = sums[:-2, :-2]
    date_sums = sums[:-2, -2:]
    cross_products = sums[-2:, -2:]
    date_effects, _ = _solve_date_effects(overlap, date_sums)
    (xx, xy), _ = cross_products - date_sums.T @ date_effects
    beta = float(xy / xx) if xx > 1e-10 * cross_products[0, 0] else None
    return panel.stations.agg(
        lit(beta).cast("double").alias("beta"),
        zero_if_null(F.sum(F.size("days"))).alias("station_days"),
        count("*").alias("stations"),
        lit(int(np.count_nonzero(overlap.diagonal()))).cast("long").alias("dates"),
    )


def _within_station_sums(span: int, batch: pa.RecordBatch) -> np.ndarray:
    """Build a block matrix of date overlaps and the date sums and cross-products of x and y.

    Both variables are demeaned within each station.
    """
    observed_mask = _to_station_date_matrix(batch, span)
    weights = observed_mask / observed_mask.sum(axis=1, keepdims=True)
    values = np.stack(
        [
            _to_station_date_matrix(batch, span, "x"),
            _to_station_date_matrix(batch, span, "y"),
        ]
    )
    means = values.sum(axis=2, keepdims=True) / observed_mask.sum(axis=1, keepdims=True)
    centred = (values - means) * observed_mask
    date_sums = centred.sum(axis=1)
    flattened = centred.reshape(2, -1)
    return np.block(
        [[weights.T @ observed_mask, date_sums.T], [date_sums, flattened @ flattened.T]]
    )


def impute_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ridership for station-days missing from the feed."""
    return impute_days(station_daily_totals(clean_fare_counts(spark, data_dir)))


def crime_effect_on_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in log ridership per crime report near a station in the prior week."""
    reports, stations = read_reports_and_stations(spark, data_dir)
    daily_totals = station_daily_totals(clean_fare_counts(spark, data_dir))
    located_totals = daily_totals.join(
        station_positions(stations).select(STATION), STATION
    )
    totals_with_reports = with_daily_reports(
        located_totals, station_reports(reports, stations)
    )
    return fit_fixed_effects_slope(
        totals_with_reports, x=col("reports_prior_week"), y=log("day_ridership")
    )
