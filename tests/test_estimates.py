"""Test ranking, sketches, sampling and approximate nearest neighbours against exact results."""

from collections import Counter
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import col

from faregate.audits.deliveries import estimate_distinct_records
from faregate.audits.outcomes import audit_sample, sample_by_outcome
from faregate.models.rhythms import similar_stations
from faregate.operators.neighbours import nearest_neighbours
from faregate.operators.ranking import (
    cumulative_counts,
    exact_quantiles,
    with_global_row_number,
    top_n_per_group,
)
from faregate.reports.network import approx_load_percentiles
from faregate.sources.tables import read_table
from tests.support import (
    run_reference_query,
    make_df,
    make_lines_df,
    make_raw_line,
    collect_sorted_rows,
)

VECTOR_SCHEMA = "id STRING, vector ARRAY<DOUBLE>"


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsorted_df = spark.range(500).select((col("id") * 7 % 500).alias("value"))
    assert collect_sorted_rows(with_global_row_number(unsorted_df, ["value"])) == [
        (n, n) for n in range(500)
    ]


def test_top_n_per_group_rejects_n_above_window_group_limit(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(spark.range(1), ["id"], [col("id")], 1_000_000)


def test_exact_quantiles_across_many_buckets(spark):
    values = sorted(
        [0] * 300 + np.random.default_rng(1).integers(-(10**6), 10**7, 701).tolist()
    )
    quantiles = {
        "low": Fraction(1, 100),
        "tied": Fraction(1, 4),
        "high": Fraction(99, 100),
    }
    counts_df = cumulative_counts(
        make_df(spark, "g INT, v BIGINT", [(1, v) for v in values]), "g", "v"
    )
    expected = tuple(
        values[ceil(quantile * len(values)) - 1] for quantile in quantiles.values()
    )
    assert collect_sorted_rows(counts_df.agg(*exact_quantiles("v", quantiles))) == [
        expected
    ]


def test_load_percentiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    hourly_pdf = run_reference_query("station_hour_totals", awkward_dir).to_pandas()
    times = hourly_pdf.hour_start.dt
    groups = hourly_pdf.groupby([times.strftime("%Y-%m"), times.hour]).total_ridership
    rows = approx_load_percentiles(spark, awkward_dir).collect()
    assert len(rows) == groups.ngroups
    for month, hour, count, *estimates in rows:
        loads = groups.get_group((month, hour)).to_numpy()
        assert count == len(loads)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in loads
            assert (
                (loads < estimate).mean() - 0.005
                <= quantile
                <= (loads <= estimate).mean() + 0.005
            )


def test_distinct_count_estimates_are_within_five_percent(spark):
    march_lines = [
        make_raw_line(station=n % 4000, riders=1 + n // 4000) for n in range(12_000)
    ]
    april_lines = [
        make_raw_line(time="04/01/2024 08:00:00 AM"),
        make_raw_line(riders="0"),
        "",
    ]
    estimates_df = estimate_distinct_records(
        make_lines_df(spark, march_lines + march_lines[:3000] + april_lines)
    )
    expected = {
        "2024-03": (15_000, 12_000, 4000),
        "2024-04": (1, 1, 1),
        "all": (15_001, 12_001, 4001),
    }
    actual = {period: counts for period, *counts in estimates_df.collect()}
    assert actual.keys() == expected.keys()
    for period, counts in actual.items():
        assert counts[0] == expected[period][0]
        assert counts == pytest.approx(expected[period], rel=0.05)


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, awkward_dir):
    classified_pdf = run_reference_query("judged_lines", awkward_dir).to_pandas()[
        ["line_id", "outcome", "line"]
    ]
    sample = collect_sorted_rows(audit_sample(spark, awkward_dir))
    outcome_counts = Counter(classified_pdf.outcome)
    assert Counter(row[1] for row in sample) == {
        outcome: min(n, 100) for outcome, n in outcome_counts.items()
    }
    assert set(sample) <= {
        (*row, outcome_counts[row.outcome])
        for row in classified_pdf.itertuples(index=False)
    }

    median_line_id = classified_pdf.line_id[
        classified_pdf.outcome == "VALID_RECORDS"
    ].median()
    assert (
        25
        <= sum(row[0] < median_line_id for row in sample if row[1] == "VALID_RECORDS")
        <= 75
    )
    reordered_df = read_table(spark, awkward_dir, "ridership_lines").repartition(
        3, "line"
    )
    assert collect_sorted_rows(sample_by_outcome(reordered_df)) == sample


def test_nearest_neighbours_across_blocks_approximate_brute_force(spark):
    rng = np.random.default_rng(2)
    base_profiles = rng.dirichlet(np.ones(48), 4)
    points = rng.dirichlet(np.full(4, 0.3), 3000) @ base_profiles + rng.normal(
        0, 0.002, (3000, 48)
    )
    points[:1000] = points[0]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(f"{n:04}", point) for n, point in enumerate(points.tolist())],
    )
    rows = collect_sorted_rows(nearest_neighbours(vectors_df, 5, block_size=256))

    assert [(int(row[0]), row[1]) for row in rows] == [
        (n, r + 1) for n, r in np.ndindex(3000, 5)
    ]
    neighbour_ids = np.array([int(row[2]) for row in rows]).reshape(-1, 5)
    distances = np.array([row[3] for row in rows]).reshape(-1, 5)
    assert all(
        len({point_id, *neighbours}) == 6
        for point_id, neighbours in enumerate(neighbour_ids)
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[:, None] - points[neighbour_ids], axis=2)
    )
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    )
    assert (distances <= 1.2 * exact_distances).all(axis=1).mean() >= 0.95


@pytest.mark.tables
def test_similar_stations_approximate_brute_force(spark, larger_sample_dir):
    hourly_pdf = run_reference_query(
        "station_hour_totals", larger_sample_dir
    ).to_pandas()
    times = hourly_pdf.hour_start.dt
    stations = hourly_pdf.station_complex_id
    riders = hourly_pdf.total_ridership.groupby(
        [stations, times.hour + 24 * (times.weekday >= 5)]
    ).sum()
    riders = riders.unstack(fill_value=0)[times.date.groupby(stations).nunique() >= 28]
    points = riders.div(riders.sum(axis=1), axis=0).to_numpy()
    exact_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:6]
    distances = [
        distance
        for *_, distance in collect_sorted_rows(
            similar_stations(spark, larger_sample_dir)
        )
    ]
    assert (np.reshape(distances, exact_distances.shape) <= 1.2 * exact_distances).all(
        axis=1
    ).mean() >= 0.99


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_returns_all_pairs_with_fewer_than_k_vectors(spark, count):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(str(n), [n / 10, 0.0]) for n in range(count)]
    )
    assert nearest_neighbours(vectors_df, 5).count() == count * (count - 1)
