"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, spark_partition_id

from faregate.audits.outcomes import outcomes_by_file
from faregate.operators.groups import with_group_values
from faregate.operators.records import feed_records, hourly_totals, line_records
from faregate.operators.validation import classify
from faregate.plans.repairs import recover
from faregate.plans.staging import stage_fields
from faregate.queries import QUERIES
from faregate.sources.scratch import materialize
from faregate.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_feed_row,
    physical_plan,
    write_tables,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
COMPILED_METHOD_LIMIT = 8000

FEED_ROWS_PER_TASK = 60


@pytest.fixture(autouse=True)
def plan_for_large_tables(configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ridership_lines")


@pytest.fixture(params=[6, 18])
def feed(request, spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Write a synthetic feed for `request.param` stations, with each row delivered twice.

    Return the data directory and the expected number of tasks.
    """
    monkeypatch.setattr(
        "faregate.operators.records._FEED_ROWS_PER_TASK",
        FEED_ROWS_PER_TASK,
        raising=False,
    )
    rows = [
        make_feed_row(f"2024-03-{day:02} {station:02}:15", day, received, str(station))
        for station in range(request.param)
        for day in range(1, 31)
        for received in (None, "2024-04-15")
    ]
    return write_tables(tmp_path, fare_counts=rows), len(rows) // FEED_ROWS_PER_TASK


def write_station_files(data_dir, num_stations: int) -> str:
    """Write a synthetic feed with one file per station, each covering 30 days."""
    for station in map(str, range(num_stations)):
        rows = [
            make_feed_row(f"2024-03-{day:02} 08:15", station=station)
            for day in range(1, 31)
        ]
        write_tables(data_dir, station, fare_counts=rows)
    return str(data_dir)


def rows_per_task(df) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def assert_feed_is_repartitioned_first(plan: str, num_partitions: int) -> None:
    """Assert that the feed is shuffled into `num_partitions` before any aggregation or sort."""
    scan_stage = plan.rpartition("Exchange")[2]
    assert "fare_counts.parquet" in scan_stage
    assert not re.search("Aggregate|Sort", scan_stage)
    assert re.match(
        rf" hashpartitioning\(.*hour_start.*, {num_partitions}\)", scan_stage
    )


def assert_profiles_are_running_totals(plan: str) -> None:
    """Assert that hourly rows are partially aggregated before the shuffle by station, and never buffered."""
    assert not re.search("ObjectHashAggregate|Sort", plan)
    assert plan.count("Exchange") == 2
    assert re.search(
        r"partitioning\(station_complex_id#\d+, \d+\).*\n.*HashAggregate.*sum", plan
    )


def test_lines_are_parsed_once_and_partially_aggregated_before_each_shuffle(lines):
    plan = physical_plan(hourly_totals(line_records(lines)))
    assert plan.count("split(regexp_replace(line") == 1
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*HashAggregate", plan))
        == 2
    )
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "parse", [classify, line_records, outcomes_by_file, stage_fields, recover]
)
def test_generated_parsing_code_is_within_jit_size_limit(lines, capsys, parse):
    parse(lines).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(
        0 < int(size) <= COMPILED_METHOD_LIMIT for size in method_sizes
    )


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = physical_plan(QUERIES["clean_fare_counts"](spark, awkward_dir))
    assert "GreaterThan(ridership,0)" in plan
    assert "GreaterThanOrEqual(transit_timestamp" in plan
    assert "georeference" not in plan


@pytest.mark.parametrize(
    "name", ["day_completeness", "clean_fare_counts", "harmonized_hourly_totals"]
)
def test_shuffle_partition_count_scales_with_feed_size(spark, feed, name):
    data_dir, num_partitions = feed
    result_df = QUERIES[name](spark, data_dir)
    assert_feed_is_repartitioned_first(physical_plan(result_df), num_partitions)
    assert_same_rows(result_df, run_reference_query(name, data_dir))


def test_similar_stations_build_profiles_in_fixed_size_partitions(spark, feed):
    data_dir, num_partitions = feed
    with patch(
        "faregate.operators.neighbours.materialize", wraps=materialize
    ) as materialize_spy:
        QUERIES["similar_stations"](spark, data_dir)
    assert_feed_is_repartitioned_first(
        physical_plan(materialize_spy.call_args.args[0]), num_partitions
    )


def test_similar_stations_aggregate_profiles_without_buffering_rows(spark, awkward_dir):
    with patch(
        "faregate.operators.neighbours.materialize", wraps=materialize
    ) as materialize_spy:
        QUERIES["similar_stations"](spark, awkward_dir)
    assert_profiles_are_running_totals(physical_plan(materialize_spy.call_args.args[0]))


def test_station_clusters_build_profiles_in_fixed_size_partitions(spark, feed):
    data_dir, num_partitions = feed
    with patch(
        "faregate.models.rhythms.materialize", wraps=materialize
    ) as materialize_spy:
        QUERIES["station_profile_clusters"](spark, data_dir)
    assert_feed_is_repartitioned_first(
        physical_plan(materialize_spy.call_args.args[0]), num_partitions
    )


def test_station_clusters_aggregate_profiles_without_buffering_rows(spark, awkward_dir):
    with patch(
        "faregate.models.rhythms.materialize", wraps=materialize
    ) as materialize_spy:
        QUERIES["station_profile_clusters"](spark, awkward_dir)
    assert_profiles_are_running_totals(physical_plan(materialize_spy.call_args.args[0]))


def test_station_clusters_scan_partition_size_is_constant_as_feed_grows(
    spark, tmp_path
):
    max_partition_sizes = []
    for num_stations in (24, 72):
        data_dir = write_station_files(tmp_path / str(num_stations), num_stations)
        with patch(
            "faregate.operators.records.feed_records", wraps=feed_records
        ) as feed_records_spy:
            assert (
                QUERIES["station_profile_clusters"](spark, data_dir).count()
                == num_stations
            )
        partition_sizes = rows_per_task(feed_records_spy.call_args.args[0])
        assert sum(partition_sizes) == 30 * num_stations
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[0] == max_partition_sizes[1]


def test_feed_read_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    assert read_table(spark, awkward_dir, "fare_counts").sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_feed_read_respects_session_config(spark, tmp_path, configure):
    data_dir = write_station_files(tmp_path, 24)
    # Simulate a corrupt Parquet file.
    (tmp_path / "fare_counts.parquet" / "damaged.parquet").write_text(
        "not a Parquet file"
    )
    configure("spark.sql.files.ignoreCorruptFiles", True)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    assert rows_per_task(read_table(spark, data_dir, "fare_counts")) == [30] * 24


@pytest.mark.parametrize("name", ["resent_file_overlap", "duplicate_loss_audit"])
def test_audits_shuffle_on_digests_instead_of_raw_lines(spark, awkward_dir, name):
    shuffle_keys = re.findall(
        r"Exchange (.*)", physical_plan(QUERIES[name](spark, awkward_dir))
    )
    assert any("digest#" in key for key in shuffle_keys) and not any(
        "line#" in key for key in shuffle_keys
    )


def test_group_aggregate_join_splits_skewed_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", True)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS g"
    )
    result_df = with_group_values(skewed_df, ["g"], size=count("*"))
    assert max(row.size for row in result_df.collect()) >= 20_000
    assert "skew=true" in physical_plan(result_df)
