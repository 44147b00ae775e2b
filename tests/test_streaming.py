"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from faregate.operators.records import with_hour_as_text
from faregate.schemas import LABEL_COLUMNS
from faregate.sources import versioned
from faregate.sources.parquet import PartitionPeriod
from faregate.sources.streams import stream_lines, stream_table
from faregate.sources.versioned import VersionedTable
from faregate.streaming import feed, lines
from faregate.streaming.updates import StreamSettings, await_streams, is_batch_applied
from faregate.streaming.weather import (
    read_borough_hours,
    start_weather_join,
    stream_weather_join,
)
from tests.awkward_tables import STATIONS, generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_feed_row,
    make_df,
    physical_plan,
    make_raw_line,
    collect_sorted_rows,
    run_concurrently,
    write_tables,
)

JOBS = {
    "stream_clean_lines": (lines.start_cleaning, "ridership_lines"),
    "stream_quality_counters": (lines.start_counting, "ridership_lines"),
    "stream_station_hourly": (lines.start_totalling, "ridership_lines"),
    "stream_on_time_totals": (feed.start_on_time_totals, "fare_counts"),
    "stream_crowding_alerts": (feed.start_crowding_alerts, "fare_counts"),
    "stream_station_status": (feed.start_station_status, "fare_counts"),
    "stream_weather_join": (start_weather_join, "fare_counts", "weather_observations"),
}


def run_stream_to_completion(
    spark, name: str, data_dir, settings: StreamSettings
) -> None:
    start_job, *table_names = JOBS[name]
    input_dfs = [
        stream_table(spark, data_dir, table_name) for table_name in table_names
    ]
    if name == "stream_weather_join":
        input_dfs.append(make_df(spark, "station_complexes", STATIONS))
    queries = start_job(*input_dfs, settings)
    await_streams(*(queries if isinstance(queries, tuple) else [queries]))


def read_stream_result(spark, name: str, output_dir: str) -> pa.Table:
    if name == "stream_weather_join":
        return read_borough_hours(spark, output_dir).toArrow()
    df = VersionedTable(spark, output_dir).read()
    return (with_hour_as_text(df) if name == "stream_clean_lines" else df).toArrow()


class TestInterruptedRuns:
    @pytest.mark.parametrize("name", JOBS)
    def test_output_matches_reference_after_restart(
        self, spark, interrupted_runs, name
    ):
        data_dir, output_dir = interrupted_runs[name].result()
        assert_same_rows(
            read_stream_result(spark, name, output_dir),
            run_reference_query(name, data_dir),
        )
        table = VersionedTable(spark, output_dir)
        assert len(table.read().inputFiles()) == len(table.folders())


@pytest.fixture(scope="class")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run each job on three files of randomly ordered rows, failing just after it commits the second."""
    root = tmp_path_factory.mktemp("streams")
    tables = {
        name: Random(3).sample(rows, len(rows))
        for name, rows in generate_edge_case_rows().items()
    }
    original_replace = VersionedTable.replace
    failing_dirs = set()

    def replace_then_fail(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        if table.location.startswith(tuple(failing_dirs)):
            raise OSError("stopped")

    def run_job(name: str) -> tuple[str, str]:
        session = spark.newSession()
        data_dir = root / name
        settings = StreamSettings(str(data_dir / "out"), period=PartitionPeriod.MONTH)

        def ingest_batch(i: int) -> None:
            write_tables(
                data_dir,
                str(i),
                **{table: rows[i::3] for table, rows in tables.items()},
            )
            run_stream_to_completion(session, name, data_dir, settings)

        ingest_batch(0)
        failing_dirs.add(settings.folder)
        with pytest.raises(StreamingQueryException, match="stopped"):
            ingest_batch(1)
        failing_dirs.remove(settings.folder)
        ingest_batch(2)
        return str(data_dir), settings.folder

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "replace", replace_then_fail)
        yield from run_concurrently(request, run_job)


def test_late_record_is_reclassified_when_on_time_duplicate_arrives(spark, tmp_path):
    settings = StreamSettings(str(tmp_path / "out"))

    def ingest_and_get_totals(file_name: str, received_at: str) -> list[tuple]:
        write_tables(
            tmp_path,
            file_name,
            fare_counts=[make_feed_row("2024-03-09 08:40", 5, received_at)],
        )
        counts_df = stream_table(spark, tmp_path, "fare_counts")
        await_streams(*feed.start_on_time_totals(counts_df, settings))
        return [
            row[-2:]
            for row in collect_sorted_rows(
                VersionedTable(spark, settings.folder).read()
            )
        ]

    assert ingest_and_get_totals("late", "2024-03-11 08:00:01") == [(0, 5)]
    assert ingest_and_get_totals("just in time", "2024-03-11 08:00:00") == [(5, 0)]
    [late_row] = spark.read.parquet(f"{settings.folder}/late_rows").collect()
    assert late_row.received_at.second == 1


def test_both_facts_of_on_time_record_are_in_same_partition(
    spark, tmp_path, monkeypatch
):
    station_partitions = []

    def capture_partition_ids(_table, batch_df, **_kwargs):
        station_partitions.extend(
            batch_df.select("station_complex_id", spark_partition_id()).collect()
        )

    monkeypatch.setattr(VersionedTable, "append", capture_partition_ids)
    feed_rows = [make_feed_row("2024-03-09 08:40", station=str(i)) for i in range(50)]
    write_tables(tmp_path, fare_counts=feed_rows)
    run_stream_to_completion(
        spark, "stream_on_time_totals", tmp_path, StreamSettings(str(tmp_path / "out"))
    )
    assert (len(station_partitions), len(set(station_partitions))) == (100, 50)


def test_on_time_totals_ignore_nulls_duplicates_and_empty_files(spark, tmp_path):
    event_time = "2024-03-09 08:40"
    late_arrival = "2024-04-01"
    feed_rows = [
        make_feed_row(event_time, 5),
        make_feed_row(event_time, 5, late_arrival),
        make_feed_row(event_time, 7, late_arrival),
    ]
    required_columns = ("transit_timestamp", *LABEL_COLUMNS, "ridership")
    feed_rows += [
        make_feed_row(event_time, 100) | {column: None} for column in required_columns
    ]
    settings = StreamSettings(str(tmp_path / "out"))
    for i, rows in enumerate([[], feed_rows * 2, feed_rows]):
        write_tables(tmp_path, str(i), fare_counts=rows)
        run_stream_to_completion(spark, "stream_on_time_totals", tmp_path, settings)
    totals = collect_sorted_rows(VersionedTable(spark, settings.folder).read())
    assert totals == [(datetime(2024, 3, 9, 8), "1", "tap", 5, 7)]


@pytest.fixture
def write_plans(monkeypatch, configure) -> list[str]:
    """Capture each table write's physical plan, with auto-broadcast off to simulate large tables."""
    plans = []
    original_partitioned_writer = versioned.partitioned_writer

    def capture_plan(*args):
        writer = original_partitioned_writer(*args)
        plans.append(physical_plan(writer._df))
        return writer

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(versioned, "partitioned_writer", capture_plan)
    return plans


def test_windows_are_aggregated_and_written_with_one_shuffle(
    spark, tmp_path, write_plans
):
    write_tables(tmp_path, fare_counts=[make_feed_row("2024-03-09 08:40")])
    run_stream_to_completion(
        spark, "stream_crowding_alerts", tmp_path, StreamSettings(str(tmp_path / "out"))
    )
    windows_plan, _ = write_plans
    assert windows_plan.count("Exchange") == 1


def test_alerts_require_join_only_for_existing_month_partitions(
    spark, tmp_path, write_plans
):
    settings = StreamSettings(str(tmp_path / "out"))

    def ingest_and_count_joins(file_name: str, *feed_rows: dict) -> int:
        write_tables(tmp_path, file_name, fare_counts=feed_rows)
        run_stream_to_completion(spark, "stream_crowding_alerts", tmp_path, settings)
        return write_plans[-1].count("Join")

    assert (
        ingest_and_count_joins(
            "first",
            make_feed_row("2024-03-05", 2000),
            make_feed_row("2024-03-09", 1999),
        )
        == 0
    )
    assert ingest_and_count_joins("empty") == 0
    assert (
        ingest_and_count_joins(
            "late", make_feed_row("2024-03-09", 2), make_feed_row("2024-04-09", 2002)
        )
        == 1
    )
    alerts_df = spark.read.parquet(*VersionedTable(spark, settings.folder).folders())
    assert collect_sorted_rows(alerts_df.groupBy("total_ridership").count()) == [
        (2000, 3),
        (2001, 3),
        (2002, 3),
    ]


@pytest.mark.parametrize("window_hours", [1, 3, 5])
def test_sliding_windows_span_gaps_and_ignore_nulls_and_duplicates(
    spark, tmp_path, window_hours
):
    # Cover a year boundary, a month boundary, and an hour skipped by a DST transition.
    base_times = (
        datetime(2024, 1, 1),
        datetime(2024, 1, 31, 22),
        datetime(2024, 3, 10, 1),
    )
    hour = timedelta(hours=1)
    feed_rows = []
    totals = Counter()
    for station, base_time, offset in product(
        "12", base_times, (0, 1, 2, 4, 7, 11, 20)
    ):
        event_time, riders = base_time + offset * hour, 2**offset * int(station)
        feed_rows += [
            make_feed_row(str(event_time), riders, station=station_id)
            for station_id in (station, station, None)
        ]
        for start in (event_time - lag * hour for lag in range(window_hours)):
            totals[station, start, start + window_hours * hour] += riders
    counts_df = stream_table(
        spark, write_tables(tmp_path, fare_counts=feed_rows), "fare_counts"
    )
    settings = StreamSettings(str(tmp_path / "out"))
    await_streams(
        feed.start_crowding_alerts(counts_df, settings, window_hours, threshold=7)
    )
    for table_dir, min_total in (
        (f"{settings.folder}/windows", 0),
        (settings.folder, 7),
    ):
        actual = VersionedTable(spark, table_dir).read().toArrow().to_pylist()
        expected = [
            (*window, total) for window, total in totals.items() if total >= min_total
        ]
        assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_borough_join_precedes_ridership_aggregation(spark, tmp_path, write_plans):
    write_tables(tmp_path, fare_counts=[make_feed_row("2024-03-09 08:40")])
    run_stream_to_completion(
        spark, "stream_weather_join", tmp_path, StreamSettings(str(tmp_path / "out"))
    )
    [plan] = write_plans
    assert "Aggregate" not in plan[plan.index("Join") :]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_weather_join_ignores_nulls_and_duplicates(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    eight_am = datetime(2024, 3, 9, 8)
    nine_am = datetime(2024, 3, 9, 9)
    int32_max = 2**31 - 1
    stations = [("1", "A", "North"), ("2", "B", "North"), ("3", "C", None)]
    feed_rows = [
        make_feed_row(str(eight_am), int32_max, station=station_id)
        for station_id in ("1", "2", "3", "4", None)
    ]
    observations = [
        ("North", eight_am, 4.0, None),
        ("North", eight_am, float("nan"), 0.5),
        ("North", None, 30.0, 9.0),
        ("South", eight_am, 30.0, 9.0),
        (None, eight_am, 30.0, 9.0),
    ]
    data_dir = write_tables(
        tmp_path,
        fare_counts=[*feed_rows, make_feed_row(str(nine_am))] * 2,
        station_complexes=stations,
        weather_observations=observations * 2,
    )
    assert collect_sorted_rows(stream_weather_join(spark, data_dir)) == [
        ("North", eight_am, 2 * int32_max, 1, 4.0, 0.5),
        ("North", nine_am, 5, 0, None, None),
    ]


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    settings = StreamSettings(output_dir, interval="1 second")
    query = lines.start_totalling(stream_lines(spark, landing_dir), settings)
    try:
        for riders in (1, 2):
            staged_file = tmp_path / f"{riders}.csv"
            staged_file.write_text(
                f"{make_raw_line(riders=10)}\n{make_raw_line(riders=riders)}"
            )
            staged_file.rename(landing_dir / staged_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row[-1] for row in collect_sorted_rows(VersionedTable(spark, output_dir).read())
    ] == [13]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    table = VersionedTable.create_if_missing(spark, tmp_path, "id BIGINT")
    table.append(spark.range(1), batch_id=7)
    assert is_batch_applied(table, 7) and not is_batch_applied(table, 8)
    with pytest.raises(RuntimeError, match="ahead"):
        is_batch_applied(table, 0)
