"""Test stored tables and the incremental jobs that maintain them, including failure recovery."""

import os
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from faregate.functions.clock import between
from faregate.plans import feed_updates, file_loads
from faregate.sources import versioned
from faregate.sources.files import ManagedPaths, StoragePath
from faregate.sources.parquet import PartitionPeriod, publish
from faregate.sources.scratch import (
    CHECKPOINT_SETTING,
    materialized,
    create_scratch_folder,
)
from faregate.sources.text import list_files, read_lines
from faregate.sources.versioned import VersionedTable, sum_aggregates
from tests.support import (
    make_feed_row,
    make_df,
    make_lines_df,
    make_raw_line,
    collect_sorted_rows,
)

SCHEMA = "day DATE, n INT"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable.create_if_missing(
        spark, tmp_path, SCHEMA, "day", PartitionPeriod.DAY
    )


def stop(*_args, **_kwargs):
    raise OSError("stopped")


def test_replace_rewrites_only_target_partitions_and_preserves_snapshots(spark, table):
    table.append(make_df(spark, SCHEMA, [(MONDAY, 1), (TUESDAY, 2)]))
    snapshot_df = table.read()
    monday_folders = table.folders([str(MONDAY)])
    table.replace([str(TUESDAY)], make_df(spark, SCHEMA, [(TUESDAY, 3)]))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
    assert table.folders([str(MONDAY)]) == monday_folders
    assert collect_sorted_rows(snapshot_df) == [(MONDAY, 1), (TUESDAY, 2)]


def test_rows_are_not_visible_if_manifest_write_fails(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoragePath, "write_json", stop)
    with pytest.raises(OSError):
        table.append(make_df(spark, SCHEMA, [(MONDAY, 1)]), batch_id=1)
    reopened = VersionedTable(spark, tmp_path)
    assert (
        collect_sorted_rows(reopened.read()),
        reopened.note,
        len(reopened.unused_folders()),
    ) == ([], {}, 1)


def test_exceeding_max_appends_triggers_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_APPENDS", 2)
    for n in range(3):
        table.append(make_df(spark, SCHEMA, [(MONDAY, n)]))
    assert len(table.folders()) == 1
    assert collect_sorted_rows(table.read()) == [(MONDAY, n) for n in range(3)]


@pytest.mark.parametrize(
    ("period", "files"), [(PartitionPeriod.DAY, 1), (PartitionPeriod.MONTH, 2)]
)
def test_preaggregated_rows_are_repartitioned_only_for_daily_partitions_and_compaction(
    spark, tmp_path, monkeypatch, period, files
):
    monkeypatch.setattr(versioned, "MAX_APPENDS", 2)
    schema = "day DATE, key BIGINT, n BIGINT"
    table = VersionedTable.create_if_missing(
        spark, tmp_path, schema, "day", period, sum_aggregates("n")
    )
    keys_df = spark.range(4, numPartitions=2)
    batch_df = keys_df.selectExpr("DATE '2024-01-01' AS day", "id AS key", "1L AS n")
    for expected_file_count in (files, 2 * files, 1):
        table.append(batch_df, combined=True)
        assert len(table.read().inputFiles()) == expected_file_count
    assert collect_sorted_rows(table.read()) == [(MONDAY, key, 3) for key in range(4)]


def test_read_last_written_returns_cumulative_totals_for_updated_keys(spark, tmp_path):
    schema = "day DATE, key BIGINT, n BIGINT"
    table = VersionedTable.create_if_missing(
        spark, tmp_path, schema, "day", PartitionPeriod.DAY, sum_aggregates("n")
    )
    table.append(make_df(spark, schema, [(MONDAY, key, 1) for key in (None, 1, 2)]))
    table.append(
        make_df(spark, schema, [(MONDAY, None, 1), (MONDAY, 1, 2), (TUESDAY, 2, 3)] * 2)
    )
    last_written_df = table.read_last_written([str(MONDAY), str(TUESDAY), "2024-01-03"])
    assert collect_sorted_rows(last_written_df) == [
        (MONDAY, None, 3),
        (MONDAY, 1, 5),
        (TUESDAY, 2, 6),
    ]


def test_small_late_batches_keep_write_amplification_and_unused_folders_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_APPENDS", 4)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    schema = "day DATE, key BIGINT, n BIGINT"
    table = VersionedTable.create_if_missing(
        spark, tmp_path, schema, "day", PartitionPeriod.DAY, sum_aggregates("n")
    )
    days, num_batches = (MONDAY, TUESDAY), 14
    table.append(
        make_df(spark, schema, [(day, key, 1) for day in days for key in range(20_000)])
    )
    initial_files = set(tmp_path.rglob("*.parquet"))
    row_counts_by_file = {}
    for key in range(num_batches):
        table.append(make_df(spark, schema, [(day, key, 1) for day in days]))
        for file in set(tmp_path.rglob("*.parquet")) - initial_files:
            row_counts_by_file[file] = pq.read_metadata(file).num_rows
        assert len(table.folders()) <= 4 * len(days) >= len(table.unused_folders())
        assert len(list(tmp_path.glob("_versions/*.json"))) <= 3
    assert sum(row_counts_by_file.values()) <= 5 * num_batches * len(days)
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 39_972),
        (2, 28),
    ]


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 0)
    table.append(make_df(spark, SCHEMA, [(MONDAY, 1)]))
    reopened = VersionedTable(spark, tmp_path)
    for n in (2, 3):
        reopened.overwrite(make_df(spark, SCHEMA, [(MONDAY, n)]))
    assert reopened.unused_folders() == table.folders()
    with pytest.raises(PermissionError):
        ManagedPaths(StoragePath(spark, tmp_path)).remove("data")


@pytest.mark.parametrize("rows", [1, 50_000])
@pytest.mark.parametrize(
    ("options", "folder"),
    [
        ({}, "service_month=2024-01-01"),
        ({"period": PartitionPeriod.DAY}, "service_date=2024-01-02"),
    ],
)
def test_partition_layout_depends_only_on_period(
    spark, tmp_path, rows, options, folder
):
    counts_df = spark.range(rows).selectExpr("id", "DATE '2024-01-02' AS service_date")
    assert publish(counts_df, "laid_out", tmp_path, **options).columns == [
        "id",
        "service_date",
    ]
    assert [path.name for path in tmp_path.glob("*/service_*")] == [folder]


def test_publish_keeps_one_version_in_catalog(spark, tmp_path):
    def publish_rows(num_rows: int, location) -> list[str]:
        df = spark.range(num_rows).selectExpr("id", "DATE '2024-01-02' AS service_date")
        assert publish(df, "editions", location).count() == num_rows
        return [
            table.tableType for table in spark.catalog.listTables(pattern="editions*")
        ]

    assert publish_rows(1, None) == ["TEMPORARY"]
    assert (
        publish_rows(2, tmp_path) == publish_rows(3, tmp_path) == ["VIEW", "EXTERNAL"]
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_stale_writer_cannot_commit(spark, table, tmp_path):
    stale_writer = VersionedTable(spark, tmp_path)
    table.append(make_df(spark, SCHEMA, [(MONDAY, 1)]))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_df(spark, SCHEMA, [(MONDAY, 2)]))
    assert collect_sorted_rows(VersionedTable(spark, tmp_path).read()) == [(MONDAY, 1)]


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with materialized(spark.range(1, numPartitions=1), spark) as materialized_df:
        [file] = materialized_df.inputFiles()
        assert Path(file).is_relative_to(StoragePath(spark, checkpoint_dir).qualified())
    assert not StoragePath(spark, file).exists()
    assert StoragePath(spark, checkpoint_dir).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_load_recovers_from_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    june_df = make_lines_df(spark, [make_raw_line()], "2024-06-01")
    june_july_df = june_df.union(
        make_lines_df(
            spark, [make_raw_line(), make_raw_line(station="2")], "2024-07-01"
        )
    )

    def load(lines_df) -> list[tuple]:
        record_table = file_loads.open_record_table(spark, tmp_path)
        file_loads.load_deliveries(record_table, lines_df, lines_df)
        return collect_sorted_rows(
            record_table.read().select("station_complex_id", "first_landed_at")
        )

    load(june_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "append", stop)
        load(june_july_df)
    assert (
        load(june_july_df)
        == load(june_july_df)
        == [("1", datetime(2024, 6, 1)), ("2", datetime(2024, 7, 1))]
    )


def test_landed_at_filter_prunes_files(spark, tmp_path):
    for name, mtime in {"old.gz": 0, "new": 1_000_000.25}.items():
        (tmp_path / name).write_text(
            "not compressed, so reading the old file would fail"
        )
        os.utime(tmp_path / name, (mtime, mtime))
    _, landed_at = collect_sorted_rows(list_files(spark, tmp_path))[0]
    assert landed_at == datetime(1970, 1, 12, 13, 46, 40, 250_000)
    assert (
        read_lines(spark, tmp_path)
        .filter(between("landed_at", landed_at, None))
        .count()
        == 1
    )


def test_upsert_keeps_restatements_and_deletes_in_any_batch_order(spark, tmp_path):
    hour = "2024-03-05 08:00"
    batches = [
        [make_feed_row(hour, 5), make_feed_row(hour, 5, station="2")],
        [
            make_feed_row(hour, 0, "2024-03-06"),
            *(make_feed_row(hour, n, "2024-03-06", "2") for n in (3, 4)),
        ],
    ]
    for i, (first_batch, second_batch) in enumerate(permutations(batches)):
        count_table = feed_updates.open_count_table(spark, tmp_path / str(i))
        for batch in (first_batch, second_batch, first_batch):
            feed_updates.upsert_counts(
                count_table, make_df(spark, "fare_counts", batch)
            )
        current_df = feed_updates.get_current_counts(count_table).select(
            "station_complex_id", "ridership"
        )
        assert collect_sorted_rows(current_df) == [("2", 4)]


def test_refresh_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    initial_rows = [make_feed_row(f"2024-03-0{day} 08:00") for day in (1, 2, 3)]
    new_rows = [
        make_feed_row("2024-03-01 08:30", 5, "2024-04-01"),
        make_feed_row("2024-03-03 08:00", 2, "2024-04-01"),
        make_feed_row("2024-03-03 09:00", 1, "2024-04-01"),
    ]
    feed_df = make_df(spark, "fare_counts", initial_rows + new_rows)
    hourly_table = feed_updates.open_hourly_table(spark, tmp_path)
    feed_updates.refresh_hourly_totals(hourly_table, feed_df, datetime(2024, 3, 15))
    unchanged_folders = hourly_table.folders(["2024-03-02"])

    assert collect_sorted_rows(
        feed_updates.refresh_hourly_totals(hourly_table, feed_df)
    ) == [
        (datetime(2024, 3, 3, 8), "1", "tap", 5, 7, "updated"),
        (datetime(2024, 3, 3, 9), "1", "tap", None, 1, "inserted"),
    ]
    assert hourly_table.folders(["2024-03-02"]) == unchanged_folders
    assert [total for *_, total in collect_sorted_rows(hourly_table.read())] == [
        5,
        5,
        7,
        1,
    ]
    assert feed_updates.refresh_hourly_totals(hourly_table, feed_df).isEmpty()


@pytest.mark.parametrize(
    "received", ["2024-03-05 10:00", "2099-01-01"], ids=["tied", "future"]
)
def test_refresh_detects_new_rows_despite_tied_or_future_received_at(
    spark, tmp_path, received
):
    initial_rows = [make_feed_row("2024-03-05 08:00", 5, received)]
    new_rows = [
        make_feed_row(f"2024-03-0{day} 08:00", 2, "2024-03-05 10:00") for day in (4, 5)
    ]
    for rows in (initial_rows, initial_rows + new_rows):
        hourly_table = feed_updates.open_hourly_table(spark, tmp_path)
        feed_updates.refresh_hourly_totals(
            hourly_table, make_df(spark, "fare_counts", rows)
        )
    assert [
        (hour.day, total)
        for hour, *_, total in collect_sorted_rows(hourly_table.read())
    ] == [(4, 2), (5, 7)]
