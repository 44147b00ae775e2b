"""Tests for the CLI, using text files on disk. The malformed lines are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from faregate.cli import main
from faregate.plans.feed_updates import get_current_counts
from faregate.queries import QUERIES
from faregate.sources.versioned import VersionedTable
from tests.awkward_tables import STATIONS
from tests.support import (
    HEADER,
    assert_same_rows,
    run_reference_query,
    make_feed_row,
    make_raw_line,
    collect_sorted_rows,
    read_output_lines,
    write_tables,
)

HOUR = datetime(2024, 3, 5, 8)

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments) -> int:
    return main([str(argument) for argument in arguments])


def write_landed_file(path, lines, day: int) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    landed_at = datetime(2024, 6, day, 12).timestamp()
    os.utime(path, (landed_at, landed_at))


@pytest.fixture
def raw(tmp_path):
    prior_year_line = make_raw_line(time="03/05/2023 08:00:00 AM")
    write_landed_file(
        tmp_path / "raw/a.csv",
        [HEADER, make_raw_line(), "cut,short", prior_year_line],
        day=1,
    )
    write_landed_file(
        tmp_path / "raw/b.csv",
        [HEADER, make_raw_line(), make_raw_line(fare="Half")],
        day=20,
    )
    return tmp_path / "raw"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize(
    "arguments", [[], ["clean", "in"], ["hourly", "in", "out", "more"]]
)
def test_invalid_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_clean_then_hourly(raw, out, capsys):
    assert run("clean", raw, out / "cleaned") == 0
    report = capsys.readouterr().out.splitlines()
    assert len(report) == 8
    assert {"TOTAL_RECORDS: 5", "VALID_RECORDS: 3", "INVALID_RIDERSHIP: 0"} <= set(
        report
    )
    assert run("hourly", out / "cleaned/part-*", out / "hourly") == 0
    assert read_output_lines(out / "hourly") == [f"{HOUR},1,tap,10"]


def test_failures_return_exit_code_one(raw, out, capsys):
    assert run("clean", raw / "missing", out) == 1
    assert run("clean", raw, raw) == 1
    assert "already exists" in capsys.readouterr().err


def test_run_requires_reset_to_replace_existing_output(raw, out, capsys):
    assert run("run", raw, out) == 0
    assert run("run", raw, out, "--years", 2023) == 1
    assert run("run", raw / "missing", out, "--reset") == 1
    assert read_output_lines(out / "station_hourly") == [f"{HOUR},1,tap,10"]
    assert run("run", raw, out, "--years", 2023, "--reset") == 0
    assert read_output_lines(out / "station_hourly") == ["2023-03-05 08:00:00,1,tap,5"]
    assert run("reset", out) == 0
    assert not (out / "cleaned").exists()
    capsys.readouterr()
    assert run("unused", out) == 0
    assert capsys.readouterr().out.split() == sorted(
        map(str, (out / "_archive").iterdir())
    )


def test_quality(raw, capsys):
    assert run("quality", raw, "--years", 2023, 2024) == 0
    assert "VALID_RECORDS: 4" in capsys.readouterr().out


def test_quarantine_keeps_rejected_lines_unchanged(spark, raw, out):
    assert run("quarantine", raw, out) == 0
    [(line_id, file_name, line)] = collect_sorted_rows(
        spark.read.parquet(f"{out}/outcome=INVALID_TIMESTAMP")
    )
    assert (line_id, Path(file_name).name, line) == (3, "a.csv", "cut,short")


def test_compact_quarantines_invalid_lines(spark, tmp_path, out):
    write_landed_file(
        tmp_path / "run1/part-0",
        [f"{HOUR},1,tap,Full,5", f"{HOUR},1,tap,Full,0"],
        day=1,
    )
    write_landed_file(tmp_path / "run2/part-0", [f"{HOUR},1,tap,Full,+5"], day=2)
    assert run("compact", tmp_path / "run*", out, "--period", "day") == 0
    record = (HOUR, "1", "tap", "Full", 5)
    assert collect_sorted_rows(spark.read.parquet(f"{out}/records")) == [
        (*record, 2, 2, HOUR.date())
    ]
    quarantined_df = spark.read.parquet(f"{out}/quarantine").select("line")
    assert collect_sorted_rows(quarantined_df) == [(f"{HOUR},1,tap,Full,0",)]


def test_republishing_overwrites_existing_rows(spark, raw, out):
    assert run("publish", raw / "a.csv", "riders", out) == 0
    assert run("publish", raw, "riders", out) == 0
    assert collect_sorted_rows(spark.sql("SELECT * FROM riders")) == [
        (HOUR, "1", "tap", HOUR.date(), 10, 2)
    ]


def test_backfill_leaves_other_years_untouched(spark, raw, out, capsys):
    assert run("backfill", raw, out, "--years", 2023, 2024) == 0
    table_before = VersionedTable(spark, out)
    assert run("backfill", raw / "b.csv", out, "--years", 2023) == 0
    assert VersionedTable(spark, out).folders() == table_before.folders(["2024-01-01"])
    assert run("unused", out) == 0
    assert capsys.readouterr().out.split() == table_before.folders(["2023-01-01"])


@pytest.mark.parametrize(
    "command", [["load"], ["stream", "clean"]], ids=["load", "stream"]
)
def test_only_new_files_are_read(spark, raw, out, command):
    assert run(*command, raw, out) == 0
    write_landed_file(
        raw / "a.csv", [make_raw_line(station="changed after it was loaded")], day=1
    )
    write_landed_file(
        raw / "c.csv", [make_raw_line(), make_raw_line(station="2")], day=21
    )
    write_landed_file(
        raw / "moved in with an old time.csv", [make_raw_line(station="3")], day=1
    )
    assert run(*command, raw, out) == 0
    stations = [
        record[1] for record in collect_sorted_rows(VersionedTable(spark, out).read())
    ]
    assert stations == ["1", "1", "2", "3"]


def test_feed_upsert_status_and_refresh_commands(spark, awkward_dir, out):
    assert run("upsert", awkward_dir, out / "counts", "--period", "year") == 0
    counts_df = get_current_counts(VersionedTable(spark, out / "counts"))
    assert_same_rows(
        counts_df, run_reference_query("upsert_restated_counts", awkward_dir)
    )

    assert run("stream-feed", "status", awkward_dir, out / "status") == 0
    status_df = VersionedTable(spark, out / "status").read()
    assert_same_rows(
        status_df, run_reference_query("stream_station_status", awkward_dir)
    )

    assert run("refresh", awkward_dir, out / "hours", "--year", 2023) == 0
    assert {
        row[0].year
        for row in collect_sorted_rows(VersionedTable(spark, out / "hours").read())
    } == {2023}


@pytest.mark.parametrize(
    ("job", "rows"), [("on-time", 1), ("alerts", 3), ("weather", 1)]
)
def test_stream_feed_jobs_write_expected_row_counts(spark, tmp_path, out, job, rows):
    feed_rows = [make_feed_row(str(HOUR), riders=2000)]
    data_dir = write_tables(tmp_path, fare_counts=feed_rows, station_complexes=STATIONS)
    assert run("stream-feed", job, data_dir, out) == 0
    assert VersionedTable(spark, out).read().count() == rows


def test_query_writes_its_result(spark, awkward_dir, out):
    assert run("query", "quality_report", awkward_dir, "--output", out) == 0
    assert_same_rows(
        spark.read.parquet(str(out)), run_reference_query("quality_report", awkward_dir)
    )


def test_list_prints_every_query_with_a_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"- `{name}`: " not in readme] == []
