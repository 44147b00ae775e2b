"""Test the cleaning and hourly aggregation jobs on text files, individually and end to end."""

import pytest
from pyspark import TaskContext

from faregate.operators.cleaned_text import aggregate_cleaned_lines
from faregate.plans import full_run
from faregate.plans.cleaning import write_cleaned
from faregate.plans.full_run import StageError, reset_output, run_both_stages
from faregate.plans.hourly import write_hourly
from faregate.sources.text import read_lines, read_numbered_lines
from tests.support import (
    HEADER,
    make_lines_df,
    physical_plan,
    make_raw_line,
    collect_sorted_rows,
    read_output_lines,
)

HOUR = "2024-03-05 08:00:00"
LINES = [
    HEADER,
    make_raw_line(),
    make_raw_line(),
    make_raw_line(fare="Half"),
    make_raw_line(riders="0"),
    "",
]
COUNTERS = {
    "TOTAL_RECORDS": 5,
    "VALID_RECORDS": 3,
    "FILTERED_WRONG_YEAR": 0,
    "INVALID_TIMESTAMP": 1,
    "INVALID_STATION_ID": 0,
    "INVALID_RIDERSHIP": 1,
    "NULL_PAYMENT_METHOD": 0,
    "NULL_FARE_CLASS_CATEGORY": 0,
}


def fail(*_args):
    raise OSError("disk full")


@pytest.mark.parametrize(
    ("lines", "totals"),
    [
        (["h,1,m,A,5", "h,1,m,A,5", "h,1,m,B,-2", "h,1,m,C,0"], [("h", "1", "m", 8)]),
        (["h,1,m,A,7,5"], [("h", "1", "m", 7)]),
        ([",1,m,A,5", "h,,m,A,5"], [("", "1", "m", 5), ("h", "", "m", 5)]),
        (["h,1,a|b,A,5", "h,1,a,A,2"], [("h", "1", "a", 2), ("h", "1", "a", 5)]),
        (["h,s|t,m,A,5", "h,1,|x,A,5"], [("h", "1", "", 5), ("h", "s", "t", 5)]),
        (
            [
                "h,1,A,B,fare,5",
                "h,1,,A,5",
                "h,1,|,A,5",
                "h,1,m,A",
                "h,1,m,A, 5",
                HEADER,
            ],
            [],
        ),
    ],
    ids=[
        "repeats",
        "extra field",
        "empty key parts",
        "pipe cuts",
        "pipe shifts",
        "dropped",
    ],
)
def test_aggregate_cleaned_lines(spark, lines, totals):
    assert (
        collect_sorted_rows(
            aggregate_cleaned_lines(make_lines_df(spark, lines)).drop("key")
        )
        == totals
    )


def test_read_lines_accepts_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeffone\r\ntwo\rthree".encode())
    (tmp_path / "b.txt").write_text("four\n\n")

    def read_sorted(path) -> list[str]:
        return sorted(row.line for row in read_lines(spark, path).collect())

    assert (
        read_sorted(tmp_path / "a.csv")
        == read_sorted(tmp_path / "*.csv")
        == ["one", "three", "two"]
    )
    assert read_sorted(tmp_path.as_uri()) == ["", "four", "one", "three", "two"]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {n * 7919 % 1000}" for n in range(600)]
    (tmp_path / "b").write_text("\n".join(lines[100:]))
    (tmp_path / "a").write_text("\n".join(lines[:100]))
    numbered_df = read_numbered_lines(spark, tmp_path).drop("file_name")
    assert collect_sorted_rows(numbered_df) == list(enumerate(lines, 1))
    assert "Exchange hashpartitioning" not in physical_plan(numbered_df)


def test_ordered_output_is_sorted_across_files_with_exact_counters(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    stations = [*map(str, range(1, 120)), "a", "B", "ｚ", "😀"]
    lines_df = make_lines_df(
        spark, ["", *(make_raw_line(station=station) for station in stations)]
    )
    counters = run_both_stages(lines_df, tmp_path, ordered=True)

    assert (counters["VALID_RECORDS"], counters["INVALID_TIMESTAMP"]) == (
        len(stations),
        1,
    )
    assert len(list((tmp_path / "cleaned").glob("part-*"))) > 1
    expected_lines = sorted(f"{HOUR},{station},tap,Full,5" for station in stations)
    assert read_output_lines(tmp_path / "cleaned") == expected_lines
    sorted_stations = sorted(stations, key=lambda station: f"{station}|")
    assert read_output_lines(tmp_path / "station_hourly") == [
        f"{HOUR},{s},tap,5" for s in sorted_stations
    ]


def test_records_serializing_to_same_line_are_deduplicated(spark, tmp_path):
    lines = [
        make_raw_line(payment='"a,b"', fare="c"),
        make_raw_line(payment="a", fare='"b,c"'),
    ]
    write_cleaned(make_lines_df(spark, lines), tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == [f"{HOUR},1,a,b,c,5"]


def test_counters_stay_exact_when_tasks_are_retried(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    lines_df = make_lines_df(spark, LINES)
    flaky_df = lines_df.mapInArrow(fail_first_attempt, lines_df.schema)
    assert write_cleaned(flaky_df, tmp_path / "out") == COUNTERS


@pytest.mark.parametrize("write", [write_cleaned, write_hourly])
def test_write_raises_if_output_dir_exists(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(make_lines_df(spark, LINES), tmp_path)


def test_rerun_requires_reset_and_starts_from_scratch(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    assert run_both_stages(make_lines_df(spark, LINES), tmp_path) == COUNTERS
    new_lines_df = make_lines_df(spark, [make_raw_line(station="2")])
    with pytest.raises(FileExistsError):
        run_both_stages(new_lines_df, tmp_path)
    assert read_output_lines(tmp_path / "station_hourly") == [f"{HOUR},1,tap,10"]

    archive_dir = reset_output(spark, tmp_path)
    run_both_stages(new_lines_df, tmp_path)
    assert read_output_lines(tmp_path / "cleaned") == [f"{HOUR},2,tap,Full,5"]
    assert read_output_lines(tmp_path / "station_hourly") == [f"{HOUR},2,tap,5"]
    assert read_output_lines(tmp_path / archive_dir / "station_hourly") == [
        f"{HOUR},1,tap,10"
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reset_is_noop_if_base_dir_is_missing(spark, tmp_path):
    assert reset_output(spark, tmp_path / "missing") is None


def test_run_resumes_from_cleaned_output_after_aggregation_failure(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StageError, match="aggregation"):
        patch.setattr(full_run, "write_hourly", fail)
        run_both_stages(make_lines_df(spark, LINES), tmp_path)
    (tmp_path / "station_hourly").mkdir()
    (tmp_path / "station_hourly/part-0").write_text("half written")

    monkeypatch.setattr(full_run, "write_cleaned", fail)
    assert run_both_stages(make_lines_df(spark, LINES), tmp_path) == COUNTERS
    assert read_output_lines(tmp_path / "station_hourly") == [f"{HOUR},1,tap,10"]


def test_resume_rejects_changed_input_or_options(spark, tmp_path, monkeypatch):
    lines_df = make_lines_df(spark, LINES)
    with monkeypatch.context() as patch, pytest.raises(StageError, match="aggregation"):
        patch.setattr(full_run, "write_hourly", fail)
        run_both_stages(lines_df, tmp_path)
    modified_df = make_lines_df(spark, [line.replace("Half", "Free") for line in LINES])
    cases = (
        (modified_df, {}),
        (lines_df, {"years": [2023]}),
        (lines_df, {"ordered": True}),
    )
    for input_df, options in cases:
        with pytest.raises(FileExistsError, match="other lines or options"):
            run_both_stages(input_df, tmp_path, **options)
    assert run_both_stages(make_lines_df(spark, reversed(LINES)), tmp_path) == COUNTERS


def test_run_restarts_after_cleaning_failure(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StageError, match="cleaning"):
        patch.setattr(full_run, "write_cleaned", fail)
        run_both_stages(make_lines_df(spark, LINES), tmp_path)
    assert not (tmp_path / "station_hourly").exists()

    (tmp_path / "cleaned/_temporary/0").mkdir(parents=True)
    assert run_both_stages(make_lines_df(spark, LINES), tmp_path) == COUNTERS
