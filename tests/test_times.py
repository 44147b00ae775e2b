"""Test lenient timestamp parsing and timezone-naive datetime arithmetic."""

from datetime import datetime
from random import Random

from faregate.functions.clock import (
    floor_hour,
    add_hours,
    seconds_between,
    timestamp_ntz_literal,
)
from faregate.functions.timestamps import (
    parse_iso_timestamp,
    to_lenient_epoch_seconds,
    rolls_over,
    extract_timestamp_parts,
)
from faregate.plans.staging import stage_times
from tests.support import evaluate, make_lines_df, collect_sorted_rows


def test_parses_known_timestamps(spark):
    cases = {
        "01/01/2024 12:00:00 AM": (True, "2024-01-01 00:00:00"),
        "01/01/2024 12:59:59 PM": (True, "2024-01-01 12:59:59"),
        "03/10/2024 02:30:00 AM": (True, "2024-03-10 02:30:00"),
        "13/01/2023 01:00:00 AM": (True, "2024-01-01 01:00:00"),
        "02/30/2024 13:00:00 PM": (True, "2024-03-02 01:00:00"),
        "12/31/2023 11:59:60 PM": (True, "2024-01-01 00:00:00"),
        "01/-1/2024 01:00:00 AM": (True, "2023-12-30 01:00:00"),
        "1/ 2/2024  1:2:\t3 am xyz": (True, "2024-01-02 01:02:03"),
        '"1/2/2024 1:2:3 pm, roughly"': (True, "2024-01-02 13:02:03"),
        "01/01/24 01:00:00 AM": (True, None),
        "999999999/999999999/999999999 999999999:0:0 PM": (True, None),
        "01/01/2024 01:00:00": (False, None),
        "01/01/2024 01:00:00AM": (False, None),
        "01/01/2024 01:00:00  AM": (False, None),
        "01/01/0000002024 01:00:00 AM": (False, None),
        "2024-01-01T01:00:00": (False, None),
    }
    parsed_rows = collect_sorted_rows(stage_times(make_lines_df(spark, cases)))
    assert dict(zip(cases, (row[1:3] for row in parsed_rows))) == cases


def test_rollover_matches_java_lenient_calendar(spark, value):
    rng = Random(2)

    def generate_timestamp_string() -> str:
        month, day, hour, minute, second = (rng.randint(-15, 70) for _ in range(5))
        year = rng.randint(1700, 2500)
        am_pm = rng.choice(["AM", "pm", "Pm!"])
        return f"{month}/{day:02}/{year} {hour}: {minute}:{second} {am_pm}"

    java = spark._jvm.java
    parser = java.text.SimpleDateFormat("M/d/yyyy h:m:s a", java.util.Locale.US)
    parser.setTimeZone(java.util.TimeZone.getTimeZone("UTC"))
    inputs = [generate_timestamp_string() for _ in range(500)]
    expected = [parser.parse(text).getTime() // 1000 for text in inputs]
    assert (
        evaluate(
            spark, to_lenient_epoch_seconds(extract_timestamp_parts(value)), inputs
        )
        == expected
    )


def test_rolls_over_flags_only_out_of_range_fields(spark, value):
    no_rollover = ["02/29/2024 12:59:59 PM", "1/1/2024 0:0:0 AM", "unreadable"]
    out_of_range = ["02/29/2023 1:0:0 AM", "1/1/2024 13:0:0 AM", "1/1/2024 1:0:60 AM"]
    flags = evaluate(
        spark, rolls_over(extract_timestamp_parts(value)), no_rollover + out_of_range
    )
    assert flags == [False] * len(no_rollover) + [True] * len(out_of_range)


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark, value):
    invalid_inputs = [
        "2024-02-30T01:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T01:00:60",
        "2024-01-01",
    ]
    parsed = evaluate(
        spark,
        parse_iso_timestamp(value),
        ["2024-03-10T02:30:00.9999999", *invalid_inputs],
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), *[None] * len(invalid_inputs)]


def test_hour_arithmetic_ignores_dst(spark, value):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    floored = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, floor_hour(value), timestamps, "TIMESTAMP_NTZ") == floored
    shifted = evaluate(
        spark, add_hours(value, 1), [datetime(2024, 3, 10, 1)], "TIMESTAMP_NTZ"
    )
    assert shifted == floored[:1]


def test_seconds_between_is_floored(spark, value):
    end_times = [
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 4, 1, 0, 0, 0, 900_000),
    ]
    seconds = seconds_between(timestamp_ntz_literal("2024-01-01"), value)
    assert evaluate(spark, seconds, end_times, "TIMESTAMP_NTZ") == [-1, 91 * 86_400]
