"""Test validating raw lines and parsing them into records. The malformed lines are synthetic."""

from datetime import datetime

from faregate.operators.records import hourly_totals, line_records
from faregate.operators.validation import classify
from tests.support import HEADER, make_lines_df, make_raw_line, collect_sorted_rows

HOUR = datetime(2024, 3, 5, 8)


def test_line_is_classified_by_first_failing_rule(spark):
    cases = {
        make_raw_line(): "VALID_RECORDS",
        make_raw_line() + ",extra": "VALID_RECORDS",
        make_raw_line(payment='" null "'): "VALID_RECORDS",
        make_raw_line().rpartition(",")[0]: "INVALID_TIMESTAMP",
        make_raw_line(time="soon", station=""): "INVALID_TIMESTAMP",
        f'"{HEADER}"': "INVALID_TIMESTAMP",
        "": "INVALID_TIMESTAMP",
        make_raw_line(time="03/05/2023 08:00:00 AM", station=""): "FILTERED_WRONG_YEAR",
        make_raw_line(time="03/05/999999999 08:00:00 AM"): "FILTERED_WRONG_YEAR",
        make_raw_line(station="NULL", riders="0"): "INVALID_STATION_ID",
        make_raw_line(riders="-1", payment="none"): "INVALID_RIDERSHIP",
        make_raw_line(payment=' "" ', fare=""): "NULL_PAYMENT_METHOD",
        make_raw_line(fare='"  "'): "NULL_FARE_CLASS_CATEGORY",
    }
    outcomes_df = classify(make_lines_df(spark, [HEADER, *cases, HEADER])).select(
        "line", "outcome"
    )
    assert dict(outcomes_df.collect()) == cases


def test_lines_differing_only_in_minutes_or_formatting_are_deduplicated(spark):
    lines = [
        make_raw_line(),
        make_raw_line(time="3/5/2024 8:59:59 am"),
        make_raw_line(station=' "1" ', riders="+005"),
        make_raw_line().replace("North", "South"),
    ]
    assert collect_sorted_rows(line_records(make_lines_df(spark, lines))) == [
        (HOUR, "1", "tap", "Full", 5)
    ]


def test_hourly_totals_ignore_duplicates_and_do_not_overflow(spark):
    int32_max = 2**31 - 1
    lines = [
        make_raw_line(riders=int32_max),
        make_raw_line(riders=int32_max),
        make_raw_line(fare="Half", riders=int32_max),
    ]
    totals_df = hourly_totals(line_records(make_lines_df(spark, lines)))
    assert collect_sorted_rows(totals_df) == [(HOUR, "1", "tap", 2 * int32_max)]


def test_year_filter_accepts_non_consecutive_years(spark):
    lines = [
        make_raw_line(time=f"12/31/{year} 11:59:59 PM") for year in range(2019, 2024)
    ]
    records_df = line_records(make_lines_df(spark, lines), [2020, 2022])
    assert [record[0].year for record in collect_sorted_rows(records_df)] == [
        2020,
        2022,
    ]
