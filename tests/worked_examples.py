"""Synthetic input rows covering each query's edge cases, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from tests.support import HEADER, make_feed_row, make_raw_line

at = datetime.fromisoformat
day = date.fromisoformat

HOUR = "2024-03-05 08:00:00"
MONDAY = day("2024-03-04")
METRES_PER_DEGREE = 111_194.926_645


class WorkedExample(NamedTuple):
    tables: dict[str, list]
    result: list[tuple]


def make_example(expected_rows: list[tuple], **tables: list) -> WorkedExample:
    return WorkedExample(tables, expected_rows)


def raw_line_rows(
    *lines: str, file="a", landed="2024-06-01", first_id=0
) -> list[tuple]:
    return [
        (line_id, file, at(landed), line)
        for line_id, line in enumerate(lines, first_id)
    ]


def cleaned_line_rows(*lines: str) -> list[tuple]:
    return [(line_id, "run/part", line) for line_id, line in enumerate(lines)]


def station_row(
    station_id: str, north_offset_m=0.0, borough="North", routes=None
) -> tuple:
    return (
        station_id,
        f"Stop {station_id}",
        borough,
        45 + north_offset_m / METRES_PER_DEGREE,
        7.0,
        routes,
    )


def crime_row(
    report_id: int, timestamp: str, north_offset_m=0.0, severity="felony"
) -> tuple:
    latitude = 45 + north_offset_m / METRES_PER_DEGREE
    return (
        report_id,
        at(timestamp),
        at(timestamp),
        "theft",
        severity,
        None,
        latitude,
        7.0,
    )


def weather_row(timestamp: str, temperature_c=None, rain=None, wind=None) -> tuple:
    return "North", at(timestamp), temperature_c, rain, wind


def days_after_monday(days: int) -> date:
    return MONDAY + timedelta(days)


def daily_feed_rows(riders_by_day: dict[int, int], station="1") -> list[dict]:
    """Build one feed row per entry in `riders_by_day`, whose keys are day offsets from `MONDAY`."""
    return [
        make_feed_row(f"{days_after_monday(n)} 08:00", r, station=station)
        for n, r in riders_by_day.items()
    ]


def crime_rows_in_cell(
    first_id: int, cell_y: int, cell_x: int, report_count: int
) -> list[dict]:
    cell_centre = {
        "latitude": (cell_y + 0.5) / 1024,
        "longitude": (cell_x + 0.5) / 1024,
    }
    return [{"report_id": first_id + n, **cell_centre} for n in range(report_count)]


REPAIRS = {
    "harmonized_hourly_totals": make_example(
        [(at(HOUR), "1", "fare card", 1), (at(HOUR), "1", "tap", 12)],
        fare_counts=[
            make_feed_row(HOUR, 5),
            make_feed_row(HOUR, 5, payment=" TAP", fare_class_category="full "),
            make_feed_row(HOUR, 7, payment="Tap"),
            make_feed_row(HOUR, 1, payment="Fare \t Card"),
            make_feed_row(HOUR, 100, payment=" null "),
            make_feed_row(HOUR, 100, fare_class_category="None "),
        ],
    ),
    "recover_rejected_lines": make_example(
        [
            (1, HOUR, "1", "tap", "Full", 1234, False, True),
            (2, HOUR, "1", "tap", "Full", 5, True, False),
            (3, HOUR, "1", "tap", "Full", 7, True, True),
        ],
        ridership_lines=raw_line_rows(
            make_raw_line(),
            make_raw_line(riders='"1,234"'),
            make_raw_line(time="2024-03-05T08:59:59.5"),
            make_raw_line(time="2024-03-05T08:00:00", riders="7.00"),
            make_raw_line(time="2024-03-05T24:00:00"),
            make_raw_line(time="2023-03-05T08:00:00"),
            make_raw_line(riders='"12,34"'),
            make_raw_line(riders="0.0"),
            make_raw_line(riders="5.0", station="none"),
        ),
    ),
    "retract_delivered_files": make_example(
        [(at(HOUR), "1", "tap", 12, 5, 1), (at(HOUR), "2", "tap", 5, None, 1)],
        ridership_lines=[
            *raw_line_rows(
                make_raw_line(), make_raw_line(riders="7"), make_raw_line(riders="7")
            ),
            *raw_line_rows(make_raw_line(station="2"), landed="2024-05-31", first_id=5),
            *raw_line_rows(
                make_raw_line(riders="+5"), file="b", landed="2024-07-01", first_id=9
            ),
        ],
    ),
    "completed_station_list": make_example(
        [
            ("1", "Stop 1", "North", 45.0, 7.0, True, ""),
            ("2", "Kept", "East", 46.0, 8.0, True, "borough,position"),
            ("3", "New", None, None, None, False, "station_complex"),
        ],
        station_complexes=[station_row("1"), ("2", "Kept", None, 0.0, 0.0, None)],
        fare_counts=[
            make_feed_row(HOUR, station="1", borough="South"),
            *(
                make_feed_row(HOUR, station="2", borough=b)
                for b in ("West", "East", "East")
            ),
            make_feed_row(
                HOUR, station="2", latitude=46.0, longitude=8.0, station_complex="Other"
            ),
            make_feed_row(HOUR, station="3", station_complex="New"),
        ],
    ),
    "hourly_with_station_details": make_example(
        [
            (at(HOUR), "007", "tap", 5, False, None, None, None, None),
            (at(HOUR), "7", "tap", 10, True, "Stop 7", "North", 45.0, 7.0),
        ],
        station_complexes=[station_row("7")],
        ridership_lines=raw_line_rows(
            make_raw_line(station="007"),
            *(make_raw_line(station="7", fare=fare) for fare in "AAB"),
        ),
    ),
}

LINE_AUDITS = {
    "rolled_over_timestamps": make_example(
        [
            (
                1,
                "a",
                make_raw_line(time="13/01/2023 01:00:00 AM"),
                "2024-01-01 01:00:00",
                5,
            ),
            (
                2,
                "a",
                make_raw_line(time="02/30/2024 01:00:00 PM"),
                "2024-03-01 13:00:00",
                5,
            ),
        ],
        ridership_lines=raw_line_rows(
            make_raw_line(time="02/29/2024 12:59:59 AM"),
            make_raw_line(time="13/01/2023 01:00:00 AM"),
            make_raw_line(time="02/30/2024 01:00:00 PM"),
            make_raw_line(time="12/31/2024 11:59:60 PM"),
        ),
    ),
    "overflowing_hourly_totals": make_example(
        [("h", "2", "m", 2**31, -(2**31)), ("h", "3", "m", -(2**31) - 1, 2**31 - 1)],
        cleaned_lines=cleaned_line_rows(
            "h,1,m,A,2147483647",
            "h,2,m,A,2147483647",
            "h,2,m,B,1",
            "h,3,m,A,-2147483648",
            "h,3,m,B,-1",
        ),
    ),
    "dropped_cleaned_lines": make_example(
        [
            (1, "too_few_fields", True, None),
            (2, "not_an_integer", True, None),
            (3, "key_too_short", True, 5),
            (4, "extra_fields", False, 5),
            (5, "pipe_in_key", False, 5),
        ],
        cleaned_lines=cleaned_line_rows(
            "h,1,m,A,-5",
            "h,1,m,A",
            "h,1,m,A,2147483648",
            "h,1,,A,5",
            "h,1,|m,A,5,",
            "h,1|2,m,A,5",
        ),
    ),
    "quality_by_file": make_example(
        [("a", 1, 4, 1, 1, 1, 0, 1, 0, 0, 0.5), ("b", 1, 0, 0, 0, 0, 0, 0, 0, 0, None)],
        ridership_lines=[
            *raw_line_rows(
                HEADER,
                make_raw_line(),
                make_raw_line("1/1/2023 1:0:0 AM"),
                "",
                make_raw_line(riders="0"),
            ),
            *raw_line_rows(HEADER, file="b", first_id=9),
        ],
    ),
    "rule_failure_overlap": make_example(
        [
            (False, False, False, False, False, False, 2),
            (False, True, False, False, True, True, 1),
            (True, False, True, True, False, False, 1),
        ],
        ridership_lines=raw_line_rows(
            make_raw_line(),
            make_raw_line(),
            make_raw_line("1/1/2023 1:0:0 AM", payment="", fare="NONE"),
            make_raw_line("soon", station="null", riders="1.5"),
            "too,short",
        ),
    ),
    "raw_field_profile": make_example(
        [
            (0, 3, 0, 2, 2, "b", 2),
            (1, 2, 1, 1, 1, "é", 1),
            (2, 1, 1, 0, None, None, None),
            *((index, 0, 0, 0, None, None, None) for index in range(3, 12)),
        ],
        ridership_lines=raw_line_rows(HEADER, "aa", '"b",é', " b ,None,"),
    ),
    "resent_file_overlap": make_example(
        [("a", 4, 0, None, False), ("b", 5, 4, "a", True), ("c", 3, 2, "a", False)],
        ridership_lines=[
            *raw_line_rows("1", "5", "6", HEADER, "", file="c", landed="2024-06-03"),
            *raw_line_rows(
                "1", "2", "3", "4", "5", file="b", landed="2024-06-02", first_id=10
            ),
            *raw_line_rows("1", "1", "2", "3", "4", first_id=20),
        ],
    ),
    "duplicate_loss_audit": make_example(
        [("1", 4, 3, 2, 22, 17, 12)],
        ridership_lines=raw_line_rows(
            make_raw_line(),
            make_raw_line(),
            make_raw_line(riders="+5"),
            make_raw_line(riders="7"),
        ),
    ),
    "conflicting_counts": make_example(
        [(HOUR, "1", "tap", "Full", 2, 5, 7, 12)],
        ridership_lines=raw_line_rows(
            *(make_raw_line(riders=riders) for riders in ("5", "005", "7")),
            *(make_raw_line(station="2", riders=riders) for riders in ("5", "+5")),
        ),
    ),
    "stage_reconciliation": make_example(
        [("2024-03", 3, 15, 2, 10, 1, 10, True), ("2024-04", 1, 5, 1, 5, 0, 0, False)],
        ridership_lines=raw_line_rows(
            *(make_raw_line(fare=fare) for fare in "AAB"),
            make_raw_line("4/1/2024 1:0:0 AM", payment='"a,b"'),
        ),
    ),
}

FEED_AUDITS = {
    "restatement_overcount": make_example(
        [("1", day("2024-03-05"), 12, 7, 5), ("2", day("2024-03-05"), 4, 0, 4)],
        fare_counts=[
            make_feed_row(HOUR, 5),
            make_feed_row(HOUR, 7, "2024-03-06"),
            make_feed_row(HOUR, 4, station="2"),
            make_feed_row(HOUR, 0, "2024-03-06", "2"),
            make_feed_row(HOUR, 3, station="3"),
            make_feed_row(HOUR, 3, "2024-03-06", "3"),
        ],
    ),
    "day_completeness": make_example(
        [
            (day("2024-03-05"), 3, 1, 10, 0.1),
            (day("2024-03-05"), 24, 3, 10, 0.3),
            (day("2024-03-05"), 48, 3, 10, 0.3),
            (day("2024-03-05"), 168, 6, 10, 0.6),
        ],
        fare_counts=[
            make_feed_row(HOUR, 1, "2024-03-06 03:00:00"),
            make_feed_row(HOUR, 1, "2024-05-01"),
            make_feed_row(HOUR, 2, "2024-03-06 03:00:01"),
            make_feed_row(HOUR, 3, "2024-03-13 00:00:00"),
            make_feed_row(HOUR, 4, "2024-03-13 00:00:01"),
        ],
    ),
    "delivery_lateness": make_example(
        [(day("2024-03-05"), 4, 1, 1, 0, 172_801, 172_801)],
        fare_counts=[
            make_feed_row(HOUR, 0, "2024-03-05 07:59:59.5"),
            make_feed_row(HOUR, 1, "2024-03-05 08:00:00.9"),
            make_feed_row(HOUR, 1, "2024-03-07 08:00:00"),
            make_feed_row(HOUR, 1, "2024-03-07 08:00:01"),
        ],
    ),
    "reporting_gaps": make_example(
        [("1", at("2024-03-09 09:00"), at("2024-03-10 09:00"), 24)],
        fare_counts=[
            make_feed_row(f"2024-03-{time}")
            for time in ("08 08:00", "09 08:59", "10 09:00")
        ],
    ),
    "label_spelling_variants": make_example(
        [
            ("payment_method", " tap", "tap", 1, "TAP"),
            ("payment_method", "TAP", "tap", 2, "TAP"),
            ("payment_method", "tap", "tap", 2, "TAP"),
        ],
        fare_counts=[
            make_feed_row(HOUR, payment=p)
            for p in ["tap", "TAP"] * 2 + [" tap", "É", "é"]
        ],
    ),
    "station_list_mismatches": make_example(
        [
            ("1", "borough_differs", 1),
            ("1", "position_differs", 1),
            ("2", "no_rows", 0),
            ("3", "unlisted", 1),
        ],
        station_complexes=[station_row("1"), station_row("2")],
        fare_counts=[
            make_feed_row(HOUR, borough="north", latitude=45.004),
            make_feed_row(HOUR, borough="North", longitude=7.006),
            make_feed_row(HOUR, latitude=float("nan")),
            make_feed_row(HOUR, station="3"),
            make_feed_row(HOUR, station="NULL"),
        ],
    ),
    "station_name_history": make_example(
        [
            ("1", 1, "Elm", days_after_monday(0), days_after_monday(7)),
            ("1", 2, "Oak", days_after_monday(7), days_after_monday(8)),
            ("1", 3, "Elm", days_after_monday(8), None),
        ],
        fare_counts=[
            make_feed_row(str(days_after_monday(n)), station_complex=name)
            for n, names in {
                0: "Elm",
                5: "Oak Elm",
                7: "Oak Oak Elm",
                8: "Elm none none",
            }.items()
            for name in names.split()
        ],
    ),
}

RIDERSHIP_REPORTS = {
    "transfer_share_by_station": make_example(
        [("1", "2024-03", 10, 4, 1, 0.4), ("2", "2024-03", 0, 0, 1, None)],
        fare_counts=[
            make_feed_row(HOUR, 8, transfers=8),
            make_feed_row(HOUR, 10, "2024-03-06", transfers=4),
            make_feed_row("2024-03-06", 5, transfers=6),
            make_feed_row(HOUR, station="2"),
        ],
    ),
    "payment_share_by_week": make_example(
        [
            ("1", days_after_monday(0), "tap", 5, 1.0, None),
            ("1", days_after_monday(7), "TAP", 1, 0.25, 0.0),
            ("1", days_after_monday(7), "tap", 3, 0.75, 1.0),
            ("1", days_after_monday(21), "tap", 2, 1.0, None),
        ],
        fare_counts=[
            *daily_feed_rows({6: 5, 7: 3, 21: 2}),
            make_feed_row("2024-03-17 23:59", 1, payment="TAP"),
        ],
    ),
    "fare_class_mix": make_example(
        [
            ("2024-03", "1", "Full", 2, 0.5, 0.8, 0.625),
            ("2024-03", "1", "Half", 2, 0.5, 0.2, 2.5),
            ("2024-03", "2", "Full", 6, 1.0, 0.8, 1.25),
        ],
        fare_counts=[
            make_feed_row(HOUR, 2),
            make_feed_row(HOUR, 2, fare_class_category="Half"),
            make_feed_row(HOUR, 6, station="2"),
        ],
    ),
    "top_stations_by_month": make_example(
        [
            *(
                ("2024-03", "North", rank, station_id, 5, None)
                for rank, station_id in enumerate("1 10 11 2 3 4 5 6 7 8".split(), 1)
            ),
            ("2024-04", "North", 1, "9", 2, 11),
            ("2024-04", "North", 2, "10", 1, 2),
            ("2024-06", "North", 1, "9", 1, None),
        ],
        station_complexes=[
            *(station_row(str(n)) for n in range(1, 12)),
            station_row("12", borough=None),
        ],
        fare_counts=[
            *(make_feed_row(HOUR, station=str(n)) for n in range(1, 14)),
            make_feed_row("2024-04-01", 2, station="9"),
            make_feed_row("2024-04-30 23:59", 1, station="10"),
            make_feed_row("2024-06-01", 1, station="9"),
        ],
    ),
    "ridership_rollup": make_example(
        [
            ("borough", "2024-03", None, None, 2, 1),
            ("borough", "2024-03", "North", None, 5, 1),
            ("month", "2024-03", None, None, 7, 2),
            ("station", "2024-03", None, "2", 2, 1),
            ("station", "2024-03", "North", "1", 5, 1),
            ("total", None, None, None, 7, 2),
        ],
        station_complexes=[station_row("1")],
        fare_counts=daily_feed_rows({0: 1, 1: 4}) + daily_feed_rows({0: 2}, "2"),
    ),
    "route_ridership": make_example(
        [(None, MONDAY, 1, 1, 1.0), ("A", MONDAY, 2, 7, 4.5), ("B", MONDAY, 1, 5, 2.5)],
        station_complexes=[
            station_row("1", routes=["A", "B", "A", None]),
            station_row("2", routes=["A"]),
        ],
        fare_counts=daily_feed_rows({0: 5})
        + daily_feed_rows({0: 2}, "2")
        + daily_feed_rows({0: 1}, "3"),
    ),
    "station_peak_hours": make_example(
        [("1", day("2024-03-05"), 8, 4, 10, 0.4)],
        fare_counts=[
            make_feed_row(f"2024-03-05 {time}", riders)
            for time, riders in {"00:00": 2, "08:00": 1, "08:59": 3, "23:59": 4}.items()
        ],
    ),
    "hour_of_week_profile": make_example(
        [("1", 1, 8, 6, 3, 2.0), ("1", 1, 9, 3, 3, 1.0), ("1", 7, 8, 1, 1, 1.0)],
        fare_counts=[
            *daily_feed_rows({0: 2, 6: 1, 21: 4}),
            make_feed_row("2024-03-11 09:00", 3),
        ],
    ),
    "station_daily_trend": make_example(
        [
            ("1", days_after_monday(0), 2, 2, None, None, 2),
            ("1", days_after_monday(6), 3, 5, None, None, 5),
            ("1", days_after_monday(7), 5, 8, 2, 2.5, 10),
        ],
        fare_counts=[
            *daily_feed_rows({0: 2, 6: 3, 7: 5}),
            make_feed_row("2023-12-31 23:59"),
        ],
    ),
    "dense_hourly_grid": make_example(
        [
            ("1", at("2024-03-10 01:00"), 5, 0),
            ("1", at("2024-03-10 02:00"), 0, 1),
            ("1", at("2024-03-10 03:00"), 0, 2),
            ("1", at("2024-03-10 04:00"), 5, 0),
        ],
        fare_counts=[
            make_feed_row("2024-03-10 01:59"),
            make_feed_row("2024-03-10 04:00"),
        ],
    ),
    "year_over_year_ridership": make_example(
        [
            ("1", 2020, 1, 4, None, None),
            ("1", 2021, 1, 6, 4, 1.5),
            ("1", 2023, 1, 1, None, None),
        ],
        ridership_lines=raw_line_rows(
            *(
                make_raw_line(f"{date_text} 1:0:0 AM", riders=riders)
                for date_text, riders in zip(
                    "1/1/2019 1/1/2020 13/1/2020 1/1/2023".split(), "9461"
                )
            )
        ),
    ),
    "unusual_station_days": make_example(
        [("1", days_after_monday(0), 93, 100.0, 1.0, "low")],
        fare_counts=[
            *daily_feed_rows(
                dict(zip(range(0, 56, 7), [93, 99, 99, 100, 100, 101, 101, 106]))
            ),
            *daily_feed_rows(
                dict(zip(range(1, 50, 7), [1, 99, 99, 100, 101, 101, 900]))
            ),
        ],
    ),
    "ridership_level_shifts": make_example(
        [
            ("1", days_after_monday(16), 10.0, 30.0, 3.0),
            ("2", days_after_monday(14), 5.0, 5.0, 1.0),
        ],
        fare_counts=[
            *daily_feed_rows(dict(enumerate([10] * 16 + [30] * 14))),
            *daily_feed_rows(dict(enumerate([5] * 30)), "2"),
            *daily_feed_rows(dict(enumerate([5] * 27)), "3"),
        ],
    ),
}
