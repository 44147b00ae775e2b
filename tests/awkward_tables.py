"""Small input tables covering edge cases. All rows, including corrupted text, are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from tests.support import HEADER, make_raw_line

STATIONS = [
    ("1", "Hub (A,B)", "North", 45.3, -35.2, ["A", "B", "A", None]),
    ("10", "Twin of the hub", "North", 45.3, -35.2, ["B"]),
    ("2", "Next door", "North", 45.304, -35.2, []),
    ("3", "End of the chain", "Île", 45.308, -35.2, None),
    ("T8", None, "Île", 45.33, -35.25, [None]),
    ("é", "No borough", None, 45.335, -35.25, ["C"]),
    ("4", "Placeholder", "South", 0.0, 0.0, ["C"]),
    ("5", "null", "South", nan, -35.2, ["A"]),
    ("6", "Off the globe", "North", 95.0, inf, ["A"]),
    ("7", "Date line, west", "South", 10.0, 179.999, ["D"]),
    ("unused", "Date line, east", "South", 10.0, -179.999, ["D"]),
]

_FIRST_DAY = datetime(2023, 12, 28)
_DAYS = 125

# Local times in the DST gap and the DST overlap of the session time zone.
_SKIPPED = datetime(2024, 3, 10, 2, 30)
_REPEATED = datetime(2024, 11, 3, 1, 30)

_EDGE_CASE_LABELS = [
    "",
    " ",
    "NULL",
    "nOnE",
    " null ",
    "a|b",
    "|",
    "TAP",
    " tap",
    "t\t ap",
    "t ap",
    "😀",
]
_EDGE_CASE_FIELDS = [
    *_EDGE_CASE_LABELS,
    '"a,b"',
    '"x,7"',
    '" null "',
    '""',
    '"',
    '\t"q"\x01',
    "ｚ",
    " ",
]
_EDGE_CASE_COUNTS = [
    "0",
    "-4",
    "5.0",
    '"1,234"',
    "+5",
    "007",
    " 5",
    "",
    "2147483647",
    "2147483648",
    "٣",
]
_EDGE_CASE_TIMES = [
    "03/10/2024 02:30:00 AM",
    "11/03/2024 01:30:00 AM",
    "13/01/2023 01:00:00 AM",
    "12/31/2023 11:59:60 PM",
    "02/30/2024 13:00:00 PM",
    "1/2/2024 1:2:3 am, roughly",
    '"1/2/2024 1:2:3 pm, roughly"',
    "01/01/999999 01:00:00 AM",
    "01/01/24 01:00:00 AM",
    "2024-03-10T02:30:00.000",
    "2024-02-30T08:00:00",
    "01/01/2024 01:00:00",
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = Random(seed)
    return {
        "ridership_lines": _generate_ridership_lines(rng),
        "cleaned_lines": _generate_cleaned_lines(rng),
        "fare_counts": _generate_fare_counts(rng),
        "station_complexes": STATIONS,
        "weather_observations": _generate_weather(rng),
        "crime_reports": _generate_crime_reports(rng),
    }


def _maybe_edge_case(rng: Random, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: Random) -> datetime:
    timestamp = _FIRST_DAY + timedelta(days=_DAYS) * rng.random()
    return _maybe_edge_case(rng, timestamp, [_SKIPPED], 0.01)


def _generate_ridership_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str:
        year = rng.choice([2019, 2020, 2022, 2023, 2025, *[2024] * 9])
        timestamp = (
            f"0{rng.randint(1, 3)}/05/{year} 08:{rng.choice(['00', '45'])}:00 AM"
        )
        line = make_raw_line(
            _maybe_edge_case(rng, timestamp, _EDGE_CASE_TIMES, 0.25),
            _maybe_edge_case(
                rng, rng.choice(["1", "1", "10", "2", "007"]), _EDGE_CASE_FIELDS
            ),
            _maybe_edge_case(rng, rng.choice(["tap", "card"]), _EDGE_CASE_FIELDS),
            _maybe_edge_case(rng, rng.choice(["Full", "Half"]), _EDGE_CASE_FIELDS),
            _maybe_edge_case(rng, rng.randint(1, 6), _EDGE_CASE_COUNTS, 0.2),
        )
        truncated = line[: rng.randrange(len(line))]
        return _maybe_edge_case(
            rng, line, ["", HEADER, f'"{HEADER}', truncated, line + line, f'{line},"']
        )

    files = {
        f"{month}.csv": (month, [generate_line() for _ in range(400)])
        for month in (2, 7, 9, 12)
    }
    files["resent.csv"] = (
        11,
        files["2.csv"][1][:300] + [generate_line() for _ in range(20)],
    )
    files["headers.csv"] = (3, [HEADER, HEADER])
    rows = [
        (file_name, datetime(2024, month, 1), line)
        for file_name, (month, lines) in files.items()
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_cleaned_lines(rng: Random) -> list[tuple]:
    edge_case_hours = [
        "",
        "2024-03-10 02:00:00",
        "2024-02-30 01:00:00",
        "2023-01-05 24:00:00",
        "|",
    ]

    def generate_line() -> str:
        fields = [
            _maybe_edge_case(
                rng, f"2024-0{rng.randint(1, 2)}-05 08:00:00", edge_case_hours
            ),
            _maybe_edge_case(rng, rng.choice(["1", "10", "2"]), _EDGE_CASE_FIELDS),
            _maybe_edge_case(rng, "tap", _EDGE_CASE_FIELDS),
            _maybe_edge_case(rng, "Full", _EDGE_CASE_FIELDS),
            _maybe_edge_case(rng, str(rng.randint(1, 6)), _EDGE_CASE_COUNTS, 0.3),
        ]
        return ",".join(
            _maybe_edge_case(rng, fields, [[], [HEADER], fields[:4], [*fields, "9"]])
        )

    return [
        (line_id, f"run{line_id % 3}/part", generate_line()) for line_id in range(900)
    ]


def _generate_fare_counts(rng: Random) -> list[tuple]:
    rows = []
    for station_id, name, borough, latitude, longitude, _ in [
        *STATIONS[:-1],
        ("9", *STATIONS[0][1:]),
    ]:
        for _ in range(1500 if station_id == "1" else 350):
            event_time = _maybe_edge_case(
                rng, _random_timestamp(rng), [_REPEATED, datetime(2001, 1, 1)], 0.001
            )
            labels = [
                _maybe_edge_case(
                    rng, rng.choice(valid_labels), [None, *_EDGE_CASE_LABELS]
                )
                for valid_labels in (["tap", "card"], ["Full", "Half"])
            ]
            for _ in range(_maybe_edge_case(rng, 1, [2, 3])):
                delay_hours = _maybe_edge_case(
                    rng, 2, [-0.0001, 47.5, 48, 49, 900], 0.3
                )
                row = (
                    _maybe_edge_case(rng, event_time, [None], 0.02),
                    "subway",
                    _maybe_edge_case(rng, station_id, [None, "none", " "], 0.02),
                    _maybe_edge_case(rng, name, [None, "Renamed", ""], 0.3),
                    _maybe_edge_case(rng, borough, [None, "north"]),
                    *labels,
                    _maybe_edge_case(
                        rng, rng.randint(5, 9), [None, 0, -3, 2000, 2**31 - 1], 0.04
                    ),
                    _maybe_edge_case(rng, 1, [None, -1, 99]),
                    _maybe_edge_case(rng, latitude, [None, nan, inf, 0.0, 45.4]),
                    _maybe_edge_case(rng, longitude, [None, nan, 0.0]),
                    None,
                    event_time + timedelta(hours=delay_hours),
                )
                rows += [row] * _maybe_edge_case(rng, 1, [2])
    return rows


def _generate_weather(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        borough = _maybe_edge_case(rng, rng.choice(["North", "Île"]), [None, "South"])
        timestamp = _random_timestamp(rng)
        observed_at = _maybe_edge_case(
            rng, timestamp, [None, timestamp.replace(minute=0, second=0, microsecond=0)]
        )
        for _ in range(_maybe_edge_case(rng, 1, [2])):
            readings = [
                rng.uniform(-5, 20),
                _maybe_edge_case(rng, 0.0, [0.3, 1.0, 6.0]),
                12.0,
            ]
            dirty_readings = [
                _maybe_edge_case(rng, value, [None, nan, inf, -inf])
                for value in readings
            ]
            rows.append((borough, observed_at, *dirty_readings))
    return rows


def _generate_crime_reports(rng: Random) -> list[tuple]:
    rows = []
    for report_id in range(900):
        _, _, borough, latitude, longitude, _ = rng.choice(STATIONS)
        nearby_coords = (
            latitude + rng.gauss(0, 0.002),
            longitude + rng.gauss(0, 0.001),
        )
        coords = _maybe_edge_case(
            rng,
            nearby_coords,
            [(latitude, longitude), (None, longitude), nearby_coords[::-1]],
        )
        event_time = _random_timestamp(rng)
        timestamps = (
            _maybe_edge_case(rng, event_time, [None]),
            event_time + timedelta(days=_maybe_edge_case(rng, 0, [60])),
        )
        severity = rng.choice(["felony", "Felony", "violation", None])
        row = (report_id, *timestamps, "theft", severity, borough, *coords, None)
        rows += [row] * _maybe_edge_case(rng, 1, [3])
    return rows
