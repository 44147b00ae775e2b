"""Timestamp parsing for raw exports.

Exports use `month/day/year hour:minute:second AM|PM` and are parsed leniently: parts may have one
to nine digits, a sign and leading whitespace, text after AM/PM is ignored, and out-of-range parts
roll over, so `02/30/2024 13:00:00 PM` is 1 a.m. on 2 March. Spark's parsers reject such input.

Parsing has two steps: `extract_timestamp_parts` and `to_lenient_epoch_seconds`. Store the parts in
an intermediate column so that the regex matching runs only once.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    floor,
    lit,
    pmod,
    regexp_replace,
    split,
    substring,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from faregate.functions.clock import EPOCH, timestamp_ntz_literal

# Indices into the array returned by `extract_timestamp_parts`.
MONTH, DAY, YEAR, HOUR, MINUTE, SECOND, MARKER = range(7)

_NUMBER_PATTERN = r"[ \t]*(-?[0-9]{1,9})"
_LENIENT_PATTERN = rf"(?s)\A{_NUMBER_PATTERN}/{_NUMBER_PATTERN}/{_NUMBER_PATTERN} {_NUMBER_PATTERN}:{_NUMBER_PATTERN}:{_NUMBER_PATTERN} ([AaPp])[Mm].*"

# The common zero-padded format, and the (start, length) of each part in it.
_PADDED_PATTERN = r"\A\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d [AP]M"
_PADDED_SLICES = ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2), (21, 1))

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_HOUR = r"(?:[01][0-9]|2[0-3])"

# Length of the 400-year Gregorian calendar cycle, in months and in days.
_CYCLE_MONTHS = 400 * 12
_CYCLE_DAYS = 146_097
_DAY_SECONDS = 86_400


def extract_timestamp_parts(text: Column) -> Column:
    """Extract the six numbers and the AM/PM initial as strings, or null if there is no match."""
    padded_parts = array(
        *(substring(text, start, length) for start, length in _PADDED_SLICES)
    )
    lenient_parts = split(
        regexp_replace(text, _LENIENT_PATTERN, "$1,$2,$3,$4,$5,$6,$7"), ","
    )
    return when(text.rlike(_PADDED_PATTERN), padded_parts).when(
        text.rlike(_LENIENT_PATTERN), lenient_parts
    )


def to_lenient_epoch_seconds(parts: Column) -> Column:
    """Convert `extract_timestamp_parts` output to epoch seconds, rolling over out-of-range parts.

    Whole 400-year cycles are counted separately, so the result is exact and cannot overflow for any
    nine-digit parts, even far outside the range of Spark's date types.
    """
    month, day, year, hour, minute, second = (
        parts[i].cast("long") for i in range(MARKER)
    )
    months = (year - 2000) * 12 + month - 1
    date_in_cycle = add_months(
        lit(date(2000, 1, 1)), pmod(months, _CYCLE_MONTHS).cast("int")
    )
    days = (
        floor(months / _CYCLE_MONTHS) * _CYCLE_DAYS + unix_date(date_in_cycle) + day - 1
    )
    pm_offset = when(parts[MARKER].isin("P", "p"), 12).otherwise(0)
    hours = when(hour == 12, 0).otherwise(hour) + pm_offset
    return days * _DAY_SECONDS + hours * 3600 + minute * 60 + second


def rolls_over(parts: Column) -> Column:
    """Check if any timestamp part is out of range for the calendar or a 12-hour clock."""
    month, day, year, hour, minute, second = (
        parts[i].cast("int") for i in range(MARKER)
    )
    strict_timestamp = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    in_range = year.between(1, 9999) & (hour <= 12) & (second <= 59)
    return when(in_range, strict_timestamp.isNull()).otherwise(parts.isNotNull())


def within_years(epoch_seconds: Column, start_year: int, end_year: int) -> Column:
    """Check if `epoch_seconds` falls between `start_year` and `end_year`, inclusive."""
    first_day = (date(start_year, 1, 1) - EPOCH.date()).days
    last_day = (date(end_year, 12, 31) - EPOCH.date()).days
    return epoch_seconds.between(
        first_day * _DAY_SECONDS, (last_day + 1) * _DAY_SECONDS - 1
    )


def in_any_year(epoch_seconds: Column, years: Collection[int]) -> Column:
    """Check if `epoch_seconds` falls in any of `years`."""
    if not years:
        raise ValueError("give at least one year")
    return reduce(or_, (within_years(epoch_seconds, year, year) for year in years))


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to `timestamp_ntz`. Values must fall within the years 1 to 9999."""
    return timestamp_ntz_literal(EPOCH) + epoch_seconds.cast("interval second")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction]`, truncated to seconds. Return null if invalid."""
    matches_format = text.rlike(
        rf"\A{_ISO_DATE}T{_ISO_HOUR}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
    )
    return when(matches_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_hour_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:00:00`, the format used in cleaned lines. Return null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_DATE} {_ISO_HOUR}:00:00\z"),
        text.try_cast("timestamp_ntz"),
    )
