"""Date and time arithmetic on wall-clock timestamps.

All timestamps are TIMESTAMP_NTZ and every day has 24 hours. `date_trunc`, `date_format` and
`timestampdiff` convert such values through the session time zone and shift times that fall in a
daylight saving time (DST) gap, so the jobs use these expressions instead.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    lit,
    substring_index,
    trunc,
    unix_date,
    weekday,
    when,
    window,
)

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | str) -> Column:
    """Convert a date, naive datetime or ISO string to a TIMESTAMP_NTZ literal."""
    return lit(str(value)).cast("timestamp_ntz")


def between(timestamp: Column | str, start: date | None, end: date | None) -> Column:
    """Check whether `timestamp` is in [`start`, `end`). None leaves that side unbounded."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    at_or_after_start = (
        timestamp >= timestamp_ntz_literal(start) if start else lit(True)
    )
    before_end = timestamp < timestamp_ntz_literal(end) if end else lit(True)
    return at_or_after_start & before_end


def in_year(timestamp: Column, year: int) -> Column:
    """Check whether `timestamp` is in `year`, using a range filter to allow predicate pushdown."""
    return between(timestamp, date(year, 1, 1), date(year + 1, 1, 1))


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert `timestamp` to whole hours since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date")) * 24 + hour(timestamp)


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to `timestamp`."""
    return timestamp + lit(hours).cast("interval hour")


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour (see `to_epoch_hour`) to the timestamp at the start of that hour."""
    return add_hours(timestamp_ntz_literal(EPOCH), epoch_hour)


def floor_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour. Spark drops rows where it is null."""
    return window(timestamp, "1 hour")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def month_label(timestamp: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(day) >= 5


def day_type(day: Column) -> Column:
    """Label a date or timestamp as `weekend` or `weekday`."""
    return when(is_weekend(day), "weekend").otherwise("weekday")
