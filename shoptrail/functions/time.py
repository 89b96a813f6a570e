"""UTC calendar arithmetic.

All functions operate on microseconds since the epoch, so results do not depend on the session
time zone or its daylight saving rules.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration.total_seconds():f} seconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add an exact duration, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from start to end."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from start to end as a fractional number of units."""
    return micros_between(start, end) / to_micros(unit)


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    dividend = F.col(dividend) if isinstance(dividend, str) else dividend
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(period))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def start_of_week(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))
