"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers do not depend on that time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_lit(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_lit(EPOCH)
    )


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return steps_between(start, end, timedelta(microseconds=1))


def steps_between(start: Column, end: Column, step: timedelta) -> Column:
    """Return the number of steps from ``start`` to ``end``, truncated towards zero."""
    return F.call_function("div", end - start, interval_lit(step))


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``, which must divide a day evenly."""
    origin = timestamp_lit(datetime.min)
    seconds = (timestamp - origin).cast("long")
    return origin + (seconds - seconds % int(step.total_seconds())).cast(
        "interval second"
    )


def in_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``, inclusive."""
    return timestamp.between(timestamp_lit(start), timestamp_lit(end))


def minute_label(timestamp: Column) -> Column:
    """Format a timestamp to the minute, e.g. ``2025-03-02 18:05``."""
    time_of_day = F.format_string(" %02d:%02d", F.hour(timestamp), F.minute(timestamp))
    return F.concat(timestamp.cast("date").cast("string"), time_of_day)
