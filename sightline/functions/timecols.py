"""UTC time buckets that do not depend on the session time zone.

Event times arrive as epoch seconds. Dates and hour starts are computed with integer arithmetic on
epoch seconds, so a session set to any time zone gives the same buckets. Seconds outside the years
1 to 9999, such as a clock that counts microseconds, have no timestamp and no date: both are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
# First second of year 1 and last second of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_calendar(epoch_seconds: Column, value: Column) -> Column:
    return F.when(epoch_seconds.between(FIRST_SECOND, LAST_SECOND), value)


def epoch_to_timestamp(epoch_seconds: str | Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    e = _col(epoch_seconds)
    return _in_calendar(e, F.timestamp_seconds(e))


def timestamp_to_epoch(ts: str | Column) -> Column:
    """A TIMESTAMP instant as whole epoch seconds (floor)."""
    return F.unix_seconds(_col(ts))


def utc_date_of_epoch(epoch_seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    e = _col(epoch_seconds)
    days = F.floor(e / F.lit(SECONDS_PER_DAY)).cast("int")
    return _in_calendar(e, F.date_from_unix_date(days))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return utc_date_of_epoch(timestamp_to_epoch(ts))


def utc_hour_start_of_epoch(epoch_seconds: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a TIMESTAMP."""
    e = _col(epoch_seconds)
    return _in_calendar(e, F.timestamp_seconds(e - F.pmod(e, F.lit(SECONDS_PER_HOUR))))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a TIMESTAMP instant."""
    return utc_hour_start_of_epoch(timestamp_to_epoch(ts))


def date_to_epoch(d: str | Column) -> Column:
    """Epoch seconds of UTC midnight of a DATE."""
    return F.unix_date(_col(d)).cast("long") * F.lit(SECONDS_PER_DAY)
