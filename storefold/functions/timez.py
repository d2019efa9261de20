"""Local business time as plain arithmetic on epoch microseconds.

Business days are local time at a fixed UTC offset (UTC+7 by default).
Computing dates from ``unix_micros`` keeps every result independent of
the session time zone and inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 7
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _local_micros(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.unix_micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS, shift_hours: int = 0) -> Column:
    """Calendar date of an instant in local time, optionally shifted back by a cutoff."""
    micros = _local_micros(ts, offset_hours) - F.lit(shift_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_month(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """First day of the local month of an instant."""
    return F.trunc(local_date(ts, offset_hours), "month")


def local_hour(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.pmod(F.floor(_local_micros(ts, offset_hours) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_minute_of_day(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.pmod(F.floor(_local_micros(ts, offset_hours) / F.lit(60_000_000)), F.lit(1440)).cast("int")


def hours_crossed(start: Column, end: Column) -> Column:
    """Hour boundaries crossed between two instants (both truncated to the hour)."""
    return (
        F.floor(F.unix_micros(end) / F.lit(_MICROS_PER_HOUR))
        - F.floor(F.unix_micros(start) / F.lit(_MICROS_PER_HOUR))
    ).cast("bigint")


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; anything unparseable becomes NULL."""
    return text.try_cast("timestamp")


def utc_instant(value: dt.datetime | dt.date | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> dt.datetime:
    """A local wall-clock value (date, datetime or ISO text) as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone(dt.timedelta(hours=offset_hours)))
    return value.astimezone(dt.timezone.utc)
