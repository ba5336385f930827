"""Time expressions on epoch milliseconds, independent of the session time zone.

Window bounds are integer arithmetic on milliseconds.  Wall-clock text goes through
TIMESTAMP_NTZ values built with ``timestamp_add``, so none of these depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
_LAST_MILLIS = (2**63 - 1) // 1000  # Spark's instants are microseconds in a long
_LAST_DATED = 253_402_300_799_999  # 9999-12-31 23:59:59.999 UTC
_UTC_NAMES = {"UTC", "Z", "GMT", "ETC/UTC", "+00:00"}


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window ``[start, start + size)`` holding ``ts`` (also for ts < 0)."""
    return ts - F.pmod(ts, F.lit(size_ms))


def record_millis(timestamp: Column) -> Column:
    """A TIMESTAMP as epoch milliseconds (truncating microseconds)."""
    return F.unix_millis(timestamp)


def has_instant(ts: Column) -> Column:
    """Whether epoch millis ``ts`` can be an instant; a ``ts`` given in nanoseconds, say, cannot."""
    return ts.between(-_LAST_MILLIS, _LAST_MILLIS)


def has_date(ts: Column) -> Column:
    """Whether epoch millis ``ts`` fall in the UTC years 1970 to 9999."""
    return ts.between(0, _LAST_DATED)


def event_time(ts: Column) -> Column:
    """The instant ``ts`` milliseconds after 1970-01-01 00:00:00 UTC; null if too far for one."""
    return F.timestamp_millis(F.when(has_instant(ts), ts))


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """TIMESTAMP_NTZ holding the wall-clock time of epoch millis ``ts`` in ``zone``; null if too far for one."""
    utc = F.timestamp_add("MILLISECOND", F.when(has_instant(ts), ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if zone.upper() in _UTC_NAMES:
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_time(ts: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: the millisecond fraction loses trailing zeros but keeps a digit.

    1704067200000 gives ``2024-01-01 00:00:00.0`` and 1704067202120 gives
    ``2024-01-01 00:00:02.12``, as ``java.sql.Timestamp`` prints them.
    """
    text = F.date_format(wall_clock(ts, zone), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(text, "0{1,2}$", "")


def day_bucket(ts: Column, zone: str = "UTC") -> Column:
    """Date of epoch millis ``ts`` in ``zone`` as ``yyyyMMdd``."""
    return F.date_format(wall_clock(ts, zone), "yyyyMMdd")


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of epoch millis ``ts`` in UTC; cheap to group on."""
    return F.floor(ts / F.lit(MS_PER_DAY))


def day_text(day_number: Column) -> Column:
    """``yyyyMMdd`` of a day number from :func:`utc_day_number`; null for a day too far for a date."""
    return F.date_format(F.date_from_unix_date(day_number.try_cast("int")), "yyyyMMdd")
