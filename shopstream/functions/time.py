"""Time expressions.

Log times are epoch milliseconds (instants); database times are wall-clock
``TIMESTAMP_NTZ`` values that must never be shifted.  The UTC parts of an
instant are computed with integer arithmetic, so they do not depend on the
session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).try_cast("int"))


def utc_hour(ms: Column) -> Column:
    """UTC hour of day as ``'HH'``."""
    return _two_digits(F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)))


def utc_hour_minute(ms: Column) -> Column:
    """UTC time of day as ``'HH:mm'``."""
    minute = F.floor(F.pmod(ms, F.lit(HOUR_MS)) / F.lit(MINUTE_MS))
    return F.concat(utc_hour(ms), F.lit(":"), _two_digits(minute))


def wall_clock(ms: Column, tz: str = "UTC") -> Column:
    """The wall-clock ``TIMESTAMP_NTZ`` of an instant in zone ``tz``."""
    utc = F.timestamp_add("MILLISECOND", ms, _epoch_ntz())
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def log_time_parts(ms: Column, tz: str = "UTC") -> dict[str, Column]:
    """Date, ``HH`` and ``HH:mm`` of a log instant in zone ``tz``.

    Returns a dict of named columns: ``log_date``, ``log_hour`` and
    ``log_hour_minute``.
    """
    if tz == "UTC":
        return {"log_date": utc_date(ms), "log_hour": utc_hour(ms),
                "log_hour_minute": utc_hour_minute(ms)}
    local = wall_clock(ms, tz)
    return {"log_date": F.to_date(local), "log_hour": F.date_format(local, "HH"),
            "log_hour_minute": F.date_format(local, "HH:mm")}


def parse_wall_clock(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text (fraction optional) as ``TIMESTAMP_NTZ``.

    A bare date means midnight; anything unparseable gives NULL.
    """
    date_time = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?$", 0)
    return F.when(date_time != "", date_time.try_cast("timestamp_ntz"))


def order_time_parts(create_time: Column) -> dict[str, Column]:
    """Creation date, ``HH`` and ``HH:mm`` of a wall-clock order time, unshifted."""
    return {"create_date": F.to_date(create_time),
            "create_hour": F.date_format(create_time, "HH"),
            "create_hour_minute": F.date_format(create_time, "HH:mm")}


def previous_day(date: Column) -> Column:
    """One calendar day back."""
    return F.date_sub(date, 1)


def business_date(now: Column | None = None, tz: str = "UTC") -> Column:
    """The query date: the calendar date of ``now`` (default: the current time) in ``tz``."""
    now = F.current_timestamp() if now is None else now
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(tz), now.cast("timestamp_ntz")))


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ``'yyyy-MM-dd'`` text parameter."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def utc_day_range_ms(date) -> tuple[int, int]:
    """``[start, end)`` epoch milliseconds of a UTC calendar date.

    Used to add a plain range predicate on the millisecond column, which the
    Parquet reader can use to skip row groups.
    """
    d = as_date(date)
    start = (d - _dt.date(1970, 1, 1)).days * DAY_MS
    return start, start + DAY_MS


def day_range_ntz(date) -> tuple[_dt.datetime, _dt.datetime]:
    """``[start, end)`` wall-clock bounds of a calendar date."""
    d = as_date(date)
    start = _dt.datetime(d.year, d.month, d.day)
    return start, start + _dt.timedelta(days=1)


def wall_clock_to_epoch_ms(ntz: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a wall-clock ``TIMESTAMP_NTZ``,
    reading it as UTC (independent of the session time zone)."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ntz)


def wall_clock_as_instant(ntz: Column) -> Column:
    """A wall-clock time placed on the UTC time line, as a TIMESTAMP; used
    where Spark needs an instant (watermarks, event-time windows)."""
    return F.timestamp_millis(wall_clock_to_epoch_ms(ntz))


def instant_as_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_as_instant`."""
    return wall_clock(F.unix_millis(ts))
