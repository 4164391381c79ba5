"""Lenient parsing of the feed's time text and wall-clock conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable event-time text: date, a space or 'T', time with an optional
# fraction of 1 to 6 digits, then optionally 'Z' or a +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\z")


def parse_utc_timestamp(text) -> Column:
    """Event-time text to a UTC ``timestamp_ntz``; NULL for anything unreadable.

    Text without an offset is UTC.  Text with an offset is shifted to the same
    instant in UTC.  Impossible dates or times (30 February, 24:00:00) give
    NULL through ``try_cast``, so bad text never fails a job, whatever the
    ANSI setting.  The result does not depend on the session time zone.
    One regular-expression match per row; the parts are then cut by position.
    """
    raw = F.col(text) if isinstance(text, str) else text
    m = F.regexp_extract(F.trim(raw), EVENT_TIME_PATTERN, 0)
    n = F.length(m)
    zone_len = (F.when(F.endswith(m, F.lit("Z")), F.lit(1))
                .when(F.substring(m, -6, 1).isin("+", "-") & (n >= 25), F.lit(6))
                .otherwise(F.lit(0)))
    wall = F.concat(F.substring(m, 1, 10), F.lit(" "), F.substring(m, F.lit(12), n - 11 - zone_len))
    zone = F.substring(m, n - zone_len + 1, zone_len)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 5, 2).try_cast("int")
    offset_min = F.when(zone_len < 6, F.lit(0)).when(
        (off_h <= 23) & (off_m <= 59), sign * (off_h * 60 + off_m))
    utc = wall.try_cast("timestamp_ntz") - F.make_dt_interval(mins=offset_min)
    return F.when((n > 0) & offset_min.isNotNull(), utc)


def utc_to_local(ts, tz) -> Column:
    """Wall-clock time in zone ``tz`` of a UTC ``timestamp_ntz``, daylight saving included."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    tz = F.col(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), tz, ts)


def week_start(day) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "week")


def month_start(day) -> Column:
    """The first day of ``day``'s month."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def ntz_literal(t) -> Column:
    """A ``timestamp_ntz`` literal of a Python datetime (naive, or aware and shifted to UTC)."""
    import datetime as dt
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
