"""Lenient time parsing and minute arithmetic on UTC wall-clock timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)

# 'YYYY-MM-DD HH:MM' or 'YYYY-MM-DD HH:MM:SS', space or 'T' before the hour,
# optional trailing 'Z'.
UTC_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?Z?\z"
# 'YYYY-MM-DD HH:MM[:SS]' followed by a '+HH:MM' or '-HH:MM' offset.
LOCAL_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2})(:\d{2})?([+-])(\d{2}):(\d{2})\z"
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly this wall clock, whatever the session zone.

    A Python datetime literal is a zoned timestamp in Spark, and casting it to
    TIMESTAMP_NTZ would go through the session zone; text does not.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_utc_time(c) -> Column:
    """UTC text to TIMESTAMP_NTZ; anything outside the accepted forms is NULL.

    One regular-expression check validates the form; the parts are then taken
    by position, which is much cheaper than extracting each group by regex.
    """
    s = _col(c)
    seconds = F.when(F.substring(s, 17, 1) == ":", F.substring(s, 17, 3)).otherwise(F.lit(":00"))
    canonical = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 5), seconds)
    return F.when(s.rlike(UTC_TEXT_PATTERN), canonical.try_cast("timestamp_ntz"))


def parse_local_time(c) -> tuple[Column, Column]:
    """Local text with an offset to (instant TIMESTAMP, offset minutes INT).

    The instant is the UTC wall clock (wall clock minus the offset) taken as an
    instant through its epoch microseconds; no zone is parsed per row. Like all
    time arithmetic here it relies on the UTC session the jobs run in.
    """
    s = _col(c)
    ok = s.rlike(LOCAL_TEXT_PATTERN)
    n = F.length(s)
    wall = F.substring(s, F.lit(1), n - 6)
    seconds = F.when(n == 25, F.lit("")).otherwise(F.lit(":00"))
    wall_ts = F.concat(wall, seconds).try_cast("timestamp_ntz")
    sign = F.when(F.substring(s, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = (sign * (F.substring(s, -5, 2).try_cast("int") * 60
                      + F.substring(s, -2, 2).try_cast("int"))).cast("int")
    instant = F.timestamp_micros(epoch_micros(F.timestamp_add("MINUTE", -offset, wall_ts)))
    valid = ok & wall_ts.isNotNull()
    return F.when(valid, instant), F.when(valid, offset)


def parse_iso_date(c) -> Column:
    """'YYYY-MM-DD' text to DATE, else NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_TEXT_PATTERN), s.try_cast("date"))


def epoch_minutes(c) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a TIMESTAMP_NTZ (floor for later times)."""
    ts = _col(c)
    return F.floor(epoch_micros(ts) / F.lit(60_000_000)).cast("long")


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ (in the UTC session)."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), _col(c))


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from start to end: both truncated to the minute first.

    10:00:59 -> 10:15:00 is 15, unlike a plain elapsed-time difference (14).
    """
    return epoch_minutes(end) - epoch_minutes(start)


def whole_minutes_between(start, end) -> Column:
    """Elapsed whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def shift_minutes(c, minutes: int) -> Column:
    """Add (or subtract) a fixed number of minutes."""
    return F.timestamp_add("MINUTE", F.lit(int(minutes)), _col(c))


def truncate_ntz(c, unit: str) -> Column:
    """``date_trunc`` that keeps the TIMESTAMP_NTZ type (jobs run in a UTC session)."""
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")


def dow_sunday_zero(c) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def utc_wall_clock(c, zoned: bool) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) of a time.

    A zoned TIMESTAMP is converted through its epoch microseconds; a
    TIMESTAMP_NTZ is already a UTC wall clock and is returned as is.
    """
    col = _col(c)
    if not zoned:
        return col
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), ntz_literal(_EPOCH))
