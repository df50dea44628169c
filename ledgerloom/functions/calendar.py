"""Calendar expressions: Monday weeks, ISO weeks, UTC hours and wall clocks.

Date arithmetic is done on dates and epoch seconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c) -> Column:
    """Monday on or before the date of ``c``."""
    d = F.to_date(_c(c))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekday_iso(c) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(F.to_date(_c(c))) + 5) % 7 + 1).cast("int")


def month_start(c) -> Column:
    return F.trunc(F.to_date(_c(c)), "month")


def hour_start(c) -> Column:
    """Truncate a zone-less timestamp to its hour."""
    return F.date_trunc("hour", _c(c))


def iso_week(c) -> Column:
    return F.weekofyear(F.to_date(_c(c))).cast("int")


def iso_year(c) -> Column:
    """ISO 8601 week-based year: the year of the Thursday of the week."""
    d = F.to_date(_c(c))
    return F.year(F.date_add(week_start(d), 3)).cast("int")


def utc_hour(c) -> Column:
    """Start of the UTC hour of an instant, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_c(c)) / 3_600_000_000) * 3600)


def utc_date(c) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(c)) / 86_400_000_000).cast("int"))


def instant_to_wall(c, tz: str) -> Column:
    """The zone-less wall-clock time of an instant in the IANA zone ``tz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _c(c).cast("timestamp_ntz"))


def wall_to_instant(ts_ntz, tz) -> Column:
    """The instant of a zone-less wall-clock time read in the IANA zone ``tz`` (per row)."""
    ts = _c(ts_ntz)
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.extract(F.lit("SECOND"), ts), _c(tz))
