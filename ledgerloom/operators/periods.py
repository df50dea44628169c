"""Reporting periods: hour, day and Monday-start week.

Periods are half-open ``[start, end)`` ranges.  Filters compare the raw
timestamp column with literals so Parquet can skip row groups and files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import (
    hour_start, iso_week, iso_year, month_start, week_start, weekday_iso,
)

GRAINS = ("hour", "day", "week")


def _as_datetime(x) -> dt.datetime:
    if isinstance(x, dt.datetime):
        return x
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day)
    return dt.datetime.fromisoformat(str(x))


def period_floor(t: dt.datetime, grain: str) -> dt.datetime:
    """Start of the period of ``grain`` containing ``t``."""
    if grain == "hour":
        return t.replace(minute=0, second=0, microsecond=0)
    day = t.replace(hour=0, minute=0, second=0, microsecond=0)
    if grain == "day":
        return day
    if grain == "week":
        return day - dt.timedelta(days=day.weekday())
    raise ValueError(f"grain must be one of {GRAINS}")


def period_step(grain: str) -> dt.timedelta:
    return {"hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1),
            "week": dt.timedelta(weeks=1)}[grain]


def complete_periods(as_of, grain: str, periods: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` of the last ``periods`` complete periods before ``as_of``."""
    end = period_floor(_as_datetime(as_of), grain)
    return end - periods * period_step(grain), end


def period_start(ts, grain: str) -> Column:
    """Start of the period of a zone-less timestamp (a timestamp for hours, a date otherwise)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if grain == "hour":
        return hour_start(c)
    if grain == "day":
        return F.to_date(c)
    if grain == "week":
        return week_start(c)
    raise ValueError(f"grain must be one of {GRAINS}")


def ntz(x) -> Column:
    """A zone-less timestamp literal (no session or machine zone involved)."""
    return F.lit(_as_datetime(x).isoformat(sep=" ")).cast("timestamp_ntz")


def slice_period(df: DataFrame, ts: str, grain: str, as_of, periods: int = 1) -> DataFrame:
    """Rows whose ``ts`` lies in the last ``periods`` complete periods before ``as_of``."""
    start, end = complete_periods(as_of, grain, periods)
    return df.where(in_range(ts, start, end))


def in_range(ts: str, start, end) -> Column:
    """``start <= ts < end`` on a zone-less timestamp column; literals fold, so the
    filter reaches the Parquet scan."""
    return (F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(end))


def period_summary(df: DataFrame, ts: str, grain: str, by: Sequence[str],
                   measures: Mapping[str, Column], name: str = "period_start") -> DataFrame:
    """Aggregate by period of ``grain`` and ``by``."""
    return (df.groupBy(period_start(ts, grain).alias(name), *by)
            .agg(*[m.alias(n) for n, m in measures.items()]))


def fill_periods(df: DataFrame, keys: DataFrame, period: str, start, end, grain: str,
                 fill: Mapping[str, object]) -> DataFrame:
    """Add zero rows for every key and period of ``[start, end)`` with no data.

    The period grid is generated by ``sequence``/``explode`` from each key row,
    so it is built in parallel per key rather than as a cross product.
    """
    step = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS"}[grain]
    s = _as_datetime(start)
    e = _as_datetime(end) - period_step(grain)
    if grain == "hour":
        lo, hi = ntz(s), ntz(e)
    else:
        lo, hi = F.lit(s.date()), F.lit(e.date())
    grid = keys.withColumn(period, F.explode(F.sequence(lo, hi, F.expr(step))))
    # Null keys are keys too.
    data = df.withColumnsRenamed({c: f"_data_{c}" for c in grid.columns})
    same = [F.col(c).eqNullSafe(F.col(f"_data_{c}")) for c in grid.columns]
    out = grid.join(data, same, "left").drop(*[f"_data_{c}" for c in grid.columns])
    return out.fillna({k: v for k, v in fill.items()})


def add_calendar(df: DataFrame, ts: str, prefix: str = "", zone: str | None = None,
                 hour: bool = False) -> DataFrame:
    """Day, Monday week start, ISO week and year, month start and weekday of ``ts``.

    With ``zone``, zone-less times are taken as UTC and all columns follow the
    wall clock of that zone.  ``hour`` adds the hour of the day.
    """
    c = F.col(ts)
    if zone:
        c = F.convert_timezone(F.lit("UTC"), F.lit(zone), c)
    if hour:
        df = df.withColumn(f"{prefix}hour", F.hour(c))
    return (df.withColumn(f"{prefix}day", F.to_date(c))
            .withColumn(f"{prefix}week_start", week_start(c))
            .withColumn(f"{prefix}iso_week", iso_week(c))
            .withColumn(f"{prefix}iso_year", iso_year(c))
            .withColumn(f"{prefix}month_start", month_start(c))
            .withColumn(f"{prefix}weekday", weekday_iso(c)))
