"""Weekly revenue forecast per outlet and category, for plan setting.

Method: the mean of the series' last ``level_weeks`` weeks, times a season
factor of its category over all outlets: revenue of the same week a year
earlier over the mean of the ``level_weeks`` weeks before it that match the
recent ones.  One outlet sells too few lines of a category in a week to show
a season of its own.  Without a year of history the factor is 1.  Missing
weeks count as zero revenue.  Everything is conditional aggregates, so no
series is ever gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import week_start
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.periods import period_floor
from ledgerloom.plans.sales import counted
from ledgerloom.tables import read_table

SEASON_WEEKS = 52


def weekly_series(spark: SparkSession, folder: str, end: dt.datetime) -> DataFrame:
    """Weekly revenue per (outlet, category) for weeks starting before ``end``."""
    c = counted(spark, folder).where(F.col("sold_at") < F.lit(end.isoformat(sep=" "))
                                     .cast("timestamp_ntz"))
    products = read_table(spark, folder, "products")
    j = lookup(c, products, "product_id", ["category"], table="products")
    return j.groupBy("outlet_id", "category", week_start("sold_at").alias("week_start")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def weekly_revenue_forecast(spark: SparkSession, folder: str, as_of=dt.datetime(2026, 1, 1),
                            horizon: int = 4, level_weeks: int = 8) -> DataFrame:
    """Forecast the ``horizon`` weeks from the week of ``as_of`` for every series."""
    first = period_floor(as_of if isinstance(as_of, dt.datetime) else
                         dt.datetime.combine(as_of, dt.time()), "week").date()
    series = weekly_series(spark, folder, dt.datetime.combine(first, dt.time()))
    age = F.date_diff(F.lit(first), F.col("week_start")) / 7   # 1 = the last complete week
    rev = F.col("revenue")

    def total(lo, hi):
        return F.coalesce(F.sum(F.when((age >= lo) & (age <= hi), rev)), F.lit(0))

    aggs = [total(1, level_weeks).alias("recent"),
            total(SEASON_WEEKS + 1, SEASON_WEEKS + level_weeks).alias("recent_last_year"),
            F.max(age).alias("history_weeks")]
    for h in range(1, horizon + 1):
        lag = SEASON_WEEKS - h + 1
        aggs.append(total(lag, lag).alias(f"ly_{h}"))
    s = series.groupBy("outlet_id", "category").agg(*aggs)
    category = Window.partitionBy("category")
    before = F.sum("recent_last_year").over(category).cast("double") / level_weeks
    whole_year = F.max("history_weeks").over(category) >= SEASON_WEEKS + level_weeks

    def season(h):
        same_week = F.sum(f"ly_{h}").over(category).cast("double")
        return F.when(whole_year & (before > 0) & (same_week > 0), same_week / before).otherwise(F.lit(1.0))

    rows = s.select("outlet_id", "category", (F.col("history_weeks") >= SEASON_WEEKS + level_weeks).alias("_year"),
                    (F.col("recent").cast("double") / level_weeks).alias("_mean"),
                    F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"ly_{h}").alias("ly"), season(h).alias("season"))
                              for h in range(1, horizon + 1)]).alias("_weeks"))
    rows = rows.withColumn("_f", F.explode("_weeks"))
    fc = F.col("_mean") * F.col("_f.season")
    return rows.select(
        "outlet_id", "category",
        F.date_add(F.lit(first), (F.col("_f.h") - 1) * 7).alias("week_start"),
        F.col("_f.h").cast("int").alias("horizon"),
        F.greatest(fc, F.lit(0.0)).cast("decimal(18,2)").alias("forecast"),
        F.when(F.col("_year"), F.col("_f.ly")).cast("decimal(18,2)").alias("last_year"),
        F.col("_f.season").alias("season"))


def holdout_errors(spark: SparkSession, folder: str, holdout_from: dt.datetime,
                   horizon: int) -> DataFrame:
    """Per series and held-out week: the forecast made as of ``holdout_from``, the
    actual revenue (zero for a week without sales) and the last-value baseline
    (the series' revenue in the week before the hold-out, zero if none)."""
    fc = weekly_revenue_forecast(spark, folder, holdout_from, horizon)
    first = period_floor(holdout_from, "week")
    end = first + dt.timedelta(weeks=horizon)
    actual = weekly_series(spark, folder, end).where(
        F.col("week_start") >= F.lit(first.date()))
    hist = weekly_series(spark, folder, first)
    last_week = hist.groupBy("outlet_id", "category").agg(
        F.max_by("revenue", "week_start").alias("last_value"),
        F.max("week_start").alias("_lw"))
    last_week = last_week.where(F.col("_lw") == F.lit((first - dt.timedelta(weeks=1)).date()))
    j = (fc.join(actual, ["outlet_id", "category", "week_start"], "left")
         .join(last_week, ["outlet_id", "category"], "left"))
    return j.select("outlet_id", "category", "week_start", "horizon",
                    F.col("forecast").cast("double").alias("forecast"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("actual"),
                    F.coalesce(F.col("last_value").cast("double"), F.lit(0.0)).alias("baseline"))


def _error_sums() -> list:
    a = F.col("actual")
    return [F.sum(F.abs(a)).alias("actual_abs"),
            F.sum(F.abs(F.col("forecast") - a)).alias("abs_error"),
            F.sum(F.abs(F.col("baseline") - a)).alias("baseline_abs_error")]


def forecast_accuracy(spark: SparkSession, folder: str, holdout_from=dt.datetime(2025, 12, 1),
                      horizon: int = 4) -> DataFrame:
    """Weighted absolute percentage error of the forecast on held-out weeks, next to a
    last-value baseline: one row with ``wape`` and ``baseline_wape``."""
    e = holdout_errors(spark, folder, holdout_from, horizon).agg(*_error_sums())
    return e.select((F.col("abs_error") / F.col("actual_abs")).alias("wape"),
                    (F.col("baseline_abs_error") / F.col("actual_abs")).alias("baseline_wape"))


def forecast_accuracy_weekly(spark: SparkSession, folder: str,
                             holdout_from=dt.datetime(2025, 12, 1), horizon: int = 4) -> DataFrame:
    """Held-out accuracy of the weekly forecast per region and category.

    The forecast is made as of ``holdout_from`` for ``horizon`` weeks and
    compared with what was then sold.  ``wape`` is the summed absolute
    error over the summed absolute actual revenue of the group's series and
    weeks; ``baseline_wape`` is the same for repeating each series' last
    week.  The error sums are returned too, so groups can be combined.
    """
    e = holdout_errors(spark, folder, holdout_from, horizon)
    e = lookup(e, read_table(spark, folder, "outlets"), "outlet_id", ["region_name"],
               table="outlets")
    g = e.groupBy("region_name", "category").agg(
        F.count_distinct("outlet_id").alias("n_outlets"), *_error_sums())
    return g.select("region_name", "category", "n_outlets", "actual_abs", "abs_error",
                    "baseline_abs_error",
                    F.try_divide(F.col("abs_error"), F.col("actual_abs")).alias("wape"),
                    F.try_divide(F.col("baseline_abs_error"), F.col("actual_abs"))
                    .alias("baseline_wape"))
