"""Sales reports over counted till lines.

Counted lines are the current version of each (receipt_id, line_no), voids
removed (``operators.counted_lines``).  Every report aggregates them with a
partial aggregate before any shuffle, so the hot online shop is combined on
each executor first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import hour_start, month_start, week_start, weekday_iso
from ledgerloom.functions.money import dec, dec_sum, ratio
from ledgerloom.functions.text import payment_method
from ledgerloom.operators.aggregate import pivot_table, subtotals, summarize
from ledgerloom.operators.dedupe import counted_lines, current_lines
from ledgerloom.operators.joins import lookup, match_rows
from ledgerloom.operators.periods import add_calendar, fill_periods, in_range, ntz, slice_period
from ledgerloom.operators.windows import (
    calendar_moving_sum, number_rows, period_change, running_measure, share_of_total, top_n,
)
from ledgerloom.tables import read_table

# DuckDB statement of counted lines, shared by the SQL of the reports below.
LINES_CTE = """
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1),
counted AS (SELECT * FROM cur WHERE op_type <> 'void')
"""


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipt_lines")


def counted(spark: SparkSession, folder: str) -> DataFrame:
    return counted_lines(lines(spark, folder))


def in_year(ts: str, year: int):
    return in_range(ts, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))


# ---------------------------------------------------------------- per outlet and day

def outlet_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and day: lines, returns, revenue, buyers and line-amount statistics.

    The median is Spark's exact percentile, whose buffer is a map from
    distinct amount to count, so it is bounded by distinct prices rather
    than by the number of lines of a busy outlet-day.
    """
    c = counted(spark, folder)
    return summarize(c, ["outlet_id", F.to_date("sold_at").alias("day")], {
        "n_lines": F.count(F.lit(1)),
        "n_returns": F.count(F.when(F.col("op_type") == "return", 1)),
        "revenue": dec_sum("amount"),
        "n_buyers": F.count_distinct("buyer_id"),
        "mean_amount": F.avg(F.col("amount").cast("double")),
        "min_amount": F.min("amount"),
        "max_amount": F.max("amount"),
        "median_amount": F.median(F.col("amount").cast("double")),
    })


OUTLET_DAY_SUMMARY_SQL = LINES_CTE + """
SELECT outlet_id, CAST(sold_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE op_type = 'return') AS BIGINT) AS n_returns,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(DISTINCT buyer_id) AS BIGINT) AS n_buyers,
       CAST(avg(amount) AS DOUBLE) AS mean_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_amount
FROM counted GROUP BY 1, 2
"""


def daily_outlet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report rows per outlet: revenue, returns, receipts, lines, average receipt."""
    c = counted(spark, folder)
    agg = c.groupBy(F.to_date("sold_at").alias("day"), "outlet_id").agg(
        dec_sum("amount").alias("revenue"),
        dec(F.coalesce(-F.sum(F.when(F.col("op_type") == "return", F.col("amount"))),
                       F.lit(0))).alias("return_amount"),
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.count(F.lit(1)).alias("n_lines"))
    outlets = read_table(spark, folder, "outlets")
    out = lookup(agg, outlets, "outlet_id", ["outlet_code", "region_name"], table="outlets")
    return out.select("day", "outlet_id", "outlet_code", "region_name", "revenue", "return_amount",
                      "n_receipts", "n_lines", ratio("revenue", "n_receipts").alias("avg_receipt"))


DAILY_OUTLET_REPORT_SQL = LINES_CTE + """
, a AS (
  SELECT CAST(sold_at AS DATE) AS day, outlet_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(-sum(amount) FILTER (WHERE op_type = 'return'), 0) AS DECIMAL(18,2))
           AS return_amount,
         CAST(count(DISTINCT receipt_id) AS BIGINT) AS n_receipts, CAST(count(*) AS BIGINT) AS n_lines
  FROM counted GROUP BY 1, 2)
SELECT day, a.outlet_id, outlet_code, region_name, revenue, return_amount, n_receipts, n_lines,
       CAST(revenue AS DOUBLE) / NULLIF(n_receipts, 0) AS avg_receipt
FROM a LEFT JOIN outlets o ON o.outlet_id = a.outlet_id
"""


def basket_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-wide daily receipts, revenue, average receipt, lines per receipt, card share.

    Lines are first reduced to one row per (day, receipt), then to days.
    """
    c = counted(spark, folder)
    receipts = c.groupBy(F.to_date("sold_at").alias("day"), "receipt_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("value"),
        F.max(F.col("buyer_id").isNotNull()).alias("card"))
    days = receipts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_receipts"), dec_sum("value").alias("revenue"),
        F.sum("n_lines").alias("n_lines"), F.count(F.when(F.col("card"), 1)).alias("n_card"))
    return days.select("day", "n_receipts", "revenue",
                       ratio("revenue", "n_receipts").alias("avg_receipt"),
                       ratio("n_lines", "n_receipts").alias("avg_lines"),
                       ratio("n_card", "n_receipts").alias("card_share"))


BASKET_METRICS_DAILY_SQL = LINES_CTE + """
, r AS (SELECT CAST(sold_at AS DATE) AS day, receipt_id, count(*) AS n_lines, sum(amount) AS value,
               bool_or(buyer_id IS NOT NULL) AS card FROM counted GROUP BY 1, 2)
SELECT day, CAST(count(*) AS BIGINT) AS n_receipts, CAST(sum(value) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_receipt,
       CAST(sum(n_lines) AS DOUBLE) / count(*) AS avg_lines,
       CAST(count(*) FILTER (WHERE card) AS DOUBLE) / count(*) AS card_share
FROM r GROUP BY day
"""


def payment_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and revenue per day and unified payment method."""
    c = counted(spark, folder)
    return c.groupBy(F.to_date("sold_at").alias("day"), payment_method("payment").alias("payment")).agg(
        F.count_distinct("receipt_id").alias("n_receipts"), dec_sum("amount").alias("revenue"))


PAYMENT_MIX_DAILY_SQL = LINES_CTE + """
SELECT CAST(sold_at AS DATE) AS day,
       CASE WHEN payment IS NULL OR trim(payment) = '' THEN 'unknown' ELSE lower(trim(payment)) END
         AS payment,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS n_receipts,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM counted GROUP BY 1, 2
"""

# ---------------------------------------------------------------- 2025 cross-sections

WEEKDAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def category_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """2025 revenue by product category and day of week (empty cells null)."""
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    products = read_table(spark, folder, "products")
    j = lookup(c, products, "product_id", ["category"], table="products")
    p = pivot_table(j.withColumn("wd", weekday_iso("sold_at")), ["category"], "wd",
                    list(range(1, 8)), dec_sum("amount"), names=WEEKDAY_NAMES)
    return p.select("category", *WEEKDAY_NAMES)


CATEGORY_WEEKDAY_PIVOT_SQL = LINES_CTE + """
, j AS (SELECT p.category, isodow(sold_at) AS wd, amount FROM counted c
        LEFT JOIN products p ON p.product_id = c.product_id
        WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01')
SELECT category,
""" + ",\n".join(
    f"  CAST(sum(amount) FILTER (WHERE wd = {i + 1}) AS DECIMAL(18,2)) AS {n}"
    for i, n in enumerate(WEEKDAY_NAMES)) + "\nFROM j GROUP BY category\n"


def revenue_rollup_region_city(spark: SparkSession, folder: str) -> DataFrame:
    """2025 revenue by region, city and outlet with subtotal levels 0 to 3."""
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    outlets = read_table(spark, folder, "outlets")
    j = lookup(c, outlets, "outlet_id", ["region_name", "city", "outlet_code"], table="outlets")
    return subtotals(j, ["region_name", "city", "outlet_code"], {
        "revenue": dec_sum("amount"),
        "n_receipts": F.count_distinct("receipt_id"),
    })


REVENUE_ROLLUP_REGION_CITY_SQL = LINES_CTE + """
, j AS (SELECT o.region_name, o.city, o.outlet_code, amount, receipt_id FROM counted c
        LEFT JOIN outlets o ON o.outlet_id = c.outlet_id
        WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01')
SELECT CAST(grouping(region_name) + grouping(city) + grouping(outlet_code) AS INTEGER) AS level,
       region_name, city, outlet_code, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS n_receipts
FROM j GROUP BY ROLLUP (region_name, city, outlet_code)
"""


def outlet_share_of_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's 2025 revenue and its share of its region (null region is one group)."""
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    per_outlet = c.groupBy("outlet_id").agg(dec_sum("amount").alias("revenue"))
    outlets = read_table(spark, folder, "outlets")
    j = lookup(per_outlet, outlets, "outlet_id", ["region_name"], table="outlets")
    s = share_of_total(j, ["region_name"], "revenue", total="region_revenue", share="share")
    return s.select("outlet_id", "region_name", "revenue", "region_revenue", "share")


OUTLET_SHARE_OF_REGION_SQL = LINES_CTE + """
, r AS (SELECT outlet_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM counted
        WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY 1)
SELECT r.outlet_id, o.region_name, revenue,
       CAST(sum(revenue) OVER (PARTITION BY o.region_name) AS DECIMAL(18,2)) AS region_revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY o.region_name) AS DOUBLE), 0)
         AS share
FROM r LEFT JOIN outlets o ON o.outlet_id = r.outlet_id
"""


def top_products_per_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the highest 2025 revenue in each outlet."""
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    per = c.groupBy("outlet_id", "product_id").agg(dec_sum("amount").alias("revenue"))
    top = top_n(per, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], 5,
                by=["outlet_id"])
    return top.select("outlet_id", "rank", "product_id", "revenue")


TOP_PRODUCTS_PER_OUTLET_SQL = LINES_CTE + """
, p AS (SELECT outlet_id, product_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM counted
        WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2)
SELECT outlet_id, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY revenue DESC NULLS LAST, product_id)
    AS rank FROM p) WHERE rank <= 5
"""


def abc_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    """A/B/C classes by cumulative share of 2025 revenue (80 and 95 percent).

    Ranks and running totals over all products come from ``number_rows``
    with running sums, which never gathers the whole product list in one
    task.
    """
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    per = c.groupBy("product_id").agg(
        dec(F.coalesce(F.sum("amount"), F.lit(0))).alias("revenue"))
    ranked = number_rows(per, [], [F.col("revenue").desc(), F.col("product_id").asc()],
                         name="rank", running={"_cum": "revenue"})
    total = F.lit(per.agg(F.sum("revenue")).first()[0]).cast("decimal(28,2)")
    cum_share = ratio(F.col("_cum"), total)
    prior_share = ratio(F.col("_cum") - F.col("revenue"), total)
    cls = F.when(prior_share < 0.80, "A").when(prior_share < 0.95, "B").otherwise("C")
    return ranked.select("product_id", "revenue", F.col("rank").cast("long").alias("rank"),
                         cum_share.alias("cum_share"), cls.alias("abc_class"))


ABC_PRODUCT_CLASSES_SQL = LINES_CTE + """
, p AS (SELECT product_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue FROM counted
        WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total FROM p)
SELECT product_id, revenue, CAST(rank AS BIGINT) AS rank,
       CAST(cum AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cum_share,
       CASE WHEN CAST(cum - revenue AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) < 0.80 THEN 'A'
            WHEN CAST(cum - revenue AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r
"""

# ---------------------------------------------------------------- trends over time


def category_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue per category with change from the previous calendar week."""
    c = counted(spark, folder)
    products = read_table(spark, folder, "products")
    j = lookup(c, products, "product_id", ["category"], table="products")
    weekly = j.groupBy("category", week_start("sold_at").alias("week_start")).agg(
        dec_sum("amount").alias("revenue"))
    ch = period_change(weekly, ["category"], "week_start", "revenue", 7,
                       prev="prev_revenue", change="change", pct="pct_change")
    return ch.select("category", "week_start", "revenue", "prev_revenue",
                     dec("change").alias("change"), "pct_change")


CATEGORY_WEEK_OVER_WEEK_SQL = LINES_CTE + """
, w AS (SELECT p.category, CAST(date_trunc('week', sold_at) AS DATE) AS week_start,
               CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
        FROM counted c LEFT JOIN products p ON p.product_id = c.product_id GROUP BY 1, 2)
SELECT w.category, w.week_start, w.revenue, v.revenue AS prev_revenue,
       CAST(w.revenue - v.revenue AS DECIMAL(18,2)) AS change,
       CAST(w.revenue - v.revenue AS DOUBLE) / NULLIF(CAST(v.revenue AS DOUBLE), 0) AS pct_change
FROM w LEFT JOIN w v ON v.category IS NOT DISTINCT FROM w.category
  AND v.week_start = w.week_start - INTERVAL 7 DAY
"""


def running_outlet_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily outlet revenue with running total and seven-calendar-day moving average."""
    c = counted(spark, folder)
    daily = c.groupBy("outlet_id", F.to_date("sold_at").alias("day")).agg(
        dec_sum("amount").alias("revenue"))
    r = running_measure(daily, ["outlet_id"], "day", "revenue", "running_total")
    m = calendar_moving_sum(r, ["outlet_id"], "day", "revenue", 7, "_sum7")
    return m.select("outlet_id", "day", "revenue", dec("running_total").alias("running_total"),
                    (F.col("_sum7").cast("double") / 7).alias("avg_7d"))


RUNNING_OUTLET_REVENUE_SQL = LINES_CTE + """
, d AS (SELECT outlet_id, CAST(sold_at AS DATE) AS day, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
        FROM counted GROUP BY 1, 2)
SELECT outlet_id, day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY outlet_id ORDER BY day ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(18,2)) AS running_total,
       CAST(sum(revenue) OVER (PARTITION BY outlet_id ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM d
"""


def outlet_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of outlets by monthly revenue within their region."""
    c = counted(spark, folder)
    m = c.groupBy(month_start("sold_at").alias("month"), "outlet_id").agg(
        dec_sum("amount").alias("revenue"))
    outlets = read_table(spark, folder, "outlets")
    j = lookup(m, outlets, "outlet_id", ["region_name"], table="outlets")
    w = Window.partitionBy("month", "region_name").orderBy(F.col("revenue").desc_nulls_last())
    return j.select("month", "region_name", "outlet_id", "revenue",
                    F.dense_rank().over(w).cast("int").alias("rank"))


OUTLET_MONTHLY_RANK_SQL = LINES_CTE + """
, m AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, outlet_id,
               CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM counted GROUP BY 1, 2)
SELECT month, o.region_name, m.outlet_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY month, o.region_name ORDER BY revenue DESC NULLS LAST)
            AS INTEGER) AS rank
FROM m LEFT JOIN outlets o ON o.outlet_id = m.outlet_id
"""


def year_over_year_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly outlet revenue in 2025 against the same month of 2024."""
    c = counted(spark, folder).where(in_range("sold_at", dt.datetime(2024, 1, 1),
                                              dt.datetime(2026, 1, 1)))
    yr = F.year("sold_at")
    m = c.groupBy("outlet_id", F.month("sold_at").cast("int").alias("month")).agg(
        dec_sum(F.when(yr == 2025, F.col("amount"))).alias("revenue_2025"),
        dec_sum(F.when(yr == 2024, F.col("amount"))).alias("revenue_2024"),
        F.max((yr == 2025).cast("int")).alias("_has25"),
        F.max((yr == 2024).cast("int")).alias("_has24"))
    r25 = F.when(F.col("_has25") == 1, F.col("revenue_2025"))
    r24 = F.when(F.col("_has24") == 1, F.col("revenue_2024"))
    return m.select("outlet_id", "month", r25.alias("revenue_2025"), r24.alias("revenue_2024"),
                    (ratio(r25, r24) - 1).alias("yoy_pct"))


YEAR_OVER_YEAR_OUTLET_SQL = LINES_CTE + """
, m AS (SELECT outlet_id, CAST(month(sold_at) AS INTEGER) AS month,
          CAST(sum(amount) FILTER (WHERE year(sold_at) = 2025) AS DECIMAL(18,2)) AS revenue_2025,
          CAST(sum(amount) FILTER (WHERE year(sold_at) = 2024) AS DECIMAL(18,2)) AS revenue_2024
        FROM counted WHERE year(sold_at) IN (2024, 2025) GROUP BY 1, 2)
SELECT outlet_id, month, revenue_2025, revenue_2024,
       CAST(revenue_2025 AS DOUBLE) / NULLIF(CAST(revenue_2024 AS DOUBLE), 0) - 1 AS yoy_pct
FROM m
"""


def like_for_like_growth(spark: SparkSession, folder: str, first_year: int = 2024) -> DataFrame:
    """2025-over-2024 revenue growth per region for outlets trading through both years."""
    outlets = read_table(spark, folder, "outlets").where(
        (F.col("opened_on") < F.lit(dt.date(first_year, 1, 1))) & F.col("closed_on").isNull())
    c = match_rows(counted(spark, folder), outlets, "outlet_id")
    j = lookup(c, outlets, "outlet_id", ["region_name"], table="outlets")
    yr = F.year("sold_at")
    g = j.groupBy("region_name").agg(
        F.count_distinct("outlet_id").alias("n_outlets"),
        dec(F.coalesce(F.sum(F.when(yr == first_year, F.col("amount"))), F.lit(0))).alias("revenue_2024"),
        dec(F.coalesce(F.sum(F.when(yr == first_year + 1, F.col("amount"))), F.lit(0))).alias("revenue_2025"))
    return g.select("region_name", "n_outlets", "revenue_2024", "revenue_2025",
                    (ratio("revenue_2025", "revenue_2024") - 1).alias("growth"))


LIKE_FOR_LIKE_GROWTH_SQL = LINES_CTE + """
, o AS (SELECT * FROM outlets WHERE opened_on < DATE '2024-01-01' AND closed_on IS NULL)
SELECT o.region_name, CAST(count(DISTINCT c.outlet_id) AS BIGINT) AS n_outlets,
       CAST(coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2024), 0) AS DECIMAL(18,2)) AS revenue_2024,
       CAST(coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2025), 0) AS DECIMAL(18,2)) AS revenue_2025,
       CAST(coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2025), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2024), 0) AS DOUBLE), 0) - 1
         AS growth
FROM counted c JOIN o ON o.outlet_id = c.outlet_id GROUP BY o.region_name
"""


def weekday_counts(start: dt.date, end: dt.date) -> dict[int, int]:
    """How many dates of ``[start, end]`` fall on each ISO weekday (1 = Monday)."""
    out = {d: 0 for d in range(1, 8)}
    n = (end - start).days + 1
    full, rest = divmod(n, 7)
    for d in range(1, 8):
        out[d] = full
    for i in range(rest):
        out[(start + dt.timedelta(days=i)).isoweekday()] += 1
    return out


def hour_of_day_profile(spark: SparkSession, folder: str, span_start: dt.date = dt.date(2024, 1, 1),
                        span_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Average revenue per weekday and hour of day for each sales channel."""
    c = counted(spark, folder)
    outlets = read_table(spark, folder, "outlets")
    j = lookup(c, outlets, "outlet_id", ["channel"], table="outlets")
    g = j.groupBy("channel", weekday_iso("sold_at").alias("weekday"),
                  F.hour("sold_at").cast("int").alias("hour")).agg(dec_sum("amount").alias("revenue"))
    counts = weekday_counts(span_start, span_end)
    n_days = F.lit(None).cast("int")
    for d, n in counts.items():
        n_days = F.when(F.col("weekday") == d, F.lit(n)).otherwise(n_days)
    return g.select("channel", "weekday", "hour", "revenue",
                    ratio("revenue", n_days).alias("avg_revenue"))


HOUR_OF_DAY_PROFILE_SQL = LINES_CTE + """
SELECT o.channel, CAST(isodow(sold_at) AS INTEGER) AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / (CASE WHEN isodow(sold_at) <= 3 THEN 105 ELSE 104 END) AS avg_revenue
FROM counted c LEFT JOIN outlets o ON o.outlet_id = c.outlet_id GROUP BY 1, 2, 3, isodow(sold_at)
"""


def hourly_revenue_filled(spark: SparkSession, folder: str, start=dt.datetime(2025, 3, 10),
                          end=dt.datetime(2025, 3, 17)) -> DataFrame:
    """Hourly revenue per outlet for a week, every outlet and hour present, zero when idle."""
    c = counted(spark, folder).where(in_range("sold_at", start, end))
    hourly = c.groupBy("outlet_id", hour_start("sold_at").alias("hour_start")).agg(
        dec_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    keys = read_table(spark, folder, "outlets").select("outlet_id")
    filled = fill_periods(hourly, keys, "hour_start", start, end, "hour", {})
    return filled.select("outlet_id", "hour_start",
                         dec(F.coalesce("revenue", F.lit(0))).alias("revenue"),
                         F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


HOURLY_REVENUE_FILLED_SQL = LINES_CTE + """
, h AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-10', TIMESTAMP '2025-03-16 23:00:00',
                                      INTERVAL 1 HOUR)) AS hour_start),
a AS (SELECT outlet_id, date_trunc('hour', sold_at) AS hour_start, sum(amount) AS revenue,
             count(*) AS n FROM counted GROUP BY 1, 2)
SELECT o.outlet_id, h.hour_start, CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_lines
FROM outlets o CROSS JOIN h LEFT JOIN a ON a.outlet_id = o.outlet_id AND a.hour_start = h.hour_start
"""

# ---------------------------------------------------------------- products


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Returned quantity as a share of sold quantity per product in 2025."""
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    g = c.groupBy("product_id").agg(
        dec(F.coalesce(F.sum(F.when(F.col("op_type") == "sale", F.col("qty"))), F.lit(0)), 18, 3)
        .alias("sold_qty"),
        dec(F.coalesce(-F.sum(F.when(F.col("op_type") == "return", F.col("qty"))), F.lit(0)), 18, 3)
        .alias("returned_qty"))
    products = read_table(spark, folder, "products")
    j = lookup(g, products, "product_id", ["category"], table="products")
    return j.select("product_id", "category", "sold_qty", "returned_qty",
                    ratio("returned_qty", "sold_qty").alias("return_rate"))


RETURN_RATE_BY_PRODUCT_SQL = LINES_CTE + """
, g AS (SELECT product_id,
          CAST(coalesce(sum(qty) FILTER (WHERE op_type = 'sale'), 0) AS DECIMAL(18,3)) AS sold_qty,
          CAST(coalesce(-sum(qty) FILTER (WHERE op_type = 'return'), 0) AS DECIMAL(18,3)) AS returned_qty
        FROM counted WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01'
        GROUP BY 1)
SELECT g.product_id, p.category, sold_qty, returned_qty,
       CAST(returned_qty AS DOUBLE) / NULLIF(CAST(sold_qty AS DOUBLE), 0) AS return_rate
FROM g LEFT JOIN products p ON p.product_id = g.product_id
"""


def discount_depth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly discount depth and promo-code use per product category (sale lines)."""
    cur = current_lines(lines(spark, folder)).where(
        (F.col("op_type") == "sale") & F.col("amount").isNotNull())
    products = read_table(spark, folder, "products")
    j = lookup(cur, products, "product_id", ["category"], table="products")
    disc = F.coalesce(F.col("discount"), F.lit(0))
    g = j.groupBy(month_start("sold_at").alias("month"), "category").agg(
        dec_sum(F.col("amount") + disc).alias("gross"),
        dec_sum(disc).alias("discount_total"),
        F.count("promo_code").alias("promo_lines"),
        F.count(F.lit(1)).alias("n_lines"))
    return g.select("month", "category", "gross", "discount_total",
                    ratio("discount_total", "gross").alias("depth"), "promo_lines", "n_lines")


DISCOUNT_DEPTH_REPORT_SQL = LINES_CTE + """
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, p.category,
       CAST(sum(amount + coalesce(discount, 0)) AS DECIMAL(18,2)) AS gross,
       CAST(sum(coalesce(discount, 0)) AS DECIMAL(18,2)) AS discount_total,
       CAST(sum(coalesce(discount, 0)) AS DOUBLE)
         / NULLIF(CAST(sum(amount + coalesce(discount, 0)) AS DOUBLE), 0) AS depth,
       CAST(count(promo_code) AS BIGINT) AS promo_lines, CAST(count(*) AS BIGINT) AS n_lines
FROM cur c LEFT JOIN products p ON p.product_id = c.product_id
WHERE op_type = 'sale' AND amount IS NOT NULL GROUP BY 1, 2
"""


def price_deviation_lines(spark: SparkSession, folder: str, tolerance: str = "0.10") -> DataFrame:
    """How often the till price differs from the list price by more than ten percent.

    The threshold test is exact decimal arithmetic, |unit - list| > 0.10 * list.
    """
    cur = current_lines(lines(spark, folder)).where(F.col("op_type") == "sale")
    products = read_table(spark, folder, "products").where(F.col("list_price") > 0)
    j = cur.join(products.select("product_id", "list_price"), "product_id")
    diff = F.abs(F.col("unit_price") - F.col("list_price"))
    dev = F.abs(F.col("unit_price").cast("double") / F.col("list_price").cast("double") - 1)
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(diff > F.lit(tolerance).cast("decimal(4,2)") * F.col("list_price"), 1))
        .alias("n_deviating"),
        F.max(dev).alias("max_abs_deviation"))


PRICE_DEVIATION_LINES_SQL = LINES_CTE + """
SELECT c.product_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE abs(unit_price - list_price) > 0.10 * list_price) AS BIGINT)
         AS n_deviating,
       max(abs(CAST(unit_price AS DOUBLE) / CAST(list_price AS DOUBLE) - 1)) AS max_abs_deviation
FROM cur c JOIN products p ON p.product_id = c.product_id
WHERE op_type = 'sale' AND list_price > 0 GROUP BY 1
"""


def _pair_counts(basket: DataFrame) -> DataFrame:
    a = basket.select("receipt_id", F.col("product_id").alias("product_a"))
    b = basket.select("receipt_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "receipt_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_receipts")))


def product_pair_support(spark: SparkSession, folder: str, n: int = 100,
                         seed_products: int = 64) -> DataFrame:
    """The ``n`` product pairs most often bought together on one 2025 receipt.

    Baskets are distinct (receipt, product) rows.  A pair is on at most as
    many baskets as its rarer product, so products are pruned before pairs
    are formed: the pairs among the ``seed_products`` most common products
    give a lower bound ``L`` on the n-th best pair count, and only products
    on at least ``L`` baskets can belong to a top pair.  The exact counts
    of the remaining pairs come from a self-join on the receipt with a
    partial aggregate, and a per-partition top-n before the final merge.
    """
    cur = current_lines(lines(spark, folder)).where(
        (F.col("op_type") == "sale") & in_year("sold_at", 2025))
    basket = cur.select("receipt_id", "product_id").distinct().checkpoint(eager=True)
    n_baskets = basket.select("receipt_id").distinct().count()
    support = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s")).checkpoint(eager=True)
    seeds = support.orderBy(F.col("_s").desc(), "product_id").limit(seed_products).select("product_id")
    seed_top = (_pair_counts(basket.join(F.broadcast(seeds), "product_id", "left_semi"))
                .orderBy(F.col("n_receipts").desc()).limit(n).collect())
    bound = seed_top[-1].n_receipts if len(seed_top) == n else 1
    keep = support.where(F.col("_s") >= bound).select("product_id")
    pairs = _pair_counts(basket.join(keep, "product_id", "left_semi"))
    top = pairs.orderBy(F.col("n_receipts").desc(), "product_a", "product_b").limit(n)
    return top.select("product_a", "product_b", "n_receipts",
                      ratio("n_receipts", F.lit(n_baskets)).alias("support"))


PRODUCT_PAIR_SUPPORT_SQL = LINES_CTE + """
, b AS (SELECT DISTINCT receipt_id, product_id FROM cur WHERE op_type = 'sale'
        AND sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01'),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
      FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(n AS BIGINT) AS n_receipts,
       CAST(n AS DOUBLE) / (SELECT count(DISTINCT receipt_id) FROM b) AS support
FROM p ORDER BY n DESC, product_a, product_b LIMIT 100
"""

# ---------------------------------------------------------------- line listings


def return_lines_net(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines (current version) with positive quantity and refund."""
    cur = current_lines(lines(spark, folder)).where(F.col("op_type") == "return")
    return cur.select("receipt_id", "line_no", "outlet_id", "sold_at", "product_id",
                      (-F.col("qty")).cast("decimal(12,3)").alias("qty_returned"),
                      (-F.col("amount")).cast("decimal(14,2)").alias("refund"))


RETURN_LINES_NET_SQL = LINES_CTE + """
SELECT receipt_id, line_no, outlet_id, sold_at, product_id,
       CAST(-qty AS DECIMAL(12,3)) AS qty_returned, CAST(-amount AS DECIMAL(14,2)) AS refund
FROM cur WHERE op_type = 'return'
"""


def last_full_week_lines(spark: SparkSession, folder: str,
                         as_of=dt.datetime(2025, 3, 12, 14, 30)) -> DataFrame:
    """Raw till rows of the last complete Monday-start week before ``as_of``.

    The range filter is on the raw ``sold_at`` column, so it reaches the
    Parquet scan as pushed filters.
    """
    return slice_period(lines(spark, folder), "sold_at", "week", as_of, 1)


LAST_FULL_WEEK_LINES_SQL = """
SELECT * FROM receipt_lines
WHERE sold_at >= TIMESTAMP '2025-03-03' AND sold_at < TIMESTAMP '2025-03-10'
"""


def lines_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Counted lines with outlet and product attributes; a repeated dimension key fails the job."""
    c = counted(spark, folder)
    outlets = read_table(spark, folder, "outlets")
    products = read_table(spark, folder, "products")
    j = lookup(c, outlets, "outlet_id", ["outlet_code", "region_name"], table="outlets")
    j = lookup(j, products, "product_id", ["category", "brand"], table="products")
    return j.select("receipt_id", "line_no", "sold_at", "outlet_id", "outlet_code", "region_name",
                    "product_id", "category", "brand", "amount")


LINES_WITH_DIMENSIONS_SQL = LINES_CTE + """
SELECT receipt_id, line_no, sold_at, c.outlet_id, o.outlet_code, o.region_name, c.product_id,
       p.category, p.brand, amount
FROM counted c LEFT JOIN outlets o ON o.outlet_id = c.outlet_id
LEFT JOIN products p ON p.product_id = c.product_id
"""


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products on no counted line (sale or return)."""
    products = read_table(spark, folder, "products")
    return match_rows(products, counted(spark, folder).select("product_id"), "product_id",
                      matched=False).select("product_id", "sku", "category", "is_active")


PRODUCTS_NEVER_SOLD_SQL = LINES_CTE + """
SELECT product_id, sku, category, is_active FROM products p
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.product_id = p.product_id)
"""


def stale_outlets(spark: SparkSession, folder: str, as_of=dt.datetime(2025, 6, 1),
                  days: int = 3) -> DataFrame:
    """Open outlets with no counted line in the ``days`` days before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    outlets = read_table(spark, folder, "outlets").where(
        (F.col("opened_on") < F.lit(start.date()))
        & (F.col("closed_on").isNull() | (F.col("closed_on") > F.lit(as_of.date()))))
    c = counted(spark, folder).where(F.col("sold_at") < ntz(as_of))
    recent = c.where(in_range("sold_at", start, as_of)).select("outlet_id")
    last = c.groupBy("outlet_id").agg(F.max("sold_at").alias("last_sold_at"))
    quiet = match_rows(outlets, recent, "outlet_id", matched=False)
    return quiet.join(last, "outlet_id", "left").select("outlet_id", "outlet_code", "last_sold_at")


STALE_OUTLETS_SQL = LINES_CTE + """
SELECT o.outlet_id, o.outlet_code,
       (SELECT max(sold_at) FROM counted c WHERE c.outlet_id = o.outlet_id
          AND sold_at < TIMESTAMP '2025-06-01') AS last_sold_at
FROM outlets o
WHERE opened_on < DATE '2025-05-29' AND (closed_on IS NULL OR closed_on > DATE '2025-06-01')
  AND NOT EXISTS (SELECT 1 FROM counted c WHERE c.outlet_id = o.outlet_id
                  AND sold_at >= TIMESTAMP '2025-05-29' AND sold_at < TIMESTAMP '2025-06-01')
"""


def revenue_anomaly_hours(spark: SparkSession, folder: str, start=dt.datetime(2024, 1, 1),
                          end=dt.datetime(2026, 1, 1), weeks: int = 8,
                          threshold: float = 3.0) -> DataFrame:
    """Outlet hours whose revenue departs more than ``threshold`` standard deviations
    from the same hour of the week over the previous ``weeks`` weeks.

    Every outlet gets every hour (zero when idle); a window partitioned by
    (outlet, hour of week) then sees exactly one row per week, so the
    previous ``weeks`` rows are the previous ``weeks`` weeks.
    """
    c = counted(spark, folder).where(in_range("sold_at", start, end))
    hourly = c.groupBy("outlet_id", hour_start("sold_at").alias("hour_start")).agg(
        F.sum("amount").alias("revenue"))
    keys = read_table(spark, folder, "outlets").select("outlet_id")
    filled = fill_periods(hourly, keys, "hour_start", start, end, "hour", {})
    filled = filled.withColumn("revenue", dec(F.coalesce("revenue", F.lit(0))))
    how = (weekday_iso("hour_start") - 1) * 24 + F.hour("hour_start")
    w = Window.partitionBy("outlet_id", how).orderBy("hour_start").rowsBetween(-weeks, -1)
    rev = F.col("revenue").cast("double")
    s = filled.select("outlet_id", "hour_start", "revenue",
                      F.avg(rev).over(w).alias("baseline_mean"),
                      F.stddev_pop(rev).over(w).alias("baseline_std"),
                      F.count(rev).over(w).alias("_n"))
    first = start + dt.timedelta(weeks=weeks)
    diff = F.col("revenue").cast("double") - F.col("baseline_mean")
    return (s.where((F.col("hour_start") >= ntz(first)) & (F.col("_n") == weeks)
                    & (F.col("baseline_std") > 0)
                    & (F.abs(diff) > threshold * F.col("baseline_std")))
            .select("outlet_id", "hour_start", "revenue", "baseline_mean", "baseline_std",
                    (diff / F.col("baseline_std")).alias("z")))


REVENUE_ANOMALY_HOURS_SQL = LINES_CTE + """
, h AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31 23:00:00',
                                      INTERVAL 1 HOUR)) AS hour_start),
a AS (SELECT outlet_id, date_trunc('hour', sold_at) AS hour_start, sum(amount) AS revenue
      FROM counted GROUP BY 1, 2),
g AS (SELECT o.outlet_id, h.hour_start, CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue
      FROM outlets o CROSS JOIN h LEFT JOIN a ON a.outlet_id = o.outlet_id AND a.hour_start = h.hour_start),
s AS (SELECT *,
        avg(CAST(revenue AS DOUBLE)) OVER w AS baseline_mean,
        stddev_pop(CAST(revenue AS DOUBLE)) OVER w AS baseline_std
      FROM g WINDOW w AS (PARTITION BY outlet_id, isodow(hour_start), hour(hour_start)
                          ORDER BY hour_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT outlet_id, hour_start, revenue, baseline_mean, baseline_std,
       (CAST(revenue AS DOUBLE) - baseline_mean) / baseline_std AS z
FROM s WHERE hour_start >= TIMESTAMP '2024-02-26' AND baseline_std > 0
  AND abs(CAST(revenue AS DOUBLE) - baseline_mean) > 3 * baseline_std
"""


def receipt_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every hour in which till lines were sold."""
    hours = lines(spark, folder).select(hour_start("sold_at").alias("sold_hour")).distinct()
    cal = add_calendar(hours, "sold_hour")
    return cal.select("sold_hour", "day", "week_start", "iso_week", "iso_year",
                      "month_start", "weekday")


RECEIPT_CALENDAR_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', sold_at) AS sold_hour FROM receipt_lines)
SELECT sold_hour, CAST(sold_hour AS DATE) AS day, CAST(date_trunc('week', sold_hour) AS DATE) AS week_start,
       CAST(weekofyear(sold_hour) AS INTEGER) AS iso_week, CAST(isoyear(sold_hour) AS INTEGER) AS iso_year,
       CAST(date_trunc('month', sold_hour) AS DATE) AS month_start,
       CAST(isodow(sold_hour) AS INTEGER) AS weekday
FROM h
"""

# ---------------------------------------------------------------- approximate and sampled


def approx_daily_buyers(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct loyalty buyers per outlet and day (HyperLogLog sketches).

    Sketches merge in the partial aggregate, so a day's buyers are never
    gathered as a set.  They keep small counts nearly exact; with 2^``lg_k``
    registers the standard error of large ones is under one percent.
    """
    c = counted(spark, folder)
    return c.groupBy("outlet_id", F.to_date("sold_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", lg_k)).cast("long").alias("n_buyers_est"))


def approx_receipt_value_quantiles(spark: SparkSession, folder: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile receipt value per outlet in 2025.

    ``percentile_approx`` keeps a mergeable quantile summary per outlet with
    rank error at most 1/``accuracy``; it returns values that occur.
    """
    c = counted(spark, folder).where(in_year("sold_at", 2025))
    receipts = (c.groupBy("outlet_id", "receipt_id").agg(F.sum("amount").alias("value"))
                .where(F.col("value").isNotNull())
                .withColumn("value", dec("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = receipts.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("n_receipts"), q.alias("_q"))
    return g.select("outlet_id", "n_receipts", *[dec(F.col("_q")[i]).alias(n)
                                                 for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Per month, products on more than ``min_share`` of counted lines, with their line counts.

    Counts come from one pass with a map-side combine per (month, product),
    so each executor ships at most one row per month and product; the
    month totals come from the same pass.  The counts are exact, which is
    within any approximation bound.
    """
    c = counted(spark, folder).select(month_start("sold_at").alias("month"), "product_id")
    per = c.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("n_lines_est"))
    w = Window.partitionBy("month")
    return (per.withColumn("_month_lines", F.sum("n_lines_est").over(w))
            .where(F.col("n_lines_est") > min_share * F.col("_month_lines"))
            .select("month", "product_id", "n_lines_est"))


def stratified_audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 20250101) -> DataFrame:
    """A random ``fraction`` of the counted lines of every outlet, for manual audit.

    Each outlet gets ``round(fraction * n)`` of its ``n`` lines: those with
    the smallest seeded hash of their key, i.e. a uniformly random subset
    of that size.  The same seed gives the same sample whatever the
    partitioning or retries.  Only lines under a generous per-outlet hash
    threshold are ranked (a few percent of the data); an outlet whose
    candidates fall short is ranked again over all its lines.
    """
    c = counted(spark, folder).select("receipt_id", "line_no", "outlet_id", "sold_at", "amount")
    span = float(1 << 62)
    c = c.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), "receipt_id", "line_no"),
                                  F.lit(1 << 62)) / F.lit(span))
    sizes = c.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("_n")).select(
        "outlet_id", F.round(F.col("_n") * fraction).cast("long").alias("_k"),
        F.least(F.lit(1.0), F.lit(fraction) + 6 * F.sqrt(F.lit(fraction) / F.col("_n"))
                + 10 / F.col("_n")).alias("_t")).checkpoint(eager=True)
    j = c.join(sizes, "outlet_id")
    order = [F.col("_u").asc(), F.col("receipt_id").asc(), F.col("line_no").asc()]
    cand = j.where(F.col("_u") < F.col("_t"))
    have = cand.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("_c"))
    short = sizes.join(have, "outlet_id", "left").where(
        F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k")).select("outlet_id")
    pool = (cand.join(short, "outlet_id", "left_anti")
            .unionByName(j.join(short, "outlet_id", "left_semi")))
    ranked = number_rows(pool, ["outlet_id"], order, name="_pos")
    return ranked.where(F.col("_pos") <= F.col("_k")).select(
        "receipt_id", "line_no", "outlet_id", "sold_at", "amount")

# ---------------------------------------------------------------- category mix


def category_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its region's monthly revenue, and the change in
    that share from the previous calendar month (null when the category sold
    nothing in the region that month).  The online shop, without a region,
    is a region of its own; lines of unknown products form a null category.
    """
    c = counted(spark, folder)
    j = lookup(c, read_table(spark, folder, "outlets"), "outlet_id", ["region_name"],
               table="outlets")
    j = lookup(j, read_table(spark, folder, "products"), "product_id", ["category"],
               table="products")
    m = j.groupBy(month_start("sold_at").alias("month"), "region_name", "category").agg(
        dec_sum("amount").alias("revenue"))
    s = share_of_total(m, ["month", "region_name"], "revenue", total="region_revenue",
                       share="share")
    w = Window.partitionBy("region_name", "category").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)
    s = s.withColumn("prev_share", F.when(adjacent, F.lag("share").over(w)))
    return s.select("month", "region_name", "category", "revenue", "region_revenue", "share",
                    "prev_share", (F.col("share") - F.col("prev_share")).alias("share_change"))


CATEGORY_SHARE_MONTHLY_SQL = LINES_CTE + """
, m AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, o.region_name, p.category,
               CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
        FROM counted c LEFT JOIN outlets o ON o.outlet_id = c.outlet_id
        LEFT JOIN products p ON p.product_id = c.product_id GROUP BY 1, 2, 3),
s AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY month, region_name) AS DECIMAL(18,2))
                  AS region_revenue FROM m),
t AS (SELECT *, CAST(revenue AS DOUBLE) / NULLIF(CAST(region_revenue AS DOUBLE), 0) AS share FROM s)
SELECT t.month, t.region_name, t.category, t.revenue, t.region_revenue, t.share,
       v.share AS prev_share, t.share - v.share AS share_change
FROM t LEFT JOIN t v ON v.region_name IS NOT DISTINCT FROM t.region_name
  AND v.category IS NOT DISTINCT FROM t.category AND v.month = t.month - INTERVAL 1 MONTH
"""


def promo_uplift_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per Monday week and category, sales lines with a promo code against those
    without: lines, revenue and units of each, the promo share of revenue,
    and the mean line amount of each side, to judge promotions.

    Only counted sale lines take part (returns and voids do not); a blank
    code counts as none.  One pass with conditional aggregates.
    """
    c = counted(spark, folder).where(F.col("op_type") == "sale")
    j = lookup(c, read_table(spark, folder, "products"), "product_id", ["category"],
               table="products")
    promo = F.coalesce(F.trim(F.col("promo_code")) != "", F.lit(False))

    def side(cond, name):
        return [F.count(F.when(cond, 1)).alias(f"{name}_lines"),
                dec(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0))).alias(f"{name}_revenue"),
                dec(F.coalesce(F.sum(F.when(cond, F.col("qty"))), F.lit(0)), 18, 3).alias(f"{name}_qty")]

    g = j.groupBy(week_start("sold_at").alias("week_start"), "category").agg(
        *side(promo, "promo"), *side(~promo, "plain"))
    return g.select("*",
                    ratio("promo_revenue", F.col("promo_revenue") + F.col("plain_revenue"))
                    .alias("promo_share"),
                    ratio("promo_revenue", "promo_lines").alias("promo_avg_line"),
                    ratio("plain_revenue", "plain_lines").alias("plain_avg_line"))


PROMO_UPLIFT_WEEKLY_SQL = LINES_CTE + """
, s AS (SELECT c.*, p.category, coalesce(trim(promo_code) <> '', false) AS promo
        FROM counted c LEFT JOIN products p ON p.product_id = c.product_id WHERE op_type = 'sale'),
g AS (SELECT CAST(date_trunc('week', sold_at) AS DATE) AS week_start, category,
        CAST(count(*) FILTER (WHERE promo) AS BIGINT) AS promo_lines,
        CAST(coalesce(sum(amount) FILTER (WHERE promo), 0) AS DECIMAL(18,2)) AS promo_revenue,
        CAST(coalesce(sum(qty) FILTER (WHERE promo), 0) AS DECIMAL(18,3)) AS promo_qty,
        CAST(count(*) FILTER (WHERE NOT promo) AS BIGINT) AS plain_lines,
        CAST(coalesce(sum(amount) FILTER (WHERE NOT promo), 0) AS DECIMAL(18,2)) AS plain_revenue,
        CAST(coalesce(sum(qty) FILTER (WHERE NOT promo), 0) AS DECIMAL(18,3)) AS plain_qty
      FROM s GROUP BY 1, 2)
SELECT *, CAST(promo_revenue AS DOUBLE) / NULLIF(CAST(promo_revenue + plain_revenue AS DOUBLE), 0)
            AS promo_share,
       CAST(promo_revenue AS DOUBLE) / NULLIF(promo_lines, 0) AS promo_avg_line,
       CAST(plain_revenue AS DOUBLE) / NULLIF(plain_lines, 0) AS plain_avg_line
FROM g
"""
