"""Analyst views over the order tables and the shared click-event table:
returned-line prices, dimension lookups, subtotals, cross-tabs, period
changes, running measures, period slices, run comparisons, calendars,
stacked extracts and saved SQL.

Each job takes ``(spark, folder)`` with ``<table>.parquet`` extracts in the
folder; the ``*_SQL`` constants state the same results for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import exact_double_sum
from ledgerloom.operators.aggregate import pivot_table, subtotals, unpivot_table
from ledgerloom.operators.analyze import run_sql
from ledgerloom.operators.diff import report_diff
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.periods import add_calendar, slice_period
from ledgerloom.operators.project import select_rows
from ledgerloom.operators.windows import calendar_moving_sum, period_change, running_measure
from ledgerloom.plans.orders import orders_with_geography, weekly_revenue_rows
from ledgerloom.sources.files import append_extracts
from ledgerloom.tables import read_table


def returned_line_net_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Returned line items (flag ``R``) with their net price after discount."""
    li = read_table(spark, folder, "lineitem")
    return select_rows(li, {
        "l_orderkey": "l_orderkey",
        "l_linenumber": "l_linenumber",
        "l_quantity": "l_quantity",
        "net_price": F.col("l_extendedprice") * (1 - F.col("l_discount")),
    }, where=F.col("l_returnflag") == "R")


RETURNED_LINE_NET_PRICES_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice * (1 - l_discount) AS net_price
FROM lineitem WHERE l_returnflag = 'R'
"""


def orders_with_customer_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its customer's name and nation; an order whose customer
    or nation is unknown keeps null attributes.  A repeated customer or
    nation key stops the job instead of multiplying orders."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    customer = read_table(spark, folder, "customer").withColumnRenamed("c_custkey", "o_custkey")
    nation = read_table(spark, folder, "nation").withColumnRenamed("n_nationkey", "c_nationkey")
    j = lookup(orders, customer, "o_custkey", ["c_name", "c_nationkey"], table="customer")
    j = lookup(j, nation, "c_nationkey", ["n_name"], table="nation")
    return j.select("o_orderkey", "o_custkey", "c_name", "n_name", "o_totalprice")


ORDERS_WITH_CUSTOMER_NATION_SQL = """
SELECT o_orderkey, o_custkey, c_name, n_name, o_totalprice
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
"""


def revenue_by_region_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue and count by region and nation, with region subtotals and a
    grand total; ``level`` is 0 for nations, 1 for regions and 2 for the total."""
    j = orders_with_geography(spark, folder)
    return subtotals(j.select(F.col("r_name").alias("region"), F.col("n_name").alias("nation"),
                              "o_totalprice"),
                     ["region", "nation"],
                     {"n_orders": F.count(F.lit(1)), "revenue": exact_double_sum("o_totalprice")})


REVENUE_BY_REGION_NATION_SQL = """
SELECT CAST(grouping(r_name) + grouping(n_name) AS INTEGER) AS level,
       r_name AS region, n_name AS nation, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name)
"""

# Order statuses cross-tabulated as columns: finished, open, partly shipped, and any other or none.
ORDER_STATUSES = ["F", "O", "P", "other"]
STATUS_COLUMNS = ["n_finished", "n_open", "n_partial", "n_other"]


def priority_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts by priority (rows) and status (columns); empty cells are null.

    Listing the statuses keeps the pivot to one aggregation pass.
    """
    status = F.when(F.col("o_orderstatus").isin(ORDER_STATUSES), F.col("o_orderstatus")).otherwise("other")
    orders = read_table(spark, folder, "orders").withColumn("o_orderstatus", status)
    return pivot_table(orders, ["o_orderpriority"], "o_orderstatus", ORDER_STATUSES,
                       F.count(F.lit(1)), names=STATUS_COLUMNS)


PRIORITY_STATUS_PIVOT_SQL = """
SELECT o_orderpriority,
       CAST(NULLIF(count(*) FILTER (WHERE o_orderstatus = 'F'), 0) AS BIGINT) AS n_finished,
       CAST(NULLIF(count(*) FILTER (WHERE o_orderstatus = 'O'), 0) AS BIGINT) AS n_open,
       CAST(NULLIF(count(*) FILTER (WHERE o_orderstatus = 'P'), 0) AS BIGINT) AS n_partial,
       CAST(NULLIF(count(*) FILTER (WHERE o_orderstatus IS NULL OR o_orderstatus NOT IN ('F', 'O', 'P')), 0) AS BIGINT) AS n_other
FROM orders GROUP BY o_orderpriority
"""


def priority_status_long(spark: SparkSession, folder: str) -> DataFrame:
    """The priority-by-status cross-tab turned back into one row per priority
    and status; empty cells give no row."""
    wide = priority_status_pivot(spark, folder)
    names = dict(zip(STATUS_COLUMNS, ORDER_STATUSES))
    long = unpivot_table(wide, ["o_orderpriority"], STATUS_COLUMNS, "status_column", "n_orders")
    status = F.element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]),
                          F.col("status_column"))
    return long.where(F.col("n_orders").isNotNull()).select(
        "o_orderpriority", status.alias("o_orderstatus"), "n_orders")


PRIORITY_STATUS_LONG_SQL = """
SELECT o_orderpriority, CASE WHEN o_orderstatus IN ('F', 'O', 'P') THEN o_orderstatus ELSE 'other' END AS o_orderstatus,
       CAST(count(*) AS BIGINT) AS n_orders
FROM orders GROUP BY 1, 2
"""


def region_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly order revenue per region with the change from the previous week;
    null when the region had no orders in the previous week."""
    weekly = weekly_revenue_rows(spark, folder)
    out = period_change(weekly, ["region"], "week_start", "revenue", 7,
                        prev="prev_revenue", change="change", pct="pct_change")
    return out.select("region", "week_start", "revenue", "prev_revenue", "change", "pct_change")


REGION_WEEK_OVER_WEEK_SQL = """
WITH w AS (
  SELECT r_name AS region, CAST(date_trunc('week', o_orderdate) AS DATE) AS week_start,
         CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
  JOIN region ON n_regionkey = r_regionkey GROUP BY 1, 2),
l AS (SELECT *, lag(week_start) OVER (PARTITION BY region ORDER BY week_start) AS pw,
             lag(revenue) OVER (PARTITION BY region ORDER BY week_start) AS pv FROM w)
SELECT region, week_start, revenue,
       CASE WHEN pw = week_start - INTERVAL 7 DAY THEN pv END AS prev_revenue,
       revenue - CASE WHEN pw = week_start - INTERVAL 7 DAY THEN pv END AS change,
       (revenue - CASE WHEN pw = week_start - INTERVAL 7 DAY THEN pv END)
         / NULLIF(CASE WHEN pw = week_start - INTERVAL 7 DAY THEN pv END, 0) AS pct_change
FROM l
"""


def event_value_running(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event value per event type with its running total and the sum over
    the seven calendar days ending that day (days without events count zero)."""
    ev = read_table(spark, folder, "events").where(F.col("ts").isNotNull())
    daily = ev.groupBy("event_type", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("value").cast("decimal(18,2)")).alias("value"))
    out = running_measure(daily, ["event_type"], "day", "value", "running_value")
    out = calendar_moving_sum(out, ["event_type"], "day", "value", 7, "value_7d")
    return out.select("event_type", "day", "n_events",
                      *[F.col(c).cast("double").alias(c)
                        for c in ("value", "running_value", "value_7d")])


EVENT_VALUE_RUNNING_SQL = """
WITH d AS (
  SELECT event_type, CAST(ts AS DATE) AS day, count(*) AS n_events,
         sum(CAST(value AS DECIMAL(18,2))) AS value
  FROM events WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT event_type, day, CAST(n_events AS BIGINT) AS n_events, CAST(value AS DOUBLE) AS value,
       CAST(sum(value) OVER (PARTITION BY event_type ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_value,
       CAST(sum(value) OVER (PARTITION BY event_type ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS value_7d
FROM d
"""

EVENTS_AS_OF = "2024-01-17"


def last_full_week_events(spark: SparkSession, folder: str,
                          as_of: str = EVENTS_AS_OF) -> DataFrame:
    """Raw events of the last complete Monday-start week before ``as_of``.

    The range is a filter on the raw timestamp, pushed into the Parquet scan.
    """
    ev = read_table(spark, folder, "events")
    return slice_period(ev, "ts", "week", as_of).select(
        "event_id", "ts", "user_id", "event_type", "value")


LAST_FULL_WEEK_EVENTS_SQL = """
SELECT event_id, ts, user_id, event_type, value FROM events
WHERE ts >= TIMESTAMP '2024-01-08' AND ts < TIMESTAMP '2024-01-15'
"""

# Two overlapping one-year runs of the per-customer order total.
OLD_RUN = ("1996-01-01", "1997-01-01")
NEW_RUN = ("1996-07-01", "1997-07-01")


def customer_totals(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Order count and exact order value per customer for orders in ``[start, end)``."""
    t = F.col("o_orderdate")
    sel = orders.where(F.col("o_custkey").isNotNull() & (t >= F.lit(start).cast("timestamp_ntz"))
                       & (t < F.lit(end).cast("timestamp_ntz")))
    return sel.groupBy("o_custkey").agg(
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(28,2)").alias("total"))


def customer_totals_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, compare the order total of two overlapping one-year runs and
    label the customer added, removed, changed or unchanged."""
    orders = read_table(spark, folder, "orders").select(
        "o_custkey", "o_orderdate", "o_totalprice")
    old = customer_totals(orders, *OLD_RUN)
    new = customer_totals(orders, *NEW_RUN)
    d = report_diff(old, new, ["o_custkey"], "total", "old_total", "new_total")
    return d.select("o_custkey", F.col("old_total").cast("double").alias("old_total"),
                    F.col("new_total").cast("double").alias("new_total"), "status")


CUSTOMER_TOTALS_DIFF_SQL = """
WITH o AS (SELECT o_custkey, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS t FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate >= TIMESTAMP '1996-01-01'
             AND o_orderdate < TIMESTAMP '1997-01-01' GROUP BY 1),
n AS (SELECT o_custkey, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS t FROM orders
      WHERE o_custkey IS NOT NULL AND o_orderdate >= TIMESTAMP '1996-07-01'
        AND o_orderdate < TIMESTAMP '1997-07-01' GROUP BY 1)
SELECT coalesce(o.o_custkey, n.o_custkey) AS o_custkey,
       CAST(o.t AS DOUBLE) AS old_total, CAST(n.t AS DOUBLE) AS new_total,
       CASE WHEN o.o_custkey IS NULL THEN 'added' WHEN n.o_custkey IS NULL THEN 'removed'
            WHEN o.t IS NOT DISTINCT FROM n.t THEN 'unchanged' ELSE 'changed' END AS status
FROM o FULL OUTER JOIN n ON o.o_custkey = n.o_custkey
"""


def orders_new_year_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of orders placed in the last or first ten days of a
    year, where Monday weeks and ISO weeks and years cross the year boundary."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_orderdate")
    d = F.col("o_orderdate")
    near = ((F.month(d) == 12) & (F.dayofmonth(d) >= 22)) | ((F.month(d) == 1) & (F.dayofmonth(d) <= 10))
    return add_calendar(orders.where(near), "o_orderdate")


ORDERS_NEW_YEAR_CALENDAR_SQL = """
SELECT o_orderkey, o_orderdate, CAST(o_orderdate AS DATE) AS day,
       CAST(date_trunc('week', o_orderdate) AS DATE) AS week_start,
       CAST(weekofyear(o_orderdate) AS INTEGER) AS iso_week,
       CAST(isoyear(o_orderdate) AS INTEGER) AS iso_year,
       CAST(date_trunc('month', o_orderdate) AS DATE) AS month_start,
       CAST(isodow(o_orderdate) AS INTEGER) AS weekday
FROM orders
WHERE (month(o_orderdate) = 12 AND day(o_orderdate) >= 22)
   OR (month(o_orderdate) = 1 AND day(o_orderdate) <= 10)
"""


def orders_two_year_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Two yearly order extracts stacked by column name; the older one was taken
    before the priority column existed, so its priority is null."""
    orders = read_table(spark, folder, "orders")
    year = F.year("o_orderdate")
    older = orders.where(year == 1995).drop("o_orderpriority")
    newer = orders.where(year == 1996)
    return append_extracts([older, newer]).select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
        "o_orderpriority")


ORDERS_TWO_YEAR_EXTRACTS_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
       CAST(NULL AS VARCHAR) AS o_orderpriority
FROM orders WHERE year(o_orderdate) = 1995
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders WHERE year(o_orderdate) = 1996
"""

# A saved analyst statement: order revenue per nation from customers of one
# market segment since a start date.  The values are bound, not spliced.
SEGMENT_REVENUE_STATEMENT = """
SELECT n.n_name AS nation, COUNT(*) AS n_orders,
       CAST(SUM(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE c.c_mktsegment = :segment AND o.o_orderdate >= :start
GROUP BY n.n_name
"""


def segment_revenue_saved_sql(spark: SparkSession, folder: str, segment: str = "BUILDING",
                              start: str = "1998-01-01") -> DataFrame:
    """Rerun the saved segment-revenue statement with bound parameters."""
    tables = {t: read_table(spark, folder, t) for t in ("orders", "customer", "nation")}
    return run_sql(spark, SEGMENT_REVENUE_STATEMENT, tables,
                   {"segment": segment, "start": dt.datetime.fromisoformat(start)})


SEGMENT_REVENUE_SAVED_SQL_SQL = """
SELECT n_name AS nation, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate >= TIMESTAMP '1998-01-01'
GROUP BY n_name
"""

