"""Reports over the order tables (orders, customers, nations, regions, line
items) and the shared click-event table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import exact_double_sum, ratio
from ledgerloom.operators.aggregate import summarize
from ledgerloom.operators.analyze import analyze
from ledgerloom.operators.clean import json_valid
from ledgerloom.operators.dedupe import latest_per_key
from ledgerloom.operators.joins import match_rows
from ledgerloom.operators.periods import period_summary
from ledgerloom.operators.windows import share_of_total, top_n
from ledgerloom.tables import read_table


def orders_with_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to their customer, nation and region; unmatched orders drop out."""
    orders = read_table(spark, folder, "orders")
    customer = read_table(spark, folder, "customer").select("c_custkey", "c_name", "c_nationkey")
    nation = read_table(spark, folder, "nation")
    region = read_table(spark, folder, "region")
    return (orders.join(customer, orders.o_custkey == customer.c_custkey)
            .join(nation, F.col("c_nationkey") == nation.n_nationkey)
            .join(region, F.col("n_regionkey") == region.r_regionkey))


def weekly_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and exact revenue per Monday-start week and region."""
    j = orders_with_geography(spark, folder).withColumnRenamed("r_name", "region")
    return period_summary(j, "o_orderdate", "week", ["region"], {
        "n_orders": F.count(F.lit(1)), "revenue": exact_double_sum("o_totalprice")}, name="week_start")


WEEKLY_REVENUE_BY_REGION_SQL = """
SELECT CAST(date_trunc('week', o_orderdate) AS DATE) AS week_start,
       r_name AS region,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


def top_customers_per_nation(spark: SparkSession, folder: str) -> DataFrame:
    """The three customers with the highest total order value in each nation."""
    orders = read_table(spark, folder, "orders")
    customer = read_table(spark, folder, "customer")
    nation = read_table(spark, folder, "nation")
    per_cust = summarize(orders, ["o_custkey"], {"total": exact_double_sum("o_totalprice")})
    j = (per_cust.join(customer, per_cust.o_custkey == customer.c_custkey)
         .join(nation, customer.c_nationkey == nation.n_nationkey))
    top = top_n(j, [F.col("total").desc(), F.col("c_custkey").asc()], 3, by=["n_name"])
    return top.select("n_name", "rank", "c_custkey", "c_name", "total")


TOP_CUSTOMERS_PER_NATION_SQL = """
WITH t AS (
  SELECT o_custkey, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS total
  FROM orders GROUP BY o_custkey),
r AS (
  SELECT n_name, c_custkey, c_name, total,
         row_number() OVER (PARTITION BY n_name ORDER BY total DESC, c_custkey) AS rank
  FROM t JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey)
SELECT n_name, CAST(rank AS INTEGER) AS rank, c_custkey, c_name, total FROM r WHERE rank <= 3
"""


def nation_share_of_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each nation's order revenue and its share of its region's revenue."""
    j = orders_with_geography(spark, folder)
    per_nation = j.groupBy("r_name", "n_name").agg(
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(28,2)").alias("rev"))
    s = share_of_total(per_nation, ["r_name"], "rev", total="region_rev", share="share")
    return s.select("r_name", "n_name", F.col("rev").cast("double").alias("revenue"),
                    F.col("region_rev").cast("double").alias("region_revenue"),
                    ratio("rev", "region_rev").alias("share"))


NATION_SHARE_OF_REGION_SQL = """
WITH n AS (
  SELECT r_name, n_name, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS rev
  FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
  JOIN region ON n_regionkey = r_regionkey GROUP BY 1, 2)
SELECT r_name, n_name, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY r_name) AS DOUBLE) AS region_revenue,
       CAST(rev AS DOUBLE) / NULLIF(CAST(sum(rev) OVER (PARTITION BY r_name) AS DOUBLE), 0) AS share
FROM n
"""


def longest_gap_step(pdf: pd.DataFrame) -> pd.DataFrame:
    """An analyst's per-key step: count of days and the longest gap between them.

    Receives the distinct days of whole keys (``key``, and ``day`` as a day
    number) and returns one row for each key.
    """
    days = pdf.sort_values(["key", "day"])
    days["gap"] = days.groupby("key")["day"].diff()
    out = days.groupby("key", as_index=False).agg(
        n_days=("day", "size"), first_day=("day", "min"), last_day=("day", "max"), longest_gap_days=("gap", "max"))
    return out.astype({"longest_gap_days": "Int32"})


LONGEST_GAP_SCHEMA = ("key long, n_days long, first_day int, last_day int, "
                      "longest_gap_days int")


def longest_gaps(day_rows: DataFrame) -> DataFrame:
    """Run ``longest_gap_step`` per key over distinct (key, day) rows.

    Days are made distinct with a partial aggregate before the Python step,
    so a key's group is bounded by the number of calendar days, however many
    rows the key has.  The step takes many keys at a time.
    """
    distinct_days = day_rows.select("key", F.unix_date("day").alias("day")).distinct()
    gaps = analyze(distinct_days, longest_gap_step, by=["key"], schema=LONGEST_GAP_SCHEMA, together=True)
    return gaps.withColumns({c: F.date_from_unix_date(c) for c in ("first_day", "last_day")})


def customer_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer, the longest gap in days between consecutive order days."""
    orders = read_table(spark, folder, "orders").where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    rows = orders.select(F.col("o_custkey").alias("key"), F.to_date("o_orderdate").alias("day"))
    g = longest_gaps(rows)
    return g.select(F.col("key").alias("o_custkey"), "n_days", "longest_gap_days")


CUSTOMER_ORDER_GAP_SQL = """
WITH d AS (SELECT DISTINCT o_custkey, CAST(o_orderdate AS DATE) AS day FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
g AS (SELECT o_custkey, day - lag(day) OVER (PARTITION BY o_custkey ORDER BY day) AS gap FROM d)
SELECT o_custkey, CAST(count(*) AS BIGINT) AS n_days, CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY o_custkey
"""


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that have no line items (an anti join; repeated line items change nothing)."""
    orders = read_table(spark, folder, "orders")
    lineitem = read_table(spark, folder, "lineitem").select("l_orderkey")
    return match_rows(orders, lineitem, "o_orderkey", matched=False, other_on="l_orderkey") \
        .select("o_orderkey", "o_custkey", "o_orderdate")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""


def lineitem_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line items by return flag and line status: quantities, prices, discounts and counts."""
    li = read_table(spark, folder, "lineitem")
    disc_price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return summarize(li, ["l_returnflag", "l_linestatus"], {
        "n_lines": F.count(F.lit(1)),
        "sum_qty": F.sum("l_quantity"),
        "sum_base_price": F.sum("l_extendedprice"),
        "sum_disc_price": F.sum(disc_price),
        "sum_charge": F.sum(disc_price * (1 + F.col("l_tax"))),
        "avg_qty": F.avg("l_quantity"),
        "avg_price": F.avg("l_extendedprice"),
        "avg_disc": F.avg("l_discount"),
    })


LINEITEM_FLAG_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, CAST(count(*) AS BIGINT) AS n_lines,
       sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc
FROM lineitem GROUP BY 1, 2
"""


def latest_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The newest event of every user (null user id is a group of its own)."""
    ev = read_table(spark, folder, "events")
    order = [F.col(c).desc_nulls_last() for c in ("ts", "event_id", "event_type", "value", "props")]
    return latest_per_key(ev, ["user_id"], order).select(
        "user_id", "event_id", "ts", "event_type", "value", "props")


LATEST_EVENT_PER_USER_SQL = """
SELECT user_id, event_id, ts, event_type, value, props FROM events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
  event_id DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST,
  props DESC NULLS LAST) = 1
"""


def events_hourly_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Event count and value per hour and type over the whole span, zero rows included.

    The hour grid is exploded from one row per event type carrying the
    global first and last hour (an unpartitioned window over the handful of
    type rows), so no cross join is needed.
    """
    ev = read_table(spark, folder, "events").where(F.col("ts").isNotNull())
    hourly = ev.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("value").cast("decimal(18,2)")).alias("total"))
    types = hourly.groupBy("event_type").agg(F.min("hour_start").alias("lo"),
                                             F.max("hour_start").alias("hi"))
    everywhere = Window.partitionBy()
    grid = (types.select("event_type", F.min("lo").over(everywhere).alias("lo"),
                         F.max("hi").over(everywhere).alias("hi"))
            .select("event_type", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR")))
                    .alias("hour_start")))
    h = hourly.select(F.col("hour_start").alias("_h"), F.col("event_type").alias("_t"),
                      "n_events", "total")
    j = grid.join(h, [grid.hour_start == h._h, grid.event_type.eqNullSafe(h._t)], "left")
    return j.select("hour_start", "event_type",
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("total", F.lit(0)).cast("double").alias("total_value"))


EVENTS_HOURLY_FILLED_SQL = """
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)),
                                    INTERVAL 1 HOUR)) AS hour_start FROM e),
t AS (SELECT DISTINCT event_type FROM e),
a AS (SELECT date_trunc('hour', ts) AS hour_start, event_type, count(*) AS n,
             sum(CAST(value AS DECIMAL(18,2))) AS v FROM e GROUP BY 1, 2)
SELECT h.hour_start, t.event_type, CAST(coalesce(a.n, 0) AS BIGINT) AS n_events,
       CAST(coalesce(a.v, 0) AS DOUBLE) AS total_value
FROM h CROSS JOIN t LEFT JOIN a ON a.hour_start = h.hour_start
  AND a.event_type IS NOT DISTINCT FROM t.event_type
"""


def events_props_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON ``props`` of each event read into a typed ``k`` column."""
    ev = read_table(spark, folder, "events")
    k = F.when(json_valid("props"), F.from_json("props", "k bigint").getField("k"))
    return ev.select("event_id", "ts", "event_type", k.alias("k"))


EVENTS_PROPS_FLAT_SQL = """
SELECT event_id, ts, event_type,
       CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""
