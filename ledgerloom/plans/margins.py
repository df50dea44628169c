"""Reports that value each sale by what held at its time: purchase prices, buyer segments, the first report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_start, wall_to_instant, week_start
from ledgerloom.functions.money import dec, dec_sum, ratio
from ledgerloom.operators.dedupe import counted_lines
from ledgerloom.operators.history import lookup_as_of
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.sales import LINES_CTE, counted, lines
from ledgerloom.session import work_dir
from ledgerloom.sinks.report import Sheet, burst_xlsx, deliver
from ledgerloom.tables import read_table


def gross_margin_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and margin per month, outlet, category and promo use.

    Lines are summed per outlet, product and day before prices are looked
    up, so the hot online shop brings a few thousand rows a day.  Lines of
    products without a price on the day count as uncosted revenue.
    """
    sold = counted(spark, folder).where(F.col("amount").isNotNull())
    daily = sold.groupBy("outlet_id", "product_id", F.to_date("sold_at").alias("day"), F.col("promo_code").isNotNull().alias("with_promo")).agg(
        F.sum("amount").alias("amount"), F.sum("qty").cast("decimal(18,3)").alias("qty"))
    prices = read_table(spark, folder, "purchase_prices")
    daily = lookup_as_of(daily, prices, "product_id", "day", "valid_from", ["unit_cost"], corrected=["entered_at"])
    daily = lookup(daily, read_table(spark, folder, "outlets"), "outlet_id", ["outlet_code"], table="outlets")
    daily = lookup(daily, read_table(spark, folder, "products"), "product_id", ["category"], table="products")
    zero = F.lit(0)
    totals = daily.groupBy(month_start("day").alias("month"), "outlet_code", "category", "with_promo").agg(
        dec_sum("amount").alias("revenue"),
        dec(F.coalesce(F.sum(F.when(F.col("unit_cost").isNull(), F.col("amount"))), zero)).alias("uncosted_revenue"),
        dec(F.coalesce(F.sum(F.col("qty") * F.col("unit_cost")), zero)).alias("cost"))
    costed = F.col("revenue") - F.col("uncosted_revenue")
    totals = totals.withColumn("margin", dec(costed - F.col("cost")))
    return totals.withColumn("margin_rate", ratio(F.col("margin"), costed))


GROSS_MARGIN_SQL = LINES_CTE + """
, prices AS (SELECT * FROM purchase_prices
             QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY entered_at DESC) = 1),
l AS (SELECT c.*, CAST(sold_at AS DATE) AS day FROM counted c WHERE amount IS NOT NULL),
j AS (SELECT l.*, unit_cost FROM l ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.day >= p.valid_from),
t AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, outlet_code, category, promo_code IS NOT NULL AS with_promo,
         CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(amount) FILTER (WHERE unit_cost IS NULL), 0) AS DECIMAL(18,2)) AS uncosted_revenue,
         CAST(round(coalesce(sum(CAST(qty AS DECIMAL(14,3)) * unit_cost), 0), 2) AS DECIMAL(18,2)) AS cost
  FROM j LEFT JOIN outlets o ON o.outlet_id = j.outlet_id LEFT JOIN products p ON p.product_id = j.product_id GROUP BY 1, 2, 3, 4)
SELECT *, CAST(revenue - uncosted_revenue - cost AS DECIMAL(18,2)) AS margin,
       CAST(revenue - uncosted_revenue - cost AS DOUBLE) / nullif(CAST(revenue - uncosted_revenue AS DOUBLE), 0) AS margin_rate
FROM t
"""


def gross_margin_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Gross margin rows, delivered as a typed one-sheet workbook."""
    rows = gross_margin_rows(spark, folder).checkpoint(eager=True)
    deliver(spark, [Sheet("gross margin", rows, ["month", "outlet_code", "category", "with_promo"])], "gross_margin_report",
            path or work_dir(spark, "gross_margin_report"))
    return rows


def supplier_sellout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and selling outlets per week, product and the supplier that delivered it at the time."""
    daily = counted(spark, folder).groupBy("outlet_id", "product_id", F.to_date("sold_at").alias("day")).agg(
        F.sum("qty").cast("decimal(18,3)").alias("qty"))
    prices = read_table(spark, folder, "purchase_prices")
    daily = lookup_as_of(daily, prices, "product_id", "day", "valid_from", ["supplier_name"], corrected=["entered_at"])
    weekly = daily.groupBy("supplier_name", week_start("day").alias("week_start"), "product_id").agg(
        F.sum("qty").cast("decimal(18,3)").alias("qty"), F.count_distinct("outlet_id").alias("n_outlets"))
    weekly = lookup(weekly, read_table(spark, folder, "products"), "product_id", ["sku"], table="products")
    return weekly.select("supplier_name", "week_start", "product_id", "sku", "qty", "n_outlets")


SUPPLIER_SELLOUT_SQL = LINES_CTE + """
, prices AS (SELECT * FROM purchase_prices
             QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY entered_at DESC) = 1),
l AS (SELECT c.*, CAST(sold_at AS DATE) AS day FROM counted c),
j AS (SELECT l.*, supplier_name FROM l ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.day >= p.valid_from)
SELECT supplier_name, CAST(date_trunc('week', day) AS DATE) AS week_start, j.product_id, any_value(sku) AS sku,
       CAST(sum(qty) AS DECIMAL(18,3)) AS qty, CAST(count(DISTINCT outlet_id) AS BIGINT) AS n_outlets
FROM j LEFT JOIN products p ON p.product_id = j.product_id GROUP BY 1, 2, 3
"""


def supplier_sellout_reports(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Weekly sell-out rows, delivered as one workbook per supplier.

    Sales without a known supplier are returned but go into no workbook.
    """
    rows = supplier_sellout_rows(spark, folder).checkpoint(eager=True)
    burst_xlsx([Sheet("sell-out", rows.where(F.col("supplier_name").isNotNull()), ["week_start", "product_id"])], by="supplier_name",
               path=path or work_dir(spark, "supplier_sellout_reports"))
    return rows


def revenue_by_segment_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and buyers per month and the segment that each buyer had when buying.

    A buyer who first appears in the loyalty data after a sale counts under
    the earliest segment known.
    """
    zones = read_table(spark, folder, "outlets")
    sold = lookup(counted(spark, folder), zones, "outlet_id", ["tz"], table="outlets")
    sold = sold.select("buyer_id", "amount", month_start("sold_at").alias("month"), wall_to_instant("sold_at", "tz").alias("at"))
    versions = read_table(spark, folder, "buyers").select("buyer_id", "updated_at", "segment")
    sold = lookup_as_of(sold, versions, "buyer_id", "at", "updated_at", ["segment"], earliest=True)
    return sold.groupBy("month", "segment").agg(
        dec_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n_lines"), F.count_distinct("buyer_id").alias("n_buyers"))


REVENUE_BY_SEGMENT_AT_SALE_SQL = LINES_CTE + """
, l AS (SELECT c.*, timezone(o.tz, c.sold_at) AS at FROM counted c JOIN outlets o USING (outlet_id)),
v AS (SELECT DISTINCT buyer_id, updated_at, segment FROM buyers),
f AS (SELECT buyer_id, arg_min(segment, updated_at) AS first_segment FROM v GROUP BY 1),
j AS (SELECT l.*, coalesce(v.segment, f.first_segment) AS seg
      FROM l ASOF LEFT JOIN v ON l.buyer_id = v.buyer_id AND l.at >= v.updated_at LEFT JOIN f ON f.buyer_id = l.buyer_id)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, seg AS segment, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT buyer_id) AS BIGINT) AS n_buyers
FROM j GROUP BY 1, 2
"""


#: The daily report goes out at this hour of the next morning, on the shop's clock.
REPORT_HOUR = 6


def revenue_restatement_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each outlet-day as first reported the next morning, as known now, and the lines behind the change.

    Both states are reduced to counted lines and meet line by line; a
    correction can move a line to another day or outlet, where it then
    counts as added.
    """
    raw = lookup(lines(spark, folder), read_table(spark, folder, "outlets"), "outlet_id", ["tz"], table="outlets")
    deadline = F.date_add(F.to_date("sold_at"), 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {REPORT_HOUR} HOURS")
    state = lambda rows, name: counted_lines(rows).select(
        F.to_date("sold_at").alias("day"), "outlet_id", "receipt_id", "line_no", F.struct("amount").alias(name))
    first = state(raw.where(F.col("extracted_at") < wall_to_instant(deadline, "tz")), "first")
    both = first.join(state(raw, "final"), ["day", "outlet_id", "receipt_id", "line_no"], "full")
    amount = lambda name: dec(F.coalesce(F.sum(F.col(name)["amount"]), F.lit(0)))
    before, now = F.col("first").isNotNull(), F.col("final").isNotNull()
    days = both.groupBy("day", "outlet_id").agg(
        amount("first").alias("first_revenue"), amount("final").alias("final_revenue"), F.count_if(now & ~before).alias("n_added"),
        F.count_if(before & ~now).alias("n_withdrawn"),
        F.count_if(before & now & ~F.col("first.amount").eqNullSafe(F.col("final.amount"))).alias("n_corrected"))
    return days.select("day", "outlet_id", "first_revenue", "final_revenue", dec(F.col("final_revenue") - F.col("first_revenue")).alias("change"),
                       "n_added", "n_withdrawn", "n_corrected")


REVENUE_RESTATEMENT_DAILY_SQL = """
WITH r AS (SELECT l.*, extracted_at < timezone(o.tz, CAST(sold_at AS DATE) + INTERVAL 30 HOUR) AS early
           FROM receipt_lines l JOIN outlets o USING (outlet_id)),
a AS (SELECT * FROM (SELECT * FROM r WHERE early
      QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1) WHERE op_type <> 'void'),
b AS (SELECT * FROM (SELECT * FROM r
      QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1) WHERE op_type <> 'void'),
x AS (SELECT CAST(sold_at AS DATE) AS day, outlet_id, receipt_id, line_no, amount, 0 AS final FROM a
      UNION ALL SELECT CAST(sold_at AS DATE), outlet_id, receipt_id, line_no, amount, 1 FROM b),
g AS (SELECT day, outlet_id, receipt_id, line_no, max(1 - final) AS f, max(final) AS l,
             max(amount) FILTER (WHERE final = 0) AS fa, max(amount) FILTER (WHERE final = 1) AS la
      FROM x GROUP BY 1, 2, 3, 4)
SELECT day, outlet_id, CAST(coalesce(sum(fa), 0) AS DECIMAL(18,2)) AS first_revenue,
       CAST(coalesce(sum(la), 0) AS DECIMAL(18,2)) AS final_revenue,
       CAST(coalesce(sum(la), 0) - coalesce(sum(fa), 0) AS DECIMAL(18,2)) AS change,
       CAST(count(*) FILTER (WHERE f = 0) AS BIGINT) AS n_added, CAST(count(*) FILTER (WHERE l = 0) AS BIGINT) AS n_withdrawn,
       CAST(count(*) FILTER (WHERE f = 1 AND l = 1 AND fa IS DISTINCT FROM la) AS BIGINT) AS n_corrected
FROM g GROUP BY 1, 2
"""
