"""Reports for pricing decisions: what moved revenue over a year, and how sales react to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import week_start
from ledgerloom.functions.money import dec, dec_sum
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.sales import LINES_CTE, counted, in_year
from ledgerloom.session import work_dir
from ledgerloom.sinks.report import Sheet, deliver
from ledgerloom.tables import read_table

REPORT_YEAR = 2025


def change_factor_rows(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Revenue change of each month against the same month a year earlier, by volume, price and assortment.

    Lines are summed per outlet, product and month before outlets and
    products are looked up.  Volume is the change in units at last year's
    mean price, for products sold in both years; assortment is all change of
    the other products; price is the rest.
    """
    sold = counted(spark, folder).where(F.col("amount").isNotNull() & (in_year("sold_at", year) | in_year("sold_at", year - 1)))
    now = F.year("sold_at") == year
    sums = sold.groupBy("outlet_id", "product_id", F.make_date(F.lit(year), F.month("sold_at"), F.lit(1)).alias("month")).agg(
        *[F.sum(F.when(when, F.col(c))).alias(name) for name, c, when in
          (("q", "qty", now), ("r", "amount", now), ("q0", "qty", ~now), ("r0", "amount", ~now))])
    sums = lookup(sums, read_table(spark, folder, "outlets"), "outlet_id", ["region_name"], table="outlets")
    sums = lookup(sums, read_table(spark, folder, "products"), "product_id", ["category"], table="products")
    key = ["month", "region_name", "category"]
    # Whole thousandths of a unit and whole kopecks, so that nothing is rounded before the row is.
    whole = lambda c, scale: (F.coalesce(F.sum(c), F.lit(0)) * scale).cast("decimal(18,0)").alias(c)
    products = sums.groupBy(*key, "product_id").agg(whole("q", 1000), whole("r", 100), whole("q0", 1000), whole("r0", 100))
    both = (F.col("q") > 0) & (F.col("q0") > 0)
    products = products.withColumn("scaled", (F.col("q") - F.col("q0")) * F.col("r0"))
    rest = (F.col("scaled") % F.col("q0")).cast("decimal(24,10)") / F.col("q0").cast("decimal(13,0)")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,0)")
    rows = products.groupBy(*key).agg(
        total("r").alias("r"), total("r0").alias("r0"), total(F.when(~both, F.col("r") - F.col("r0"))).alias("assortment"),
        total(F.when(both, F.expr("scaled div q0"))).alias("volume"), F.coalesce(F.sum(F.when(both, rest)), F.lit(0)).alias("rest"))
    # Thirds and the like add up to a whole only up to the last digits kept.
    volume = F.round(F.col("volume") + F.round("rest", 12).cast("decimal(19,12)"), 0)
    rubles = lambda c: dec(c / 100)
    rows = rows.select(*key, rubles(F.col("r")).alias("revenue"), rubles(F.col("r0")).alias("revenue_before"),
                       rubles(F.col("r") - F.col("r0")).alias("change"), rubles(volume).alias("volume_effect"),
                       rubles(F.col("assortment")).alias("assortment_effect"))
    price = dec(F.col("change") - F.col("volume_effect") - F.col("assortment_effect"))
    return rows.select(*key, "revenue", "revenue_before", "change", "volume_effect", price.alias("price_effect"), "assortment_effect")


REVENUE_CHANGE_FACTORS_SQL = LINES_CTE + """
, p AS (
  SELECT make_date(2025, month(sold_at), 1) AS month, region_name, category, c.product_id,
         CAST(coalesce(sum(qty) FILTER (WHERE year(sold_at) = 2025), 0) * 1000 AS HUGEINT) AS q,
         CAST(coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2025), 0) * 100 AS HUGEINT) AS r,
         CAST(coalesce(sum(qty) FILTER (WHERE year(sold_at) = 2024), 0) * 1000 AS HUGEINT) AS q0,
         CAST(coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2024), 0) * 100 AS HUGEINT) AS r0
  FROM counted c LEFT JOIN outlets o ON o.outlet_id = c.outlet_id LEFT JOIN products d ON d.product_id = c.product_id
  WHERE amount IS NOT NULL AND year(sold_at) IN (2024, 2025) GROUP BY 1, 2, 3, 4),
g AS (
  SELECT month, region_name, category, sum(r) / 100 AS revenue, sum(r0) / 100 AS revenue_before, sum(r - r0) / 100 AS change,
         round(round(coalesce(sum((q - q0) * r0 / q0) FILTER (WHERE q > 0 AND q0 > 0), 0), 5)) / 100 AS volume_effect,
         coalesce(sum(r - r0) FILTER (WHERE NOT (q > 0 AND q0 > 0)), 0) / 100 AS assortment_effect
  FROM p GROUP BY 1, 2, 3)
SELECT month, region_name, category, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(revenue_before AS DECIMAL(18,2)) AS revenue_before,
       CAST(change AS DECIMAL(18,2)) AS change, CAST(volume_effect AS DECIMAL(18,2)) AS volume_effect,
       CAST(change - volume_effect - assortment_effect AS DECIMAL(18,2)) AS price_effect,
       CAST(assortment_effect AS DECIMAL(18,2)) AS assortment_effect
FROM g
"""


def revenue_change_factors(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Change factors per month, region and category, delivered as a typed one-sheet workbook."""
    rows = change_factor_rows(spark, folder).checkpoint(eager=True)
    deliver(spark, [Sheet("change factors", rows, ["month", "region_name", "category"])], "revenue_change_factors",
            path or work_dir(spark, "revenue_change_factors"))
    return rows


#: A product needs this many weeks with sales, and prices that differ by this factor.
MIN_WEEKS = 10
MIN_PRICE_SPREAD = 1.001


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the slope of log weekly units on log mean price: -2 means 1 % dearer sells 2 % less.

    Null where the price or the units never change, since no slope says
    anything then.
    """
    sales = counted(spark, folder).where((F.col("op_type") == "sale") & F.col("amount").isNotNull())
    weeks = sales.groupBy("product_id", week_start("sold_at").alias("week")).agg(
        F.sum("qty").cast("double").alias("units"), dec_sum("amount").cast("double").alias("amount"))
    weeks = weeks.where((F.col("units") > 0) & (F.col("amount") > 0)).withColumn("price", F.col("amount") / F.col("units"))
    products = weeks.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        (F.min("units") < F.max("units")).alias("varies"), F.regr_slope(F.log("units"), F.log("price")).alias("slope"))
    telling = F.col("varies") & (F.col("max_price") >= F.col("min_price") * MIN_PRICE_SPREAD)
    return products.where(F.col("n_weeks") >= MIN_WEEKS).select(
        "product_id", "n_weeks", "min_price", "max_price", F.when(telling, F.col("slope")).alias("elasticity"))


PRICE_ELASTICITY_SQL = LINES_CTE + """
, w AS (SELECT product_id, date_trunc('week', sold_at) AS week, CAST(sum(qty) AS DOUBLE) AS units, CAST(sum(amount) AS DOUBLE) AS amount
        FROM counted WHERE op_type = 'sale' AND amount IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, amount / units AS price FROM w WHERE units > 0 AND amount > 0)
SELECT product_id, CAST(count(*) AS BIGINT) AS n_weeks, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN max(price) >= 1.001::DOUBLE * min(price) AND min(units) < max(units) THEN regr_slope(ln(units), ln(price)) END AS elasticity
FROM p GROUP BY 1 HAVING count(*) >= 10
"""
