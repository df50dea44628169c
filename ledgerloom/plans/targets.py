"""Monthly sales plans typed by regional managers in spreadsheets.

The plan rows arrive with every cell as text: localised numbers, padded
codes, category names in any case, blank and repeated header rows.  They
are typed here and compared with actual sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_start
from ledgerloom.functions.money import dec_sum, ratio
from ledgerloom.functions.text import parse_local_number
from ledgerloom.operators.clean import clean_columns
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.sales import counted
from ledgerloom.tables import read_table

MONTHS = [f"m{m:02d}" for m in range(1, 13)]
DATA_COLUMNS = ["plan_year", "outlet_code", "category", *MONTHS, "comment"]
# Text of the repeated header row inside each sheet ("outlet code").
HEADER_OUTLET_CODE = "Код магазина"


def canonical_categories(products: DataFrame) -> DataFrame:
    """Category spellings of the catalogue keyed by their lower-case form."""
    return products.select(F.lower("category").alias("_cat_key"), "category").distinct() \
        .groupBy("_cat_key").agg(F.min("category").alias("_canonical"))


def targets_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows typed: numbers parsed, codes and names normalised, junk rows dropped,
    failed cells listed per row."""
    t = read_table(spark, folder, "targets")
    all_null = F.lit(True)
    for c in DATA_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    header = F.coalesce(F.trim("outlet_code") == HEADER_OUTLET_CODE, F.lit(False))
    t = t.where(~all_null & ~header)
    cats = canonical_categories(read_table(spark, folder, "products"))
    t = (t.withColumn("_cat_key", F.lower(F.trim("category")))
         .join(cats, "_cat_key", "left"))
    typed = clean_columns(t, {m: parse_local_number(m) for m in MONTHS}, order=MONTHS)
    return typed.select(
        "source_file", "row_no", "uploaded_at",
        F.trim("plan_year").try_cast("int").alias("plan_year"),
        F.upper(F.trim("outlet_code")).alias("outlet_code"),
        F.coalesce("_canonical", F.trim("category")).alias("category"),
        *MONTHS, "failed")


def _month_number_sql(col: str) -> str:
    """DuckDB text of a month cell reduced to a plain decimal literal."""
    return (f"replace(regexp_replace(regexp_replace({col}, '[ \u00a0\u202f]', '', 'g'), "
            f"'\u20bd$', ''), ',', '.')")


TARGETS_CLEAN_SQL = """
WITH cats AS (SELECT lower(category) AS k, min(category) AS canonical FROM products GROUP BY 1),
t AS (SELECT * FROM targets
      WHERE NOT (""" + " AND ".join(f"{c} IS NULL" for c in DATA_COLUMNS) + """)
        AND coalesce(trim(outlet_code) = 'Код магазина', false) = false),
n AS (SELECT t.*, cats.canonical, """ + ", ".join(
    f"{_month_number_sql(m)} AS s_{m}" for m in MONTHS) + """
      FROM t LEFT JOIN cats ON cats.k = lower(trim(t.category)))
SELECT source_file, row_no, uploaded_at, TRY_CAST(trim(plan_year) AS INTEGER) AS plan_year,
       upper(trim(outlet_code)) AS outlet_code, coalesce(canonical, trim(category)) AS category,
""" + ",\n".join(
    f"  CASE WHEN {m} IS NULL OR s_{m} IN ('', '-') THEN NULL ELSE TRY_CAST(s_{m} AS DECIMAL(18,2)) END AS {m}"
    for m in MONTHS) + """,
  list_filter([""" + ", ".join(
    f"CASE WHEN {m} IS NOT NULL AND s_{m} NOT IN ('', '-') AND TRY_CAST(s_{m} AS DECIMAL(18,2)) IS NULL "
    f"THEN '{m}' END" for m in MONTHS) + """], lambda x: x IS NOT NULL) AS failed
FROM n
"""


def targets_long(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned plan rows in long form: one row per plan row and month."""
    clean = targets_clean(spark, folder)
    long = clean.unpivot(["source_file", "row_no", "outlet_code", "category", "plan_year"],
                         MONTHS, "_m", "plan_amount")
    month = F.make_date(F.col("plan_year"), F.substring("_m", 2, 2).cast("int"), F.lit(1))
    return long.select("source_file", "row_no", "outlet_code", "category", month.alias("month"),
                       F.col("plan_amount").cast("decimal(18,2)").alias("plan_amount"))


TARGETS_LONG_SQL = "WITH c AS (" + TARGETS_CLEAN_SQL + """)
SELECT source_file, row_no, outlet_code, category, make_date(plan_year, m, 1) AS month,
       CASE m """ + " ".join(f"WHEN {i} THEN {mm}" for i, mm in enumerate(MONTHS, 1)) + """ END AS plan_amount
FROM c, (SELECT unnest(range(1, 13)) AS m) ms
"""


def valid_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The valid monthly plan: matched rows of the newest upload per (year, outlet, category).

    Rows must name a known outlet code and a catalogue category.  Within
    the newest file the month amounts of repeated rows are added.
    """
    long = targets_long(spark, folder)
    clean = targets_clean(spark, folder).select("source_file", "row_no", "uploaded_at", "plan_year")
    outlets = read_table(spark, folder, "outlets").select("outlet_code").distinct()
    cats = read_table(spark, folder, "products").select("category").distinct()
    rows = (long.join(clean, ["source_file", "row_no"])
            .join(outlets, "outlet_code").join(cats, "category"))
    newest = Window.partitionBy("plan_year", "outlet_code", "category")
    rows = rows.withColumn("_newest", F.max("uploaded_at").over(newest)).where(
        F.col("uploaded_at") == F.col("_newest"))
    return rows.groupBy("month", "outlet_code", "category").agg(
        dec_sum("plan_amount").alias("plan"))


def plan_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Plan against actual revenue per month, outlet and category (full outer join)."""
    plan = valid_plan(spark, folder)
    c = counted(spark, folder)
    outlets = read_table(spark, folder, "outlets")
    products = read_table(spark, folder, "products")
    j = lookup(c, outlets, "outlet_id", ["outlet_code"], table="outlets")
    j = lookup(j, products, "product_id", ["category"], table="products")
    fact = j.groupBy(month_start("sold_at").alias("month"), "outlet_code", "category").agg(
        dec_sum("amount").alias("fact"))
    both = plan.join(fact, ["month", "outlet_code", "category"], "full_outer")
    fact_v = F.coalesce("fact", F.lit(0)).cast("decimal(18,2)")
    return both.select("month", "outlet_code", "category", "plan", fact_v.alias("fact"),
                       ratio(fact_v, "plan").alias("attainment"))


PLAN_CTE = "WITH tl AS (" + TARGETS_LONG_SQL + "), tc AS (" + TARGETS_CLEAN_SQL + """),
""" + """cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1),
counted AS (SELECT * FROM cur WHERE op_type <> 'void'),
pr AS (SELECT tl.*, tc.uploaded_at, tc.plan_year FROM tl JOIN tc USING (source_file, row_no)
       WHERE tl.outlet_code IN (SELECT outlet_code FROM outlets)
         AND tl.category IN (SELECT category FROM products)),
pn AS (SELECT * FROM pr QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY plan_year, outlet_code, category)),
plan AS (SELECT month, outlet_code, category, CAST(sum(plan_amount) AS DECIMAL(18,2)) AS plan FROM pn GROUP BY 1, 2, 3),
fact AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, o.outlet_code, p.category,
                CAST(sum(amount) AS DECIMAL(18,2)) AS fact
         FROM counted c LEFT JOIN outlets o USING (outlet_id) LEFT JOIN products p USING (product_id)
         GROUP BY 1, 2, 3),
pf AS (SELECT coalesce(plan.month, fact.month) AS month, coalesce(plan.outlet_code, fact.outlet_code) AS outlet_code,
              coalesce(plan.category, fact.category) AS category, plan.plan,
              CAST(coalesce(fact.fact, 0) AS DECIMAL(18,2)) AS fact
       FROM plan FULL OUTER JOIN fact ON plan.month = fact.month
         AND plan.outlet_code IS NOT DISTINCT FROM fact.outlet_code AND plan.category IS NOT DISTINCT FROM fact.category)
"""

MONTHLY_PLAN_FACT_REPORT_SQL = PLAN_CTE + """
SELECT month, outlet_code, category, plan, fact,
       CAST(fact AS DOUBLE) / NULLIF(CAST(plan AS DOUBLE), 0) AS attainment FROM pf
"""


def plan_attainment_alerts(spark: SparkSession, folder: str, below: float = 0.9) -> DataFrame:
    """Month, outlet and category combinations with actual revenue under 90 percent of plan."""
    pf = plan_fact(spark, folder)
    return pf.where((F.col("plan") > 0) & (F.col("attainment") < below))


PLAN_ATTAINMENT_ALERTS_SQL = PLAN_CTE + """
SELECT month, outlet_code, category, plan, fact, CAST(fact AS DOUBLE) / CAST(plan AS DOUBLE) AS attainment
FROM pf WHERE plan > 0 AND CAST(fact AS DOUBLE) / CAST(plan AS DOUBLE) < 0.9
"""
