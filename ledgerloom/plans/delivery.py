"""Reports delivered as workbooks: the flagship weekly revenue book, the
daily outlet and weekly category reports, plan versus fact, per-recipient
bursts, the scheduled run a job scheduler calls and its delivery log."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import week_start
from ledgerloom.functions.money import dec, dec_sum
from ledgerloom.functions.text import clean_email
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.periods import complete_periods, in_range, ntz, period_step
from ledgerloom.operators.refresh import refresh_daily, refresh_hourly, refresh_weekly
from ledgerloom.plans.extracts import recipient_scope
from ledgerloom.plans.orders import weekly_revenue_rows
from ledgerloom.plans.refresh_jobs import daily_outlet_rows as daily_refresh_rows
from ledgerloom.plans.refresh_jobs import hourly_outlet_rows, weekly_outlet_rows
from ledgerloom.plans.sales import counted, daily_outlet_rows
from ledgerloom.plans.targets import plan_fact
from ledgerloom.session import shared_root, work_dir
from ledgerloom.sinks.report import (
    MANIFEST, MANIFEST_SCHEMA, Sheet, build_report, deliver, read_delivered, write_xlsx,
)
from ledgerloom.tables import read_table

# Sheet name used for rows of outlets without a region (the online shop).
NO_REGION_SHEET = "Без региона"
WHOLE_CHAIN_SHEET = "Вся сеть"


class DeliveryMismatch(RuntimeError):
    """A workbook read back differs from the rows written."""


def check_same(written: DataFrame, read_back: DataFrame) -> None:
    """Fail unless both frames hold the same multiset of rows."""
    cols = written.columns
    a, b = written.select(*cols), read_back.select(*cols)
    if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
        raise DeliveryMismatch("workbook read back differs from the rows written")


def weekly_revenue_by_region(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Flagship report: orders and revenue per Monday week and region, delivered as a
    one-sheet workbook, read back and checked against the rows."""
    rows = weekly_revenue_rows(spark, folder).checkpoint(eager=True)
    target = path or work_dir(spark, "weekly_revenue_by_region")
    manifest = deliver(spark, [Sheet("weekly revenue", rows, ["week_start", "region"])],
                       "weekly_revenue_by_region", target)
    back = read_delivered(manifest, rows.schema, sheet="weekly revenue")
    check_same(rows, back)
    return rows


def daily_outlet_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Daily outlet report rows, delivered as a typed one-sheet workbook."""
    rows = daily_outlet_rows(spark, folder).checkpoint(eager=True)
    deliver(spark, [Sheet("daily outlet", rows, ["day", "outlet_id"])], "daily_outlet_report",
            path or work_dir(spark, "daily_outlet_report"))
    return rows


def weekly_category_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units (pcs and kg) and loyalty buyers per week, region and category."""
    c = counted(spark, folder)
    outlets = read_table(spark, folder, "outlets")
    products = read_table(spark, folder, "products")
    j = lookup(c, outlets, "outlet_id", ["region_name"], table="outlets")
    j = lookup(j, products, "product_id", ["category", "unit"], table="products")

    def qty(unit):
        return dec(F.coalesce(F.sum(F.when(F.col("unit") == unit, F.col("qty"))), F.lit(0)), 18, 3)

    return j.groupBy(week_start("sold_at").alias("week_start"), "region_name", "category").agg(
        dec_sum("amount").alias("revenue"), qty("pcs").alias("qty_pcs"), qty("kg").alias("qty_kg"),
        F.count_distinct("buyer_id").alias("n_buyers"))


WEEKLY_CATEGORY_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1),
c AS (SELECT cur.*, o.region_name, p.category, p.unit FROM cur LEFT JOIN outlets o USING (outlet_id)
      LEFT JOIN products p USING (product_id) WHERE op_type <> 'void')
SELECT CAST(date_trunc('week', sold_at) AS DATE) AS week_start, region_name, category,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(qty) FILTER (WHERE unit = 'pcs'), 0) AS DECIMAL(18,3)) AS qty_pcs,
       CAST(coalesce(sum(qty) FILTER (WHERE unit = 'kg'), 0) AS DECIMAL(18,3)) AS qty_kg,
       CAST(count(DISTINCT buyer_id) AS BIGINT) AS n_buyers
FROM c GROUP BY 1, 2, 3
"""


def weekly_category_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Weekly category report as one workbook: a whole-chain sheet and a sheet per region."""
    rows = weekly_category_rows(spark, folder).checkpoint(eager=True)
    order = ["week_start", "region_name", "category"]
    region_sheet = F.coalesce(F.col("region_name"), F.lit(NO_REGION_SHEET))
    deliver(spark, [Sheet(WHOLE_CHAIN_SHEET, rows, order), Sheet(region_sheet, rows, order)],
            "weekly_category_report", path or work_dir(spark, "weekly_category_report"))
    return rows


def monthly_plan_fact_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Plan against actual per month, outlet and category, delivered with a sheet per region."""
    rows = plan_fact(spark, folder).checkpoint(eager=True)
    outlets = read_table(spark, folder, "outlets").select("outlet_code", "region_name")
    by_region = rows.join(outlets, "outlet_code", "left")
    sheet = F.coalesce(F.col("region_name"), F.lit(NO_REGION_SHEET))
    deliver(spark, [Sheet(sheet, by_region, ["month", "outlet_code", "category"],
                          columns=rows.columns)],
            "monthly_plan_fact_report", path or work_dir(spark, "monthly_plan_fact_report"))
    return rows


def report_rows_layout(spark: SparkSession, folder: str, start=dt.date(2025, 3, 3),
                       end=dt.date(2025, 3, 10)) -> DataFrame:
    """Two differently shaped sheets (summary by region, detail by outlet) as report rows."""
    c = counted(spark, folder).where(in_range("sold_at", start, end))
    outlets = read_table(spark, folder, "outlets")
    j = lookup(c, outlets, "outlet_id", ["region_name", "outlet_code"], table="outlets")
    day = F.to_date("sold_at").alias("day")
    summary = j.groupBy(day, "region_name").agg(dec_sum("amount").alias("revenue"))
    detail = j.groupBy(F.to_date("sold_at").alias("day"), "outlet_code").agg(
        dec_sum("amount").alias("revenue"), F.count_distinct("receipt_id").alias("n_receipts"))
    return build_report([Sheet("Summary", summary, ["day", "region_name"]),
                         Sheet("Detail", detail, ["day", "outlet_code"])], book="weekly")


def subscription_scope(recipients: DataFrame, outlets: DataFrame) -> DataFrame:
    """``(book, outlet_id)`` for subscriptions: one book per trimmed, lower-cased e-mail,
    covering the union of its rows' outlets (an outlet, a region or all).

    Outlets are listed under scope keys, so the routing is an equi-join.
    """
    rec = recipients.select(clean_email("email").alias("book"), "outlet_id", "region_name")
    direct = rec.where(F.col("outlet_id").isNotNull()).select("book", "outlet_id")
    rest = rec.where(F.col("outlet_id").isNull()).select(
        "book", F.when(F.col("region_name").isNotNull(), F.concat(F.lit("region:"), "region_name"))
        .otherwise(F.lit("*")).alias("scope"))
    keys = outlets.select("outlet_id", F.explode(F.array(
        F.concat(F.lit("region:"), "region_name"), F.lit("*"))).alias("scope")).where(
        F.col("scope").isNotNull())
    return direct.unionByName(rest.join(keys, "scope").select("book", "outlet_id")).distinct()


def due_recipients(spark: SparkSession, folder: str, **match) -> DataFrame:
    rec = read_table(spark, folder, "recipients").where(F.col("active"))
    for k, v in match.items():
        rec = rec.where(F.col(k) == v)
    return rec


def outlet_workbook_burst(spark: SparkSession, folder: str, path: str | None = None,
                          max_rows: int | None = None) -> DataFrame:
    """One daily-outlet-report workbook per active recipient, written in parallel.

    Returns the delivery manifest (book, part, rows, path).
    """
    rec = due_recipients(spark, folder, report_code="daily_outlet")
    outlets = read_table(spark, folder, "outlets")
    scope = subscription_scope(rec, outlets)
    # Checkpointed: the report reads the rows twice (sheet sizes, then the rows).
    rows = daily_outlet_rows(spark, folder).checkpoint(eager=True)
    book_rows = scope.join(rows, "outlet_id")
    # Also a subscriber whose scope holds no outlet gets a book.
    books = rec.select(clean_email("email").alias("book")).distinct()
    kw = {"max_rows": max_rows} if max_rows else {}
    report = build_report([Sheet("daily outlet", book_rows, ["day", "outlet_id"],
                                 columns=rows.columns)], book=F.col("book"), books=books, **kw)
    manifest = write_xlsx(report, path or work_dir(spark, "outlet_workbook_burst"))
    return manifest.select("book", "part", "n_rows", "path")


#: By cadence: the table kept up to date, its period column, how its rows are made and refreshed.
SCHEDULED_TABLES = {
    "hour": ("hourly_outlet_revenue", "hour_start", hourly_outlet_rows, refresh_hourly),
    "day": ("daily_outlet_revenue", "day", daily_refresh_rows, refresh_daily),
    "week": ("weekly_outlet_revenue", "week_start", weekly_outlet_rows, refresh_weekly),
}


def scheduled_report_run(spark: SparkSession, folder: str, cadence: str = "day",
                         as_of=dt.datetime(2025, 3, 10), deliveries: str | None = None) -> DataFrame:
    """What a scheduler calls: refresh the period just closed, then deliver every due book.

    The table of the cadence (``hour``, ``day`` or ``week``) is refreshed for
    the closed period first; each due subscription (active, this cadence,
    one book per e-mail) gets that period's rows of its outlets.  Files go to a folder named by cadence and
    ``as_of``, so a rerun replaces them.  Returns the run manifest.
    """
    name, column, rows, refresh_table = SCHEDULED_TABLES[cadence]
    root = deliveries or os.path.join(shared_root(spark), "scheduled")
    stamp = as_of.strftime("%Y%m%d%H%M")
    lines = read_table(spark, folder, "receipt_lines")
    table = refresh_table(spark, rows(lines), column, os.path.join(root, name), as_of, 1)
    closed, _ = complete_periods(as_of, cadence)
    period = table.where(F.col(column) == (ntz(closed) if cadence == "hour" else F.lit(closed.date())))
    rec = due_recipients(spark, folder, cadence=cadence)
    scope = subscription_scope(rec, read_table(spark, folder, "outlets"))
    book_rows = scope.join(period, "outlet_id")
    # Also a subscriber whose scope holds no outlet gets a book.
    books = rec.select(clean_email("email").alias("book")).distinct()
    report = build_report([Sheet("outlets", book_rows, ["outlet_id"], columns=period.columns)],
                          book=F.col("book"), books=books)
    manifest = write_xlsx(report, os.path.join(root, f"{cadence}-{stamp}"))
    totals = book_rows.groupBy("book").agg(dec_sum("revenue").alias("revenue"))
    per_book = manifest.groupBy("book").agg(F.sum("n_rows").cast("long").alias("n_rows"),
                                            F.min("path").alias("path"))
    return (per_book.join(totals, "book", "left")
            .select("book", "n_rows", dec(F.coalesce("revenue", F.lit(0))).alias("revenue"), "path"))


def missed_periods(last_run: dt.datetime, as_of: dt.datetime, cadence: str) -> list[dt.datetime]:
    """Starts of the periods that ended after ``last_run`` and not after ``as_of``."""
    _, end = complete_periods(as_of, cadence)
    step, starts = period_step(cadence), []
    while end > last_run:
        end -= step
        starts.append(end)
    return starts[::-1]


def missed_runs_catchup(spark: SparkSession, folder: str, last_run=dt.datetime(2025, 3, 8), as_of=dt.datetime(2025, 3, 10, 6),
                        deliveries: str | None = None) -> DataFrame:
    """Make up for the runs that an outage prevented: one call for all cadences, however many periods were missed.

    Each cadence's table is refreshed for its missed periods first.  Then
    every due subscription gets one book per period, also if the period has
    no rows for it, and all books are written by one job.  Files go to a
    folder named by both times, so a rerun replaces them.  Returns the
    manifest with one row per book.
    """
    root = deliveries or os.path.join(shared_root(spark), "scheduled")
    lines, outlets = read_table(spark, folder, "receipt_lines"), read_table(spark, folder, "outlets")
    books, rows = [], []
    for cadence, (name, column, compute, refresh_table) in SCHEDULED_TABLES.items():
        starts = missed_periods(last_run, as_of, cadence)
        if not starts:
            continue
        table = refresh_table(spark, compute(lines), column, os.path.join(root, name), as_of, len(starts))
        period = F.col(column).cast("timestamp_ntz")
        due = due_recipients(spark, folder, cadence=cadence)
        file = F.concat_ws("-", F.lit(cadence), F.date_format("period_start", "yyyyMMddHH"), "email")
        books.append(due.select(clean_email("email").alias("email")).distinct().select(
            F.lit(cadence).alias("cadence"), "email", F.explode(F.array(*map(ntz, starts))).alias("period_start")).withColumn("book", file))
        scope = subscription_scope(due, outlets).withColumnRenamed("book", "email")
        rows.append(table.where((period >= ntz(starts[0])) & (period <= ntz(starts[-1]))).select(period.alias("period_start"), "outlet_id", "revenue")
                    .join(scope, "outlet_id").withColumn("book", file))
    if not books:
        return spark.createDataFrame([], "cadence string, period_start timestamp_ntz, book string, n_rows bigint, revenue decimal(18,2), path string")
    books = reduce(DataFrame.unionByName, books)
    rows = reduce(DataFrame.unionByName, rows).checkpoint(eager=True)
    report = build_report([Sheet("outlets", rows, ["outlet_id"], columns=["period_start", "outlet_id", "revenue"])], book=F.col("book"), books=books.select("book"))
    manifest = write_xlsx(report, os.path.join(root, f"catchup-{last_run:%Y%m%d%H%M}-{as_of:%Y%m%d%H%M}"))
    files = manifest.groupBy("book").agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.min("path").alias("path"))
    totals = rows.groupBy("book").agg(dec_sum("revenue").alias("revenue"))
    return books.join(files, "book", "left").join(totals, "book", "left").select(
        "cadence", "period_start", F.col("email").alias("book"), "n_rows", dec(F.coalesce("revenue", F.lit(0))).alias("revenue"), "path")


MISSED_RUNS_CATCHUP_SQL = """
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1),
g AS (SELECT unnest(['hour', 'day', 'week']) AS cadence),
p AS (SELECT 'hour' AS cadence, unnest(generate_series(TIMESTAMP '2025-03-08', TIMESTAMP '2025-03-10 05:00', INTERVAL 1 HOUR)) AS period_start
      UNION ALL SELECT 'day', unnest([TIMESTAMP '2025-03-08', TIMESTAMP '2025-03-09'])
      UNION ALL SELECT 'week', TIMESTAMP '2025-03-03'),
r AS (SELECT g.cadence, CAST(date_trunc(g.cadence, sold_at) AS TIMESTAMP) AS period_start, outlet_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
      FROM cur, g WHERE op_type <> 'void' GROUP BY 1, 2, 3),
d AS (SELECT *, lower(trim(email)) AS book FROM recipients WHERE active),
s AS (SELECT DISTINCT d.cadence, book, o.outlet_id FROM d JOIN outlets o
        ON CASE WHEN d.outlet_id IS NOT NULL THEN d.outlet_id = o.outlet_id WHEN d.region_name IS NOT NULL THEN d.region_name = o.region_name ELSE true END)
SELECT p.cadence, p.period_start, b.book, CAST(count(r.outlet_id) AS BIGINT) AS n_rows, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM p JOIN (SELECT DISTINCT cadence, book FROM d) b USING (cadence)
LEFT JOIN s ON s.cadence = p.cadence AND s.book = b.book
LEFT JOIN r ON r.cadence = p.cadence AND r.period_start = p.period_start AND r.outlet_id = s.outlet_id
GROUP BY 1, 2, 3
"""


def book_files(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per book of a delivery folder: parts, data rows and bytes on disk.

    Rows come from the run's manifest; sizes from Spark's ``binaryFile``
    listing with only the file metadata read.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(run_dir, MANIFEST))
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    sizes = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(run_dir)
             .select(name.alias("_file"), F.col("length").alias("bytes")))
    files = manifest.select("book", "n_rows", name.alias("_file")).join(sizes, "_file", "left")
    return files.groupBy("book").agg(F.count(F.lit(1)).alias("n_parts"),
                                     F.sum("n_rows").cast("long").alias("n_rows"),
                                     F.sum("bytes").cast("long").alias("bytes"))


def recipient_delivery_log(spark: SparkSession, folder: str, cadence: str = "day",
                           as_of=dt.datetime(2025, 3, 10), deliveries: str | None = None) -> DataFrame:
    """The log of one scheduled run, one row per due subscription.

    Runs the scheduled delivery, then lists each active subscription of the
    cadence with the book (its e-mail) it received, how many known outlets
    it resolved to, the book's parts, data rows and bytes, and a status:
    ``delivered``, or ``no outlet`` when the subscription names an unknown
    outlet or a region without outlets (its book, if another subscription
    shares the e-mail, still goes out).
    """
    root = deliveries or os.path.join(shared_root(spark), "scheduled")
    scheduled_report_run(spark, folder, cadence, as_of, root)
    run = f"{cadence}-{as_of.strftime('%Y%m%d%H%M')}"
    rec = due_recipients(spark, folder, cadence=cadence)
    outlets = read_table(spark, folder, "outlets").select("outlet_id")
    scope = (recipient_scope(spark, folder).where(F.col("cadence") == cadence)
             .join(outlets, "outlet_id", "left_semi"))
    n_outlets = scope.groupBy("recipient_id").agg(F.count_distinct("outlet_id").alias("n_outlets"))
    log = (rec.select("recipient_id", "report_code", clean_email("email").alias("book"))
           .join(n_outlets, "recipient_id", "left")
           .join(book_files(spark, os.path.join(root, run)), "book", "left"))
    resolved = F.coalesce(F.col("n_outlets"), F.lit(0))
    status = (F.when(resolved == 0, F.lit("no outlet"))
              .when(F.col("n_parts").isNotNull(), F.lit("delivered"))
              .otherwise(F.lit("missing")))
    return log.select(F.lit(run).alias("run"), "recipient_id", "report_code", "book",
                      resolved.cast("long").alias("n_outlets"), "n_parts", "n_rows", "bytes",
                      status.alias("status"))
