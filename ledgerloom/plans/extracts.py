"""Checks on the raw extracts themselves: repeats, corrections, late rows,
rejected lines, column quality, and the routing table of report
subscriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.functions.calendar import wall_to_instant
from ledgerloom.functions.text import clean_email
from ledgerloom.operators.dedupe import current_lines, latest_per_key
from ledgerloom.operators.joins import lookup
from ledgerloom.plans.ingest import staged_lines
from ledgerloom.tables import read_table

LINE_KEY = ["receipt_id", "line_no"]
LATE_AFTER_MICROS = 2 * 3600 * 1_000_000


def with_sale_instant(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add ``sale_at``: the till's wall-clock ``sold_at`` read in the outlet's zone."""
    j = lookup(lines, outlets, "outlet_id", ["tz"], table="outlets")
    return j.withColumn("sale_at", wall_to_instant("sold_at", "tz"))


def extract_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract batch: rows, exact repeats, distinct lines, corrections and late lines.

    Rows equal in (receipt_id, line_no, extracted_at) are copies, so those
    three columns identify a distinct row.  A row is a correction when its
    line has an earlier extraction anywhere (a window minimum per line).
    """
    raw = read_table(spark, folder, "receipt_lines")
    per_batch = raw.groupBy("extract_batch").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = raw.dropDuplicates(LINE_KEY + ["extracted_at"])
    first_seen = F.min("extracted_at").over(Window.partitionBy(*LINE_KEY))
    d = distinct.withColumn("_first", first_seen)
    d = with_sale_instant(d, read_table(spark, folder, "outlets"))
    late = (F.unix_micros("extracted_at") - F.unix_micros("sale_at")) > LATE_AFTER_MICROS
    audit = d.groupBy("extract_batch").agg(
        F.count(F.lit(1)).alias("_n_distinct"),
        F.count_distinct(*LINE_KEY).alias("n_lines"),
        F.count(F.when(F.col("extracted_at") > F.col("_first"), 1)).alias("n_corrections"),
        F.count(F.when(late, 1)).alias("n_late"))
    return per_batch.join(audit, "extract_batch").select(
        "extract_batch", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeats"),
        "n_lines", "n_corrections", "n_late")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and sale day: lines first extracted over two hours after the sale,
    and the worst delay in whole minutes."""
    raw = read_table(spark, folder, "receipt_lines")
    first = latest_per_key(raw, LINE_KEY, ["extracted_at"], ascending=True)
    d = with_sale_instant(first, read_table(spark, folder, "outlets"))
    lag = F.unix_micros("extracted_at") - F.unix_micros("sale_at")
    return d.groupBy("outlet_id", F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(lag > LATE_AFTER_MICROS, 1)).alias("n_late"),
        F.floor(F.max(lag) / F.lit(60_000_000)).cast("long").alias("max_lag_minutes"))


def extract_fingerprint(lines: DataFrame, label: str) -> DataFrame:
    """One-row summary of a till extract, to check copies in other formats agree:
    rows, distinct rows, total amount, rows without a card, latest extraction.

    Versions of a line are told apart by its key and time of extraction, and
    a hash of the other columns stands for their values, so that whole rows
    needn't be shuffled.
    """
    version = LINE_KEY + ["extracted_at"]
    others = [c for c in lines.columns if c not in version]
    contents = F.xxhash64(*others, *[F.isnull(c) for c in others])
    return lines.agg(
        F.lit(label).alias("format"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*version, contents)).alias("n_distinct"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
        F.count(F.when(F.col("buyer_id").isNull(), 1)).alias("n_null_buyer"),
        F.max("extracted_at").alias("max_extracted_at"))


PROFILED_TABLES = ["receipt_lines", "buyers", "site_events"]


def column_quality_profile(spark: SparkSession, folder: str,
                           tables: list[str] | None = None) -> DataFrame:
    """Rows, nulls, blank texts and distinct values of every column of the extracts.

    Each table is turned into long form (column name, value as text, is
    text) and aggregated per (column, value) with a map-side combine before
    counting per column, so a column with a few hot values costs a few rows
    per executor.  Every column is read by tasks of its own, which hold the
    values of that column only.
    """
    parts = []
    for t in tables or PROFILED_TABLES:
        df = read_table(spark, folder, t)
        cols = df.columns
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
        n_rows = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(t))
        long = reduce(DataFrame.union, [
            df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(c in text).alias("is_text"))
            for c in cols])
        per_value = long.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
        blank = F.col("is_text") & F.col("value").isNotNull() & F.col("value").rlike("^\\s*$")
        per_col = per_value.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
            F.count(F.col("value")).alias("n_distinct"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("n_blank"))
        order = spark.createDataFrame([(c, c in text, i) for i, c in enumerate(cols)],
                                      "column_name string, is_text boolean, pos int")
        prof = (order.join(per_col, "column_name", "left")
                .withColumn("table_name", F.lit(t))
                .join(n_rows, "table_name"))
        parts.append(prof.select(
            "table_name", "column_name", "n_rows",
            F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            F.when(F.col("is_text"), F.coalesce("n_blank", F.lit(0))).cast("long").alias("n_blank")))
    return reduce(DataFrame.unionByName, parts)


def recipient_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Outlets covered by each active subscription: its outlet, its region's outlets,
    or every outlet.

    Outlets are listed under three scope keys (``outlet:<id>``,
    ``region:<name>``, ``*``) and recipients resolve to one key, so the
    routing is an equi-join rather than a cross product.
    """
    rec = read_table(spark, folder, "recipients").where(F.col("active"))
    rec = rec.select("recipient_id", "outlet_id", "region_name",
                     clean_email("email").alias("email"), "report_code", "cadence")
    direct = rec.where(F.col("outlet_id").isNotNull()).select(
        "recipient_id", "outlet_id", "email", "report_code", "cadence")
    rest = rec.where(F.col("outlet_id").isNull()).withColumn(
        "scope", F.when(F.col("region_name").isNotNull(), F.concat(F.lit("region:"), "region_name"))
        .otherwise(F.lit("*")))
    outlets = read_table(spark, folder, "outlets").select("outlet_id", "region_name")
    keys = outlets.select("outlet_id", F.explode(F.array(
        F.concat(F.lit("region:"), "region_name"), F.lit("*"))).alias("scope")).where(
        F.col("scope").isNotNull())
    via = rest.drop("outlet_id", "region_name").join(keys, "scope").select(
        "recipient_id", "outlet_id", "email", "report_code", "cadence")
    return direct.unionByName(via).distinct()


RECIPIENT_SCOPE_SQL = """
WITH r AS (SELECT * FROM recipients WHERE active)
SELECT DISTINCT recipient_id, outlet_id, lower(trim(email)) AS email, report_code, cadence
FROM (
  SELECT recipient_id, outlet_id, email, report_code, cadence FROM r WHERE outlet_id IS NOT NULL
  UNION ALL
  SELECT r.recipient_id, o.outlet_id, r.email, r.report_code, r.cadence FROM r
    JOIN outlets o ON o.region_name = r.region_name WHERE r.outlet_id IS NULL AND r.region_name IS NOT NULL
  UNION ALL
  SELECT r.recipient_id, o.outlet_id, r.email, r.report_code, r.cadence FROM r
    CROSS JOIN outlets o WHERE r.outlet_id IS NULL AND r.region_name IS NULL)
"""

EXTRACT_DUPLICATE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipt_lines),
f AS (SELECT *, min(extracted_at) OVER (PARTITION BY receipt_id, line_no) AS first_at FROM d),
j AS (SELECT f.*, timezone(o.tz, f.sold_at) AS sale_at FROM f LEFT JOIN outlets o USING (outlet_id)),
a AS (SELECT extract_batch, count(*) AS n_distinct,
             count(DISTINCT (receipt_id, line_no)) AS n_lines,
             count(*) FILTER (WHERE extracted_at > first_at) AS n_corrections,
             count(*) FILTER (WHERE epoch_us(extracted_at) - epoch_us(sale_at) > 7200000000) AS n_late
      FROM j GROUP BY 1),
b AS (SELECT extract_batch, count(*) AS n_rows FROM receipt_lines GROUP BY 1)
SELECT b.extract_batch, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - n_distinct AS BIGINT) AS n_repeats,
       CAST(n_lines AS BIGINT) AS n_lines, CAST(n_corrections AS BIGINT) AS n_corrections,
       CAST(n_late AS BIGINT) AS n_late
FROM b JOIN a USING (extract_batch)
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT * FROM receipt_lines
           QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at) = 1),
j AS (SELECT f.*, epoch_us(f.extracted_at) - epoch_us(timezone(o.tz, f.sold_at)) AS lag
      FROM f LEFT JOIN outlets o USING (outlet_id))
SELECT outlet_id, CAST(sold_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE lag > 7200000000) AS BIGINT) AS n_late,
       CAST(floor(max(lag) / 60000000) AS BIGINT) AS max_lag_minutes
FROM j GROUP BY 1, 2
"""


def rejected_lines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day and reason, the till lines whose current version is held back
    from the current-lines table: amount missing, outlet or product unknown
    (the first reason that applies, as the ingest job assigns it).

    Shows feed quality next to the reports, which count only accepted lines.
    """
    cur = current_lines(read_table(spark, folder, "receipt_lines"))
    staged = staged_lines(cur, read_table(spark, folder, "outlets"),
                          read_table(spark, folder, "products"))
    rejected = staged.where(F.col("reject_reason").isNotNull())
    return rejected.groupBy("sale_day", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.count_distinct("outlet_id").alias("n_outlets"))


REJECTED_LINES_DAILY_SQL = """
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1),
r AS (SELECT *, CASE WHEN amount IS NULL THEN 'missing amount'
        WHEN NOT EXISTS (SELECT 1 FROM outlets o WHERE o.outlet_id = cur.outlet_id) THEN 'unknown outlet'
        WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = cur.product_id)
          THEN 'unknown product' END AS reject_reason FROM cur)
SELECT CAST(sold_at AS DATE) AS sale_day, reject_reason, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS n_receipts,
       CAST(count(DISTINCT outlet_id) AS BIGINT) AS n_outlets
FROM r WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""
