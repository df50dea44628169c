"""The revenue and VAT journal for the accounting system, which only ever grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_start, utc_date
from ledgerloom.functions.money import dec, dec_sum
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.merge import read_table_at
from ledgerloom.plans.sales import counted, lines
from ledgerloom.session import work_dir
from ledgerloom.sinks.report import Sheet, deliver
from ledgerloom.storage import new_folder
from ledgerloom.tables import read_table

KEY = ["posting_day", "outlet_id", "sale_month", "vat_rate"]


class JournalMismatch(RuntimeError):
    """The journal's total differs from the revenue of the current till lines."""


def journal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per day of arrival, outlet, month of sale and VAT rate.

    Each version of a till line posts its worth on the day it arrives and
    takes back that of the version before it, so days never change later.
    """
    versions = lookup(lines(spark, folder).distinct(), read_table(spark, folder, "products"), "product_id", ["vat_rate"], table="products")
    worth = F.when(F.col("op_type").eqNullSafe("void"), 0).otherwise(F.coalesce("amount", F.lit(0))).cast("decimal(14,2)")
    entry = F.struct("outlet_id", month_start("sold_at").alias("sale_month"), "vat_rate", worth.alias("amount"))
    before = F.lag("entry").over(Window.partitionBy("receipt_id", "line_no").orderBy("extracted_at"))
    both = versions.withColumn("entry", entry).select(utc_date("extracted_at").alias("posting_day"), "entry", before.alias("before"))
    undone = F.when(F.col("before").isNotNull(), F.col("before").withField("amount", (-F.col("before.amount")).cast("decimal(14,2)")))
    posted = both.select("posting_day", F.explode(F.array_compact(F.array("entry", undone))).alias("p")).select("posting_day", "p.*")
    rows = posted.groupBy(*KEY).agg(dec_sum("amount").alias("gross")).where(F.col("gross") != 0)
    # Whole kopecks, halves away from zero: nothing is rounded before the result is.
    kopecks = F.expr("(abs(cast(gross * 100 AS bigint)) * vat_rate * 2 + 100 + vat_rate) div (2 * (100 + vat_rate))")
    vat = dec((F.signum("gross").cast("int") * kopecks).cast("decimal(18,0)") / 100)
    return rows.withColumn("vat", vat).withColumn("net", dec(F.col("gross") - F.col("vat")))


ACCOUNTING_JOURNAL_SQL = """
WITH v AS (
  SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS posting_day, receipt_id, line_no, extracted_at, outlet_id,
         CAST(date_trunc('month', sold_at) AS DATE) AS sale_month, vat_rate,
         CASE WHEN op_type = 'void' THEN 0 ELSE coalesce(amount, 0) END AS worth
  FROM (SELECT DISTINCT * FROM receipt_lines) LEFT JOIN products USING (product_id)),
b AS (SELECT posting_day, lag(outlet_id) OVER w AS outlet_id, lag(sale_month) OVER w AS sale_month, lag(vat_rate) OVER w AS vat_rate,
             -lag(worth) OVER w AS worth
      FROM v WINDOW w AS (PARTITION BY receipt_id, line_no ORDER BY extracted_at)),
g AS (SELECT posting_day, outlet_id, sale_month, vat_rate, CAST(sum(worth) AS DECIMAL(18,2)) AS gross
      FROM (SELECT posting_day, outlet_id, sale_month, vat_rate, worth FROM v UNION ALL SELECT * FROM b WHERE worth IS NOT NULL)
      GROUP BY ALL HAVING sum(worth) <> 0),
t AS (SELECT *, CAST(sign(gross) * ((abs(CAST(gross * 100 AS HUGEINT)) * vat_rate * 2 + 100 + vat_rate) // (2 * (100 + vat_rate))) AS HUGEINT) AS k FROM g)
SELECT posting_day, outlet_id, sale_month, vat_rate, gross, CAST(k AS DECIMAL(18,0)) / 100 AS vat, gross - CAST(k AS DECIMAL(18,0)) / 100 AS net
FROM t
"""


def accounting_journal(spark: SparkSession, folder: str, target: str | None = None, path: str | None = None) -> DataFrame:
    """Append the posting days that the journal at ``target`` lacks, and deliver the journal as a workbook.

    Stored days are never written again, so a rerun posts nothing twice.
    The journal's total must then equal the revenue of the current lines;
    lines that arrive under a day already stored make it fail.
    """
    target = target or new_folder(spark, "accounting_journal")
    rows = journal_rows(spark, folder)
    stored = read_table_at(rows.schema, spark, target).select(F.col("posting_day").alias("stored_day")).distinct()
    new = rows.join(stored, F.col("posting_day").eqNullSafe(F.col("stored_day")), "left_anti")
    new.hint("rebalance", "posting_day").write.mode("append").partitionBy("posting_day").parquet(target)
    journal = read_table_at(rows.schema, spark, target)
    posted, current = (df.agg(F.coalesce(dec_sum(c), dec(F.lit(0)))).first()[0] for df, c in ((journal, "gross"), (counted(spark, folder), "amount")))
    if posted != current:
        raise JournalMismatch(f"the journal holds {posted}, the current till lines {current}")
    deliver(spark, [Sheet("journal", journal, KEY)], "accounting_journal", path or work_dir(spark, "accounting_journal"))
    return journal
