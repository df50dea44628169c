"""Landing raw extracts as clean, current tables that later reports read.

* Till extracts -> current till lines, with rejected lines quarantined.
* CRM change log -> buyer master with normalised contacts.
* Web and app feed -> typed, de-duplicated events by event day.

Each job merges a batch into its table with ``operators.merge``: reruns
and re-deliveries change nothing, and loading in several runs gives the
same table as one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.merge import mark_committed, merge_latest, pending, read_table_at
from ledgerloom.plans.buyers import normalised_buyers
from ledgerloom.plans.web import typed_events
from ledgerloom.storage import new_folder
from ledgerloom.tables import read_table

LINE_COLUMNS = ["receipt_id", "line_no", "outlet_id", "sold_at", "buyer_id", "product_id", "qty",
                "unit_price", "discount", "amount", "payment", "op_type", "promo_code",
                "extract_batch", "extracted_at"]
BUYER_MASTER_COLUMNS = ["buyer_id", "card_no", "full_name", "email", "phone", "city", "birth_date",
                        "segment", "consent", "registered_at", "updated_at"]
BUYER_BUCKETS = 64


# ---------------------------------------------------------------- till extracts

def staged_lines(lines: DataFrame, outlets: DataFrame, products: DataFrame) -> DataFrame:
    """Till rows checked and cleaned for the current-lines table.

    ``reject_reason`` is set when the amount is missing or the outlet or
    product is unknown; payment is trimmed and lower-cased and a missing
    discount is 0.  The sale day partitions the table.
    """
    o = outlets.select("outlet_id", F.lit(True).alias("_known_outlet")).distinct()
    p = products.select("product_id", F.lit(True).alias("_known_product")).distinct()
    j = lines.join(o, "outlet_id", "left").join(p, "product_id", "left")
    reason = (F.when(F.col("amount").isNull(), F.lit("missing amount"))
              .when(F.col("_known_outlet").isNull(), F.lit("unknown outlet"))
              .when(F.col("_known_product").isNull(), F.lit("unknown product")))
    return j.select(
        "receipt_id", "line_no", "outlet_id", "sold_at", "buyer_id", "product_id", "qty",
        "unit_price", F.coalesce("discount", F.lit(0)).cast("decimal(12,2)").alias("discount"),
        "amount", F.lower(F.trim("payment")).alias("payment"), "op_type", "promo_code",
        "extract_batch", "extracted_at", reason.alias("reject_reason"),
        F.to_date("sold_at").alias("sale_day"))


def ingest_receipt_lines(spark: SparkSession, lines: DataFrame, outlets: DataFrame,
                         products: DataFrame, target: str) -> None:
    """Merge the extract batches that ``target`` doesn't hold yet, in any order of arrival.

    A line's newest extraction replaces older ones, repeats count once; each
    batch is recorded with its contents, and only after the merge succeeds,
    so a stopped run merges its batches again, and the second part of a
    batch isn't taken for the first.
    """
    todo = pending(lines, target, "extract_batch").checkpoint(eager=True)
    if todo.isEmpty():
        return
    merge_latest(staged_lines(todo, outlets, products), target, ["receipt_id", "line_no"],
                 ["extracted_at"], "sale_day")
    mark_committed(todo, target, "extract_batch")


def current_lines_table(spark: SparkSession, target: str, schema) -> DataFrame:
    t = read_table_at(schema, spark, target)
    return t.where(F.col("reject_reason").isNull()).select(*LINE_COLUMNS)


def quarantine_table(spark: SparkSession, target: str, schema) -> DataFrame:
    """Current versions of lines that were rejected, with the reason."""
    t = read_table_at(schema, spark, target)
    return t.where(F.col("reject_reason").isNotNull()).select(*LINE_COLUMNS, "reject_reason")


def receipt_extract_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the till extracts into the current-lines table and return it."""
    lines = read_table(spark, folder, "receipt_lines")
    outlets = read_table(spark, folder, "outlets")
    products = read_table(spark, folder, "products")
    target = target or new_folder(spark, "current_lines")
    ingest_receipt_lines(spark, lines, outlets, products, target)
    schema = staged_lines(lines, outlets, products).schema
    return current_lines_table(spark, target, schema)


RECEIPT_EXTRACT_INGEST_SQL = """
WITH cur AS (
  SELECT * FROM receipt_lines
  QUALIFY row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY extracted_at DESC) = 1)
SELECT receipt_id, line_no, outlet_id, sold_at, buyer_id, product_id, qty, unit_price,
       CAST(coalesce(discount, 0) AS DECIMAL(12,2)) AS discount, amount, lower(trim(payment)) AS payment,
       op_type, promo_code, extract_batch, extracted_at
FROM cur
WHERE amount IS NOT NULL AND outlet_id IN (SELECT outlet_id FROM outlets)
  AND product_id IN (SELECT product_id FROM products)
"""

# ---------------------------------------------------------------- buyer master


def staged_buyers(log: DataFrame) -> DataFrame:
    return log.withColumn("bucket", F.pmod(F.xxhash64("buyer_id"), F.lit(BUYER_BUCKETS)))


def upsert_buyer_master(spark: SparkSession, log: DataFrame, target: str) -> None:
    """Merge CRM change-log rows into the buyer master state (newest version wins;
    tombstones are kept in the state so an older version cannot revive a buyer)."""
    merge_latest(staged_buyers(log), target, ["buyer_id"], ["updated_at"], "bucket")


def buyer_master_table(spark: SparkSession, target: str, log_schema) -> DataFrame:
    """The published buyer master: live buyers with normalised contact fields."""
    state = read_table_at(staged_buyers_schema(spark, log_schema), spark, target)
    return normalised_buyers(state.where(~F.col("is_deleted"))).select(*BUYER_MASTER_COLUMNS)


def staged_buyers_schema(spark: SparkSession, log_schema):
    return staged_buyers(spark.createDataFrame([], log_schema)).schema


def buyer_master_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the whole CRM change log to a buyer master and return the master."""
    log = read_table(spark, folder, "buyers")
    target = target or new_folder(spark, "buyer_master")
    upsert_buyer_master(spark, log, target)
    return buyer_master_table(spark, target, log.schema)


BUYER_MASTER_UPSERT_SQL = """
WITH cb AS (
  SELECT * FROM buyers
  QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY updated_at DESC) = 1),
d AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS pd, regexp_replace(card_no, '[^0-9]', '', 'g') AS cd
      FROM cb WHERE NOT is_deleted)
SELECT buyer_id, CASE WHEN cd <> '' THEN cd END AS card_no,
       trim(regexp_replace(full_name, '\\s+', ' ', 'g')) AS full_name,
       CASE WHEN lower(trim(email)) <> '' THEN lower(trim(email)) END AS email,
       CASE WHEN length(pd) = 11 AND pd[1] = '8' THEN '7' || pd[2:]
            WHEN length(pd) = 11 THEN pd WHEN length(pd) = 10 THEN '7' || pd END AS phone,
       trim(regexp_replace(city, '\\s+', ' ', 'g')) AS city,
       CASE WHEN birth_date <> DATE '1900-01-01' THEN birth_date END AS birth_date,
       segment, consent, registered_at, updated_at
FROM d
"""

# ---------------------------------------------------------------- event feed


def staged_events(feed: DataFrame) -> DataFrame:
    return typed_events(feed)


def ingest_events(spark: SparkSession, feed: DataFrame, target: str) -> None:
    """Merge a drop of the event feed; an event is stored once, from its first delivery."""
    merge_latest(staged_events(feed), target, ["event_id"], ["received_at"], "event_day",
                 ascending=True)


def event_feed_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the whole event feed as the typed events table and return it."""
    feed = read_table(spark, folder, "site_events")
    target = target or new_folder(spark, "events")
    ingest_events(spark, feed, target)
    return read_table_at(staged_events(feed).schema, spark, target)
