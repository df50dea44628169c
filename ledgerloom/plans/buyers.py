"""Loyalty-buyer reports: the CRM change log and buyers' purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_start
from ledgerloom.functions.money import dec, dec_sum, ratio
from ledgerloom.functions.text import card_digits, clean_email, phone_key, squeeze_spaces
from ledgerloom.operators.analyze import run_sql
from ledgerloom.operators.dedupe import current_buyers
from ledgerloom.operators.diff import report_diff
from ledgerloom.operators.graph import connected_groups
from ledgerloom.operators.joins import lookup, match_rows
from ledgerloom.operators.periods import in_range
from ledgerloom.operators.windows import number_rows
from ledgerloom.plans.orders import longest_gaps
from ledgerloom.plans.sales import LINES_CTE, counted
from ledgerloom.tables import read_table

# DuckDB statement of the current (newest, not deleted) buyers.
BUYERS_CTE = """
WITH cb AS (
  SELECT * FROM buyers
  QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY updated_at DESC) = 1),
cur_buyers AS (SELECT * FROM cb WHERE NOT is_deleted)
"""

BUYER_COLUMNS = ["buyer_id", "card_no", "full_name", "email", "phone", "city", "birth_date",
                 "segment", "consent", "registered_at", "updated_at", "is_deleted"]


def buyers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "buyers")


def card_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counted lines bought with a loyalty card."""
    return counted(spark, folder).where(F.col("buyer_id").isNotNull())


def monthly_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loyalty buyers per month and channel, plus an ``all`` row per month.

    A rollup counts a buyer active in two channels once in the month row.
    """
    c = card_lines(spark, folder)
    outlets = read_table(spark, folder, "outlets")
    j = lookup(c, outlets, "outlet_id", ["channel"], table="outlets")
    g = (j.withColumn("month", month_start("sold_at")).rollup("month", "channel")
         .agg(F.count_distinct("buyer_id").alias("n_buyers"), F.grouping("month").alias("_gm"),
              F.grouping("channel").alias("_gc")))
    return g.where(F.col("_gm") == 0).select(
        "month", F.when(F.col("_gc") == 1, F.lit("all")).otherwise(F.col("channel")).alias("channel"),
        "n_buyers")


MONTHLY_ACTIVE_BUYERS_SQL = LINES_CTE + """
, j AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, o.channel, buyer_id
        FROM counted c LEFT JOIN outlets o ON o.outlet_id = c.outlet_id WHERE buyer_id IS NOT NULL)
SELECT month, channel, CAST(count(DISTINCT buyer_id) AS BIGINT) AS n_buyers FROM j GROUP BY 1, 2
UNION ALL
SELECT month, 'all', CAST(count(DISTINCT buyer_id) AS BIGINT) FROM j GROUP BY 1
"""


def buyer_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each buyer, tombstones included, columns unchanged."""
    return current_buyers(buyers(spark, folder), drop_deleted=False).select(*BUYER_COLUMNS)


BUYER_CURRENT_VERSION_SQL = BUYERS_CTE + "SELECT * FROM cb"


def normalised_buyers(df: DataFrame) -> DataFrame:
    """Contact fields normalised for the buyer master (rows already current)."""
    return df.select(
        "buyer_id", card_digits("card_no").alias("card_no"),
        squeeze_spaces("full_name").alias("full_name"), clean_email("email").alias("email"),
        phone_key("phone").alias("phone"), squeeze_spaces("city").alias("city"),
        F.when(F.col("birth_date") != F.lit(dt.date(1900, 1, 1)), F.col("birth_date")).alias("birth_date"),
        "segment", "consent", "registered_at", "updated_at")


def buyer_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Current buyers sharing an e-mail with another buyer (double registration).

    Holders are counted per e-mail with an aggregate and joined back, so a
    shared mailbox costs one count, not pairs of buyers.
    """
    cur = current_buyers(buyers(spark, folder)).select(
        "buyer_id", clean_email("email").alias("email")).where(F.col("email").isNotNull())
    counts = cur.groupBy("email").agg(F.count_distinct("buyer_id").alias("n_ids")) \
        .where(F.col("n_ids") >= 2)
    return cur.join(counts, "email").select("email", "buyer_id", "n_ids").distinct()


BUYER_EMAIL_DUPLICATES_SQL = BUYERS_CTE + """
, e AS (SELECT DISTINCT lower(trim(email)) AS email, buyer_id FROM cur_buyers
        WHERE email IS NOT NULL AND lower(trim(email)) <> ''),
n AS (SELECT email, count(DISTINCT buyer_id) AS n_ids FROM e GROUP BY email HAVING count(DISTINCT buyer_id) >= 2)
SELECT e.email, e.buyer_id, CAST(n.n_ids AS BIGINT) AS n_ids FROM e JOIN n ON n.email = e.email
"""


def buyer_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Current buyers grouped into persons through shared e-mail, phone or card."""
    cur = current_buyers(buyers(spark, folder))
    keys = cur.select(
        "buyer_id",
        F.array_compact(F.array(
            F.concat(F.lit("e:"), clean_email("email")),
            F.concat(F.lit("p:"), phone_key("phone")),
            F.concat(F.lit("c:"), card_digits("card_no")))).alias("keys"))
    links = keys.select(F.col("buyer_id").alias("node"), F.explode_outer("keys").alias("key"))
    groups = connected_groups(links)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n_members"))
    return groups.join(sizes, "group").select(
        F.col("node").alias("buyer_id"), F.col("group").alias("person_id"), "n_members")


def buyers_without_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Current buyers on no counted till line."""
    cur = current_buyers(buyers(spark, folder))
    bought = card_lines(spark, folder).select("buyer_id")
    return match_rows(cur, bought, "buyer_id", matched=False).select(
        "buyer_id", "registered_at", "segment")


BUYERS_WITHOUT_PURCHASE_SQL = LINES_CTE + """
, cb AS (SELECT * FROM buyers
         QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY updated_at DESC) = 1)
SELECT buyer_id, registered_at, segment FROM cb b WHERE NOT is_deleted
  AND NOT EXISTS (SELECT 1 FROM counted c WHERE c.buyer_id = b.buyer_id)
"""


def buyer_longest_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: purchase days, first and last day, and the longest break between them."""
    rows = card_lines(spark, folder).select(F.col("buyer_id").alias("key"),
                                           F.to_date("sold_at").alias("day"))
    g = longest_gaps(rows)
    return g.select(F.col("key").alias("buyer_id"), "n_days", "first_day", "last_day",
                    "longest_gap_days")


BUYER_LONGEST_GAP_SQL = LINES_CTE + """
, d AS (SELECT DISTINCT buyer_id, CAST(sold_at AS DATE) AS day FROM counted WHERE buyer_id IS NOT NULL),
g AS (SELECT buyer_id, day, day - lag(day) OVER (PARTITION BY buyer_id ORDER BY day) AS gap FROM d)
SELECT buyer_id, CAST(count(*) AS BIGINT) AS n_days, min(day) AS first_day, max(day) AS last_day,
       CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY buyer_id
"""


def quintile(position: str, n: int, groups: int = 5):
    """Group 1..``groups`` of a 1-based position among ``n`` ordered rows; group
    sizes differ by at most one, larger groups first."""
    q, r = divmod(n, groups)
    big = r * (q + 1)
    pos = F.col(position)
    in_big = F.floor((pos - 1) / F.lit(q + 1)) + 1
    in_small = F.lit(r) + F.floor((pos - big - 1) / F.lit(max(q, 1))) + 1
    return F.when(pos <= big, in_big).otherwise(in_small).cast("int")


def rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every loyalty buyer.

    Positions in each ordering come from ``number_rows``, which ranks across
    partitions without moving all buyers into one task.
    """
    c = card_lines(spark, folder)
    per = c.groupBy("buyer_id").agg(
        F.date_diff(F.lit(as_of), F.to_date(F.max("sold_at"))).cast("int").alias("recency_days"),
        F.count_distinct("receipt_id").alias("frequency"),
        dec(F.coalesce(F.sum("amount"), F.lit(0))).alias("monetary")).checkpoint(eager=True)
    n = per.count()
    if n == 0:
        return per.select("buyer_id", "recency_days", "frequency", "monetary",
                          *[F.lit(None).cast("int").alias(x) for x in ("r_score", "f_score", "m_score")])
    r = number_rows(per, [], [F.col("recency_days").asc(), F.col("buyer_id").asc()], name="_pr")
    f = number_rows(per.select("buyer_id", "frequency"), [],
                    [F.col("frequency").asc(), F.col("buyer_id").asc()], name="_pf")
    m = number_rows(per.select("buyer_id", "monetary"), [],
                    [F.col("monetary").asc(), F.col("buyer_id").asc()], name="_pm")
    j = r.join(f.select("buyer_id", "_pf"), "buyer_id").join(m.select("buyer_id", "_pm"), "buyer_id")
    return j.select("buyer_id", "recency_days", "frequency", "monetary",
                    (6 - quintile("_pr", n)).alias("r_score"), quintile("_pf", n).alias("f_score"),
                    quintile("_pm", n).alias("m_score"))


RFM_SCORES_SQL = LINES_CTE + """
, p AS (SELECT buyer_id, CAST(DATE '2026-01-01' - CAST(max(sold_at) AS DATE) AS INTEGER) AS recency_days,
               CAST(count(DISTINCT receipt_id) AS BIGINT) AS frequency,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS monetary
        FROM counted WHERE buyer_id IS NOT NULL GROUP BY buyer_id)
SELECT buyer_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, buyer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, buyer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, buyer_id) AS INTEGER) AS m_score
FROM p
"""


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Of buyers whose first purchase fell in a month, how many buy in each later month."""
    c = card_lines(spark, folder)
    active = c.select("buyer_id", month_start("sold_at").alias("month")).distinct()
    first = active.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(first, "buyer_id")
    offs = j.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int")
                     .alias("month_offset")).agg(F.count(F.lit(1)).alias("n_active"))
    return offs.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "n_active",
        ratio("n_active", "cohort_size").alias("retention"))


COHORT_RETENTION_MONTHLY_SQL = LINES_CTE + """
, a AS (SELECT DISTINCT buyer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month
        FROM counted WHERE buyer_id IS NOT NULL),
f AS (SELECT buyer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
o AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS month_offset,
             count(*) AS n_active FROM a JOIN f USING (buyer_id) GROUP BY 1, 2)
SELECT o.cohort_month, month_offset, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(n_active AS BIGINT) AS n_active, CAST(n_active AS DOUBLE) / cohort_size AS retention
FROM o JOIN s USING (cohort_month)
"""


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: first-time buyers, returning buyers and receipts without a card."""
    c = counted(spark, folder).withColumn("day", F.to_date("sold_at"))
    buyer_days = c.where(F.col("buyer_id").isNotNull()).select("buyer_id", "day").distinct()
    first = buyer_days.groupBy("buyer_id").agg(F.min("day").alias("first_day"))
    per_buyer = buyer_days.join(first, "buyer_id").groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("n_new"),
        F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("n_returning"))
    anon = c.where(F.col("buyer_id").isNull()).groupBy("day").agg(
        F.count_distinct("receipt_id").alias("n_anonymous_receipts"))
    days = c.select("day").distinct()
    return (days.join(per_buyer, "day", "left").join(anon, "day", "left")
            .select("day", F.coalesce("n_new", F.lit(0)).alias("n_new"),
                    F.coalesce("n_returning", F.lit(0)).alias("n_returning"),
                    F.coalesce("n_anonymous_receipts", F.lit(0)).alias("n_anonymous_receipts")))


NEW_VS_RETURNING_DAILY_SQL = LINES_CTE + """
, d AS (SELECT DISTINCT buyer_id, CAST(sold_at AS DATE) AS day FROM counted WHERE buyer_id IS NOT NULL),
f AS (SELECT buyer_id, min(day) AS first_day FROM d GROUP BY 1),
days AS (SELECT DISTINCT CAST(sold_at AS DATE) AS day FROM counted)
SELECT days.day,
  CAST((SELECT count(*) FROM d JOIN f USING (buyer_id) WHERE d.day = days.day AND f.first_day = days.day) AS BIGINT) AS n_new,
  CAST((SELECT count(*) FROM d JOIN f USING (buyer_id) WHERE d.day = days.day AND f.first_day < days.day) AS BIGINT) AS n_returning,
  CAST((SELECT count(DISTINCT receipt_id) FROM counted c WHERE c.buyer_id IS NULL
        AND CAST(c.sold_at AS DATE) = days.day) AS BIGINT) AS n_anonymous_receipts
FROM days
"""


def revenue_per_buyer(card: DataFrame, start, end) -> DataFrame:
    return card.where(in_range("sold_at", start, end)).groupBy("buyer_id").agg(
        dec_sum("amount").alias("revenue"))


def report_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two overlapping one-year runs of per-buyer revenue and label each buyer."""
    card = card_lines(spark, folder)
    old = revenue_per_buyer(card, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    new = revenue_per_buyer(card, dt.datetime(2024, 7, 1), dt.datetime(2025, 7, 1))
    return report_diff(old, new, ["buyer_id"], "revenue", old_name="old_revenue",
                       new_name="new_revenue")


REPORT_RUN_DIFF_SQL = LINES_CTE + """
, o AS (SELECT buyer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM counted
        WHERE buyer_id IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2025-01-01' GROUP BY 1),
n AS (SELECT buyer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM counted
        WHERE buyer_id IS NOT NULL AND sold_at >= TIMESTAMP '2024-07-01' AND sold_at < TIMESTAMP '2025-07-01' GROUP BY 1)
SELECT coalesce(o.buyer_id, n.buyer_id) AS buyer_id, o.revenue AS old_revenue, n.revenue AS new_revenue,
       CASE WHEN o.buyer_id IS NULL THEN 'added' WHEN n.buyer_id IS NULL THEN 'removed'
            WHEN o.revenue IS NOT DISTINCT FROM n.revenue THEN 'unchanged' ELSE 'changed' END AS status
FROM o FULL OUTER JOIN n ON o.buyer_id = n.buyer_id
"""

# An analyst's saved statement: revenue by outlet from buyers of one segment
# since a start date.  :segment and :start are bound by Spark as values.
SEGMENT_REVENUE_STATEMENT = """
SELECT l.outlet_id,
       CAST(SUM(l.amount) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT l.buyer_id) AS n_buyers
FROM counted_lines l
JOIN buyer_segment b ON b.buyer_id = l.buyer_id
WHERE l.sold_at >= CAST(:start AS TIMESTAMP_NTZ) AND b.segment = :segment
GROUP BY l.outlet_id
"""


def saved_sql_report(spark: SparkSession, folder: str, segment: str = "vip",
                     start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Rerun the saved segment-revenue statement with bound parameters."""
    segs = current_buyers(buyers(spark, folder), drop_deleted=False).select("buyer_id", "segment")
    return run_sql(spark, SEGMENT_REVENUE_STATEMENT,
                   {"counted_lines": counted(spark, folder), "buyer_segment": segs},
                   {"segment": segment, "start": start})


SAVED_SQL_REPORT_SQL = LINES_CTE + """
, cb AS (SELECT * FROM buyers
         QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY updated_at DESC) = 1)
SELECT c.outlet_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(DISTINCT c.buyer_id) AS BIGINT) AS n_buyers
FROM counted c JOIN cb ON cb.buyer_id = c.buyer_id
WHERE sold_at >= TIMESTAMP '2025-01-01' AND cb.segment = 'vip' GROUP BY 1
"""


def buyer_features(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per current buyer with purchases: recency, frequency, spend and category mix."""
    c = card_lines(spark, folder)
    products = read_table(spark, folder, "products")
    j = lookup(c, products, "product_id", ["category"], table="products")
    per = j.groupBy("buyer_id").agg(
        F.date_diff(F.lit(as_of), F.to_date(F.max("sold_at"))).cast("double").alias("recency_days"),
        F.count_distinct("receipt_id").cast("double").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend"))
    cats = [r[0] for r in products.select("category").distinct().orderBy("category").collect()]
    mix = (j.groupBy("buyer_id").pivot("category", cats)
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double")))
    share_cols = []
    total = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in cats), F.lit(0.0))
    for i, cat in enumerate(cats):
        share_cols.append(F.coalesce(F.try_divide(F.col(f"`{cat}`"), total), F.lit(0.0))
                          .alias(f"mix_{i:02d}"))
    mix = mix.select("buyer_id", *share_cols)
    cur = current_buyers(buyers(spark, folder)).select("buyer_id", "segment")
    return per.join(mix, "buyer_id").join(cur, "buyer_id")


def buyer_segments(spark: SparkSession, folder: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster buyers into ``k`` behavioural segments with distributed k-means.

    Features are log recency, log frequency, log spend and the share of
    spend per category, standardised; k-means runs on the executors
    (Spark ML).  Each buyer gets its cluster with the features a targeted
    report shows next to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = buyer_features(spark, folder)
    mix_cols = [c for c in feats.columns if c.startswith("mix_")]
    x = feats.select("buyer_id", "segment", "recency_days", "frequency", "spend",
                     F.log1p("recency_days").alias("lr"), F.log1p("frequency").alias("lf"),
                     F.log1p(F.greatest("spend", F.lit(0.0))).alias("ls"), *mix_cols)
    # A fixed row layout makes the seeded k-means start, and so the clusters, repeatable.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    x = (x.repartitionByRange(n_parts, "buyer_id").sortWithinPartitions("buyer_id")
         .checkpoint(eager=True))
    vec = VectorAssembler(inputCols=["lr", "lf", "ls", *mix_cols], outputCol="raw").transform(x)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "buyer_id", F.col("cluster").cast("int").alias("cluster"), F.col("segment").alias("crm_segment"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"), F.col("spend").alias("spend"))
