"""Loyalty buyers: who is likely to come back, and erasing those who asked to be forgotten."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import latest_per_key
from ledgerloom.plans.buyers import card_lines
from ledgerloom.storage import join, new_folder
from ledgerloom.tables import read_table

AS_OF = dt.date(2025, 10, 1)
RETURN_DAYS = 60
#: Past periods to learn from; each one's outcome was known when the next one began.
LEARNED_PERIODS = 4
RECENT_DAYS = (30, 60, 120, 240)


def buyer_activity(days: DataFrame, as_of: dt.date) -> DataFrame:
    """What is known of each buyer before ``as_of``, and whether they bought in the ``RETURN_DAYS`` after it.

    ``days`` has one row per buyer and purchase day.
    """
    begin, end = F.lit(as_of), F.lit(as_of + dt.timedelta(days=RETURN_DAYS))
    past = F.col("day") < begin
    known = days.where(F.col("day") < end).groupBy("buyer_id").agg(
        F.count_if(past).alias("n"), F.datediff(begin, F.max(F.when(past, F.col("day")))).alias("idle"),
        F.datediff(begin, F.min("day")).alias("age"), F.count_if(~past).alias("later"),
        *[F.count_if(past & (F.col("day") >= F.date_sub(begin, n))).alias(f"n_{n}") for n in RECENT_DAYS]).where("n > 0")
    pace = F.col("idle") * F.col("n") / F.col("age")
    numbers = {"f_pace": pace, "f_rate": F.col("n") * 100 / F.col("age"), **{f"f_{c}": F.col(c) for c in ("n", "idle", "age", *[f"n_{n}" for n in RECENT_DAYS])}}
    return known.select("buyer_id", (F.col("later") > 0).alias("returned"), *[F.log1p(v.cast("double")).alias(c) for c, v in numbers.items()])


def buyer_return_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each loyalty buyer's chance of buying again within 60 days of ``as_of``.

    A logistic regression learns from the periods before ``as_of``, whose
    outcome is known by then.  Without any such period the score is 0.5.
    ``returned`` is what happened; it is never learned from.
    """
    days = card_lines(spark, folder).where(F.col("op_type") == "sale").select("buyer_id", F.to_date("sold_at").alias("day")).distinct().checkpoint()
    past = [buyer_activity(days, as_of - dt.timedelta(days=RETURN_DAYS * i)) for i in range(1, LEARNED_PERIODS + 1)]
    now = buyer_activity(days, as_of)
    known = reduce(DataFrame.unionByName, past)
    if known.isEmpty():
        return now.select("buyer_id", F.lit(0.5).alias("score"), "returned")
    put_together = VectorAssembler(inputCols=[c for c in known.columns if c.startswith("f_")], outputCol="features")
    known = put_together.transform(known.withColumn("label", F.col("returned").cast("double")))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(known)
    chance = vector_to_array("probability")
    scored = model.transform(put_together.transform(now))
    # A model of a single outcome knows one class only.
    score = F.when(F.size(chance) > 1, F.get(chance, F.lit(1))).otherwise(F.lit(0.0))
    return scored.select("buyer_id", score.alias("score"), "returned")


PERSONAL_COLUMNS = ["card_no", "full_name", "email", "phone", "city", "birth_date"]


class NotErased(RuntimeError):
    """A written table still holds the id of an erased buyer."""


def buyer_erasure(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write copies of the buyer, till and web tables without the personal data of deleted buyers; return the erasure log.

    ``target`` is a new folder, which can then be read like ``folder``.
    Every row stays, with its repeats.  The written till and web tables are
    read again to make sure that no erased id is left.
    """
    target = target or new_folder(spark, "erased")
    tables = {name: read_table(spark, folder, name) for name in ("buyers", "receipt_lines", "site_events")}
    gone = latest_per_key(tables["buyers"], ["buyer_id"], ["updated_at"]).where("is_deleted").select(
        "buyer_id", F.col("updated_at").alias("deleted_at")).checkpoint()
    log = gone
    for (name, table), count in zip(tables.items(), ("n_crm_rows", "n_till_rows", "n_event_rows")):
        marked = table.join(gone.select("buyer_id", F.lit(True).alias("_gone")), "buyer_id", "left")
        hidden = PERSONAL_COLUMNS if name == "buyers" else ["buyer_id"]
        cleaned = marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in hidden else F.col(c) for c in table.columns])
        path = join(target, f"{name}.parquet")
        cleaned.write.parquet(path)
        if name != "buyers" and not read_table(spark, target, name).join(gone, "buyer_id", "left_semi").isEmpty():
            raise NotErased(f"{path} still holds erased buyers")
        rows = table.join(gone, "buyer_id", "left_semi").groupBy("buyer_id").agg(F.count(F.lit(1)).alias(count))
        log = log.join(rows, "buyer_id", "left")
    return log.fillna(0, ["n_crm_rows", "n_till_rows", "n_event_rows"])


BUYER_ERASURE_SQL = """
WITH g AS (SELECT buyer_id, updated_at AS deleted_at FROM (
             SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY updated_at DESC) = 1) WHERE is_deleted)
SELECT buyer_id, deleted_at,
       CAST((SELECT count(*) FROM buyers b WHERE b.buyer_id = g.buyer_id) AS BIGINT) AS n_crm_rows,
       CAST((SELECT count(*) FROM receipt_lines l WHERE l.buyer_id = g.buyer_id) AS BIGINT) AS n_till_rows,
       CAST((SELECT count(*) FROM site_events e WHERE e.buyer_id = g.buyer_id) AS BIGINT) AS n_event_rows
FROM g
"""
