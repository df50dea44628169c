"""Till and web data for an outside agency, without personal data."""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import card_digits, clean_email, phone_key
from ledgerloom.operators.dedupe import current_buyers
from ledgerloom.storage import join, new_folder
from ledgerloom.tables import read_table

GROUP = ["city", "birth_decade", "segment"]
#: Attributes shared by fewer buyers than this could tell who somebody is.
MIN_GROUP = 5
#: Stands for an unknown birth date in the loyalty system.
NO_BIRTH_DATE = "1900-01-01"
#: Texts that could name a person: a long number standing alone, or an e-mail address.
IDENTIFIERS = r"\b[0-9]{10,}\b|[\w.+-]+@[\w.-]+"


class PersonalDataLeft(RuntimeError):
    """A written table holds something that names a buyer."""


def pseudonym(c: str | Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of an id in hex: the same for the same secret, and not computable without it.

    The secret is part of the query plan, so keep event logs of such jobs inside the company.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.encode((F.col(c) if isinstance(c, str) else c).cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def buyer_attributes(buyers: DataFrame) -> DataFrame:
    """City, decade of birth and segment of each buyer who isn't deleted."""
    city = F.trim(F.translate(F.lower("city"), "ё", "е"))
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    return current_buyers(buyers).select("buyer_id", F.when(city != "", city).alias("city"),
                                         F.when(F.col("birth_date") != F.lit(NO_BIRTH_DATE).cast("date"), decade).alias("birth_decade"), "segment")


def refuse_identifiers(spark: SparkSession, folder: str, buyers: DataFrame) -> None:
    """Fail if a free text of the written web events holds a buyer's id, card, phone or e-mail."""
    texts = spark.read.parquet(join(folder, "site_events.parquet")).select(F.explode(F.array("page", "payload")).alias("text"))
    found = texts.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIERS), F.lit(0))).alias("value")).select(F.lower("value").alias("value"))
    known = buyers.select(F.explode(F.array(F.col("buyer_id").cast("string"), card_digits("card_no"), phone_key("phone"), clean_email("email"))).alias("value"))
    if not found.join(known, "value", "left_semi").isEmpty():
        raise PersonalDataLeft(f"texts of web events in {folder} name buyers")


def agency_extract(spark: SparkSession, folder: str, target: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Write till lines, web events and buyer attributes under pseudonyms; return the release check per attribute group.

    ``target`` is a new folder.  Every till and web row is written, its
    ``buyer_id`` replaced by ``pseudonym``; attributes only of buyers whose
    group has at least ``MIN_GROUP`` members.  With the same ``secret`` a
    buyer keeps the pseudonym in later deliveries; without one, a new secret
    is drawn that nobody knows.
    """
    target, secret = target or new_folder(spark, "agency"), secret or secrets.token_bytes(32)
    buyers = read_table(spark, folder, "buyers")
    people = buyer_attributes(buyers)
    counts = people
    for name, count in (("receipt_lines", "n_till_rows"), ("site_events", "n_event_rows")):
        rows = read_table(spark, folder, name)
        rows.select(*[pseudonym(c, secret).alias("pseudonym") if c == "buyer_id" else c for c in rows.columns]).write.parquet(join(target, f"{name}.parquet"))
        counts = counts.join(rows.where("buyer_id IS NOT NULL").groupBy("buyer_id").agg(F.count(F.lit(1)).alias(count)), "buyer_id", "left")
    refuse_identifiers(spark, target, buyers)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    groups = counts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_buyers"), total("n_till_rows"), total("n_event_rows"))
    groups = groups.withColumn("released", F.col("n_buyers") >= MIN_GROUP).checkpoint()
    released = groups.where("released").select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP])
    people.join(released, same, "left_semi").select(pseudonym("buyer_id", secret).alias("pseudonym"), *GROUP).write.parquet(join(target, "buyers.parquet"))
    return groups


AGENCY_EXTRACT_SQL = """
WITH b AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY updated_at DESC) = 1) WHERE NOT is_deleted),
a AS (SELECT buyer_id, nullif(trim(replace(lower(city), 'ё', 'е')), '') AS city,
             CASE WHEN birth_date <> DATE '1900-01-01' THEN CAST(year(birth_date) // 10 * 10 AS INTEGER) END AS birth_decade, segment FROM b),
l AS (SELECT buyer_id, count(*) AS n FROM receipt_lines GROUP BY 1),
e AS (SELECT buyer_id, count(*) AS n FROM site_events GROUP BY 1)
SELECT city, birth_decade, segment, CAST(count(*) AS BIGINT) AS n_buyers, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_till_rows,
       CAST(coalesce(sum(e.n), 0) AS BIGINT) AS n_event_rows, count(*) >= 5 AS released
FROM a LEFT JOIN l USING (buyer_id) LEFT JOIN e USING (buyer_id) GROUP BY 1, 2, 3
"""
