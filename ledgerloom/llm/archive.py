r"""Content-addressed web archive: WARC records whose payloads are stored once.

An archive is a folder of two tables.  ``payloads`` holds the bytes of each
distinct payload under its SHA-256 digest.  ``headers`` holds, for every
page, the exact bytes that stand before the payload in its WARC record.  The
original record is the header, the payload found by digest and the closing
line breaks, so records are rebuilt by a join.  Digests are checked on
reading.

A payload that several pages share belongs to the ``response`` record of the
least page_id; the other pages get ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.storage import join, new_folder
from ledgerloom.tables import read_table

#: Payloads of at least this many bytes are stored once for all pages.
LEAST_SHARED_BYTES = 0
#: Capture time written into records whose pages have none.
NO_DATE = "1970-01-01T00:00:00Z"

HEADERS = "page_id bigint, digest binary, header binary"
PAYLOADS = "digest binary, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32 with upper-case letters, as WARC digests are written."""
    hex_digits = F.sha1(payload)
    # Ten hex digits are 40 bits, which are eight digits to the base of 32.
    parts = [F.lpad(F.conv(F.substring(hex_digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_shared_bytes: int = LEAST_SHARED_BYTES, date: str = NO_DATE) -> None:
    """Write a WARC record for each page into the archive at ``folder``.

    The payload is the html in UTF-8; a null html is an empty payload.  Of
    rows that repeat the least page_id with the same payload, each is a
    response.  Line breaks in a URL are escaped, and a null URL is left out.
    """
    records = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"),
                           F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    records.groupBy("digest").agg(F.min_by("payload", F.coalesce("page_id", F.lit(0))).alias("payload")).write.parquet(join(folder, "payloads"))

    pages = records.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    firsts = records.groupBy("digest").agg(F.min("page_id").alias("first"))
    pages = pages.join(firsts, "digest")
    again = (F.col("bytes") >= least_shared_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        line("WARC-Refers-To", F.when(again, record_id("first"))),
        line("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))).cast("string")), F.lit("\r\n"), http)
    pages.select("page_id", "digest", F.encode(header, "UTF-8").alias("header")).write.parquet(join(folder, "headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``page_id``, ``header``, ``payload`` and what the header says of them.

    The payload is the full one, also for a revisit.  A payload that doesn't
    fit its digest is an error.
    """
    payloads = spark.read.schema(PAYLOADS).parquet(join(folder, "payloads"))
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = payloads.select("payload", F.when(sound, F.col("digest")).otherwise(F.raise_error(F.lit("a payload doesn't fit its digest")).cast("binary")).alias("digest"),
                               F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    headers = spark.read.schema(HEADERS).parquet(join(folder, "headers"))
    text = F.decode("header", "UTF-8")
    refers_to = F.regexp_extract(text, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return headers.select("page_id", "digest", "header", F.regexp_extract(text, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
                          F.when(refers_to != "", refers_to.cast("bigint")).alias("refers_to")).join(payloads, "digest").drop("digest")


def record_bytes() -> Column:
    """A row of ``read_archive`` as the bytes of its WARC record."""
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat("header", block, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive all pages, read the archive back, and say how each page is stored.

    The archive is written to ``archive``, by default a new folder under the
    session's shared one.
    """
    archive = archive or new_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
