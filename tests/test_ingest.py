import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ingest as I
from ledgerloom.plans import web as W
from ledgerloom.tables import read_table
from tests.oracle import assert_same

CASES = [
    (I.receipt_extract_ingest, I.RECEIPT_EXTRACT_INGEST_SQL),
    (I.buyer_master_upsert, I.BUYER_MASTER_UPSERT_SQL),
    (I.event_feed_ingest, W.EVENT_FEED_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_receipt_ingest_in_runs_equals_one_run(spark, odd):
    lines = read_table(spark, odd, "receipt_lines")
    outlets = read_table(spark, odd, "outlets")
    products = read_table(spark, odd, "products")
    schema = I.staged_lines(lines, outlets, products).schema
    one = tempfile.mkdtemp() + "/one"
    I.ingest_receipt_lines(spark, lines, outlets, products, one)
    many = tempfile.mkdtemp() + "/many"
    cuts = lines.select(F.percentile_approx("extract_batch", [0.3, 0.7])).first()[0]
    for hi in cuts + [None]:
        part = lines if hi is None else lines.where(F.col("extract_batch") <= hi)
        I.ingest_receipt_lines(spark, part, outlets, products, many)
    before = rows(I.current_lines_table(spark, many, schema))
    assert before == rows(I.current_lines_table(spark, one, schema))
    # Running again over a repeated batch changes nothing.
    I.ingest_receipt_lines(spark, lines.unionByName(lines), outlets, products, many)
    assert rows(I.current_lines_table(spark, many, schema)) == before
    q = I.quarantine_table(spark, one, schema)
    assert q.where(F.col("reject_reason").isNull()).count() == 0


def test_receipt_ingest_of_split_batches_in_any_order(spark, odd):
    lines = read_table(spark, odd, "receipt_lines")
    outlets, products = read_table(spark, odd, "outlets"), read_table(spark, odd, "products")
    schema = I.staged_lines(lines, outlets, products).schema
    part = F.pmod(F.xxhash64("receipt_id", "line_no"), F.lit(2))
    cut = lines.select(F.percentile_approx("extract_batch", 0.5)).first()[0]
    newest, oldest = lines.where(F.col("extract_batch") > cut), lines.where(F.col("extract_batch") <= cut)
    one, many = tempfile.mkdtemp() + "/one", tempfile.mkdtemp() + "/many"
    I.ingest_receipt_lines(spark, lines, outlets, products, one)
    for drop in (newest.where(part == 1), newest.where(part == 0), newest.where(part == 1), oldest.where(part == 0), oldest):
        I.ingest_receipt_lines(spark, drop, outlets, products, many)
    assert rows(I.current_lines_table(spark, many, schema)) == rows(I.current_lines_table(spark, one, schema))


def test_buyer_master_in_ordered_runs(spark, odd):
    log = read_table(spark, odd, "buyers")
    one = tempfile.mkdtemp() + "/one"
    I.upsert_buyer_master(spark, log, one)
    many = tempfile.mkdtemp() + "/many"
    cut = log.select(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    I.upsert_buyer_master(spark, log.where(F.unix_micros("updated_at") <= cut), many)
    I.upsert_buyer_master(spark, log.where(F.unix_micros("updated_at") > cut), many)
    I.upsert_buyer_master(spark, log.where(F.unix_micros("updated_at") > cut), many)
    assert rows(I.buyer_master_table(spark, many, log.schema)) == \
        rows(I.buyer_master_table(spark, one, log.schema))


def test_event_feed_in_drops_with_redelivery(spark, odd):
    feed = read_table(spark, odd, "site_events")
    one = tempfile.mkdtemp() + "/one"
    I.ingest_events(spark, feed, one)
    many = tempfile.mkdtemp() + "/many"
    cut = feed.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = feed.where(F.unix_micros("received_at") <= cut)
    late = feed.where(F.unix_micros("received_at") > cut)
    I.ingest_events(spark, early, many)
    I.ingest_events(spark, late, many)
    I.ingest_events(spark, early, many)
    schema = I.staged_events(feed).schema
    a = I.read_table_at(schema, spark, many)
    assert rows(a) == rows(I.read_table_at(schema, spark, one))
    assert a.count() == a.select("event_id").distinct().count()
    assert any(n.startswith("event_day=") for n in os.listdir(many))
