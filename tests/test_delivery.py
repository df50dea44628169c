import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import delivery as D
from ledgerloom.plans import sales as S
from ledgerloom.plans import orders as O
from ledgerloom.sinks import read_xlsx
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_revenue_by_region_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(D.weekly_revenue_by_region(spark, folder), folder, O.WEEKLY_REVENUE_BY_REGION_SQL)


def test_daily_outlet_report_is_delivered(spark, sf001):
    out = tempfile.mkdtemp()
    rows = D.daily_outlet_report(spark, sf001, out)
    assert_same(rows, sf001, S.DAILY_OUTLET_REPORT_SQL)
    files = [f for f in os.listdir(out) if f.endswith(".xlsx")]
    assert len(files) == 1
    back = read_xlsx(spark, os.path.join(out, files[0]), rows.schema, sheet="daily outlet")
    assert back.count() == rows.count()


def test_weekly_category_report_sheets(spark, sf001):
    out = tempfile.mkdtemp()
    rows = D.weekly_category_report(spark, sf001, out)
    assert_same(rows, sf001, D.WEEKLY_CATEGORY_REPORT_SQL)
    from ledgerloom.sinks.ooxml import WorkbookReader
    path = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".xlsx")][0]
    book = WorkbookReader(path)
    regions = {r.region_name or D.NO_REGION_SHEET for r in rows.select("region_name").distinct().collect()}
    assert set(book.sheet_parts) == regions | {D.WHOLE_CHAIN_SHEET}
    chain = read_xlsx(spark, path, rows.schema, sheet=D.WHOLE_CHAIN_SHEET)
    assert chain.count() == rows.count()


def test_report_rows_layout(spark, sf001):
    r = D.report_rows_layout(spark, sf001)
    assert r.columns == ["book", "part", "sheet_no", "sheet", "row_no", "cells"]
    rows = r.collect()
    by_sheet = {}
    for x in rows:
        by_sheet.setdefault((x.sheet_no, x.sheet), []).append(x)
    assert set(by_sheet) == {(1, "Summary"), (2, "Detail")}
    for (_, name), xs in by_sheet.items():
        nos = sorted(x.row_no for x in xs)
        assert nos == list(range(len(xs)))
        header = [x for x in xs if x.row_no == 0][0]
        expected = ["day", "region_name", "revenue"] if name == "Summary" else \
            ["day", "outlet_code", "revenue", "n_receipts"]
        assert [c.value for c in header.cells] == expected
    detail = sorted((x for x in by_sheet[(2, "Detail")] if x.row_no > 0), key=lambda x: x.row_no)
    keys = [(x.cells[0].value, x.cells[1].value) for x in detail]
    assert keys == sorted(keys)
    exp = duck(sf001, S.LINES_CTE + """
        SELECT count(*) FROM (SELECT DISTINCT CAST(sold_at AS DATE), outlet_id FROM counted
        WHERE sold_at >= TIMESTAMP '2025-03-03' AND sold_at < TIMESTAMP '2025-03-10')""").iloc[0, 0]
    assert len(detail) == exp


def test_outlet_workbook_burst(spark, sf001):
    out = tempfile.mkdtemp()
    m = D.outlet_workbook_burst(spark, sf001, out).collect()
    exp = duck(sf001, """
      WITH r AS (SELECT DISTINCT lower(trim(email)) AS book FROM recipients
                 WHERE active AND report_code = 'daily_outlet')
      SELECT count(*) FROM r""").iloc[0, 0]
    assert len({x.book for x in m}) == exp
    assert all(x.part == 1 for x in m)
    for x in m:
        assert os.path.exists(x.path)
        assert "@" in x.book and "/" not in os.path.basename(x.path)[:-5]


def test_burst_splits_parts(spark, sf001):
    out = tempfile.mkdtemp()
    m = D.outlet_workbook_burst(spark, sf001, out, max_rows=500).collect()
    by_book = {}
    for x in m:
        by_book.setdefault(x.book, []).append(x)
    for parts in by_book.values():
        nums = sorted(p.part for p in parts)
        assert nums == list(range(1, len(nums) + 1))
        assert all(p.n_rows <= 500 for p in parts)
        assert all(p.n_rows == 500 for p in sorted(parts, key=lambda p: p.part)[:-1])


def test_scheduled_run_is_repeatable(spark, sf001):
    out = tempfile.mkdtemp()
    a = sorted(tuple(r) for r in D.scheduled_report_run(spark, sf001, deliveries=out).collect())
    b = sorted(tuple(r) for r in D.scheduled_report_run(spark, sf001, deliveries=out).collect())
    assert a == b
    files = [f for f in os.listdir(os.path.join(out, "day-202503100000")) if f.endswith(".xlsx")]
    assert len(files) == len(a)


def test_every_part_of_a_delivered_table_is_read_back(spark):
    rows = spark.range(25).withColumn("name", F.concat(F.lit("n"), "id"))
    manifest = D.deliver(spark, [D.Sheet("all", rows, ["id"])], "parts", tempfile.mkdtemp(), max_rows=10)
    assert manifest.count() == 3
    assert sorted(tuple(r) for r in D.read_delivered(manifest, rows.schema, "all").collect()) == [(i, f"n{i}") for i in range(25)]


DUE_SCOPE_SQL = """
WITH r AS (SELECT * FROM recipients WHERE active AND cadence = 'day'),
s AS (
  SELECT r.recipient_id, o.outlet_id FROM r JOIN outlets o ON o.outlet_id = r.outlet_id
  UNION SELECT r.recipient_id, o.outlet_id FROM r JOIN outlets o ON o.region_name = r.region_name
    WHERE r.outlet_id IS NULL
  UNION SELECT r.recipient_id, o.outlet_id FROM r CROSS JOIN outlets o
    WHERE r.outlet_id IS NULL AND r.region_name IS NULL)
SELECT r.recipient_id, lower(trim(r.email)) AS book, count(s.outlet_id) AS n_outlets
FROM r LEFT JOIN s USING (recipient_id) GROUP BY 1, 2
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recipient_delivery_log(spark, request, which):
    folder = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="delivery-log-")
    log = {r.recipient_id: r for r in D.recipient_delivery_log(spark, folder, deliveries=out).collect()}
    exp = duck(folder, DUE_SCOPE_SQL)
    assert len(log) == len(exp) > 0
    run_dir = os.path.join(out, "day-202503100000")
    for e in exp.itertuples():
        r = log[e.recipient_id]
        assert r.n_outlets == e.n_outlets
        assert r.status == ("no outlet" if e.n_outlets == 0 else "delivered")
        if r.n_parts is not None:
            assert r.book == e.book
            assert r.bytes > 0 and r.n_parts >= 1
    # Bytes per book add up to the files of the run.
    books = {r.book: r.bytes for r in log.values() if r.bytes is not None}
    on_disk = sum(os.path.getsize(os.path.join(run_dir, f))
                  for f in os.listdir(run_dir) if f.endswith(".xlsx"))
    assert sum(books.values()) == on_disk


def test_delivery_log_marks_unresolved_subscriptions(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="delivery-log-input-")
    for t in ("receipt_lines", "outlets"):
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(
            os.path.join(folder, f"{t}.parquet"))
    rec = spark.read.parquet(os.path.join(sf0001, "recipients.parquet"))
    first = rec.where("active AND cadence = 'day'").orderBy("recipient_id").first()
    # Made-up subscriptions: an unknown outlet, a region without outlets, and
    # the unknown outlet again under an e-mail that also has a good subscription.
    extra = spark.createDataFrame([
        (900001, "nobody@example.test", 99999999, None),
        (900002, "nobody2@example.test", None, "No Such Region"),
        (900003, first.email.upper() + " ", 99999999, None),
    ], "recipient_id long, email string, outlet_id long, region_name string")
    extra = (extra.crossJoin(rec.where(F.col("recipient_id") == first.recipient_id)
                             .drop("recipient_id", "email", "outlet_id", "region_name"))
             .select(*rec.columns))
    rec.unionByName(extra).write.parquet(os.path.join(folder, "recipients.parquet"))
    out = tempfile.mkdtemp(prefix="delivery-log-")
    log = {r.recipient_id: r for r in D.recipient_delivery_log(spark, folder, deliveries=out).collect()}
    # An unknown outlet and an empty region each get a book with headers only.
    assert log[900001].status == "no outlet" and log[900001].n_outlets == 0
    assert log[900001].n_rows == 0
    assert log[900002].status == "no outlet" and log[900002].n_outlets == 0
    assert log[900002].n_parts == 1 and log[900002].n_rows == 0
    # The shared e-mail still receives its book.
    assert log[900003].status == "no outlet"
    assert log[900003].book == log[first.recipient_id].book
    assert log[900003].n_parts == log[first.recipient_id].n_parts >= 1
    assert log[first.recipient_id].status == "delivered"
