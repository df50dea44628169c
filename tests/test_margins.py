import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.history import lookup_as_of
from ledgerloom.plans import margins as M
from ledgerloom.sinks import read_xlsx
from tests.oracle import assert_same

CASES = [
    (M.gross_margin_rows, M.GROSS_MARGIN_SQL),
    (M.supplier_sellout_rows, M.SUPPLIER_SELLOUT_SQL),
    (M.revenue_by_segment_at_sale, M.REVENUE_BY_SEGMENT_AT_SALE_SQL),
    (M.revenue_restatement_daily, M.REVENUE_RESTATEMENT_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_gross_margin_is_delivered(spark, odd):
    out = tempfile.mkdtemp()
    rows = M.gross_margin_report(spark, odd, out)
    book = [f for f in os.listdir(out) if f.endswith(".xlsx")]
    back = read_xlsx(spark, os.path.join(out, book[0]), rows.schema, sheet="gross margin")
    assert len(book) == 1 and back.exceptAll(rows).count() == 0 and back.count() == rows.count()


def test_each_supplier_gets_a_workbook_of_its_own_rows(spark, odd):
    out = tempfile.mkdtemp()
    rows = M.supplier_sellout_reports(spark, odd, out)
    files = sorted(os.listdir(out))
    M.supplier_sellout_reports(spark, odd, out)
    named = rows.where("supplier_name IS NOT NULL")
    assert sorted(os.listdir(out)) == files and len(files) == named.select("supplier_name").distinct().count() + 1
    back = read_xlsx(spark, out, "file string, " + ", ".join(f"{n} {t}" for n, t in rows.dtypes), "sell-out", file_name_column="file")
    assert back.select("file", "supplier_name").distinct().count() == len(files) - 1
    assert back.drop("file").exceptAll(named).count() == 0 and back.count() == named.count()


def test_lookup_takes_corrections_gaps_and_missing_keys(spark):
    day = lambda n: dt.date(2025, 1, n)
    prices = [(1, day(5), 1, "a"), (1, day(5), 2, "b"), (1, day(9), 1, "c"), (2, day(3), 1, "d"), (None, day(1), 1, "e")]
    history = spark.createDataFrame(prices, "k int, since date, entered int, v string")
    asked = [(1, day(4)), (1, day(5)), (1, day(8)), (1, day(9)), (1, day(9)), (2, day(1)), (3, day(7)), (None, day(7)), (2, None)]
    rows = spark.createDataFrame(asked, "k int, at date")
    got = lambda **kw: sorted(map(tuple, lookup_as_of(rows, history, "k", "at", "since", ["v"], ["entered"], **kw).collect()), key=str)
    want = [None, "b", "b", "c", "c", None, None, None, None]
    assert got() == sorted([(*a, v) for a, v in zip(asked, want)], key=str)
    want = ["b", "b", "b", "c", "c", "d", None, None, None]
    assert [r for r in got(earliest=True) if r[1]] == sorted([(*a, v) for a, v in zip(asked, want) if a[1]], key=str)


def test_lookup_deals_out_rows_without_a_key(spark):
    history = spark.createDataFrame([(1, dt.date(2025, 1, 1), "a")], "k int, since date, v string")
    rows = spark.range(2000).selectExpr("CAST(NULL AS BIGINT) AS k", "date_add(DATE '2025-01-01', CAST(id AS INT)) AS at")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookup_as_of(rows, history, "k", "at", "since", ["v"])
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 2000 and max(sizes) < 1000
