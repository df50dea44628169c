import os
import tempfile

import pytest

from ledgerloom.plans import journal as J
from ledgerloom.plans import pricing as P
from ledgerloom.tables import read_table
from tests.oracle import assert_same

CASES = [
    (P.change_factor_rows, P.REVENUE_CHANGE_FACTORS_SQL),
    (P.price_elasticity, P.PRICE_ELASTICITY_SQL),
    (J.accounting_journal, J.ACCOUNTING_JOURNAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), folder, sql) >= (which == "sf001")


def test_journal_grows_by_new_days_only(spark, sf0001):
    folder, target = tempfile.mkdtemp(), tempfile.mkdtemp() + "/journal"
    lines = read_table(spark, sf0001, "receipt_lines")
    read_table(spark, sf0001, "products").write.parquet(f"{folder}/products.parquet")
    days = lambda: {d: sorted(os.listdir(f"{target}/{d}")) for d in os.listdir(target) if d.startswith("posting_day=")}
    lines.where("extracted_at < '2025-01-01'").write.parquet(f"{folder}/receipt_lines.parquet")
    J.accounting_journal(spark, folder, target)
    first = days()
    lines.where("extracted_at >= '2025-01-01'").write.mode("append").parquet(f"{folder}/receipt_lines.parquet")
    rows = J.accounting_journal(spark, folder, target)
    second = days()
    assert first and {d: second[d] for d in first} == first and len(second) > len(first)
    J.accounting_journal(spark, folder, target)
    assert days() == second
    assert assert_same(rows, sf0001, J.ACCOUNTING_JOURNAL_SQL) > 0


def test_lines_under_a_stored_day_are_reported(spark, sf0001):
    folder, target = tempfile.mkdtemp(), tempfile.mkdtemp() + "/journal"
    lines = read_table(spark, sf0001, "receipt_lines")
    read_table(spark, sf0001, "products").write.parquet(f"{folder}/products.parquet")
    lines.where("receipt_id % 2 = 0").write.parquet(f"{folder}/receipt_lines.parquet")
    J.accounting_journal(spark, folder, target)
    lines.where("receipt_id % 2 = 1").write.mode("append").parquet(f"{folder}/receipt_lines.parquet")
    with pytest.raises(J.JournalMismatch):
        J.accounting_journal(spark, folder, target)
