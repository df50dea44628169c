import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.joins import DuplicateKeyError, lookup
from ledgerloom.plans import order_reports as P
from tests.oracle import assert_same

CASES = [
    (P.returned_line_net_prices, P.RETURNED_LINE_NET_PRICES_SQL),
    (P.orders_with_customer_nation, P.ORDERS_WITH_CUSTOMER_NATION_SQL),
    (P.revenue_by_region_nation, P.REVENUE_BY_REGION_NATION_SQL),
    (P.priority_status_pivot, P.PRIORITY_STATUS_PIVOT_SQL),
    (P.priority_status_long, P.PRIORITY_STATUS_LONG_SQL),
    (P.region_week_over_week, P.REGION_WEEK_OVER_WEEK_SQL),
    (P.event_value_running, P.EVENT_VALUE_RUNNING_SQL),
    (P.last_full_week_events, P.LAST_FULL_WEEK_EVENTS_SQL),
    (P.customer_totals_diff, P.CUSTOMER_TOTALS_DIFF_SQL),
    (P.orders_new_year_calendar, P.ORDERS_NEW_YEAR_CALENDAR_SQL),
    (P.orders_two_year_extracts, P.ORDERS_TWO_YEAR_EXTRACTS_SQL),
    (P.segment_revenue_saved_sql, P.SEGMENT_REVENUE_SAVED_SQL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(job(spark, folder), folder, sql)
    assert n > 0


def test_pivot_and_long_form_agree(spark, sf001):
    wide = P.priority_status_pivot(spark, sf001).collect()
    long = P.priority_status_long(spark, sf001).collect()
    assert sum(r.n_orders for r in long) == sum(
        (r.n_finished or 0) + (r.n_open or 0) + (r.n_partial or 0) for r in wide) == 15000


def test_subtotal_levels_add_up(spark, sf001):
    rows = P.revenue_by_region_nation(spark, sf001).collect()
    total = [r for r in rows if r.level == 2]
    assert len(total) == 1 and total[0].n_orders == 15000
    assert sum(r.n_orders for r in rows if r.level == 1) == 15000
    assert sum(r.n_orders for r in rows if r.level == 0) == 15000


def test_diff_labels_cover_both_runs(spark, sf001):
    d = P.customer_totals_diff(spark, sf001)
    labels = {r.status for r in d.select("status").distinct().collect()}
    assert labels <= {"added", "removed", "changed", "unchanged"}
    assert d.where(F.col("status") == "added").where(F.col("old_total").isNotNull()).count() == 0
    assert d.groupBy("o_custkey").count().where("count > 1").count() == 0


def test_lookup_stops_on_repeated_nation(spark, sf001):
    orders = spark.range(3).withColumnRenamed("id", "c_nationkey")
    # Made-up dimension with a repeated key.
    dim = spark.createDataFrame([(0, "A"), (0, "B"), (1, "C")], "c_nationkey long, n_name string")
    with pytest.raises(DuplicateKeyError):
        lookup(orders, dim, "c_nationkey", ["n_name"], table="nation")


def test_new_year_calendar_crosses_years(spark, sf001):
    rows = P.orders_new_year_calendar(spark, sf001).collect()
    # Some late-December days belong to the next ISO year, some early-January
    # days to the previous one.
    assert any(r.o_orderdate.month == 12 and r.iso_year == r.o_orderdate.year + 1 for r in rows)
    assert any(r.o_orderdate.month == 1 and r.iso_year == r.o_orderdate.year - 1 for r in rows)
