import pytest

from ledgerloom.plans import orders as P
from tests.oracle import assert_same

CASES = [
    (P.weekly_revenue_rows, P.WEEKLY_REVENUE_BY_REGION_SQL),
    (P.top_customers_per_nation, P.TOP_CUSTOMERS_PER_NATION_SQL),
    (P.nation_share_of_region, P.NATION_SHARE_OF_REGION_SQL),
    (P.customer_order_gap, P.CUSTOMER_ORDER_GAP_SQL),
    (P.orders_without_lines, P.ORDERS_WITHOUT_LINES_SQL),
    (P.lineitem_flag_summary, P.LINEITEM_FLAG_SUMMARY_SQL),
    (P.latest_event_per_user, P.LATEST_EVENT_PER_USER_SQL),
    (P.events_hourly_filled, P.EVENTS_HOURLY_FILLED_SQL),
    (P.events_props_flat, P.EVENTS_PROPS_FLAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_weekly_revenue_totals(spark, sf001):
    rows = P.weekly_revenue_rows(spark, sf001).collect()
    assert len(rows) == 1721
    assert sum(r.n_orders for r in rows) == 15000
    assert round(sum(r.revenue for r in rows), 2) == 3758439620.06


def test_orders_without_lines_count(spark, sf001):
    assert P.orders_without_lines(spark, sf001).count() == 257
