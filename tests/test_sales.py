import pytest

from ledgerloom.plans import sales as P
from tests.oracle import assert_same

CASES = [
    (P.outlet_day_summary, P.OUTLET_DAY_SUMMARY_SQL),
    (P.daily_outlet_rows, P.DAILY_OUTLET_REPORT_SQL),
    (P.basket_metrics_daily, P.BASKET_METRICS_DAILY_SQL),
    (P.payment_mix_daily, P.PAYMENT_MIX_DAILY_SQL),
    (P.category_weekday_pivot, P.CATEGORY_WEEKDAY_PIVOT_SQL),
    (P.revenue_rollup_region_city, P.REVENUE_ROLLUP_REGION_CITY_SQL),
    (P.outlet_share_of_region, P.OUTLET_SHARE_OF_REGION_SQL),
    (P.top_products_per_outlet, P.TOP_PRODUCTS_PER_OUTLET_SQL),
    (P.abc_product_classes, P.ABC_PRODUCT_CLASSES_SQL),
    (P.category_week_over_week, P.CATEGORY_WEEK_OVER_WEEK_SQL),
    (P.running_outlet_revenue, P.RUNNING_OUTLET_REVENUE_SQL),
    (P.outlet_monthly_rank, P.OUTLET_MONTHLY_RANK_SQL),
    (P.year_over_year_outlet, P.YEAR_OVER_YEAR_OUTLET_SQL),
    (P.like_for_like_growth, P.LIKE_FOR_LIKE_GROWTH_SQL),
    (P.hour_of_day_profile, P.HOUR_OF_DAY_PROFILE_SQL),
    (P.hourly_revenue_filled, P.HOURLY_REVENUE_FILLED_SQL),
    (P.return_rate_by_product, P.RETURN_RATE_BY_PRODUCT_SQL),
    (P.discount_depth_report, P.DISCOUNT_DEPTH_REPORT_SQL),
    (P.price_deviation_lines, P.PRICE_DEVIATION_LINES_SQL),
    (P.product_pair_support, P.PRODUCT_PAIR_SUPPORT_SQL),
    (P.return_lines_net, P.RETURN_LINES_NET_SQL),
    (P.last_full_week_lines, P.LAST_FULL_WEEK_LINES_SQL),
    (P.lines_with_dimensions, P.LINES_WITH_DIMENSIONS_SQL),
    (P.products_never_sold, P.PRODUCTS_NEVER_SOLD_SQL),
    (P.stale_outlets, P.STALE_OUTLETS_SQL),
    (P.revenue_anomaly_hours, P.REVENUE_ANOMALY_HOURS_SQL),
    (P.receipt_calendar, P.RECEIPT_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_category_share_monthly(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(P.category_share_monthly(spark, folder), folder, P.CATEGORY_SHARE_MONTHLY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_promo_uplift_weekly(spark, request, which):
    folder = request.getfixturevalue(which)
    n = assert_same(P.promo_uplift_weekly(spark, folder), folder, P.PROMO_UPLIFT_WEEKLY_SQL)
    assert n > 0
