"""Physical plans keep the properties the jobs rely on at scale: filters
reach the Parquet scan, only needed columns are read, and per-key limits
run partially before the shuffle."""

import datetime as dt

from ledgerloom.plans import order_reports as R
from ledgerloom.plans import orders as O
from ledgerloom.plans import sales as S
from ledgerloom.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_slice_filter_reaches_scan(spark, sf001):
    p = plan(R.last_full_week_events(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ts#" in scan and ">= 2024-01-08" in scan and "< 2024-01-15" in scan


def test_projection_prunes_scan_columns(spark, sf001):
    p = plan(R.returned_line_net_prices(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "l_returnflag" in scan and "l_shipdate" not in scan and "l_tax" not in scan


def test_top_n_and_latest_limit_before_shuffle(spark, sf001):
    for df in (O.top_customers_per_nation(spark, sf001), O.latest_event_per_user(spark, sf001),
               S.top_products_per_outlet(spark, sf001)):
        p = plan(df)
        assert "WindowGroupLimit" in p and "Partial" in p, p


def test_counted_lines_dedupe_limits_per_key_before_shuffle(spark, sf001):
    p = plan(S.outlet_day_summary(spark, sf001))
    partial = [line for line in p.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert partial and "receipt_id" in partial[0]


def test_quality_profile_reads_each_column_by_itself(spark, sf001):
    from ledgerloom.plans.extracts import column_quality_profile

    plan = column_quality_profile(spark, sf001, ["buyers"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("Relation [buyer_id") >= 12
