import pytest

from ledgerloom.plans import buyers as B
from ledgerloom.plans import extracts as X
from ledgerloom.plans import targets as T
from ledgerloom.plans import web as W
from tests.oracle import assert_same

CASES = [
    (B.monthly_active_buyers, B.MONTHLY_ACTIVE_BUYERS_SQL),
    (B.buyer_current_version, B.BUYER_CURRENT_VERSION_SQL),
    (B.buyer_email_duplicates, B.BUYER_EMAIL_DUPLICATES_SQL),
    (B.buyers_without_purchase, B.BUYERS_WITHOUT_PURCHASE_SQL),
    (B.buyer_longest_gap, B.BUYER_LONGEST_GAP_SQL),
    (B.rfm_scores, B.RFM_SCORES_SQL),
    (B.cohort_retention_monthly, B.COHORT_RETENTION_MONTHLY_SQL),
    (B.new_vs_returning_daily, B.NEW_VS_RETURNING_DAILY_SQL),
    (B.report_run_diff, B.REPORT_RUN_DIFF_SQL),
    (B.saved_sql_report, B.SAVED_SQL_REPORT_SQL),
    (W.hourly_event_counts, W.HOURLY_EVENT_COUNTS_SQL),
    (W.web_funnel_daily, W.WEB_FUNNEL_DAILY_SQL),
    (W.session_summary, W.SESSION_SUMMARY_SQL),
    (W.event_payload_flat, W.EVENT_PAYLOAD_FLAT_SQL),
    (W.event_ingest_lag, W.EVENT_INGEST_LAG_SQL),
    (X.extract_duplicate_audit, X.EXTRACT_DUPLICATE_AUDIT_SQL),
    (X.late_arrival_report, X.LATE_ARRIVAL_REPORT_SQL),
    (X.recipient_scope, X.RECIPIENT_SCOPE_SQL),
    (T.targets_clean, T.TARGETS_CLEAN_SQL),
    (T.targets_long, T.TARGETS_LONG_SQL),
    (T.plan_fact, T.MONTHLY_PLAN_FACT_REPORT_SQL),
    (T.plan_attainment_alerts, T.PLAN_ATTAINMENT_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejected_lines_daily(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(X.rejected_lines_daily(spark, folder), folder, X.REJECTED_LINES_DAILY_SQL)
