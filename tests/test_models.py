"""Queries without a fixed result: checked against brute-force versions,
stated error bounds, or held-out accuracy."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import buyers as B
from ledgerloom.plans import extracts as X
from ledgerloom.plans import forecast as FC
from ledgerloom.plans import sales as S
from tests.oracle import duck

COUNTED = S.LINES_CTE


def test_forecast_matches_brute_force(spark, sf001):
    fc = {(r.outlet_id, r.category, r.week_start): r
          for r in FC.weekly_revenue_forecast(spark, sf001).collect()}
    weekly = duck(sf001, COUNTED + """
        SELECT outlet_id, p.category, CAST(date_trunc('week', sold_at) AS DATE) AS w,
               coalesce(sum(amount), 0) AS rev
        FROM counted c LEFT JOIN products p USING (product_id) GROUP BY 1, 2, 3""")
    series = defaultdict(dict)
    for r in weekly.itertuples():
        series[(r.outlet_id, r.category)][r.w.date() if hasattr(r.w, "date") else r.w] = float(r.rev)
    first = dt.date(2025, 12, 29)
    assert len(fc) == 4 * len(series)
    chain = defaultdict(lambda: defaultdict(float))
    for (_, category), ys in series.items():
        for week, revenue in ys.items():
            chain[category][(first - week).days // 7] += revenue
    for key, ys in list(series.items())[:200]:
        def y(weeks_back):
            return ys.get(first - dt.timedelta(weeks=weeks_back), 0.0)
        whole = chain[key[1]]
        recent = sum(y(k) for k in range(1, 9))
        before = sum(whole.get(k, 0.0) for k in range(53, 61)) / 8
        for h in range(1, 5):
            same_week = whole.get(52 - h + 1, 0.0)
            season = same_week / before if max(whole) >= 60 and before > 0 and same_week > 0 else 1
            exp = recent / 8 * season
            got = fc[(key[0], key[1], first + dt.timedelta(weeks=h - 1))]
            assert math.isclose(float(got.forecast), round(max(exp, 0.0), 2), abs_tol=0.011), (key, h)


def test_forecast_held_out_accuracy(spark, sf001):
    acc = FC.forecast_accuracy(spark, sf001).first()
    assert 0 <= acc.wape < acc.baseline_wape


HOLDOUT_SQL = COUNTED + """
, c AS (SELECT k.*, p.category, o.region_name FROM counted k
        LEFT JOIN products p ON p.product_id = k.product_id
        LEFT JOIN outlets o ON o.outlet_id = k.outlet_id),
series AS (SELECT DISTINCT outlet_id, category, region_name FROM c
           WHERE sold_at < TIMESTAMP '2025-12-01'),
weeks AS (SELECT unnest([DATE '2025-12-01', DATE '2025-12-08', DATE '2025-12-15',
                         DATE '2025-12-22']) AS week_start),
act AS (SELECT outlet_id, category, CAST(date_trunc('week', sold_at) AS DATE) AS week_start,
               CAST(CAST(sum(amount) AS DECIMAL(18,2)) AS DOUBLE) AS revenue
        FROM c WHERE sold_at >= TIMESTAMP '2025-11-24' AND sold_at < TIMESTAMP '2025-12-29'
        GROUP BY 1, 2, 3),
grid AS (SELECT s.*, w.week_start, coalesce(a.revenue, 0) AS actual,
                coalesce(b.revenue, 0) AS baseline
         FROM series s CROSS JOIN weeks w
         LEFT JOIN act a ON a.outlet_id = s.outlet_id AND a.category IS NOT DISTINCT FROM s.category
           AND a.week_start = w.week_start
         LEFT JOIN act b ON b.outlet_id = s.outlet_id AND b.category IS NOT DISTINCT FROM s.category
           AND b.week_start = DATE '2025-11-24')
SELECT region_name, category, count(DISTINCT outlet_id) AS n_outlets, sum(abs(actual)) AS actual_abs,
       sum(abs(baseline - actual)) AS baseline_abs_error
FROM grid GROUP BY 1, 2
"""


def test_forecast_accuracy_weekly_against_brute_force(spark, sf001):
    got = FC.forecast_accuracy_weekly(spark, sf001)
    rows = got.collect()
    exp = {(r.region_name, r.category): r for r in duck(sf001, HOLDOUT_SQL).itertuples()}
    assert len(rows) == len(exp) > 0
    for r in rows:
        e = exp[(r.region_name, r.category)]
        assert r.n_outlets == e.n_outlets
        assert math.isclose(r.actual_abs, e.actual_abs, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.baseline_abs_error, e.baseline_abs_error, rel_tol=1e-9, abs_tol=1e-6)
    # The groups add up to the chain-wide figures.
    acc = FC.forecast_accuracy(spark, sf001).first()
    assert math.isclose(sum(r.abs_error for r in rows) / sum(r.actual_abs for r in rows), acc.wape,
                        rel_tol=1e-9)
    assert math.isclose(sum(r.baseline_abs_error for r in rows) / sum(r.actual_abs for r in rows),
                        acc.baseline_wape, rel_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_daily_buyers_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.outlet_id, r.day): r.n_buyers_est for r in S.approx_daily_buyers(spark, folder).collect()}
    exact = duck(folder, COUNTED + """
        SELECT outlet_id, CAST(sold_at AS DATE) AS day, count(DISTINCT buyer_id) AS n FROM counted GROUP BY 1, 2""")
    assert len(got) == len(exact)
    close = 0
    for r in exact.itertuples():
        est = got[(r.outlet_id, r.day.date())]
        assert abs(est - r.n) <= 0.10 * r.n
        close += abs(est - r.n) <= 0.05 * r.n
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.outlet_id: r for r in S.approx_receipt_value_quantiles(spark, folder).collect()}
    vals = duck(folder, COUNTED + """
        SELECT outlet_id, receipt_id, sum(amount) AS v FROM counted
        WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01'
        GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL""")
    per = defaultdict(list)
    for r in vals.itertuples():
        per[r.outlet_id].append(float(r.v))
    assert set(per) == set(got)
    for o, vs in per.items():
        n = len(vs)
        assert got[o].n_receipts == n
        for q, v in ((0.5, got[o].p50), (0.9, got[o].p90), (0.99, got[o].p99)):
            v = float(v)
            assert v in vs
            below = sum(x < v for x in vs) / n
            at_or_below = sum(x <= v for x in vs) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (o, q)


def test_frequent_products_bounds(spark, sf001):
    got = {(r.month, r.product_id): r.n_lines_est for r in S.frequent_products(spark, sf001).collect()}
    exact = duck(sf001, COUNTED + """
        , m AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, product_id, count(*) AS n
                FROM counted GROUP BY 1, 2)
        SELECT month, product_id, n, n / sum(n) OVER (PARTITION BY month) AS share,
               sum(n) OVER (PARTITION BY month) AS tot FROM m""")
    for r in exact.itertuples():
        key = (r.month.date(), r.product_id)
        if r.share >= 0.012:
            assert key in got
        if r.share < 0.008:
            assert key not in got
        if key in got:
            assert abs(got[key] - r.n) <= 0.001 * r.tot


def test_stratified_sample_bounds_and_repeatable(spark, sf001):
    s1 = S.stratified_audit_sample(spark, sf001)
    rows = s1.collect()
    assert len({(r.receipt_id, r.line_no) for r in rows}) == len(rows)
    again = sorted(tuple(r) for r in S.stratified_audit_sample(spark, sf001).collect())
    assert again == sorted(tuple(r) for r in rows)
    other = S.stratified_audit_sample(spark, sf001, seed=7).collect()
    assert sorted(tuple(r) for r in other) != again
    counts = duck(sf001, COUNTED + "SELECT outlet_id, count(*) AS n FROM counted GROUP BY 1")
    got = defaultdict(int)
    for r in rows:
        got[r.outlet_id] += 1
    for r in counts.itertuples():
        m = 0.01 * r.n
        assert m - 4 * math.sqrt(m) <= got[r.outlet_id] <= m + 4 * math.sqrt(m)


def union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_identity_components_equal_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.buyer_id: (r.person_id, r.n_members)
           for r in B.buyer_identity_components(spark, folder).collect()}
    cur = duck(folder, B.BUYERS_CTE + """
        SELECT buyer_id, lower(trim(email)) AS e, regexp_replace(phone, '[^0-9]', '', 'g') AS p,
               regexp_replace(card_no, '[^0-9]', '', 'g') AS c FROM cur_buyers""")
    keys = defaultdict(list)
    for r in cur.itertuples():
        p = r.p if isinstance(r.p, str) else ""
        if len(p) == 11 and p[0] == "8":
            p = "7" + p[1:]
        elif len(p) == 10:
            p = "7" + p
        elif len(p) != 11:
            p = ""
        for k in (("e", r.e), ("p", p), ("c", r.c)):
            if isinstance(k[1], str) and k[1] != "":
                keys[k].append(r.buyer_id)
    pairs = [(ids[0], x) for ids in keys.values() for x in ids[1:]]
    exp = union_find_groups(pairs, list(cur.buyer_id))
    assert got == exp


def test_column_profile_brute_force(spark, odd):
    prof = {(r.table_name, r.column_name): r for r in X.column_quality_profile(spark, odd).collect()}
    import pyarrow.parquet as pq
    for t in X.PROFILED_TABLES:
        tab = pq.read_table(f"{odd}/{t}.parquet").to_pandas()
        for c in tab.columns:
            r = prof[(t, c)]
            col = tab[c]
            assert r.n_rows == len(tab)
            assert r.n_null == int(col.isna().sum()), (t, c)
            assert r.n_distinct == col.dropna().astype(str).nunique() or \
                r.n_distinct == col.dropna().nunique(), (t, c)
            if col.dtype == object and all(isinstance(v, str) for v in col.dropna()):
                assert r.n_blank == int(col.dropna().str.strip().eq("").sum()), (t, c)


def test_buyer_segments_cover_every_buyer(spark, sf001):
    seg = B.buyer_segments(spark, sf001)
    rows = seg.collect()
    assert len({r.buyer_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(5)) and len({r.cluster for r in rows}) > 1
    again = {r.buyer_id: r.cluster for r in B.buyer_segments(spark, sf001).collect()}
    assert again == {r.buyer_id: r.cluster for r in rows}
