import os
import tempfile

import pytest

from ledgerloom.plans import delivery as D
from ledgerloom.plans import loyalty as L
from ledgerloom.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same


def test_return_scores_are_calibrated_and_rank_buyers(spark):
    rows = L.buyer_return_scores(spark, os.path.join(data_root(), "sf0.1")).collect()
    yes, no = [sorted(r["score"] for r in rows if r["returned"] == came) for came in (True, False)]
    assert min(len(yes), len(no)) >= 500 and len({r["buyer_id"] for r in rows}) == len(rows)
    assert abs(sum(yes + no) / len(rows) - len(yes) / len(rows)) < 0.1
    ranks = {}
    for place, score in enumerate(sorted(yes + no)):
        ranks.setdefault(score, []).append(place)
    middle = {score: sum(places) / len(places) for score, places in ranks.items()}
    right = (sum(middle[s] for s in yes) - len(yes) * (len(yes) - 1) / 2) / (len(yes) * len(no))
    assert right >= 0.75


def test_return_scores_of_small_tables(spark, odd):
    rows = L.buyer_return_scores(spark, odd).collect()
    assert rows and all(0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erasure(spark, request, which):
    folder = request.getfixturevalue(which)
    once, twice = tempfile.mkdtemp() + "/once", tempfile.mkdtemp() + "/twice"
    log = L.buyer_erasure(spark, folder, once)
    assert assert_same(log, folder, L.BUYER_ERASURE_SQL) > 0
    gone = {r["buyer_id"] for r in log.collect()}
    L.buyer_erasure(spark, once, twice)
    for name in ("buyers", "receipt_lines", "site_events"):
        first, again = read_table(spark, once, name), read_table(spark, twice, name)
        assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
        changed = read_table(spark, folder, name).exceptAll(first)
        assert {r["buyer_id"] for r in changed.select("buyer_id").distinct().collect()} <= gone
        assert first.count() == read_table(spark, folder, name).count()


def test_catchup_delivers_every_missed_book_once(spark, sf001):
    out = tempfile.mkdtemp()
    manifest = D.missed_runs_catchup(spark, sf001, deliveries=out)
    assert assert_same(manifest.drop("path"), sf001, D.MISSED_RUNS_CATCHUP_SQL) > 0
    paths = [r["path"] for r in manifest.collect()]
    count = lambda: sum(f.endswith(".xlsx") for _, _, files in os.walk(out) for f in files)
    assert len(set(paths)) == len(paths) == count() and all(map(os.path.exists, paths))
    again = D.missed_runs_catchup(spark, sf001, deliveries=out)
    assert again.count() == len(paths) == count()
