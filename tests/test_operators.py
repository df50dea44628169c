"""Edge cases of the column functions and operators, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from ledgerloom.functions import (
    event_name, iso_week, iso_year, parse_local_number, payment_method, phone_key,
    wall_to_instant, week_start, weekday_iso,
)
from ledgerloom.operators import (
    DuplicateKeyError, clean_columns, fill_periods, flatten_json, latest_per_key, lookup,
    add_calendar, match_rows, number_rows, period_change, period_summary, report_diff, run_sql, slice_period, subtotals,
    top_n,
)
from ledgerloom.sources import append_extracts


def test_phone_spellings_share_one_key(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame([("+7 (000) 123-45-67",), ("+70001234567",), ("80001234567",),
                                ("8 000 123 45 67",), ("0001234567",), ("123",), (None,)], "p string")
    got = [r[0] for r in df.select(phone_key("p")).collect()]
    assert got == ["70001234567"] * 5 + [None, None]


def test_local_numbers(spark):
    cells = ["1 234 567,50", "1 234,5", "1 234", "1234567.5", "2 195 396 ₽", "1234567",
             "", "   ", "-", "n/a", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    v, failed = parse_local_number("c")
    got = [(r[0], r[1]) for r in df.select(v, failed).collect()]
    assert [g[0] for g in got] == [Decimal("1234567.50"), Decimal("1234.50"), Decimal("1234.00"),
                                   Decimal("1234567.50"), Decimal("2195396.00"), Decimal("1234567.00"),
                                   None, None, None, None, None]
    assert [g[1] for g in got] == [False] * 9 + [True, False]


def test_clean_columns_lists_failures_in_column_order(spark):
    df = spark.createDataFrame([("x", "1,5", "bad"), ("y", "oops", "2")], "k string, a string, b string")
    out = clean_columns(df, {"a": parse_local_number("a"), "b": parse_local_number("b")}, order=["a", "b"])
    got = {r.k: (r.a, r.b, r.failed) for r in out.collect()}
    assert got == {"x": (Decimal("1.50"), None, ["b"]), "y": (None, Decimal("2.00"), ["a"])}


def test_event_names_and_payments(spark):
    df = spark.createDataFrame([("PageView", " cash"), ("ADD_TO_CART", "CARD"), ("search ", None),
                                ("Foo_Bar", "")], "e string, p string")
    got = [tuple(r) for r in df.select(event_name("e"), payment_method("p")).collect()]
    assert got == [("page_view", "cash"), ("add_to_cart", "card"), ("search", "unknown"),
                   ("foo_bar", "unknown")]


def test_calendar_edges(spark):
    ts = [dt.datetime(2024, 3, 10, 23, 59, 59, 999999), dt.datetime(2024, 3, 11), dt.datetime(2024, 2, 29, 12),
          dt.datetime(2024, 12, 30), dt.datetime(2021, 1, 3)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [tuple(r) for r in df.select(week_start("t"), iso_week("t"), iso_year("t"), weekday_iso("t")).collect()]
    assert got == [(dt.date(2024, 3, 4), 10, 2024, 7), (dt.date(2024, 3, 11), 11, 2024, 1),
                   (dt.date(2024, 2, 26), 9, 2024, 4), (dt.date(2024, 12, 30), 1, 2025, 1),
                   (dt.date(2020, 12, 28), 53, 2020, 7)]


def test_wall_clock_in_outlet_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 12, 0, 0, 250000), "Europe/Moscow"),
                                (dt.datetime(2024, 3, 10, 12), "Asia/Yekaterinburg")],
                               "t timestamp_ntz, tz string")
    got = [r[0] for r in df.select(F.unix_micros(wall_to_instant("t", "tz"))).collect()]
    base = int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 9 * 3_600_000_000 + 250000, base + 7 * 3_600_000_000]


def test_slice_period_is_half_open(spark):
    rows = [(dt.datetime(2025, 3, 3),), (dt.datetime(2025, 3, 9, 23, 59, 59, 999999),),
            (dt.datetime(2025, 3, 10),), (dt.datetime(2025, 3, 2, 23, 59),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    out = slice_period(df, "t", "week", dt.datetime(2025, 3, 12, 14, 30)).collect()
    assert sorted(r.t for r in out) == [dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 9, 23, 59, 59, 999999)]
    plan = slice_period(df, "t", "week", dt.datetime(2025, 3, 12, 14, 30))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "2025-03-03" in plan


def test_pushdown_reaches_parquet(spark, sf001):
    from ledgerloom.plans.sales import last_full_week_lines
    plan = last_full_week_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(sold_at" in plan


def test_period_change_needs_adjacent_period(spark):
    rows = [("a", dt.date(2024, 1, 1), Decimal("10")), ("a", dt.date(2024, 1, 8), Decimal("0")),
            ("a", dt.date(2024, 1, 15), Decimal("5")), ("a", dt.date(2024, 1, 29), Decimal("7"))]
    df = spark.createDataFrame(rows, "g string, w date, v decimal(18,2)")
    out = {r.w: (r.prev_value, r.pct_change) for r in
           period_change(df, ["g"], "w", "v", 7).collect()}
    assert out[dt.date(2024, 1, 1)] == (None, None)
    assert out[dt.date(2024, 1, 8)] == (Decimal("10.00"), -1.0)
    assert out[dt.date(2024, 1, 15)] == (Decimal("0.00"), None)
    assert out[dt.date(2024, 1, 29)] == (None, None)


def test_period_change_between_hours(spark):
    hours = [dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 0), dt.datetime(2024, 1, 2, 2)]
    df = spark.createDataFrame([("a", h, i + 1) for i, h in enumerate(hours)], "g string, h timestamp_ntz, v int")
    out = period_change(df, ["g"], "h", "v", dt.timedelta(hours=1)).orderBy("h").collect()
    assert [r.prev_value for r in out] == [None, 1, None]


def test_calendar_follows_the_wall_clock_of_a_zone(spark):
    times = [(dt.datetime(2024, 3, 31, 22, 30),), (dt.datetime(2024, 1, 7, 22, 30),), (None,)]
    df = spark.createDataFrame(times, "t timestamp_ntz")
    out = {r.t: (r.day, r.hour, r.weekday) for r in add_calendar(df, "t", zone="Europe/Berlin", hour=True).collect()}
    assert out[times[0][0]] == (dt.date(2024, 4, 1), 0, 1)  # summer time
    assert out[times[1][0]] == (dt.date(2024, 1, 7), 23, 7)
    assert out[None] == (None, None, None)


def test_subtotals_of_listed_key_sets(spark):
    df = spark.createDataFrame([("r1", "c1", 1), ("r1", "c2", 2), ("r2", "c1", 4)], "r string, c string, v int")
    out = subtotals(df, ["r", "c"], {"v": F.sum("v")}, sets=[["r"], ["c"], []]).collect()
    assert {(x.level, x.r, x.c, x.v) for x in out} == {
        (1, "r1", None, 3), (1, "r2", None, 4), (2, None, "c1", 5), (2, None, "c2", 2), (3, None, None, 7)}


def test_lookup_keeps_unmatched_and_rejects_repeated_keys(spark):
    fact = spark.createDataFrame([(1, "k1"), (2, None), (3, "zz")], "id int, key string")
    dim = spark.createDataFrame([("k1", "one"), ("k2", "two")], "key string, label string")
    got = sorted(tuple(r) for r in lookup(fact, dim, "key", ["label"]).select("id", "label").collect())
    assert got == [(1, "one"), (2, None), (3, None)]
    bad = dim.unionByName(spark.createDataFrame([("k1", "uno")], "key string, label string"))
    with pytest.raises(DuplicateKeyError, match="table labels"):
        lookup(fact, bad, "key", ["label"], table="labels")


def test_match_rows_never_duplicates(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    b = spark.createDataFrame([(1,), (1,), (1,), (3,)], "k int")
    assert sorted(r.k for r in match_rows(a, b, "k").collect()) == [1, 3]
    assert [r.k for r in match_rows(a, b, "k", matched=False).collect()] == [2]


def test_subtotals_levels_and_additivity(spark):
    rows = [("r1", "c1", 1), ("r1", None, 2), (None, None, 4), ("r2", "c3", 8)]
    df = spark.createDataFrame(rows, "r string, c string, v int")
    out = subtotals(df, ["r", "c"], {"v": F.sum("v")}).collect()
    levels = {(x.level, x.r, x.c): x.v for x in out}
    assert levels[(0, "r1", None)] == 2 and levels[(1, "r1", None)] == 3
    assert levels[(0, None, None)] == 4 and levels[(1, None, None)] == 4
    assert levels[(2, None, None)] == 15
    assert sum(v for (lvl, _, _), v in levels.items() if lvl == 0) == levels[(2, None, None)]


def test_top_n_ties(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("b", 4, 1)], "g string, id int, v int")
    plain = top_n(df, [F.col("v").desc(), F.col("id").asc()], 1, by=["g"]).collect()
    assert sorted((r.g, r.id) for r in plain) == [("a", 1), ("b", 4)]
    tied = top_n(df, [F.col("v").desc()], 1, by=["g"], ties=True).collect()
    assert sorted((r.g, r.id) for r in tied) == [("a", 1), ("a", 2), ("b", 4)]


def test_number_rows_matches_row_number_on_a_hot_key(spark):
    # One key holds a third of the rows; a null key forms its own group.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"k{i % 50}", i % 13, i) for i in range(6000)] \
        + [(None, i, i) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    got = number_rows(df, ["k"], [F.col("v").asc(), F.col("id").asc()], name="n",
                      running={"cum": "v"})
    w = Window.partitionBy("k").orderBy("v", "id")
    exp = df.select("k", "v", "id", F.row_number().over(w).cast("long").alias("n"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


def test_report_diff_labels(spark):
    old = spark.createDataFrame([(1, Decimal("5")), (2, None), (3, Decimal("1"))], "k int, v decimal(18,2)")
    new = spark.createDataFrame([(2, None), (3, Decimal("2")), (4, Decimal("9"))], "k int, v decimal(18,2)")
    got = {r.k: r.status for r in report_diff(old, new, ["k"], "v").collect()}
    assert got == {1: "removed", 2: "unchanged", 3: "changed", 4: "added"}


def test_fill_periods_adds_zero_rows(spark):
    data = spark.createDataFrame([(1, dt.datetime(2025, 3, 10, 1), 5)], "o int, h timestamp_ntz, n int")
    keys = spark.createDataFrame([(1,), (2,)], "o int")
    out = fill_periods(data, keys, "h", dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 10, 3), "hour",
                       {"n": 0})
    got = sorted((r.o, r.h.hour, r.n) for r in out.collect())
    assert got == [(1, 0, 0), (1, 1, 5), (1, 2, 0), (2, 0, 0), (2, 1, 0), (2, 2, 0)]


def test_append_extracts_by_name(spark):
    a = spark.createDataFrame([(1, "x", "p")], "id int, t string, promo string")
    b = spark.createDataFrame([("y", 2)], "t string, id int")
    got = sorted(tuple(r) for r in append_extracts([a, b]).collect())
    assert got == [(1, "x", "p"), (2, "y", None)]


def test_run_sql_binds_values(spark):
    df = spark.createDataFrame([("o'brien", 1), ("x", 2)], "name string, v int")
    out = run_sql(spark, "SELECT sum(v) AS s FROM t WHERE name = :n", {"t": df}, {"n": "o'brien"})
    assert out.first().s == 1


def test_latest_per_key_and_ties(spark):
    df = spark.createDataFrame([Row(k=1, t=1, x="a"), Row(k=1, t=2, x="b"), Row(k=1, t=2, x="b"),
                                Row(k=2, t=5, x="c")])
    assert sorted((r.k, r.x) for r in latest_per_key(df, ["k"], ["t"]).collect()) == [(1, "b"), (2, "c")]


def test_flatten_json_odd_payloads(spark):
    # Made-up payloads: items, an empty list, no list, broken text.
    rows = [(1, '{"items": [{"product_id": 7, "qty": 2}, {"product_id": "x", "qty": 1}]}'),
            (2, '{"items": []}'), (3, '{"total": "1.00"}'), (4, '{"items": {"product_id": 7}}'),
            (5, '{"items": [null, 5, {"product_id": 8, "qty": 3}]}')]
    df = spark.createDataFrame(rows, "id int, p string")
    out = flatten_json(df, "p", "$.items",
                       {"product_id": ("product_id", "bigint"), "qty": ("qty", "int")})
    got = sorted((r.id, r.item_no, r.product_id, r.qty) for r in out.collect())
    assert got == [(1, 1, 7, 2), (1, 2, None, 1), (2, None, None, None), (3, None, None, None), (4, None, None, None),
                   (5, 1, None, None), (5, 2, None, None), (5, 3, 8, 3)]


def test_connected_groups_equal_union_find(spark):
    from ledgerloom.operators import connected_groups

    # Made-up links: a chain of 12 nodes joined pairwise by keys (many rounds),
    # a hot key shared by 200 nodes, two nodes without keys and a lone pair.
    links = [(i, f"chain{i}") for i in range(12)] + [(i + 1, f"chain{i}") for i in range(11)]
    links += [(100 + i, "hot") for i in range(200)] + [(150, "bridge"), (7, "bridge")]
    links += [(500, None), (501, None), (600, "pair"), (601, "pair")]
    df = spark.createDataFrame(links, "node long, key string")
    got = {r.node: r.group for r in connected_groups(df).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        find(n)
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    exp = {n: min(ms) for ms in groups.values() for n in ms}
    assert got == exp
    assert got[299] == 0 and got[500] == 500 and got[601] == 600


def test_long_chains_and_stars_resolve(spark):
    from ledgerloom.operators.graph import connected_components

    chain = [(i + 1, i) for i in range(1500)]
    star = [(5000, 5001 + i) for i in range(300)]
    odd = [(9000, 9000), (None, 3), (9100, 9101), (9101, 9100), (9100, 9101)]
    edges = spark.createDataFrame(chain[::2] + star + odd + chain[1::2], "a bigint, b bigint")
    got = {r["node"]: r["group"] for r in connected_components(edges).collect()}
    assert {got[i] for i in range(1501)} == {0} and {got[5000 + i] for i in range(301)} == {5000}
    assert got[9000] == 9000 and got[9101] == 9100 and len(got) == 1501 + 301 + 3


def test_json_valid_takes_exactly_one_value(spark):
    from ledgerloom.operators.clean import json_valid

    good = ["5", '"abc"', "true", "null", '{"a":1}', '{"a":1,"a":2}', " [1, 2] "]
    bad = ['{"a":1} junk', "{", "", "1,2", "1] junk", '{"a":1', "[1,2", None]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r[0] for r in df.select(json_valid("v")).collect()] == [True] * len(good) + [False] * len(bad)


def test_top_n_keeps_ties_without_groups(spark):
    df = spark.createDataFrame([(i, i // 3) for i in range(12)], "id int, v int")
    assert [r["id"] for r in top_n(df, ["v"], 4, ties=True).orderBy("id").collect()] == [0, 1, 2, 3, 4, 5]


def test_fill_periods_keeps_null_keys(spark):
    from ledgerloom.operators.periods import fill_periods

    df = spark.createDataFrame([(None, dt.date(2025, 3, 1), 7)], "k string, day date, n int")
    out = fill_periods(df, df.select("k").distinct(), "day", dt.date(2025, 3, 1), dt.date(2025, 3, 3), "day", {"n": 0})
    assert sorted(map(tuple, out.collect()), key=str) == [(None, dt.date(2025, 3, 1), 7), (None, dt.date(2025, 3, 2), 0)]


def test_tables_on_a_store_named_by_uri(spark, tmp_path):
    from ledgerloom.operators.merge import mark_committed, merge_latest, pending, read_table_at

    target = f"file:{tmp_path}/lines"
    rows = spark.createDataFrame([(i, b, i % 2) for i in range(20) for b in (1, 2, 3)], "id int, batch int, part int")
    for batch in (3, 1, 2, 1):  # in any order, one of them twice
        todo = pending(rows.where(F.col("batch") == batch), target, "batch")
        merge_latest(todo, target, ["id"], ["batch"], "part")
        mark_committed(todo, target, "batch")
    assert pending(rows, target, "batch").isEmpty()
    assert {(r["id"], r["batch"]) for r in read_table_at(rows.schema, spark, target).collect()} == {(i, 3) for i in range(20)}


def test_csv_keeps_blanks(spark, tmp_path):
    from ledgerloom.sources.files import extract, write_text_extract

    df = spark.createDataFrame([(" cash",), ("Card ",)], "payment string")
    write_text_extract(df, f"{tmp_path}/x", "csv")
    assert sorted(r[0] for r in extract(spark, f"{tmp_path}/x", "csv", "payment string").collect()) == [" cash", "Card "]


def test_plain_csv_files_are_split_and_line_breaks_are_asked_for(spark, tmp_path):
    from ledgerloom.sources.files import extract, write_text_extract
    schema = "id bigint, note string"
    write_text_extract(spark.range(200_000).selectExpr("id", "concat('note ', id) AS note").coalesce(1), f"{tmp_path}/plain", "csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        plain = extract(spark, f"{tmp_path}/plain", "csv", schema)
        assert plain.rdd.getNumPartitions() > 1 and plain.distinct().count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    write_text_extract(spark.createDataFrame([(1, "two\nlines")], schema), f"{tmp_path}/broken", "csv")
    assert extract(spark, f"{tmp_path}/broken", "csv", schema, multiLine=True).first().note == "two\nlines"
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        extract(spark, f"{tmp_path}/broken", "csv", schema).collect()


def test_period_summary_by_hour_day_and_week(spark):
    """Half-hourly rows over ten days from a Wednesday, counted by plain dates."""
    begin = dt.datetime(2025, 1, 1)
    times = [begin + dt.timedelta(minutes=30 * i) for i in range(480)]
    df = spark.createDataFrame([(t, i % 2, i) for i, t in enumerate(times)], "ts timestamp_ntz, k int, v int")
    floors = {"hour": lambda t: t.replace(minute=0), "day": lambda t: t.date(), "week": lambda t: t.date() - dt.timedelta(days=t.weekday())}
    for grain, floor in floors.items():
        want = {}
        for i, t in enumerate(times):
            want[floor(t), i % 2] = want.get((floor(t), i % 2), 0) + i
        got = period_summary(df, "ts", grain, ["k"], {"total": F.sum("v")})
        assert {(r["period_start"], r["k"]): r["total"] for r in got.collect()} == want


def test_analyze_takes_many_whole_groups_at_once(spark):
    from ledgerloom.operators.analyze import analyze

    def count(rows):
        return rows.groupby("k", as_index=False, dropna=False).agg(n=("v", "size")).assign(groups=rows["k"].nunique(dropna=False))

    rows = spark.createDataFrame([(k or None, v) for k in range(200) for v in range(k % 9 + 1)], "k int, v int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = analyze(rows, count, ["k"], "k int, n long, groups long", together=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r["k"] or 0, r["n"]) for r in got) == [(k, k % 9 + 1) for k in range(200)]
    assert max(r["groups"] for r in got) > 1


def test_compressed_extracts_are_small_and_read_back(spark, tmp_path):
    from ledgerloom.sources.files import extract, write_text_extract

    rows = spark.range(20_000).selectExpr("id", "'card' AS payment", "CAST(NULL AS STRING) AS promo_code")
    size = {}
    for kind in (None, "gzip"):
        write_text_extract(rows, f"{tmp_path}/{kind}", "json", kind)
        size[kind] = sum(f.stat().st_size for f in (tmp_path / str(kind)).glob("part-*"))
        assert extract(spark, f"{tmp_path}/{kind}", "json", rows.schema).exceptAll(rows).isEmpty()
    assert size["gzip"] * 4 < size[None]


def test_merge_leaves_no_copy_of_the_rows_behind(spark, tmp_path):
    import os

    from ledgerloom.operators.merge import merge_latest
    from ledgerloom.session import shared_root

    used = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(shared_root(spark)) for f in names)
    rows = spark.range(50_000).selectExpr("id", "1 AS batch", "repeat('x', 100) AS note", "id % 2 AS part")
    merge_latest(rows, f"{tmp_path}/t", ["id"], ["batch"], "part")
    before = used()
    merge_latest(rows.withColumn("batch", F.lit(2)), f"{tmp_path}/t", ["id"], ["batch"], "part")
    assert used() - before < 1_000_000
    assert spark.read.parquet(f"{tmp_path}/t").where("batch = 2").count() == 50_000


def test_merge_reads_only_partitions_of_the_batch(spark, tmp_path, monkeypatch):
    from ledgerloom.operators import merge

    # Made-up rows for the test, with missing keys and a missing partition.
    schema = "id int, batch int, part string"
    merge.merge_latest(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (None, 1, "a"), (4, 1, "d"), (None, 1, "d")], schema), f"{tmp_path}/t", ["id"], ["batch"], "part")
    plans, latest = [], merge.latest_per_key

    def planned(rows, *how):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return latest(rows, *how)

    monkeypatch.setattr(merge, "latest_per_key", planned)
    later = spark.createDataFrame([(1, 2, "e"), (2, 2, "b"), (5, 2, None), (None, 2, "b")], schema)
    for batch in (later, later, later.limit(0)):
        merge.merge_latest(batch, f"{tmp_path}/t", ["id"], ["batch"], "part")
    stored = merge.read_table_at(later.schema, spark, f"{tmp_path}/t").collect()
    assert sorted(map(tuple, stored), key=str) == sorted(
        [(1, 2, "e"), (2, 2, "b"), (3, 1, "c"), (4, 1, "d"), (5, 2, None), (None, 2, "b")], key=str)
    assert "PartitionFilters: [part" in plans[0] and "Join" not in plans[0]
