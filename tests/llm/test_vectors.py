import numpy as np
import pyarrow as pa

from ledgerloom.llm import vectors
from ledgerloom.llm.vectors import centres_in_reach, fit_centres, link_recall, link_vectors, linked_embeddings


def expected(rows, threshold=0.95):
    """All cosines at once, components by repeated minimum."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in good])
    alike = units @ units.T >= threshold
    ids = np.array([i for i, _ in good])
    group = ids.copy()
    while ((now := np.where(alike, group[None, :], 1 << 60).min(axis=1)) != group).any():
        group = now
    known = {i: (n - 1, g) for i, n, g in zip(ids.tolist(), alike.sum(axis=1).tolist(), group.tolist())}
    return sorted((i, *known.get(i, (0, i))) for i, _ in rows)


def test_groups_of_all_sizes_match_brute_force(spark):
    """Invented vectors: lone ones, tight groups from 2 to 1,500, and exact copies."""
    draw = np.random.default_rng(4)
    parts = [draw.normal(size=(1500, 32))]
    for size in (2, 3, 5, 40, 300, 1500):
        parts.append(draw.normal(size=32) + 0.15 * draw.normal(size=(size, 32)))
    parts.append(np.repeat(draw.normal(size=(1, 32)), 500, axis=0))
    data = np.concatenate(parts).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(data[draw.permutation(len(data))])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    linked = link_vectors(frame).cache()
    assert link_recall(frame, linked, every=5) > 0.97
    got, exact = sorted((r[0], r[1], r[2]) for r in linked.collect()), expected(rows)
    assert all(g[1] <= e[1] for g, e in zip(got, exact))
    assert sum(g[1] for g in got) > 0.97 * sum(e[1] for e in exact)
    assert sum(g[2] != e[2] for g, e in zip(got, exact)) < 0.01 * len(rows)


def test_near_vectors_meet_without_clusters():
    """Evenly spread vectors, each with another at a cosine just over the threshold, among 300 centres."""
    draw = np.random.default_rng(5)
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    one, way = unit(draw.normal(size=(5000, 16))), draw.normal(size=(5000, 16))
    other = 0.951 * one + np.sqrt(1 - 0.951 ** 2) * unit(way - (way * one).sum(axis=1, keepdims=True) * one)
    centres = fit_centres(unit(draw.normal(size=(9600, 16))), 300)
    (home, goes), (other_home, other_goes) = (centres_in_reach(v, centres, 0.95) for v in (one, other))
    rows = np.arange(5000)
    assert (home != other_home).sum() > 1000
    assert (goes[rows, other_home] | other_goes[rows, home]).all()


def test_links_across_many_borders(spark, monkeypatch):
    """Evenly spread vectors without clusters, cut into 150 shards and several tasks."""
    for name, value in (("SHARD_MEMBERS", 20), ("PACK_MEMBERS", 1000), ("SIDE_MEMBERS", 2000)):
        monkeypatch.setattr(vectors, name, value)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(3000, 6)))]
    got = sorted(tuple(r)[:3] for r in link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect())
    exact = expected(rows)
    assert all(g[1] <= e[1] for g, e in zip(got, exact))
    assert sum(g[1] for g in got) > 0.995 * sum(e[1] for e in exact) > 1000


def test_given_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        frame = spark.read.parquet(f"{folder}/embeddings.parquet")
        rows = [(r["vec_id"], r["embedding"]) for r in frame.collect()]
        assert sorted(tuple(r)[:3] for r in linked_embeddings(spark, folder).collect()) == expected(rows)


def test_vectors_without_direction_stay_alone(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, nan]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [2.0, 0.0]), (8, [2.0, 0.0]), (None, [3.0, 0.0]), (9, [1e-30, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, ".rstrip(", "))
    got = sorted((r["vec_id"] or 99, r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(frame).collect())
    assert got == [(i, 0, i, True) for i in range(1, 7)] + [(7, 4, 7, True), (8, 4, 7, False), (8, 4, 7, False), (9, 4, 7, False), (99, 4, 7, False)]
    assert link_vectors(frame.limit(0)).count() == 0


def test_vectors_are_sent_once_for_each_slice_they_meet():
    """Invented vectors near 60 centres; one of these has more members than a task takes."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(60, 8))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    data = np.concatenate([draw.normal(size=(3000, 8)), centres[7] + 0.01 * draw.normal(size=(1000, 8))])
    batch = pa.RecordBatch.from_pydict({"member": np.arange(4000), "weight": np.ones(4000, np.int64), "embedding": pa.array(data.tolist())})
    members = np.zeros(60, np.int64)
    for found in vectors._count_nearest(centres)([batch]):
        members[found["centre"].to_numpy()] += found["members"].to_numpy()
    pack_of, slices = vectors.pack_centres(members, 500)
    assert members.sum() == 4000 and slices[pack_of[7]] > 1 and slices.sum() < 20
    sent = pa.Table.from_batches(vectors._send_across(centres, 0.95, pack_of, slices, 8)([batch]))
    assert sent.num_rows <= 4000 * (8 + slices.sum())
    home = sent.filter(pa.array(~sent["visitor"].to_numpy()))
    assert home.num_rows == 4000 * 8 and max(np.unique(home["task"].to_numpy(), return_counts=True)[1]) < 700
