"""Near-duplicate vectors by search in a robust-pruned neighbour graph.

1. Equal vectors form one class.  Cluster centres are fitted on a bounded
   sample, and every class goes to the shards of its two nearest centres.
2. Each shard builds a flat graph.  Robust pruning keeps a neighbour only if
   no kept one is much closer to it, which leaves few edges and no dead ends.
3. The adjacency lists that a class has from its shards are united.
4. Every class is looked up by greedy search from its shard's medoid.  The
   search keeps its best nodes, and expands every node inside the wanted
   range.  A search that ends without finding its own class starts again
   from there.
5. Links are confirmed by cosine in double precision, and counted once in
   the first shard that both ends share.
6. Classes so near the border of another centre's members that a link may
   cross it are compared with these directly.  This counts the links whose
   ends share no shard.  All links are joined into components.

Shards over the block size are searched pair of blocks by pair of blocks, so
no task depends on how many vectors lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.links import count_links, deal_blocks
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import ship_package
from ledgerloom.storage import Scratch
from ledgerloom.tables import read_table

THRESHOLD = 0.95
#: Classes for each centre, the most centres, and sampled classes for each to fit them.
SHARD_MEMBERS = 400
MOST_CENTRES = 2048
SAMPLE_PER_CENTRE = 32
#: Members of a shard that one task holds from each of two blocks.
BLOCK_MEMBERS = 600

#: Members of the centres that one task compares with vectors across their borders, while that gives few packs of centres,
#: most rows of either side, and cosines at once.
PACK_MEMBERS = 16384
FEW_PACKS = 16
SIDE_MEMBERS = 100_000
TILE = 4_000_000

#: Neighbours kept, candidates looked at, and how much closer a kept neighbour has to be to replace another.
DEGREE = 24
CANDIDATES = 64
SLACK = 1.2
#: Best nodes that a search keeps open, and how far outside the range it still expands.
BEAM = 8
MARGIN = 0.05


def _stack(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; a shorter vector ends in zeros."""
    rows = [v.values.to_numpy(zero_copy_only=False).astype(np.float64) for v in column]
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row / np.abs(row).max()  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means on unit vectors by cosine."""
    centres = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.where(sizes > 0, sizes, 1), centres)
    return centres


def build_graph(near: np.ndarray, degree: int = DEGREE, candidates: int = CANDIDATES, slack: float = SLACK) -> np.ndarray:
    """Robust-pruned neighbours of each vector, -1 where there are fewer; ``near`` holds all cosines."""
    n = len(near)
    apart = np.sqrt(np.maximum(2 - 2 * near, 0))
    np.fill_diagonal(apart, np.inf)
    order = np.argsort(apart, axis=1)[:, :n - 1]
    if n - 1 > candidates:  # the nearest, and some at every distance so that far parts stay connected
        far = np.linspace(candidates * 3 // 4, n - 2, candidates // 4).astype(int)
        order = order[:, np.r_[np.arange(candidates * 3 // 4), far]]
    rows = np.arange(n)
    own = np.take_along_axis(apart, order, axis=1)
    left = np.ones(order.shape, bool)
    out = np.full((n, degree), -1)
    for k in range(min(degree, order.shape[1])):
        first = left.argmax(axis=1)
        some = left[rows, first]
        chosen = order[rows, first]
        out[some, k] = chosen[some]
        left &= slack * apart[chosen[:, None], order] > own
        left[rows, first] = False
    return out


def search_range(near: np.ndarray, neighbours: list[np.ndarray], reach: float, beam: int = BEAM) -> np.ndarray:
    """Which vectors each one finds by greedy search over the graph from the medoid."""
    n = len(near)
    degree = np.array([len(x) for x in neighbours])
    first, flat = np.cumsum(degree) - degree, np.concatenate(neighbours)
    reached, expanded = np.zeros((n, n), bool), np.zeros((n, n), bool)
    reached[:, near.sum(axis=1).argmax()] = True
    restarted = False
    while True:
        scores = np.where(reached, near, -2)
        worst = np.partition(scores, max(n - beam, 0), axis=1)[:, max(n - beam, 0)]
        query, node = np.nonzero(reached & ~expanded & (near >= np.minimum(worst, reach)[:, None]))
        if not len(query):
            lost = ~reached.diagonal()
            if restarted or not lost.any():
                return reached
            reached[lost, lost.nonzero()[0]] = restarted = True
            continue
        expanded[query, node] = True
        count = degree[node]
        place = np.repeat(first[node] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        reached[np.repeat(query, count), flat[place]] = True


def _assign(centres: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _stack(batch.column("embedding"))
            width = max(units.shape[1], centres.shape[1])
            pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
            near = pad(units) @ pad(centres).T
            two = np.argsort(-near, axis=1)[:, :2] if near.shape[1] > 1 else np.repeat(near.argmax(axis=1)[:, None], 2, axis=1)
            for k in range(1 if near.shape[1] == 1 else 2):
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array(two[:, k]), "elsewhere": pa.array(two[:, 1 - k]), "member": batch.column("member"),
                    "weight": batch.column("weight"), "embedding": batch.column("embedding")})
    return assign


def _adjacency(task: pa.Table) -> pa.Table:
    task = task.sort_by([("group", "ascending")])
    group, member = (task.column(c).to_numpy() for c in ("group", "member"))
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]).tolist()
    lists = []
    for low, high in zip(edges, edges[1:]):
        units = _stack(task.column("embedding").slice(low, high - low))
        own = member[low:high]
        lists += [own[row[row >= 0]] for row in build_graph(units @ units.T)]
    return pa.table({"member": member, "near": pa.array(lists, pa.list_(pa.int64()))})


def _search(threshold: float):
    def similar(some: pa.Table) -> np.ndarray:
        units, member = _stack(some.column("embedding")), some.column("member").to_numpy()
        near = units @ units.T
        owner, other = [], []
        for i, ids in enumerate(some.column("near")):  # members are sorted
            ids = ids.values.to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(member, ids), len(member) - 1)
            at = at[member[at] == ids]
            owner += [np.full(len(at), i), at]
            other += [at, np.full(len(at), i)]  # edges lead both ways
        owner, other = np.concatenate(owner), np.concatenate(other)
        order = np.argsort(owner, kind="stable")
        neighbours = np.split(other[order], np.searchsorted(owner[order], np.arange(1, len(member))))
        found = search_range(near, neighbours, threshold - MARGIN)
        shard, elsewhere = some.column("group").to_numpy(), some.column("elsewhere").to_numpy()
        earlier = (elsewhere[:, None] == elsewhere[None, :]) & (elsewhere < shard)[:, None]
        return (found | found.T) & (near >= threshold) & ~earlier
    return similar


def centres_in_reach(units: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit vector, and a mask of all centres whose members it may be linked to.

    These are the centres whose border with the nearest one is within half
    the angle of ``threshold``.  Of two vectors within that angle on either
    side of a border, one is within half of it, so one of any two such
    vectors has the nearest centre of the other in its mask.
    """
    near = units @ centres.T
    nearest = near.argmax(axis=1)
    squares = (centres ** 2).sum(axis=1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * centres @ centres.T, 0))
    reach = np.sqrt(max(1 - threshold, 0) / 2)  # sine of half the angle
    return nearest, near.max(axis=1, keepdims=True) - near <= reach * apart[nearest] + 1e-7


def _count_nearest(centres: np.ndarray):
    """How many classes of each batch are nearest to each centre."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _stack(batch.column("embedding"))
                width = max(units.shape[1], centres.shape[1])
                pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                centre, members = np.unique((pad(units) @ pad(centres).T).argmax(axis=1), return_counts=True)
                yield pa.RecordBatch.from_pydict({"centre": pa.array(centre), "members": pa.array(members)})
    return count


def pack_centres(members: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The pack of each centre, and into how many slices of about ``most`` members each pack is cut.

    Neighbouring centres share a pack until it is full; one with more members than that has a pack to itself.
    """
    pack, sizes = np.zeros(len(members), np.int64), [0]
    for centre, own in enumerate(members.tolist()):
        if sizes[-1] and sizes[-1] + own > most:
            sizes.append(0)
        pack[centre] = len(sizes) - 1
        sizes[-1] += own
    return pack, np.maximum(-(-np.array(sizes) // most), 1)


def _send_across(centres: np.ndarray, threshold: float, pack_of: np.ndarray, home_slices: np.ndarray, guest_slices: int):
    """Send every class to the tasks of its nearest centre, and as a visitor to those whose members may be linked to it.

    The members of a pack meet each slice of the visitors, so a class is sent
    once for each slice of visitors and once for each slice of members that
    it may be linked to.
    """
    first_task = np.cumsum(home_slices) - home_slices

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _stack(batch.column("embedding"))
            width = max(units.shape[1], centres.shape[1])
            pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
            nearest, goes = centres_in_reach(pad(units), pad(centres), threshold)
            two = np.argsort(-(pad(units) @ pad(centres).T), axis=1)[:, :2]
            bits = np.packbits(goes, axis=1)
            np.put_along_axis(goes, two, False, axis=1)  # their shards are searched already
            goes[np.arange(len(goes)), nearest] = False
            member = batch.column("member").to_numpy()
            sent = pa.RecordBatch.from_pydict({
                "nearest": pa.array(nearest), "two": pa.array(two.tolist(), pa.list_(pa.int64())),
                "reach": pa.array([row.tobytes() for row in bits], pa.binary()), "member": batch.column("member"),
                "weight": batch.column("weight"), "embedding": batch.column("embedding")})
            for pack, slices in enumerate(home_slices.tolist()):
                for visitor, some in ((False, pack_of[nearest] == pack), (True, goes[:, pack_of == pack].any(axis=1))):
                    at = np.flatnonzero(some)
                    for other in range((slices if visitor else guest_slices) if len(at) else 0):
                        home, guest = (other, member[at] % guest_slices) if visitor else (member[at] % slices, other)
                        task = (first_task[pack] + home) * guest_slices + guest
                        rows = sent.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(np.full(len(at), visitor)), *rows.columns], ["task", "visitor", *sent.schema.names])
    return send


def _compare_across(threshold: float):
    def has(bits: np.ndarray, centre: np.ndarray | int) -> np.ndarray:
        byte = bits[:, centre >> 3] if np.isscalar(centre) else bits[np.arange(len(bits)), centre >> 3]
        return (byte >> (7 - (centre & 7)) & 1).astype(bool)

    def compare(task: pa.Table) -> pa.Table:
        units, visitor = _stack(task.column("embedding").combine_chunks()), task.column("visitor").to_numpy()
        nearest, member, weight = (task.column(c).to_numpy() for c in ("nearest", "member", "weight"))
        two = np.array(task.column("two").to_pylist())
        bits = np.stack([np.frombuffer(b.as_py(), np.uint8) for b in task.column("reach")])
        out = [(np.empty(0, np.int64),) * 3]
        for centre in np.unique(nearest[~visitor]).tolist():
            guests = np.flatnonzero(visitor & has(bits, centre) & (nearest != centre) & (two != centre).all(axis=1))
            home = np.flatnonzero(~visitor & (nearest == centre))
            step = max(1, TILE // max(len(guests), 1))
            for low in range(0, len(home) if len(guests) else 0, step):
                one, other = np.nonzero(units[home[low:low + step]] @ units[guests].T >= threshold)
                one, other = home[low:low + step][one], guests[other]
                apart = (two[one][:, :, None] != two[other][:, None, :]).all(axis=(1, 2))
                # A pair that meets at both nearest centres counts at the first.
                new = apart & (~has(bits[one], nearest[other]) | (centre < nearest[other]))
                if new.any():
                    out.append(_linked(member, weight, one[new], other[new]))
        return pa.table(dict(zip(("member", "links", "reaches"), map(np.concatenate, zip(*out)))))
    return compare


def _linked(member: np.ndarray, weight: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each member of the given pairs, the summed weight of its partners, and the least member it reaches."""
    rows, place = np.unique(np.r_[one, other], return_inverse=True)
    a, b = place[:len(one)], place[len(one):]
    links, least = np.zeros(len(rows), np.int64), member[rows]
    np.add.at(links, a, weight[other])
    np.add.at(links, b, weight[one])
    while True:
        now = least.copy()
        np.minimum.at(now, a, least[b])
        np.minimum.at(now, b, least[a])
        if (now == least).all():
            return member[rows], links, least
        least = now


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    A link joins vectors with a cosine of at least ``threshold``.  A vector
    that is null, empty or zero, or that holds a null or a value that isn't
    finite, has no links.  A null vec_id stands after all others.  Every
    confirmed link is real; a few may be missed (``link_recall`` measures
    how many).
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    kind = "array<float>" if vectors.select(embedding).schema[0].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast(kind).alias("embedding"))
    rows = rows.withColumn("member", F.when(usable, F.xxhash64("embedding")))
    classes = scratch.store(rows.where("member is not null").groupBy("member").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("embedding")))

    n = classes.count()
    count = min(max(1, n // SHARD_MEMBERS), MOST_CENTRES)
    sample = classes.orderBy(F.xxhash64("member", F.lit(3))).limit(count * SAMPLE_PER_CENTRE).select("embedding").toArrow()
    centres = fit_centres(_stack(sample["embedding"].combine_chunks()), count) if n else np.zeros((1, 1))

    shards = classes.mapInArrow(_assign(centres), f"group bigint, elsewhere bigint, member bigint, weight bigint, embedding {kind}")
    dealt = scratch.store(deal_blocks(shards, BLOCK_MEMBERS))
    lists = dealt.groupBy("task").applyInArrow(lambda task: _adjacency(task), "member bigint, near array<bigint>")
    united = lists.groupBy("member").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    links = count_links(dealt.join(united, "member"), _search(threshold))
    if count > 2:  # else all vectors share a shard
        members = np.zeros(count, np.int64)
        for row in classes.mapInArrow(_count_nearest(centres), "centre bigint, members bigint").groupBy("centre").sum("members").collect():
            members[row[0]] = row[1]
        pack_of, home_slices = pack_centres(members, min(max(PACK_MEMBERS, n // FEW_PACKS), SIDE_MEMBERS))
        across = classes.mapInArrow(_send_across(centres, threshold, pack_of, home_slices, n // SIDE_MEMBERS + 1),
                                    f"task bigint, visitor boolean, nearest bigint, two array<bigint>, reach binary, member bigint, weight bigint, embedding {kind}")
        compare = _compare_across(threshold)
        links = links.union(across.groupBy("task").applyInArrow(lambda task: compare(task), "member bigint, links bigint, reaches bigint"))
    links = scratch.store(links)

    components = connected_components(links, "member", "reaches").withColumnRenamed("node", "member")
    linked = links.groupBy("member").agg(F.sum("links").alias("links"))
    known = classes.drop("embedding").join(components, "member", "left").join(linked, "member", "left")
    known = known.withColumn("group", F.coalesce("group", "member"))
    heads = known.groupBy("group").agg(F.min("first").alias("component_id"))
    known = known.join(heads, "group").select("member", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    out = rows.select("vec_id", "member").join(known, "member", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("member").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_recall(vectors: DataFrame, linked: DataFrame, threshold: float = THRESHOLD, every: int = 20, at_once: int = 4096) -> float:
    """Share of all true links that ``link_vectors`` found, for each vec_id divisible by ``every``.

    These vectors are compared with all others by brute force, ``at_once`` at
    a time.
    """
    usable = vectors.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    queries = usable.where(F.col("vec_id") % every == 0)
    blocks = queries.count() // at_once + 1
    total = 0
    for k in range(blocks):
        asked = _stack(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).select("embedding").toArrow()["embedding"].combine_chunks())

        def count(batches, asked=asked):
            for batch in batches:
                if batch.num_rows and len(asked):
                    yield pa.RecordBatch.from_pydict({"n": pa.array([int((_stack(batch.column(0)) @ asked.T >= threshold).sum())])})

        total += (usable.select("embedding").mapInArrow(count, "n bigint").groupBy().sum("n").first()[0] or 0) - len(asked)
    found = linked.where(F.col("vec_id") % every == 0).groupBy().sum("n_links").first()[0] or 0
    return found / total if total else 1.0


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
