"""Counting similar pairs inside candidate groups of any size, without emitting pairs.

Members of a group are cut into blocks of bounded size, and each pair of
blocks is compared in one task.  A task returns, for each of its members,
how many others it found and the least member it reaches, which is one row
for a member and not one for a pair.  No task holds more than two blocks of
a group, however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members in a block, and members of small groups that share a task.
BLOCK_MEMBERS = 256
TASK_MEMBERS = 2000


def deal_blocks(members: DataFrame, block: int = BLOCK_MEMBERS, together: int = TASK_MEMBERS) -> DataFrame:
    """Deal ``members`` (``group``, ``member``, ...) to tasks that compare them.

    Adds ``task``, ``side`` and ``pair``.  A group of one block goes to one
    task with others; a larger one goes to a task for each pair of blocks,
    where ``side`` is a member's block.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    total = members.count()
    member_block = F.pmod(F.xxhash64("member", F.lit(7)), F.col("blocks"))
    dealt = members.join(sizes, "group").withColumn("side", member_block)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    pair = F.struct(F.least("side", "_other").alias("low"), F.greatest("side", "_other").alias("high"))
    small = F.struct(F.lit(-1).cast("bigint").alias("group"), F.pmod(F.xxhash64("group"), F.lit(total // together + 1)).alias("low"), F.lit(0).cast("bigint").alias("high"))
    large = F.struct("group", pair["low"].alias("low"), pair["high"].alias("high"))
    return dealt.withColumn("task", F.when(F.col("blocks") == 1, small).otherwise(large)).drop("_other", "blocks")


def count_links(dealt: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Per ``member``: ``links``, the summed ``weight`` of members like it, and ``reaches``.

    ``similar`` gets some members of one group and returns a square matrix
    that says which are alike.  A pair is counted in one task only.  A
    member may come with several rows for each task it is in.
    """
    def compare(task: pa.Table) -> pa.Table:
        task = task.sort_by([("group", "ascending"), ("member", "ascending")])
        group, member = (task.column(c).to_numpy() for c in ("group", "member"))
        first = np.r_[True, (member[1:] != member[:-1]) | (group[1:] != group[:-1])]  # repeated rows of a member
        task = task.filter(pa.array(first))
        group, member, side, weight = (task.column(c).to_numpy() for c in ("group", "member", "side", "weight"))
        links, reaches = np.zeros(len(member), np.int64), member.copy()
        for low, high in _stretches(group):
            if high - low == 1:
                continue
            alike = similar(task.slice(low, high - low))
            np.fill_diagonal(alike, False)
            own = side[low:high]
            if own.min() != own.max():  # pairs inside a block belong to that block's own task
                alike &= own[:, None] != own[None, :]
            links[low:high] = alike @ weight[low:high]
            reaches[low:high] = _least_neighbour(alike, member[low:high])
        found = links > 0
        return pa.table({"member": member[found], "links": links[found], "reaches": reaches[found]})

    found = dealt.groupBy("task").applyInArrow(lambda table: compare(table), "member bigint, links bigint, reaches bigint")
    return found


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]).tolist()
    return list(zip(edges, edges[1:]))


def _least_neighbour(alike: np.ndarray, member: np.ndarray) -> np.ndarray:
    """The least member that each one reaches inside this task."""
    least = np.arange(len(member))  # members are sorted
    while True:
        near = np.where(alike, least[None, :], len(member)).min(axis=1)
        now = np.minimum(least, near)
        now = now[now]
        if (now == least).all():
            return member[least]
        least = now
