"""Window operators: changes between periods, running totals, shares, top-n
and row numbering.

Each partitions its window by the report's grouping keys, after the data
has been aggregated, so window partitions hold one row per period rather
than raw lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import ratio


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_change(df: DataFrame, by: Sequence[str], period: str, value: str, step: int | dt.timedelta,
                  prev: str = "prev_value", change: str = "change", pct: str = "pct_change") -> DataFrame:
    """Change from the previous calendar period of the same group.

    The previous row counts only if it is exactly ``step`` earlier (days between
    dates, or a timedelta between timestamps, such as an hour); a missing
    period gives a null previous value, not the one before it.
    """
    w = Window.partitionBy(*by).orderBy(period)
    p_val = F.lag(value).over(w)
    p_per = F.lag(period).over(w)
    if isinstance(step, dt.timedelta):
        adjacent = p_per + F.lit(step) == F.col(period)
    else:
        adjacent = p_per == F.date_sub(F.col(period), step)
    out = df.withColumn(prev, F.when(adjacent, p_val))
    return (out.withColumn(change, F.col(value) - F.col(prev))
            .withColumn(pct, ratio(F.col(change), F.col(prev))))


def running_measure(df: DataFrame, by: Sequence[str], order: str, value: str, name: str,
                    rows: int | None = None, fn=F.sum) -> DataFrame:
    """Running ``fn`` of ``value`` (all rows so far, or the last ``rows`` rows)."""
    w = Window.partitionBy(*by).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, 0) if rows is None else w.rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, fn(value).over(w))


def calendar_moving_sum(df: DataFrame, by: Sequence[str], day: str, value: str, days: int,
                        name: str) -> DataFrame:
    """Sum of ``value`` over the ``days`` calendar days ending on each row's day.

    Days without rows count as zero: the frame is a range over day numbers,
    not a count of rows.
    """
    w = (Window.partitionBy(*by).orderBy(F.unix_date(F.col(day)))
         .rangeBetween(-(days - 1), 0))
    return df.withColumn(name, F.sum(value).over(w))


def share_of_total(df: DataFrame, within: Sequence[str], value: str,
                   total: str = "total", share: str = "share") -> DataFrame:
    """Each row's share of its group's total; null when the total is zero."""
    w = Window.partitionBy(*within)
    return (df.withColumn(total, F.sum(value).over(w).cast(df.schema[value].dataType))
            .withColumn(share, ratio(F.col(value), F.col(total))))


def top_n(df: DataFrame, order: Sequence, n: int, by: Sequence[str] | None = None,
          ties: bool = False, rank: str = "rank") -> DataFrame:
    """Leading ``n`` rows overall or per ``by`` group, numbered in ``rank``.

    With groups, ``row_number() <= n`` lets Spark cut each group to ``n``
    rows before the shuffle; ``ties=True`` keeps rows tied with the n-th.
    """
    order_cols = [_col(c) for c in order]
    if not by and ties:
        # Spark cuts each partition to its own leading rows before they meet.
        ranked = df.withColumn(rank, F.rank().over(Window.orderBy(*order_cols)).cast("int"))
        return ranked.where(F.col(rank) <= n)
    if not by:
        w = Window.orderBy(*order_cols)
        top = df.orderBy(*order_cols).limit(n)
        return top.withColumn(rank, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order_cols)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank, fn.over(w).cast("int")).where(F.col(rank) <= n)


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence, name: str = "row_no",
                running: dict[str, str] | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``by`` group in ``order``; optionally add
    running sums (``running`` maps an output name to a column) in the same order.

    A plain ``row_number()`` window would put a whole group in one task.
    Here the data is range-partitioned and sorted, checkpointed so partition
    ids and positions are stable, and each row's number is its group's count
    in earlier partitions plus its position in its own partition.  Only a
    small table of per-(partition, group) counts and sums is shuffled.
    """
    keys = list(by)
    running = dict(running or {})
    order_cols = [_col(c) for c in order]
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + order_cols
    staged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    tagged = (staged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    sums = {f"_s{i}": v for i, v in enumerate(running.values())}
    stats = tagged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"),
        *[F.sum(v).alias(k) for k, v in sums.items()])
    w = Window.partitionBy(*keys).orderBy("_pid")
    offsets = stats.withColumn("_offset", F.sum("_n").over(w) - F.col("_n"))
    for k in sums:
        offsets = offsets.withColumn(k, F.coalesce(F.sum(k).over(w) - F.col(k), F.lit(0)))
    o = offsets.drop("_n").alias("_o")
    t = tagged
    local_w = (Window.partitionBy("_pid", *keys).orderBy("_mid")
               .rowsBetween(Window.unboundedPreceding, 0))
    for i, (out_name, v) in enumerate(running.items()):
        t = t.withColumn(f"_l{i}", F.sum(v).over(local_w))
    t = t.alias("_t")
    cond = [F.col("_t._pid") == F.col("_o._pid")] + \
        [F.col(f"_t.`{k}`").eqNullSafe(F.col(f"_o.`{k}`")) for k in keys]
    joined = t.join(o, cond, "inner")
    num = (F.col("_o._offset") + F.col("_t._mid") - F.col("_o._first") + 1).cast("long")
    extra = [(F.col(f"_o._s{i}") + F.col(f"_t._l{i}")).alias(out_name)
             for i, out_name in enumerate(running)]
    return joined.select(*[F.col(f"_t.`{c}`") for c in df.columns], num.alias(name), *extra)
