"""Keeping the right version of rows from repeated extracts.

Extracts overlap: the same row can arrive twice, and a later extract can
correct an earlier row.  ``latest_per_key`` keeps one row per key; it is a
``row_number() = 1`` filter, which Spark plans as a partial per-key limit
before the shuffle and a sort within each key partition after it, so no key
group is ever gathered whole in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence, ascending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str):
            col = col.asc_nulls_first() if ascending else col.desc_nulls_last()
        out.append(col)
    return out


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence, ascending: bool = False) -> DataFrame:
    """One row per ``key``: the greatest ``order`` (or least when ``ascending``).

    ``order`` entries may be names or sort expressions; list tie-breakers
    after the main column.  Exact repeated rows are interchangeable, so
    whichever copy is kept gives the same result.
    """
    w = Window.partitionBy(*key).orderBy(*_order(order, ascending))
    return df.withColumn("_version_rank", F.row_number().over(w)) \
        .where(F.col("_version_rank") == 1).drop("_version_rank")


def current_lines(receipt_lines: DataFrame) -> DataFrame:
    """Current version of every till line: latest ``extracted_at`` per (receipt_id, line_no).

    Rows equal in (receipt_id, line_no, extracted_at) are copies, so taking the
    latest version also removes exact repeats.
    """
    return latest_per_key(receipt_lines, ["receipt_id", "line_no"], ["extracted_at"])


def counted_lines(receipt_lines: DataFrame) -> DataFrame:
    """Lines that count in sales figures: current version, voids removed."""
    return current_lines(receipt_lines).where(F.col("op_type") != "void")


def current_buyers(buyers: DataFrame, drop_deleted: bool = True) -> DataFrame:
    """Newest version of each loyalty buyer; tombstoned buyers dropped unless asked."""
    cur = latest_per_key(buyers, ["buyer_id"], ["updated_at"])
    return cur.where(~F.col("is_deleted")) if drop_deleted else cur


def first_delivery(site_events: DataFrame) -> DataFrame:
    """Each web event once, from its earliest delivery (least ``received_at``)."""
    return latest_per_key(site_events, ["event_id"], ["received_at"], ascending=True)
