"""Dimension lookups and existence tests.

Joins are declared, not forced: Spark's size-based planning (and adaptive
execution at run time) broadcasts a dimension only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold``; a larger one is
shuffled, with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A dimension key repeats, which would multiply fact rows."""


def assert_unique(dim: DataFrame, key: Sequence[str], table: str) -> None:
    """Fail, naming ``table``, if any ``key`` value occurs twice.

    Runs one distributed aggregate and brings back a single count.
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    dups = dim.where(present).groupBy(*key).count().where(F.col("count") > 1)
    n = dups.limit(1).count()
    if n:
        raise DuplicateKeyError(f"dimension key {tuple(key)} repeats in table {table}")


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str] | str, columns: Sequence[str],
           how: str = "left", table: str = "dimension", check: bool = True) -> DataFrame:
    """Add ``columns`` of ``dim`` to ``df`` by key; fact rows are never lost or multiplied.

    A repeated dimension key is an error (``DuplicateKeyError``) rather than a
    silent inflation of totals.
    """
    key = [on] if isinstance(on, str) else list(on)
    if check:
        assert_unique(dim, key, table)
    return df.join(dim.select(*key, *columns), key, how)


def match_rows(df: DataFrame, other: DataFrame, on: Sequence[str] | str, matched: bool = True,
               other_on: Sequence[str] | str | None = None) -> DataFrame:
    """Rows of ``df`` with (``matched``) or without a counterpart in ``other``.

    Semi and anti joins never duplicate ``df`` rows, however often a key
    repeats in ``other``.
    """
    left = [on] if isinstance(on, str) else list(on)
    right = left if other_on is None else ([other_on] if isinstance(other_on, str) else list(other_on))
    cond = [df[a] == other[b] for a, b in zip(left, right)]
    return df.join(other, cond, "left_semi" if matched else "left_anti")
