"""Picking, renaming and computing columns, and keeping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rows(df: DataFrame, columns: Sequence[str] | Mapping[str, str | Column],
                where: Column | str | None = None) -> DataFrame:
    """Keep the rows matching ``where``, then the listed columns.

    ``columns`` is a list of names, or a mapping from output name to a
    source column name or an expression.  The filter is applied before the
    projection, so it may use columns that are not kept; both reach the
    scan as a pushed filter and a pruned read schema.
    """
    out = df if where is None else df.where(where)
    if isinstance(columns, Mapping):
        cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    else:
        cols = [F.col(c) for c in columns]
    return out.select(*cols)
