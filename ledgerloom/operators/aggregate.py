"""Group summaries, subtotals and cross-tabs.

All of these are hash aggregates with a partial (map-side) step, so a hot
key is combined on every executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """One row per ``by`` group; ``measures`` maps output names to aggregate columns."""
    return df.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])


def subtotals(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column],
              sets: str | Sequence[Sequence[str]] = "rollup", level: str = "level") -> DataFrame:
    """Totals with subtotal rows, told apart from null keys by ``level``.

    ``sets`` is ``rollup``, ``cube`` or a list of the key lists to total by.
    ``level`` is 0 for the finest rows and grows by one for each key rolled
    up (``rollup``), or is Spark's grouping id (otherwise).
    """
    agg = [m.alias(n) for n, m in measures.items()]
    if sets == "rollup":
        g = df.rollup(*by)
        lvl = sum((F.grouping(c).cast("int") for c in by), F.lit(0))
    elif sets == "cube":
        g = df.cube(*by)
        lvl = F.grouping_id(*by).cast("int")
    elif isinstance(sets, str):
        raise ValueError(f"unknown grouping sets kind {sets!r}")
    else:
        g = df.groupingSets([[F.col(c) for c in keys] for keys in sets], *by)
        lvl = F.grouping_id(*by).cast("int")
    return g.agg(lvl.alias(level), *agg).select(level, *by, *measures.keys())


def pivot_table(df: DataFrame, rows: Sequence[str], column: str, values: Sequence,
                measure: Column, names: Sequence[str] | None = None) -> DataFrame:
    """Cross-tabulate ``measure`` by ``rows`` and the listed ``values`` of ``column``.

    Listing the values avoids a separate pass to discover them; empty cells
    are null.
    """
    out = df.groupBy(*rows).pivot(column, list(values)).agg(measure)
    if names:
        for v, n in zip(values, names):
            out = out.withColumnRenamed(str(v), n)
    return out


def unpivot_table(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                  variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id row and listed column (nulls kept)."""
    return df.unpivot(list(ids), list(columns), variable, value)
