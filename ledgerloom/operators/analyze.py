"""Running an analyst's SQL or Python step on Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import ship_package


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
            params: Mapping[str, object] | None = None) -> DataFrame:
    """Run saved SQL over named DataFrames with bound parameters.

    Parameters are passed as ``:name`` markers and bound as values by Spark,
    never spliced into the text, so a value cannot change the statement.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))


def _on_whole_groups(fn: Callable, by: list[str]) -> Callable:
    """Apply ``fn`` to sorted batches, each without its last group, which may go on in the next one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = rows[by].iloc[-1:]
            open_rows = np.logical_and.reduce([
                rows[c].isna() if last[c].isna().item() else (rows[c] == last[c].iloc[0]).fillna(False) for c in by])
            whole = len(rows) - int(open_rows.sum())
            if whole:
                yield fn(rows.iloc[:whole].reset_index(drop=True))
            held = rows.iloc[whole:]
        if held is not None:
            yield fn(held.reset_index(drop=True))
    return run


def analyze(df: DataFrame, fn: Callable, by: Sequence[str] | None = None,
            schema: str | None = None, together: bool = False) -> DataFrame:
    """Apply an analyst's Python step.

    Without ``by``, ``fn`` is a ``DataFrame -> DataFrame`` function applied
    with ``df.transform`` (no Python at run time).  With ``by``, ``fn`` takes
    and returns a pandas DataFrame for one group and runs on the executors
    through ``applyInPandas`` (Arrow batches), so it should receive only the
    columns it needs and groups of bounded size, such as one customer.

    Calling Python for each group costs about a millisecond.  With
    ``together``, ``fn`` gets many groups in one frame, sorted by ``by`` and
    each of them whole, which suits millions of small groups.
    """
    if not by:
        return df.transform(fn)
    if schema is None:
        raise ValueError("a per-group step needs its output schema")
    ship_package(df.sparkSession)
    if together:
        return df.repartition(*by).sortWithinPartitions(*by).mapInPandas(_on_whole_groups(fn, list(by)), schema)
    return df.groupBy(*by).applyInPandas(fn, schema)
