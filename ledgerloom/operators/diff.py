"""Comparing two runs of a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_diff(old: DataFrame, new: DataFrame, key: Sequence[str], value: str,
                old_name: str = "old_value", new_name: str = "new_value",
                status: str = "status") -> DataFrame:
    """Label keys as added, removed, changed or unchanged between two runs.

    A full outer join on the key; keys and values are compared null-safely,
    so a null key is one group in both runs and two null values are equal.
    """
    o = old.select(*key, F.lit(True).alias("_in_old"), F.col(value).alias(old_name))
    n = new.select(*[F.col(k).alias(f"_new_{k}") for k in key], F.lit(True).alias("_in_new"),
                   F.col(value).alias(new_name))
    cond = [o[k].eqNullSafe(n[f"_new_{k}"]) for k in key]
    j = o.join(n, cond, "full_outer")
    keys = [F.when(F.col("_in_old").isNotNull(), F.col(k)).otherwise(F.col(f"_new_{k}")).alias(k)
            for k in key]
    label = (F.when(F.col("_in_old").isNull(), "added")
             .when(F.col("_in_new").isNull(), "removed")
             .when(F.col(old_name).eqNullSafe(F.col(new_name)), "unchanged")
             .otherwise("changed"))
    return j.select(*keys, old_name, new_name, label.alias(status))
