"""Looking values up in dated histories: what held at the time of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import latest_per_key


def dated_versions(history: DataFrame, key: str, since: str, corrected: Sequence = ()) -> DataFrame:
    """Each version of ``key`` with ``_until``, the start of the next one, and ``_first``.

    Of versions that begin at the same time the one with the greatest
    ``corrected`` counts.
    """
    versions = latest_per_key(history.where(F.col(key).isNotNull()), [key, since], list(corrected) or [since])
    by_time = Window.partitionBy(key).orderBy(since)
    return versions.withColumns({"_until": F.lead(since).over(by_time), "_first": F.row_number().over(by_time) == 1})


def lookup_as_of(df: DataFrame, history: DataFrame, key: str, at: str, since: str, columns: Sequence[str],
                 corrected: Sequence = (), earliest: bool = False) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that held at ``at``; no row is lost or multiplied.

    A version holds from ``since`` until the next one begins.  Before the
    first version the columns are null or, with ``earliest``, those of the
    first version.  Versions become intervals that don't overlap, so the
    lookup is an equi-join with a range condition, which Spark can broadcast
    if the history is small and split where one key has very many rows.
    Rows without a key match nothing and are dealt out by ``at``, so that
    they don't all meet in one task.
    """
    versions = dated_versions(history, key, since, corrected).select(
        F.col(key).alias("_key"), F.col(since).alias("_since"), "_until", "_first", *[F.col(c).alias(f"_held_{c}") for c in columns])
    begun = F.col("_since") <= F.col(at)
    holds = ((begun | F.col("_first")) if earliest else begun) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    place = F.when(F.col(key).isNull(), F.xxhash64(at)).otherwise(F.xxhash64(F.col(key).try_cast(versions.schema["_key"].dataType)))
    joined = df.join(versions, (F.col(key) == F.col("_key")) & (place == F.xxhash64("_key")) & holds, "left")
    return joined.select(*[F.col(c) for c in df.columns if c not in columns], *[F.col(f"_held_{c}").alias(c) for c in columns])
