"""Merging a batch of rows into a keyed, partitioned Parquet table.

Per key the row with the greatest ``order`` (or least, with ``ascending``)
is kept, whether it is already stored or arrives in the batch.  Only
partitions that receive batch rows, or that hold stored rows of batch
keys, are read and rewritten; the rest of the table is untouched.  The
merged partitions are stored aside before the write, so the write never
reads the files it replaces.  Merging the same batch again changes nothing,
and merging batches in any grouping of ordered runs gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import latest_per_key
from ledgerloom.session import shared_root
from ledgerloom.storage import Scratch, exists, join, names


def table_exists(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in names(spark, path))


def _partition_folder(target: str, col: str, value) -> str:
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    return join(target, f"{col}={text}")


def _values(partitions: DataFrame) -> list:
    return [row[0] for row in partitions.distinct().collect()]


def _grouped(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rows of one partition together, so that it gets few files; Spark splits a large one."""
    return rows.hint("rebalance", partition_col)


def merge_latest(batch: DataFrame, target: str, key: Sequence[str], order: Sequence,
                 partition_col: str, ascending: bool = False) -> None:
    """Merge ``batch`` into the table at ``target`` (see the module docstring)."""
    spark = batch.sparkSession
    shared_root(spark)
    schema = batch.schema
    if not table_exists(spark, target):
        merged = latest_per_key(batch, key, order, ascending)
        _grouped(merged, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(target)
        return
    current = spark.read.schema(schema).parquet(target)
    batch_keys = batch.select(*key).distinct()
    touched = current.join(batch_keys, list(key), "left_semi").select(partition_col)
    affected = _values(batch.select(partition_col).union(touched))
    # A list of values lets Spark skip the other partitions' files, which a join does not.
    old = current.where(F.col(partition_col).isin(affected))
    scratch = Scratch(spark, "merge")
    merged = scratch.store(latest_per_key(old.unionByName(batch), key, order, ascending))
    (_grouped(merged, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))
    kept = set(_values(merged.select(partition_col)))
    empty = spark.createDataFrame([], schema.__class__([f for f in schema.fields
                                                        if f.name != partition_col]))
    for value in affected:
        folder = _partition_folder(target, partition_col, value)
        if value not in kept and exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)
    scratch.drop(merged)


def read_table_at(batch_schema, spark, target: str) -> DataFrame:
    """The merged table with the batch schema (partition column typed as declared)."""
    if not table_exists(spark, target):
        return spark.createDataFrame([], batch_schema)
    return spark.read.schema(batch_schema).parquet(target).select(*batch_schema.fieldNames())


def batch_prints(batch: DataFrame, batch_col: str) -> DataFrame:
    """Rows and a checksum of the contents of each extract batch."""
    contents = F.xxhash64(*batch.columns).cast("decimal(20,0)")
    return batch.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(contents).alias("contents"))


def mark_committed(batch: DataFrame, target: str, batch_col: str) -> None:
    """Record what ``batch`` held of each extract batch as merged into ``target`` (written after the merge)."""
    batch_prints(batch, batch_col).coalesce(1).write.mode("append").parquet(join(target, "_committed"))


def pending(batch: DataFrame, target: str, batch_col: str) -> DataFrame:
    """Rows of extract batches not yet merged into ``target`` with the same contents.

    A batch that comes in parts, or again with more rows, is merged again:
    the merge keeps what it already holds.
    """
    spark, folder = batch.sparkSession, join(target, "_committed")
    if not exists(spark, folder):
        return batch
    prints = batch_prints(batch, batch_col)
    done = spark.read.schema(prints.schema).parquet(folder).distinct()
    todo = prints.join(done, prints.columns, "left_anti")
    return batch.join(todo, batch_col, "left_semi").select(*batch.columns)
