"""Files and tables on whatever storage Spark reaches.

Paths may name any store that Spark is set up for (``hdfs://``, an object
store, ``file:`` or a plain path), so existence checks, listings and small
marker files go through Spark's own file systems and never through the
local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import checkpoint_folder


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside ``folder``; none if it doesn't exist."""
    fs, jpath = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def files_below(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files under ``folder``, at any depth."""
    fs, jpath = _file_system(spark, folder)
    found, paths = fs.listFiles(jpath, True), []
    while found.hasNext():
        paths.append(found.next().getPath().toString())
    return paths


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` on the same store, in place of a file of that name."""
    fs, old = _file_system(spark, source)
    new = spark._jvm.org.apache.hadoop.fs.Path(target)
    if fs.getScheme() == "file":
        # Without its checksum file, which would forbid later edits by other programs.
        if not fs.getRawFileSystem().rename(old, new):
            raise OSError(f"cannot move {source} to {target}")
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(old, new, options)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made in the same run."""
    fs, jpath = _file_system(spark, folder)
    fs.delete(jpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, with its folders."""
    fs, jpath = _file_system(spark, path)
    fs.create(jpath, True).close()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing uses yet."""
    return join(checkpoint_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """Intermediate tables of one job, written once under the shared folder.

    Writing a table cuts its lineage: what follows reads the files, also
    after an executor is lost.  ``drop`` removes a table that this object
    wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_folder(spark, name)
        self.written = 0
        self.paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = join(self.folder, str(self.written))
        self.written += 1
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        delete_folder(self.spark, self.paths.pop(id(stored)))
