"""Session set-up, shared work folders and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "ledgerloom.shipped"


def get_session(app: str = "ledgerloom", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session tuned for report jobs.

    Adaptive execution re-plans joins and coalesces small shuffle
    partitions at run time; skew-join splitting handles a hot outlet or
    product.  The session zone is UTC so that UTC hours and days are what
    the jobs compute.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of frames no longer referenced are removed, so the
        # shared checkpoint folder does not grow with every job of a session.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints, as Spark names it.

    It is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local
    session without that setting gets a fresh folder of its own; on a
    cluster an unset value is an error, since a folder on one machine is
    not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root


def shared_root(spark: SparkSession) -> str:
    """``checkpoint_folder``, as a plain path if it is on a mounted disk."""
    return strip_scheme(checkpoint_folder(spark))


def strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared root."""
    path = os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(jpath)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerloom`` importable in Python workers (once per context).

    Python steps (pandas UDFs, the workbook source and sink) are pickled by
    reference, so workers must be able to import the package.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or getattr(sc, "_ledgerloom_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zpath = tempfile.mkstemp(prefix="ledgerloom-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    sc._ledgerloom_shipped = True
