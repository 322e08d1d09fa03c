"""Spark session defaults and the shared work folder.

Jobs that materialise intermediate tables or keep streaming state write them
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors, so a lost executor never takes a written table with
it.  A session without that setting gets a fresh folder only when it runs in
local mode (tests, a laptop); on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "storepulse", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and partition counts at run time: a join side that turns
    out small after its shuffle is broadcast, skewed partitions are split, and
    tiny partitions are coalesced.  The UI stays off.  The shuffle partition
    count is set only when given (tests, a laptop); under ``spark-submit`` the
    cluster's own setting stays in force, since builder settings override it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_library() -> None:
    """Send this package's code with the Python functions Spark runs in its workers.

    Grouped model fits run in Python worker processes on the executors.  The
    package is registered with PySpark's cloudpickle so that functions defined
    in it travel by value, and executors need no installed copy.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if not getattr(package, "_shipped", False):
        cloudpickle.register_pickle_by_value(package)
        package._shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream state.

    Read from the session; only a local-mode session without the setting gets
    a new folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="storepulse-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'dashboard')``."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "storepulse", *parts)


def output_path(spark: SparkSession, name: str) -> str:
    """Where the result table ``name`` is kept if the caller gives no path.

    The folder named in ``spark.storepulse.output.dir`` stays the same between
    sessions, so the next day's run finds the tables of the last; without that
    setting, tables last as long as the session's work folder.
    """
    root = spark.conf.get("spark.storepulse.output.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else work_path(spark, name)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path`, with a unique last segment for one run."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")
