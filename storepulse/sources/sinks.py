"""Table writers.

* :func:`replace_table`     the whole table is rewritten (dashboards, reports)
* :func:`append_table`      rows are added (logs of runs)
* :func:`replace_partitions` only the partitions present in the new rows are
  rewritten (dynamic partition overwrite): loading a day twice replaces that
  day instead of appending it twice
* :func:`materialize`       write an intermediate table once and read it back,
  so later stages reuse it and lineage is cut at a shared, durable folder
* :func:`export_partitioned` one folder per group value (file exports)
* :func:`checkpointed`      a small table read by many stages, stored once in the
  checkpoint folder
* :func:`shuffles_removed_early` a long job's steps leave no shuffle files behind
* :class:`Scratch`           intermediate tables of one job run, written once,
  read by every later stage, and removed when the run has written its output

Partitioned writes ask for a REBALANCE of the rows by the partition columns
rather than a plain repartition: rows of one partition value still go to few
tasks (few files per folder), but AQE splits a value whose rows are too many
for one task, so one large day or one hot shop never becomes a single task.
Exports have many small groups instead, and deal them out by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import checkpoint_root, fresh_work_path


def replace_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> None:
    """Replace the whole table, partitions without new rows included."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Add rows to a table.  A rerun adds them again; use :func:`replace_partitions` where a
    load must be safe to repeat."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       fmt: str = "parquet") -> None:
    """Overwrite only the partitions that ``df`` holds rows for."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.hint("rebalance", *partition_by).write.mode("overwrite").format(fmt)
           .partitionBy(*partition_by).save(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored rows.

    Meant for small derived tables that many later stages read, such as one
    value per shop and day: each reader, and each scalar taken from it, scans
    the stored rows instead of recomputing them from the raw feed, and the
    lineage is cut, so a lost executor costs a re-read.  Spark removes the
    files once the DataFrame is no longer referenced
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Within the block, shuffle files go when the write or checkpoint that needed them ends.

    Otherwise they stay until the driver's garbage collector finds them unused, so the steps
    of a long job add up on disk.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to ``path`` and return a DataFrame reading it back."""
    replace_table(df, path, partition_by=partition_by)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def safe_name(col):
    """A group value usable as a folder name: '/' replaced by '_'."""
    return F.regexp_replace(col, "/", "_")


FOLDERS_PER_TASK = 100


def export_partitioned(df: DataFrame, path: str, keys: list[str], fmt: str = "csv") -> None:
    """One output folder per distinct value of ``keys``; empty groups get none.

    Making a folder takes longer than writing its few rows, so tasks are dealt by the number
    of folders, not by size.  ``df`` is read twice; store it first if it is costly.
    """
    out = df
    for k in keys:
        out = out.withColumn(f"{k}_part", safe_name(F.col(k)))
    parts = [f"{k}_part" for k in keys]
    tasks = out.select(*parts).distinct().count() // FOLDERS_PER_TASK + 1
    writer = (out.repartition(tasks, *parts).write.mode("overwrite")
              .option("partitionOverwriteMode", "static").partitionBy(*parts))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def _on_file_system(spark: SparkSession, path: str):
    """The Hadoop file system of the path's scheme (local, HDFS, object store), and the path on it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = _on_file_system(spark, path)
    return files.exists(hpath)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run made."""
    files, hpath = _on_file_system(spark, path)
    files.delete(hpath, True)


class Scratch:
    """Intermediate tables of one job run in the shared work folder.

    A DataFrame that several later stages read (encoded baskets, itemsets) is
    otherwise recomputed by each of them from the raw input: scan, explode,
    deduplicate and aggregate again.  :meth:`keep` writes it once as Parquet
    and returns a DataFrame reading it, which also cuts the lineage, so a lost
    executor costs a re-read instead of a recomputation.  Every folder has a
    fresh unique name, and on leaving the ``with`` block the folders this
    object made are removed; the job must have written its output by then.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.paths = spark, job, []

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        path = fresh_work_path(self.spark, "scratch", f"{self.job}-{label}")
        self.paths.append(path)
        return materialize(df, path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        for path in self.paths:
            remove_path(self.spark, path)
        self.paths = []
