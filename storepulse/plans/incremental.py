"""Incremental maintenance of the reading table and the dashboard.

* :func:`upsert_readings` merges a batch of raw readings into the reading
  table so each (counter, minute) keeps its latest received value.  Only the
  reading dates the batch touches are rewritten.
* :func:`load_day` replaces one reading day with everything the feed holds for
  it, together with the day's hourly sums, and :func:`refresh_dashboard`
  rebuilds the dashboard from those sums, so a refresh reads the readings of
  one day only.  Loading a day twice leaves the tables unchanged, and readings
  received after a day was loaded are picked up when that day is loaded again.

Partitions rewritten by an upsert are first written to a staging folder under
the shared work folder and copied from there, so a table is never overwritten
while it is being read; the staging folder is removed once the copy is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.clean import no_spaces
from storepulse.plans.footfall import clean_readings, dashboard_from_sums, hourly_sums, opening_hours
from storepulse.session import fresh_work_path
from storepulse.sources import sinks
from storepulse.sources.sinks import checkpointed
from storepulse.sources.tables import SCHEMAS

READING_KEY = ["camera_name", "reading_ts"]
UPSERT_COLUMNS = ["camera_name", "reading_ts", "store_name", "store_tags", "counter_type", "people_in",
                  "received_ts"]
SUMS_SCHEMA = "shop_code string, camera_name string, hour int, people bigint, n bigint, date date"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if sinks.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (camera_name, reading_ts): greatest received_ts, then greater people_in.

    The choice is a max over a struct, so it is order-independent and runs as
    a partial (map-side) aggregate; null people_in sorts lowest.
    """
    best = F.max(F.struct("received_ts", "people_in", "store_name", "store_tags", "counter_type"))
    return (rows.groupBy(*READING_KEY).agg(best.alias("b"))
            .select(*READING_KEY, "b.store_name", "b.store_tags", "b.counter_type", "b.people_in",
                    "b.received_ts"))


def _rewrite_dates(spark: SparkSession, merged: DataFrame, table_path: str) -> None:
    staging = fresh_work_path(spark, "staging", "readings")
    sinks.replace_table(merged, staging, partition_by=["reading_date"])
    staged = spark.read.schema(merged.schema).parquet(staging)
    sinks.replace_partitions(staged, table_path, ["reading_date"])
    sinks.remove_path(spark, staging)


def upsert_readings(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` (rows shaped like the feed) into the table at ``table_path``."""
    incoming = (batch.withColumn("camera_name", no_spaces("camera_name"))
                .withColumn("reading_date", F.to_date("reading_ts")))
    schema = incoming.select(*UPSERT_COLUMNS, "reading_date").schema
    current = _read_or_empty(spark, table_path, schema)
    # The batch's dates, a few days, select the partitions of the table that are read.
    dates = [r.reading_date for r in incoming.filter("reading_date is not null").select("reading_date").distinct().collect()]
    touched = current.filter(F.col("reading_date").isin(dates) | F.col("reading_date").isNull())
    merged = (latest_per_key(touched.select(*UPSERT_COLUMNS).unionByName(incoming.select(*UPSERT_COLUMNS)))
              .withColumn("reading_date", F.to_date("reading_ts")))
    _rewrite_dates(spark, merged.select(*UPSERT_COLUMNS, "reading_date"), table_path)
    return spark.read.schema(schema).parquet(table_path).select(*UPSERT_COLUMNS)


def load_dates(spark: SparkSession, feed: DataFrame, counters: DataFrame, table_path: str, sums_path: str) -> None:
    """Replace every reading day present in ``feed``: its clean readings, and their hourly sums.

    Neither table is read to load a day, so the days are written in place.
    """
    rows = (opening_hours(clean_readings(feed, counters))
            .withColumn("reading_date", F.to_date("reading_ts"))
            .select(*SCHEMAS["footfall"].fieldNames(), "shop_code", "reading_date"))
    rows = checkpointed(rows)
    sinks.replace_partitions(rows, table_path, ["reading_date"])
    sinks.replace_partitions(hourly_sums(rows), sums_path, ["date"])


def load_day(spark: SparkSession, feed: DataFrame, counters: DataFrame, table_path: str, sums_path: str,
             day: dt.date) -> None:
    """Replace one reading day in both tables with what the feed holds for it."""
    load_dates(spark, feed.filter(F.to_date("reading_ts") == F.lit(day)), counters, table_path, sums_path)


def refresh_dashboard(spark: SparkSession, sums_path: str, dashboard_path: str, as_of: dt.date) -> DataFrame:
    """Replace the dashboard table with one built from the hourly sums; no reading is read."""
    board = dashboard_from_sums(spark.read.schema(SUMS_SCHEMA).parquet(sums_path), as_of)
    sinks.replace_table(board, dashboard_path)
    return spark.read.schema(board.schema).parquet(dashboard_path)


def daily_refresh(spark: SparkSession, feed: DataFrame, counters: DataFrame, table_path: str, sums_path: str,
                  dashboard_path: str, day: dt.date) -> DataFrame:
    """The daily job: load ``day`` into the reading tables, then rebuild the dashboard as of it."""
    load_day(spark, feed, counters, table_path, sums_path, day)
    return refresh_dashboard(spark, sums_path, dashboard_path, day)
