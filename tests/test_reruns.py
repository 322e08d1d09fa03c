"""Jobs that write tables, run again on other input, and series far from zero."""

from __future__ import annotations

import datetime as dt
import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.operators import series
from storepulse.plans import footfall, sectors, traffic_series, weekly_sheets
from storepulse.sources.tables import SCHEMAS, read_table
from storepulse.streaming import footfall_stream


def test_a_smaller_rerun_returns_only_its_own_rows(spark, sf_small, sf_mid, tmp_path):
    for job, keys in ((weekly_sheets.weekly_sheet_ingest, ["shop_code", "year", "week", "row_no"]),
                      (sectors.sector_sheet_ingest, ["shop_nr", "sector", "date"])):
        alone = job(spark, sf_small, str(tmp_path / f"{job.__name__}-a")).select(*keys).collect()
        job(spark, sf_mid, str(tmp_path / f"{job.__name__}-b")).count()
        again = job(spark, sf_small, str(tmp_path / f"{job.__name__}-b")).select(*keys)
        if job is weekly_sheets.weekly_sheet_ingest:
            assert sorted(again.collect()) == sorted(alone)
        else:
            assert {r.date for r in again.collect()} == {r.date for r in alone}


def test_one_reading_per_counter_time_count_and_arrival(spark):
    """Made-up readings: the same one under two spellings of the store."""
    at = dt.datetime(2024, 3, 1, 9)
    feed = spark.createDataFrame([("S1_in_1_a", n, None, "in", at, 4, at) for n in ("Mall", "MALL East")], SCHEMAS["footfall"])
    none = lambda name: spark.createDataFrame([], SCHEMAS[name])
    rows = footfall.enriched_readings(feed, none("shop_counters"), none("shops")).collect()
    assert [(r.camera_name, r.store_name, r.people_in) for r in rows] == [("S1_in_1_a", "MALL", 4)]


def test_late_readings_count_while_their_window_is_open(spark, tmp_path):
    """Made-up feed in three arrivals: day 1; a late reading of day 1 in time; one that is too late."""
    def land(day, hour, people):
        ts = dt.datetime(2024, 3, day, hour)
        spark.createDataFrame([("S1_in_1_a", "x", None, "in", ts, people, ts)], SCHEMAS["footfall"]).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "feed"))
        footfall_stream.drain(footfall_stream.daily_counter_totals(footfall_stream.read_feed_stream(spark, str(tmp_path / "feed"))),
                              str(tmp_path / "out"), str(tmp_path / "state"))
    for reading in ((1, 8, 5), (2, 20, 1), (1, 9, 100), (4, 9, 1), (1, 10, 1000), (6, 9, 1)):
        land(*reading)
    found = {r.window_start.day: r.people_in for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found == {1: 105, 2: 1, 4: 1}


def test_the_next_session_finds_result_tables(spark, sf_small, tmp_path):
    name = "spark.storepulse.output.dir"
    first, second = spark.newSession(), spark.newSession()
    for session in (first, second):
        session.conf.set(name, str(tmp_path))
    days = [dt.date(2024, 7, 1), dt.date(2024, 7, 2)]
    for session, day in zip((first, second), days):
        assert {r.run_date for r in traffic_series.footfall_forecast(session, sf_small, day).collect()} == {day}
    assert {r.run_date for r in spark.read.parquet(str(tmp_path / "footfall_forecast")).collect()} == set(days)
