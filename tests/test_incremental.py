"""Incremental reading-table maintenance on hand-made batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from storepulse.operators.dedupe import drop_repeats
from storepulse.plans import incremental as inc
from storepulse.sources.tables import SCHEMAS

T = dt.datetime.fromisoformat


def _feed(spark, rows):
    return spark.createDataFrame(
        [(cam, "Shop One", None, "in", T(ts), n, T(rec)) for cam, ts, n, rec in rows], SCHEMAS["footfall"])


def _table(df):
    return {(r.camera_name, r.reading_ts): (r.people_in, r.received_ts) for r in df.collect()}


def test_upsert_keeps_latest_received_value_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "readings")
    first = _feed(spark, [
        ("A_in_1_ip", "2024-01-01 09:00", 5, "2024-01-01 09:05"),
        ("A_in_1_ip", "2024-01-01 09:01", 3, "2024-01-01 09:06"),
        ("A_in _1_ip", "2024-01-02 09:00", None, "2024-01-02 09:05"),
    ])
    later = _feed(spark, [
        # A correction received later replaces the first value of 09:00.
        ("A_in_1_ip", "2024-01-01 09:00", 6, "2024-01-03 08:00"),
        ("A_in_1_ip", "2024-01-01 09:00", 6, "2024-01-03 08:00"),
        # Same arrival time as the stored null: the value wins over null.
        ("A_in_1_ip", "2024-01-02 09:00", 4, "2024-01-02 09:05"),
        ("A_in_1_ip", "2024-01-05 10:00", 1, "2024-01-05 10:01"),
    ])
    inc.upsert_readings(spark, path, first)
    once = _table(inc.upsert_readings(spark, path, later))
    twice = _table(inc.upsert_readings(spark, path, later))
    want = {
        ("A_in_1_ip", T("2024-01-01 09:00")): (6, T("2024-01-03 08:00")),
        ("A_in_1_ip", T("2024-01-01 09:01")): (3, T("2024-01-01 09:06")),
        ("A_in_1_ip", T("2024-01-02 09:00")): (4, T("2024-01-02 09:05")),
        ("A_in_1_ip", T("2024-01-05 10:00")): (1, T("2024-01-05 10:01")),
    }
    assert once == want
    assert twice == want


def test_refresh_takes_in_late_readings_and_repeats_without_change(spark):
    root = tempfile.mkdtemp(prefix="refresh-test-")
    paths = [os.path.join(root, name) for name in ("readings", "sums", "board")]
    counters = spark.createDataFrame([], SCHEMAS["shop_counters"])
    first = _feed(spark, [("A_in_1_ip", "2024-01-01 09:00", 5, "2024-01-01 09:05"),
                          ("A_in_1_ip", "2024-01-02 09:00", 2, "2024-01-02 09:05")])
    late = first.union(_feed(spark, [("A_in_1_ip", "2024-01-02 10:00", 4, "2024-01-04 08:00")]))

    def day_total(feed, day):
        board = inc.daily_refresh(spark, feed, counters, *paths, dt.date(2024, 1, day)).collect()
        total = {r.label: r.people_in for r in board if (r.type_request, r.time_period) == ("entrances_distr", "month")}
        return total, spark.read.parquet(paths[0]).count()

    assert day_total(first, 1) == ({"A_in_1_ip": 5}, 1)
    assert day_total(first, 2) == ({"A_in_1_ip": 7}, 2)
    assert day_total(late, 2) == day_total(late, 2) == ({"A_in_1_ip": 11}, 3)


def test_drop_repeats_whole_rows_and_by_key(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (2, "c", 1.5), (2, "c", 1.5)]
    df = spark.createDataFrame(rows, "k long, v string, x double")
    assert sorted(drop_repeats(df).collect()) == sorted(set(df.collect()))
    by_key = drop_repeats(df.filter("k = 2"), ["k"]).collect()
    assert [tuple(r) for r in by_key] == [(2, "c", 1.5)]
