"""Streaming daily totals on hand-made landed files: repeats, late rows, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from storepulse.session import checkpoint_root
from storepulse.sources.tables import SCHEMAS
from storepulse.streaming import footfall_stream as fs


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["footfall"]).coalesce(1).write.mode("append").parquet(folder)


def _r(cam, ts, n, received=None):
    t = dt.datetime.fromisoformat(ts)
    return (cam, "Shop One", None, "in", t, n, received or t)


def test_daily_totals_drop_late_rows_and_count_repeats_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
    batches = [
        # Day 1 twice over the same minute (an exact repeat), one with a stray space in the id.
        [_r("S1_in_1_ip", "2024-01-01 09:00", 5), _r("S1_in_1_ip", "2024-01-01 09:00", 5),
         _r("S1_in _1_ip", "2024-01-01 10:00", 2), _r("S1_in_1_ip", "2024-01-02 12:00", 7)],
        [_r("S1_in_1_ip", "2024-01-04 10:00", 3), _r("S1_in_1_ip", "2024-01-04 11:00", None)],
        # A reading of day 1 arriving after the watermark passed day 1: dropped.
        [_r("S1_in_1_ip", "2024-01-01 15:00", 100, dt.datetime(2024, 1, 6)),
         _r("S1_in_1_ip", "2024-01-06 10:00", 1)],
    ]
    dropped = 0
    for rows in batches:
        _land(spark, landing, rows)
        # Each drain stops after the files landed so far; the next one restarts from the checkpoint.
        run = fs.drain(fs.daily_counter_totals(fs.read_feed_stream(spark, landing, files_per_batch=1)),
                       sink, ckpt)
        dropped += run.dropped_late
    got = {(r.camera_name, r.window_start.date()): r.people_in
           for r in spark.read.parquet(sink).collect()}
    assert got == {("S1_in_1_ip", dt.date(2024, 1, 1)): 7, ("S1_in_1_ip", dt.date(2024, 1, 2)): 7,
                   ("S1_in_1_ip", dt.date(2024, 1, 4)): 3}
    assert dropped >= 1


def test_lateness_is_judged_by_arrival_within_one_batch(spark):
    """One file brings on-time and late readings together: of day 1, only what came by the end of day 2 counts."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
    _land(spark, landing, [
        _r("S1_in_1_ip", "2024-01-01 09:00", 5), _r("S1_in_1_ip", "2024-01-01 10:00", 20, dt.datetime(2024, 1, 2, 23, 59)),
        _r("S1_in_1_ip", "2024-01-01 11:00", 100, dt.datetime(2024, 1, 3)), _r("S1_in_1_ip", "2024-01-05 10:00", 1)])
    run = fs.drain(fs.daily_counter_totals(fs.read_feed_stream(spark, landing)), sink, ckpt)
    assert [(r.window_start.date(), r.people_in) for r in spark.read.parquet(sink).collect()] == [(dt.date(2024, 1, 1), 25)]
    assert run.dropped_late == 1


def test_state_has_no_more_partitions_than_the_cluster_has_cores(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
    _land(spark, landing, [_r("S1_in_1_ip", "2024-01-01 09:00", 5), _r("S1_in_1_ip", "2024-01-05 10:00", 1)])
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        fs.drain(fs.hourly_shop_totals(fs.read_feed_stream(spark, landing)), sink, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in os.listdir(os.path.join(ckpt, "state", "0")) if p.isdigit()]) == cores
    assert [r.people_in for r in spark.read.parquet(sink).collect()] == [5]


def test_a_backlog_takes_one_batch_for_each_arrival(spark):
    """Windows closed by one arrival come with the next one; restarts, repeats and late readings change nothing."""
    arrivals = [
        [_r("S1_in_1_ip", "2024-01-01 09:00", 5), _r("S1_in_1_ip", "2024-01-01 09:00", 5), _r("S1_in_1_ip", "2024-01-01 13:00", 7)],
        [_r("S1_in_1_ip", "2024-01-01 09:30", 100, dt.datetime(2024, 1, 1, 14)), _r("S1_in_1_ip", "2024-01-01 13:30", 2),
         _r("S1_in_1_ip", "2024-01-02 09:00", 1)],
        [_r("S1_in_1_ip", "2024-01-03 09:00", 3)]]
    totals, batches = [], []
    for backlog in (True, False):
        root = tempfile.mkdtemp(prefix="stream-test-")
        landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
        runs = []
        for i, rows in enumerate(arrivals, 1):
            _land(spark, landing, rows)
            runs.append(fs.drain(fs.hourly_shop_totals(fs.read_feed_stream(spark, landing)), sink, ckpt,
                                 more_to_come=backlog and i < len(arrivals)))
        assert sum(r.dropped_late for r in runs) == 1
        batches.append(len([c for c in os.listdir(os.path.join(ckpt, "commits")) if c.isdigit()]))
        totals.append({r.window_start: r.people_in for r in spark.read.parquet(sink).collect()})
    assert totals[0] == totals[1] == {dt.datetime(2024, 1, 1, 9): 5, dt.datetime(2024, 1, 1, 13): 9, dt.datetime(2024, 1, 2, 9): 1}
    assert batches == [4, 6]


def test_dashboard_counts_every_reading_once_however_late(spark):
    root = tempfile.mkdtemp(prefix="dashboard-test-")
    landing, folder = os.path.join(root, "landing"), os.path.join(root, "tables")
    counters = spark.createDataFrame([("S1_in_9_ip", "S1", "s", "e", "in", "9", "ip", "no", True)], SCHEMAS["shop_counters"])
    first = [_r("S1_in_1_ip", "2024-01-02 09:00", 5), _r("S1_in_1_ip", "2024-01-03 09:00", 7), _r("S1_in_9_ip", "2024-01-09 09:00", 9)]
    late = [_r("S1_in_1_ip", "2024-01-02 10:00", 2, dt.datetime(2024, 2, 9)), _r("S1_in _1_ip", "2024-01-03 09:00", 7)]
    days = lambda board: {r.label: r.people_in for r in board.filter("type_request = 'traffic_mall' and time_period = 'day'").collect()}
    _land(spark, landing, first)
    assert days(fs.refresh_dashboard(spark, landing, counters, folder)) == {"2024-01-02": 5, "2024-01-03": 7}
    for rows in (late, first, late):  # the second and third time, everything is a copy
        _land(spark, landing, rows)
        board = fs.refresh_dashboard(spark, landing, counters, folder)
        assert days(board) == {"2024-01-02": 7, "2024-01-03": 7}
    assert {r.label for r in board.filter("type_request = 'hourly_data' and time_period = 'day'").collect()} == {"09"}


def test_dashboard_stores_readings_once(spark):
    """The reading table itself serves the later steps; no second copy of a batch goes to the checkpoint folder."""
    root = tempfile.mkdtemp(prefix="dashboard-test-")
    counters = spark.createDataFrame([], SCHEMAS["shop_counters"])
    _land(spark, f"{root}/landing", [_r("S1_in_1_ip", "2024-01-02 09:00", 5)])
    store = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(store))
    assert fs.refresh_dashboard(spark, f"{root}/landing", counters, f"{root}/tables").count() > 0
    assert not [d for d in set(os.listdir(store)) - before if d.startswith("rdd-")]
