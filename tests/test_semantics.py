"""Semantics on small hand-made rows: calendar, nulls, rounding, order, joins, reshape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions.clean import half_even, ratio, token
from storepulse.operators.ordered import forward_fill
from storepulse.operators.reshape import pair_lists
from storepulse.operators.series import decompose_additive, fill_daily_gaps, rolling


def test_iso_week_turn_of_year(spark):
    r = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date").select(
        cal.iso_week("d").alias("w"), cal.iso_year("d").alias("y"), cal.weekday("d").alias("wd"),
        cal.weekday_name("d").alias("n"), cal.week_start("d").alias("ws")).first()
    assert (r.w, r.y, r.wd, r.n, r.ws) == (53, 2020, 6, "Sunday", dt.date(2020, 12, 28))


def test_iso_week_date_round_trip(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit(dt.date(2019, 12, 1)), F.col("id").cast("int")).alias("d"))
    back = days.select("d", cal.iso_week_date(cal.iso_year("d"), cal.iso_week("d"), cal.weekday("d")).alias("b"))
    assert back.filter(F.col("d") != F.col("b")).count() == 0


def test_ratio_and_half_even(spark):
    rows = spark.createDataFrame([(3, 0), (0, 0), (1, 8), (5, 2)], "a int, b int").select(
        ratio("a", "b").alias("r"), half_even(ratio("a", "b"), 2).alias("h")).collect()
    assert [r.r for r in rows[:2]] == [None, None]
    assert rows[2].h == 0.12 and rows[3].h == 2.5
    assert spark.range(1).select(half_even(F.lit(2.5), 0).alias("x")).first().x == 2.0


def test_token_missing_is_null(spark):
    r = spark.createDataFrame([("S1_in",)], "c string").select(token("c", 2).alias("t2"),
                                                               token("c", 4).alias("t4")).first()
    assert (r.t2, r.t4) == ("in", None)


@pytest.mark.parametrize("chunk", [1, 2, 3, 100])
def test_forward_fill_in_order_and_across_chunks(spark, chunk):
    rows = [("f1", 0, "a"), ("f1", 1, None), ("f1", 2, None), ("f1", 3, "b"), ("f1", 4, None),
            ("f1", 5, None), ("f1", 6, None), ("f2", 0, None), ("f2", 1, "c"), ("f2", 2, None)]
    df = spark.createDataFrame(rows, "f string, pos int, v string")
    out = forward_fill(df, "f", "pos", "v", "filled", chunk_rows=chunk)
    got = {(r.f, r.pos): r.filled for r in out.collect()}
    assert got == {("f1", 0): "a", ("f1", 1): "a", ("f1", 2): "a", ("f1", 3): "b", ("f1", 4): "b",
                   ("f1", 5): "b", ("f1", 6): "b", ("f2", 0): None, ("f2", 1): "c", ("f2", 2): "c"}


def test_pair_lists_pads_shorter_list(spark):
    df = spark.createDataFrame([("R", "A", True), ("R", "B", True), ("R", "C", True), ("R", "D", False)],
                               "region string, store string, active boolean")
    rows = sorted(pair_lists(df, "region", "active", "store", "act", "inact").collect(), key=lambda r: r.position)
    assert [(r.position, r.act, r.inact) for r in rows] == [(1, "A", "D"), (2, "B", None), (3, "C", None)]


def test_gap_fill_and_rolling_head(spark):
    df = spark.createDataFrame([("s", dt.date(2024, 1, 1), 1), ("s", dt.date(2024, 1, 2), 4),
                                ("s", dt.date(2024, 1, 4), 10)], "k string, d date, v int")
    filled = fill_daily_gaps(df, "k", "d", ["v"], 0)
    assert [r.v for r in filled.orderBy("d").collect()] == [1, 4, 0, 10]
    r = rolling(filled, "k", "d", "v", 3, "m", "s").orderBy("d").collect()
    assert [x.m for x in r] == [None, None, pytest.approx(5 / 3), pytest.approx(14 / 3)]


def test_gap_fill_keeps_null_key_series_and_fills_null_values(spark):
    rows = [(None, dt.date(2024, 1, 1), 2), (None, dt.date(2024, 1, 3), 5), ("t", dt.date(2024, 1, 5), None),
            ("t", dt.date(2024, 1, 6), 3), ("u", dt.date(2024, 1, 9), 7)]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    got = sorted(((r.k or ""), r.d.day, r.v) for r in fill_daily_gaps(df, "k", "d", ["v"], 0).collect())
    assert got == [("", 1, 2), ("", 2, 0), ("", 3, 5), ("t", 5, 0), ("t", 6, 3), ("u", 9, 7)]


def test_decomposition_recovers_weekly_pattern(spark):
    pattern = [3.0, -1.0, 0.5, 2.0, -2.5, -1.0, -1.0]
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=t), 0.1 * t + pattern[t % 7]) for t in range(28)]
    out = decompose_additive(spark.createDataFrame(rows, "k string, d date, x double"), "k", "d", "x", 7)
    got = sorted(out.collect(), key=lambda r: r.d)
    assert got[0].trend is None and got[2].trend is None and got[3].trend is not None
    assert got[-1].trend is None
    for t, r in enumerate(got):
        assert r.seasonal == pytest.approx(pattern[t % 7], abs=1e-9)
        if r.trend is not None:
            assert r.trend == pytest.approx(0.1 * t, abs=1e-9)
            assert r.residual == pytest.approx(0.0, abs=1e-9)


def test_iso_week_range_filter_equals_week_number_test(spark):
    from pyspark.sql import functions as F

    from storepulse.functions import calendar as cal

    start = dt.date(2019, 12, 1)
    days = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(1700)], "d date")
    for year, first, last in [(2020, 1, 53), (2021, 1, 2), (2024, 2, 9), (2020, 53, 53)]:
        by_range = {r.d for r in days.filter(cal.in_iso_weeks("d", year, first, last)).collect()}
        by_number = {r.d for r in days.filter((cal.iso_year("d") == year)
                                              & cal.iso_week("d").between(first, last)).collect()}
        assert by_range == by_number and by_range
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 3, 23, 59),), (dt.datetime(2024, 3, 4, 0, 0),)], "t timestamp_ntz")
    assert [r.t.day for r in ts.filter(cal.in_iso_weeks(F.col("t"), 2024, 2, 9)).collect()] == [3]
