"""Estimated visitors, forecasts against what followed, and typed events, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from storepulse.plans import conversion, footfall, traffic_series

MONDAY = dt.date(2024, 1, 1)


def _day(n):
    return MONDAY + dt.timedelta(days=n)


def test_estimates_stay_within_what_the_weekday_has_seen(spark):
    sales = [(1, _day(0), 10), (1, _day(1), 10), (1, _day(7), 40), (1, _day(8), 1), (1, _day(2), 10), (2, _day(0), 5), (1, _day(14), 12)]
    seen = [(1, _day(0), 100), (1, _day(1), 80), (1, _day(7), 0), (1, _day(8), -3), (1, _day(21), 130)]
    found = {(r.shop_id, r.date): r for r in conversion.with_estimated_visitors(
        spark.createDataFrame(sales, "shop_id long, date date, transactions long"),
        spark.createDataFrame(seen, "shop_id long, date date, people_in long")).collect()}
    assert len(found) == len(sales)
    measured = found[1, _day(0)]
    assert (measured.measured, measured.estimated, measured.visitors, measured.conversion_rate) == (100, False, 100, 0.1)
    # Nine visitors a sale: 360 is more than any Monday has seen, 9 less than any Tuesday.
    assert (found[1, _day(7)].estimated, found[1, _day(7)].visitors) == (True, 130)
    assert (found[1, _day(8)].estimated, found[1, _day(8)].visitors) == (True, 80)
    assert (found[1, _day(14)].measured, found[1, _day(14)].visitors) == (None, 108)
    # No Wednesday was counted: any day's visitors are the bounds.
    assert found[1, _day(2)].visitors == 90
    assert (found[2, _day(0)].visitors, found[2, _day(0)].conversion_rate, found[2, _day(0)].estimated) == (None, None, True)


def test_backtest(spark):
    week = [30, 12, 15, 18, 40, 80, 5]
    steady = [("a", _day(i), week[i % 7]) for i in range(42)]
    wild = [("b", _day(i), (i * i * 37) % 101) for i in range(70)]
    schema = "shop_code string, date date, traffic long"
    rows = traffic_series.weekly_backtest(spark.createDataFrame(steady + wild, schema)).collect()
    assert {r.origin for r in rows if r.shop_code == "a"} == {_day(7 * i) for i in range(1, 6)}
    assert len(rows) == 7 * (5 + 9)
    for r in rows:
        if r.origin == _day(7):
            assert r.forecast is None and r.error is None and r.rmse is None
        else:
            assert r.forecast >= 0 and r.error == r.actual - r.forecast
            assert r.shop_code == "b" or abs(r.error) <= 1
    one = [r for r in rows if r.shop_code == "b" and r.origin == _day(35)]
    assert math.isclose(one[0].rmse, math.sqrt(sum(r.error ** 2 for r in one) / 7)) and len({r.rmse for r in one}) == 1
    changed = [(s, d, t if d < _day(35) else 999) for s, d, t in wild]
    again = traffic_series.weekly_backtest(spark.createDataFrame(changed, schema)).collect()
    forecasts = lambda found: {(r.origin, r.date): r.forecast for r in found if r.shop_code == "b" and r.origin <= _day(35)}
    assert forecasts(again) == forecasts(rows)


def test_dashboard_labels_and_means(spark):
    """Expected rows written out by hand: two readings at 7 and one at 12 on the day itself."""
    at = lambda day, hour, minute: dt.datetime.combine(day, dt.time(hour, minute))
    day = dt.date(2024, 6, 15)
    rows = [("S1", "S1_in_1", at(day, 7, 0), 4), ("S1", "S1_in_1", at(day, 7, 5), 5), ("S1", "S1_in_2", at(day, 12, 0), 8)]
    readings = spark.createDataFrame(rows, "shop_code string, camera_name string, reading_ts timestamp_ntz, people_in int")
    board = {tuple(r)[1:4]: r.people_in for r in footfall.dashboard_from_readings(readings, day).collect()}
    assert board["hourly_data", "day", "07"] == 4 and board["hourly_data", "month", "12"] == 8
    assert board["entrances_distr", "week", "S1_in_1"] == 9
    assert (board["traffic_mall", "day", "2024-06-15"], board["traffic_mall", "week", "24"], board["traffic_mall", "month", "June"]) == (17, 17, 17)
