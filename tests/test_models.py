"""Model fits on simulated series with known parameters (fixed seeds)."""

from __future__ import annotations

import datetime as dt
import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.operators import arima


def _ar1(n, phi, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = phi * x[t - 1] + e[t]
    return x


def _fits(spark, made, steps=0, **how):
    """Fits of made-up series, by name."""
    rows = [(k, dt.date(2015, 1, 1) + dt.timedelta(days=i), float(v)) for k, xs in made.items() for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "k string, day date, v double")
    return {r.k: r for r in arima.fitted(df, ["k"], "day", "v", F.lit(steps), **how).collect()}


def test_arma_weights_follow_from_lag_sums(spark):
    rng = np.random.default_rng(3)
    e = rng.normal(size=3000)
    x = np.zeros(3000)
    for t in range(1, 3000):
        x[t] = 0.5 * x[t - 1] + e[t] + 0.4 * e[t - 1]
    rows = [("a", dt.date(2015, 1, 1) + dt.timedelta(days=i), float(v) + 1e6) for i, v in enumerate(x)]
    sums = arima.lag_sums(spark.createDataFrame(rows, "k string, day date, v double"), ["k"], "day", "v", [(0, 0)]).first()
    centred = x - x.mean()
    assert sums.covariances[:3] == pytest.approx([centred[k:] @ centred[:3000 - k] / 3000 for k in range(3)], rel=1e-6)
    fit = arima.fitter(np.array(sums.covariances), 3000)((1, 1, 0, 0))
    assert fit.ar[1] == pytest.approx(0.5, abs=0.07) and fit.ma[1] == pytest.approx(0.4, abs=0.07)
    # One step ahead: the past value and the last innovation, weighted.
    ahead = _fits(spark, {"a": x}, 1, orders=[(1, 0, 1)])["a"].forecast
    assert ahead[0] == pytest.approx(0.5 * x[-1] + 0.4 * e[-1], abs=0.3)


def test_seasonal_search_continues_the_week_and_ignores_level_and_scale(spark):
    t = np.arange(189)
    week = 100 + 10 * np.sin(2 * np.pi * t / 7)
    y = week[:182] + np.random.default_rng(5).normal(size=182) * 3
    found = _fits(spark, {"plain": y, "moved": 1e7 + 1000 * y}, 7)
    assert np.abs(np.array(found["plain"].forecast) - week[182:]).max() < 10
    assert found["moved"].forecast == pytest.approx([1e7 + 1000 * v for v in found["plain"].forecast], rel=1e-6)
    names = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")
    assert [found["plain"][n] for n in names] == [found["moved"][n] for n in names]


def test_series_of_every_length_have_forecasts(spark):
    made = {str(n): 50 + np.arange(n) % 7 for n in (1, 2, 5, 8, 9, 15, 30)} | {"flat": np.full(40, 3.0)}
    found = _fits(spark, made, 7)
    assert found.keys() == made.keys()
    assert all(len(r.forecast) == 7 and np.isfinite(r.forecast).all() for r in found.values())
    assert found["1"].forecast == pytest.approx([50.0] * 7) and found["flat"].forecast == pytest.approx([3.0] * 7)
    assert found["30"].forecast == pytest.approx([50 + (30 + i) % 7 for i in range(7)])


def test_lag_weights_difference_a_series():
    x = np.random.default_rng(1).normal(size=40)
    want = np.diff(x[7:] - x[:-7])
    assert np.convolve(x, arima.lag_weights(1, 1), "valid") == pytest.approx(want)
