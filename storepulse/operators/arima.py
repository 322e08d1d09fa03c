"""Seasonal ARIMA for many daily series at once, from lag sums that Spark computes.

Estimation follows Hannan and Rissanen (1982).  A long autoregression gives the
innovations of a series; a second regression explains the series by its own
past values and past innovations.  Every cross product of both regressions
follows from the autocovariances of the differenced series, so Spark sums those
once, for all series, and all orders of a series are compared from the same few
numbers.  Only the small solve and the steps of the forecast run in Python.

Seasonal terms are additive: the lags of one and two weeks beside the first
ones.  Before its first day a series counts as average, so one rule holds for
series of every length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, IntegerType, StructType

from storepulse.operators.models import spread_groups
from storepulse.session import ship_library

PERIOD = 7
REACH = 2 * PERIOD   # longest lag of a term
LONG = 3 * PERIOD    # lags of the long autoregression
MOST = (5, 5, 2, 2)  # largest orders the search tries: AR, MA, seasonal AR, seasonal MA


def lag_weights(d: int, seasonal_d: int) -> np.ndarray:
    """Weights of x_t, x_{t-1}, ... in the series differenced ``d`` times by day and ``seasonal_d`` times by week."""
    weights = np.ones(1)
    for lag in [1] * d + [PERIOD] * seasonal_d:
        weights = np.convolve(weights, [1.0] + [0.0] * (lag - 1) + [-1.0])
    return weights


def lag_sums(df: DataFrame, keys: list[str], date: str, value: str,
             differencing: Sequence[tuple[int, int]]) -> DataFrame:
    """One row per series and differencing (d, seasonal_d), with all that a fit and its forecast need.

    ``covariances[k]`` is the mean product of the differenced series with itself
    k days before; ``recent`` holds the latest values less the series' ``mean``.
    Every window and sum is partitioned by the series, so rows shuffle once.
    """
    series = Window.partitionBy(*keys)
    in_order = series.orderBy(date)
    x = F.col(value).cast("double")
    rows = df.select(*keys, date, F.avg(x).over(series).alias("mean"), F.count("*").over(series).alias("days"),
                     (x - F.avg(x).over(series)).alias("_x"), F.row_number().over(in_order).alias("_n"))

    def differenced(d: int, seasonal_d: int) -> Column:
        return sum((F.lag("_x", k).over(in_order) * float(c)
                    for k, c in enumerate(lag_weights(d, seasonal_d)) if k and c), F.col("_x"))

    variants = [F.struct(F.lit(d).alias("d"), F.lit(s).alias("seasonal_d"), F.col(f"_w{d}_{s}").alias("_w"))
                for d, s in differencing]
    rows = (rows.select("*", *[differenced(d, s).alias(f"_w{d}_{s}") for d, s in differencing])
            .select(*keys, date, "mean", "days", "_x", "_n", F.explode(F.array(*variants)).alias("_v"))
            .select(*keys, date, "mean", "days", "_x", "_n", "_v.*"))
    one = [*keys, "d", "seasonal_d"]
    lags = range(REACH + LONG + 1)
    lagged = rows.select("*", *[F.lag("_w", k).over(Window.partitionBy(*one).orderBy(date)).alias(f"_l{k}")
                                for k in lags])
    kept = REACH + LONG + max(len(lag_weights(*v)) for v in differencing)
    latest = F.when(F.col("days") - F.col("_n") < kept, F.struct(date, "_x"))
    return lagged.groupBy(*one).agg(
        F.max(date).alias("last"), F.max("mean").alias("mean"), F.max("days").alias("days"),
        F.array(*[F.coalesce(F.try_divide(F.sum(F.col("_w") * F.col(f"_l{k}")), F.count("_w")), F.lit(0.0))
                  for k in lags]).alias("covariances"),
        F.sort_array(F.collect_list(latest)).alias("_recent")).select(
        *one, "last", "mean", "days", "covariances", F.col("_recent._x").alias("recent"))


def lag_sums_before(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """For every row, the same sums as :func:`lag_sums`, over the rows before it.

    The series is differenced once by day and once by week.  Lag products are summed as they
    run along the series, so a fit for each of many dates costs one pass over the rows.
    """
    in_order = Window.partitionBy(key).orderBy(date)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    weights, lags = lag_weights(1, 1), range(REACH + LONG + 1)
    differenced = sum((F.lag("_x", k).over(in_order) * float(c) for k, c in enumerate(weights) if k and c), F.col("_x"))
    rows = df.select("*", F.col(value).cast("double").alias("_x")).withColumn("_w", differenced)
    rows = rows.select("*", *[F.coalesce(F.col("_w") * F.lag("_w", k).over(in_order), F.lit(0.0)).alias(f"_p{k}") for k in lags])
    recent = in_order.rowsBetween(-(REACH + LONG + len(weights)), -1)
    return rows.select(
        *df.columns, F.count("*").over(before).alias("days"), F.avg("_x").over(before).alias("mean"),
        F.array(*[F.coalesce(F.try_divide(F.sum(f"_p{k}").over(before), F.count("_w").over(before)), F.lit(0.0)) for k in lags]).alias("covariances"),
        F.collect_list("_x").over(recent).alias("recent"))


class Fit(NamedTuple):
    """Weights by lag of past values (``ar``) and past innovations (``ma``), and the filter that gives innovations."""

    ar: dict[int, float]
    ma: dict[int, float]
    innovations: np.ndarray
    aic: float

    @property
    def stationary(self) -> bool:
        roots = np.roots([1.0, *(-self.ar.get(k, 0.0) for k in range(1, REACH + 1))])
        return bool(np.all(np.abs(roots) < 1))


def fitter(covariances: np.ndarray, days: int) -> Callable[[tuple[int, int, int, int]], Fit]:
    """A function that fits an order (p, q, seasonal p, seasonal q) to a series with these autocovariances."""
    at = np.arange(len(covariances))
    products = covariances[np.abs(at[:, None] - at)]
    phi = np.linalg.pinv(products[:LONG, :LONG], rcond=1e-10, hermitian=True) @ covariances[1:LONG + 1]
    innovations = np.concatenate([[1.0], -phi])

    @lru_cache(maxsize=None)
    def fit(order: tuple[int, int, int, int]) -> Fit:
        p, q, seasonal_p, seasonal_q = order
        ar, ma = (sorted({*range(1, n + 1), *range(PERIOD, s * PERIOD + 1, PERIOD)})
                  for n, s in ((p, seasonal_p), (q, seasonal_q)))
        terms = np.zeros((len(ar) + len(ma), len(covariances)))
        for row, lag in zip(terms, ar):
            row[lag] = 1.0
        for row, lag in zip(terms[len(ar):], ma):
            row[lag:lag + LONG + 1] = innovations
        target = terms @ covariances
        weights = np.linalg.pinv(terms @ products @ terms.T, rcond=1e-10, hermitian=True) @ target
        variance = max(covariances[0] - weights @ target, 1e-9 * covariances[0], 1e-300)
        # The same number of days for every differencing, so that their values compare.
        aic = days * (np.log(2 * np.pi * variance) + 1) + 2 * (len(terms) + 1)
        return Fit(dict(zip(ar, weights)), dict(zip(ma, weights[len(ar):])), innovations, float(aic))

    return fit


def stepwise(score: Callable[[tuple[int, ...]], float]) -> tuple[int, ...]:
    """The order reached from all zeros by changing one order by one as long as that lowers ``score``."""
    best = (0, 0, 0, 0)
    while True:
        near = [best[:i] + (n,) + best[i + 1:] for i, most in enumerate(MOST)
                for n in (best[i] - 1, best[i] + 1) if 0 <= n <= most]
        found = min([best, *near], key=score)
        if found == best:
            return best
        best = found


def forecast(fit: Fit, recent: np.ndarray, differencing: np.ndarray, steps: int) -> list[float]:
    """The next values of a series whose latest ones are ``recent``; future innovations are 0."""
    x = [0.0] * (REACH + LONG + len(differencing) - len(recent)) + list(recent)
    w = np.convolve(x, differencing, "valid").tolist()
    e = np.convolve(w, fit.innovations, "valid").tolist()
    for _ in range(steps):
        w.append(sum(c * w[-k] for k, c in fit.ar.items()) + sum(c * e[-k] for k, c in fit.ma.items()))
        e.append(0.0)
        x.append(w[-1] - sum(c * x[-k] for k, c in enumerate(differencing) if k))
    return x[len(x) - steps:]


def fitted(df: DataFrame, keys: list[str], date: str, value: str, steps: Column,
           orders: Sequence[tuple[int, int, int]] | None = None,
           differencing: Sequence[tuple[int, int]] = ((1, 1),)) -> DataFrame:
    """Fits and forecasts of every series: one row per series and order.

    ``orders`` lists the (p, d, q) to fit; without it, each differencing
    (d, seasonal_d) gets the seasonal order that a stepwise search by AIC finds.
    ``steps`` is the number of days to forecast, an expression that may use the
    series' ``last`` day.  Fits that are not stationary give no row.
    """
    ship_library()
    if orders:
        differencing = sorted({(d, 0) for _, d, _ in orders})
    sums = lag_sums(df, keys, date, value, differencing).withColumn("steps", steps.cast("int"))
    schema = StructType([df.schema[k] for k in keys])
    for name in ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"):
        schema = schema.add(name, IntegerType())
    schema = schema.add("aic", DoubleType()).add("last", DateType()).add("forecast", ArrayType(DoubleType()))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                fit = fitter(np.asarray(row["covariances"], dtype=float), row["days"])
                found = ([(p, q, 0, 0) for p, d, q in orders if d == row["d"]] if orders else
                         [stepwise(lambda o: fit(o).aic if fit(o).stationary else np.inf)])
                for order in found:
                    if fit(order).stationary:
                        ahead = forecast(fit(order), row["recent"], lag_weights(row["d"], row["seasonal_d"]), row["steps"])
                        names = zip(("p", "q", "seasonal_p", "seasonal_q"), order)
                        rows.append({**row, **dict(names), "aic": fit(order).aic,
                                     "forecast": [v + row["mean"] for v in ahead]})
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return spread_groups(sums, keys).mapInPandas(solve, schema)


def forecast_days(fits: DataFrame) -> DataFrame:
    """One row per forecast day: the columns of ``fits`` with ``step`` from 1, ``date`` and ``forecast``."""
    rest = [c for c in fits.columns if c != "forecast"]
    return (fits.select(*rest, F.posexplode("forecast").alias("_i", "forecast"))
            .select(*rest, (F.col("_i") + 1).alias("step"), F.date_add("last", F.col("_i") + 1).alias("date"), "forecast"))
