"""Time-series operators on long tables ``(key, date, value)``.

Many series are handled at once: every window is partitioned by the series
key, so each task holds whole series (a series is one value per day, its size
bounded by the calendar, not by the raw data).  Closed-form statistics
(autocorrelation, centred trend, rolling moments, differences) are window and
aggregate expressions that run inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.models import KPSS_LEVEL_CRIT, KPSS_LEVEL_P

Key = str | list[str]


def _keys(key: Key) -> list[str]:
    """Series key columns: one (a shop) or several (a shop and a differencing order)."""
    return [key] if isinstance(key, str) else list(key)


def fill_daily_gaps(df: DataFrame, key: str, date: str, values: list[str], fill=0) -> DataFrame:
    """Every date from each series' first to last date; missing dates get ``fill``.

    One window pass, no join back to the input: each row emits its own date
    and the missing dates up to the next row's date, the latter with
    ``fill``.  The input is read once, and one date per row is assumed.
    """
    nxt = df.withColumn("_next", F.lead(date).over(Window.partitionBy(key).orderBy(date)))
    last = F.coalesce(F.date_sub("_next", 1), F.col(date))
    spread = nxt.select(key, F.col(date).alias("_own"), *values,
                        F.explode(F.sequence(F.col(date), F.greatest(last, F.col(date)))).alias(date))
    own = F.col(date) == F.col("_own")
    return spread.select(key, date, *[F.coalesce(F.when(own, F.col(v)),
                                                 F.lit(fill).cast(df.schema[v].dataType)).alias(v)
                                      for v in values])


def with_position(df: DataFrame, key: str, date: str, name: str = "t") -> DataFrame:
    """0-based position of each date within its series."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(date)) - 1)


def autocorrelation(df: DataFrame, key: str, date: str, value: str, max_lag: int = 20) -> DataFrame:
    """(key, lag, acf) for lags 0..max_lag below the series length.

    r_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2, m the series mean.
    """
    w_all = Window.partitionBy(key)
    w_ord = Window.partitionBy(key).orderBy(date)
    centred = df.select(key, date, (F.col(value) - F.avg(value).over(w_all)).alias("c"))
    lagged = centred.select(key, "c", *[F.lag("c", k).over(w_ord).alias(f"l{k}") for k in range(max_lag + 1)])
    sums = lagged.groupBy(key).agg(
        F.count("*").alias("n"), F.sum(F.col("c") * F.col("c")).alias("den"),
        *[F.sum(F.col("c") * F.col(f"l{k}")).alias(f"s{k}") for k in range(max_lag + 1)])
    stack = ", ".join(f"{k}, s{k}" for k in range(max_lag + 1))
    long = sums.selectExpr(key, "n", "den", f"stack({max_lag + 1}, {stack}) as (lag, num)")
    return (long.filter(F.col("lag") < F.col("n"))
            .select(key, F.col("lag").cast("int"),
                    F.try_divide(F.coalesce("num", F.lit(0.0)), F.when(F.col("den") != 0, F.col("den")))
                    .alias("acf")))


def rolling(df: DataFrame, key: str, date: str, value: str, n: int, mean_name: str, std_name: str) -> DataFrame:
    """Mean and sample standard deviation over this and the n-1 previous points; null until full."""
    w = Window.partitionBy(key).orderBy(date).rowsBetween(-(n - 1), 0)
    full = F.count(value).over(w) == n
    return (df.withColumn(mean_name, F.when(full, F.avg(value).over(w)))
            .withColumn(std_name, F.when(full, F.stddev_samp(value).over(w))))


def decompose_additive(df: DataFrame, key: str, date: str, value: str, period: int = 7) -> DataFrame:
    """Additive decomposition: centred moving average trend, periodic seasonal, residual.

    The trend is the mean of ``period`` points centred on t (odd period), null
    where the window is not full.  The seasonal term is the mean of
    (x - trend) per position t mod period, minus the mean of those means.
    """
    half = period // 2
    pos = with_position(df, key, date)
    w = Window.partitionBy(key).orderBy(date).rowsBetween(-half, half)
    trend = pos.withColumn("trend", F.when(F.count(value).over(w) == period, F.avg(value).over(w)))
    phase = trend.withColumn("phase", F.col("t") % period)
    means = (phase.groupBy(key, "phase").agg(F.avg(F.col(value) - F.col("trend")).alias("_m")))
    means = means.withColumn("seasonal", F.col("_m") - F.avg("_m").over(Window.partitionBy(key)))
    out = phase.join(means.select(key, "phase", "seasonal"), [key, "phase"], "left")
    return (out.withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
            .drop("phase", "t"))


def first_difference(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """previous = value of the previous date, diff = value - previous; first row dropped."""
    w = Window.partitionBy(key).orderBy(date)
    return (df.withColumn("previous", F.lag(value).over(w))
            .filter(F.col("previous").isNotNull())
            .withColumn("diff", F.col(value) - F.col("previous")))


def _interpolate(x, xs: tuple[float, ...], ys: tuple[float, ...]):
    """Piecewise-linear interpolation of ``x`` through (xs, ys), held constant beyond both ends; null stays null."""
    expr = F.when(x.isNull(), F.lit(None).cast("double")).when(x <= xs[0], F.lit(ys[0]))
    for (x0, y0), (x1, y1) in zip(zip(xs, ys), zip(xs[1:], ys[1:])):
        expr = expr.when(x <= x1, F.lit(y0) + (x - F.lit(x0)) * F.lit((y1 - y0) / (x1 - x0)))
    return expr.otherwise(F.lit(ys[-1]))


def kpss_level(df: DataFrame, key: Key, date: str, value: str) -> DataFrame:
    """KPSS level-stationarity test per series: (key, n, statistic, p_value, lags).

    e_t = x_t - mean, S_t = e_1 + ... + e_t (a running-sum window),
    statistic = sum S_t^2 / (n^2 lrv) with the Bartlett long-run variance
    lrv = (sum e_t^2 + 2 sum_{k<=L} (1 - k/(L+1)) sum_t e_t e_{t-k}) / n and
    L = floor(3 sqrt(n) / 13) (Kwiatkowski et al. 1992).  The p-value is
    interpolated in the published table and held at 0.10 and 0.01 beyond it.
    Lag products come from ``lag`` windows up to the largest L of any
    series (one small scalar), so every series is tested in one pass.
    """
    keys = _keys(key)
    w_all = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy(date)
    x = df.select(*keys, date, F.col(value).cast("double").alias("_x"))
    e = (x.withColumn("_e", F.col("_x") - F.avg("_x").over(w_all))
          .withColumn("_s", F.sum("_e").over(w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    longest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    cap = int(3.0 * longest ** 0.5 / 13.0)
    lagged = e.select(*keys, "_e", "_s", *[F.lag("_e", k).over(w_ord).alias(f"_l{k}") for k in range(1, cap + 1)])
    sums = lagged.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(F.col("_e") * F.col("_e")).alias("_ee"),
        F.sum(F.col("_s") * F.col("_s")).alias("_ss"),
        *[F.coalesce(F.sum(F.col("_e") * F.col(f"_l{k}")), F.lit(0.0)).alias(f"_g{k}") for k in range(1, cap + 1)])
    lags = F.floor(F.lit(3.0) * F.sqrt("n") / F.lit(13.0)).cast("int")
    weighted = F.lit(0.0)
    for k in range(1, cap + 1):
        weighted = weighted + F.when(F.lit(k) <= F.col("lags"),
                                     (F.lit(1.0) - F.lit(float(k)) / (F.col("lags") + 1)) * F.col(f"_g{k}")
                                     ).otherwise(F.lit(0.0))
    out = sums.withColumn("lags", lags).withColumn("_lrv", (F.col("_ee") + 2.0 * weighted) / F.col("n"))
    stat = F.when(F.col("_lrv") > 0, F.col("_ss") / (F.col("n") * F.col("n") * F.col("_lrv")))
    out = out.withColumn("statistic", stat)
    return out.select(*keys, F.col("n").cast("int"), "statistic",
                      _interpolate(F.col("statistic"), KPSS_LEVEL_CRIT, KPSS_LEVEL_P).alias("p_value"), "lags")


def ar_gram(df: DataFrame, key: str, date: str, value: str, p: int) -> DataFrame:
    """Per series, the least-squares cross products of an AR(p) with constant.

    Lag columns x_{t-1} .. x_{t-p} come from ``lag`` windows; over the rows
    where all are present, one aggregate sums z_i z_j and z_i y for
    z = (1, x_{t-1}, .., x_{t-p}) and y = x_t.  Returns (key, rows, xtx, xty)
    with xtx the (p+1) x (p+1) matrix as a flat row-major array; solving the
    normal equations needs only these (p+1)(p+2) numbers per series.
    """
    w = Window.partitionBy(key).orderBy(date)
    z = [F.lit(1.0)] + [F.lag(F.col(value).cast("double"), k).over(w) for k in range(1, p + 1)]
    rows = df.select(key, F.col(value).cast("double").alias("_y"), *[c.alias(f"_z{i}") for i, c in enumerate(z)])
    rows = rows.filter(F.col(f"_z{p}").isNotNull()) if p else rows
    cells = [F.sum(F.col(f"_z{i}") * F.col(f"_z{j}")) for i in range(p + 1) for j in range(p + 1)]
    return rows.groupBy(key).agg(
        F.count("*").alias("rows"), F.array(*cells).alias("xtx"),
        F.array(*[F.sum(F.col(f"_z{i}") * F.col("_y")) for i in range(p + 1)]).alias("xty"))


def adf_max_lag(n):
    """Schwert's rule floor(12 (n/100)^(1/4)), leaving at least one row of differences (a Column of n)."""
    rule = F.floor(F.lit(12.0) * F.pow(n / F.lit(100.0), F.lit(0.25)))
    return F.greatest(F.lit(0), F.least(rule, n - 2)).cast("int")


def adf_gram(df: DataFrame, key: Key, date: str, value: str) -> DataFrame:
    """Per series, cross products of the ADF regression in buckets of rows.

    The regression of dx_t on (1, x_{t-1}, dx_{t-1} .. dx_{t-l}) is built from
    ``lag`` windows.  Each row is summed once, into bucket min(t, K), K the
    series' maximum lag order: bucket b < K holds row t = b alone, bucket K
    all rows t >= K.  Order l's full sample (rows t >= l) is then the sum of
    the buckets >= l, and bucket K is the common sample on which orders are
    compared by AIC.  Returns (key, n, max_lag, bucket, rows, gram) with gram
    the upper triangle, row by row, of the matrix over the columns
    (1, level, dx lags 1..Kmax, dx).
    """
    keys = _keys(key)
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(date)
    n = df.groupBy(*keys).count()
    k_max = n.agg(F.max(adf_max_lag(F.col("count")))).first()[0] or 0
    # The t-ratio doesn't depend on a series' level and scale; its sums would lose digits to them.
    x = F.col(value).cast("double")
    spread = F.stddev_pop(x).over(w_all)
    df = df.withColumn(value, (x - F.avg(x).over(w_all)) / F.when(spread > 0, spread).otherwise(F.lit(1.0)))
    x = F.col(value)
    cols = [F.lit(1.0), F.lag(x, 1).over(w)] + [F.lag(x, k).over(w) - F.lag(x, k + 1).over(w)
                                              for k in range(1, k_max + 1)] + [x - F.lag(x, 1).over(w)]
    rows = df.select(*keys, (F.row_number().over(w) - 2).alias("_t"), F.count("*").over(w_all).alias("n"),
                     *[c.alias(f"_c{i}") for i, c in enumerate(cols)])
    rows = rows.filter(F.col("_t") >= 0).withColumn("max_lag", adf_max_lag(F.col("n")))
    c = len(cols)
    filled = rows.select(*keys, F.least("_t", "max_lag").alias("bucket"), "n", "max_lag",
                         *[F.coalesce(F.col(f"_c{i}"), F.lit(0.0)).alias(f"_c{i}") for i in range(c)])
    cells = [F.sum(F.col(f"_c{i}") * F.col(f"_c{j}")) for i in range(c) for j in range(i, c)]
    return filled.groupBy(*keys, "n", "max_lag", "bucket").agg(F.count("*").alias("rows"),
                                                              F.array(*cells).alias("gram"))


def differences(df: DataFrame, key: str, date: str, value: str, max_d: int) -> DataFrame:
    """(key, d, date, v): the series differenced d times, d = 0..max_d, first d dates dropped.

    v_t = sum_j (-1)^j C(d, j) x_{t-j}, from ``lag`` windows up to max_d, so
    every order of every series comes from one pass over the rows.
    """
    w = Window.partitionBy(key).orderBy(date)
    x = F.col(value).cast("double")
    lagged = df.select(key, date, *[(x if j == 0 else F.lag(x, j).over(w)).alias(f"_x{j}")
                                    for j in range(max_d + 1)])
    orders = []
    for d in range(max_d + 1):
        v = F.lit(0.0)
        for j in range(d + 1):
            v = v + F.lit(float((-1) ** j * math.comb(d, j))) * F.col(f"_x{j}")
        orders.append(F.struct(F.lit(d).alias("d"), v.alias("v")))
    out = lagged.select(key, date, F.explode(F.array(*orders)).alias("_o"))
    return out.select(key, F.col("_o.d").alias("d"), date, F.col("_o.v").alias("v")).filter(
        F.col("v").isNotNull())
