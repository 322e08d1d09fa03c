"""Per-shop daily traffic series: statistics, unit-root tests and forecasts.

The series of a shop is its daily visitor total from 'in' counters in opening
hours, with every date from its first to its last reading date (missing dates
0).  Statistics and the sums behind every test and model are Spark window
queries over all shops at once; Python only solves the small systems they give.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from storepulse.functions.clean import ratio
from storepulse.operators import arima as A
from storepulse.operators import models as M
from storepulse.operators import series as S
from storepulse.plans.footfall import daily_traffic
from storepulse.plans.holidays import public_holidays
from storepulse.session import ship_library, output_path
from storepulse.sources import sinks
from storepulse.sources.tables import read_table

KEY = "shop_code"
MIN_POINTS = 20


def shop_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(shop_code, date, traffic) with gaps filled by 0, computed once and checkpointed.

    One row per shop and day is small, while the jobs read it from several
    branches (windows, joins, per-series scalars); the checkpoint keeps them
    from each recomputing the footfall cleaning.
    """
    footfall, counters = (read_table(spark, tables_dir, n) for n in ("footfall", "shop_counters"))
    return sinks.checkpointed(S.fill_daily_gaps(daily_traffic(footfall, counters), KEY, "date", ["traffic"], 0))


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ------------------------------------------------------------ statistics

def autocorrelation(spark: SparkSession, tables_dir: str, max_lag: int = 20) -> DataFrame:
    """Autocorrelation of each shop's daily traffic for lags 0..20."""
    return S.autocorrelation(shop_series(spark, tables_dir), KEY, "date", "traffic", max_lag)


def seasonal_decomposition(spark: SparkSession, tables_dir: str, period: int = 7) -> DataFrame:
    """Additive weekly decomposition of ln(traffic + 0.001)."""
    s = shop_series(spark, tables_dir).select(KEY, "date", F.ln(F.col("traffic") + 0.001).alias("x"))
    return S.decompose_additive(s, KEY, "date", "x", period).select(
        KEY, "date", "x", "trend", "seasonal", "residual")


ANOMALY_THRESHOLD = 3.5  # robust z-score beyond which a day is listed
MAD_TO_SIGMA = 1.4826    # median absolute deviation to standard deviation under normal errors


def footfall_anomalies(spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_THRESHOLD,
                       period: int = 7) -> DataFrame:
    """Days whose traffic lies far outside the shop's weekly pattern.

    The additive decomposition of ln(traffic + 0.001) (see
    :func:`seasonal_decomposition`) leaves a residual per day.  Its robust
    score is (residual - median) / (1.4826 MAD), the median and the median
    absolute deviation taken per shop, so a few outlying days do not widen
    the band they are measured against.  Days scoring beyond ``threshold``
    either way are listed with the traffic the pattern expected; a closed
    shop or a dead counter shows as 'low', an event as 'high'.  Medians are
    exact; a shop's series is one value per day.
    """
    s = shop_series(spark, tables_dir).withColumn("x", F.ln(F.col("traffic") + 0.001))
    dec = S.decompose_additive(s, KEY, "date", "x", period).filter(F.col("residual").isNotNull())
    med = dec.groupBy(KEY).agg(F.median("residual").alias("_med"))
    dev = dec.join(med, KEY).withColumn("_dev", F.abs(F.col("residual") - F.col("_med")))
    mad = dev.groupBy(KEY).agg(F.median("_dev").alias("_mad"))
    scored = dev.join(mad, KEY).withColumn(
        "score", F.try_divide(F.col("residual") - F.col("_med"),
                              F.when(F.col("_mad") > 0, F.col("_mad") * MAD_TO_SIGMA)))
    return (scored.filter(F.abs("score") > threshold)
            .select(KEY, "date", "traffic",
                    (F.exp(F.col("trend") + F.col("seasonal")) - 0.001).alias("expected"),
                    "residual", "score",
                    F.when(F.col("score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction")))


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-day rolling mean and sample std of traffic; 12-day ones of its log."""
    s = shop_series(spark, tables_dir).withColumn("_lx", F.ln(F.col("traffic") + 0.001))
    s = S.rolling(s, KEY, "date", "traffic", 7, "mean7", "std7")
    s = S.rolling(s, KEY, "date", "_lx", 12, "log_mean12", "log_std12")
    return s.select(KEY, "date", "traffic", "mean7", "std7", "log_mean12", "log_std12")


def first_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First difference and one-step lag of each shop's daily traffic."""
    return S.first_difference(shop_series(spark, tables_dir), KEY, "date", "traffic").select(
        KEY, "date", "traffic", F.col("previous").cast("long"), F.col("diff").cast("long"))


# ------------------------------------------------------------------ tests

ADF_SCHEMA = _schema((KEY, StringType()), ("statistic", DoubleType()), ("p_value", DoubleType()),
                     ("lags", IntegerType()), ("nobs", IntegerType()), ("crit_1", DoubleType()),
                     ("crit_5", DoubleType()), ("crit_10", DoubleType()))
KPSS_SCHEMA = _schema((KEY, StringType()), ("statistic", DoubleType()), ("p_value", DoubleType()),
                      ("lags", IntegerType()))
DIFF_SCHEMA = _schema((KEY, StringType()), ("d_adf", IntegerType()), ("d_kpss", IntegerType()),
                      ("d", IntegerType()))


def _buckets(pdf: pd.DataFrame) -> dict:
    """Bucketed ADF cross products of one series, as full matrices by bucket."""
    cells = len(pdf["gram"].iloc[0])
    size = int(round(((8 * cells + 1) ** 0.5 - 1) / 2))
    return {int(r.bucket): (int(r.rows), M.upper_to_full(r.gram, size)) for r in pdf.itertuples()}


def adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per shop (shops with at least 20 points).

    The regression's lag columns and cross products per lag order are Spark
    window aggregates (:func:`storepulse.operators.series.adf_gram`); each
    shop's lag choice and t-statistic come from those small matrices alone.
    """
    ship_library()
    grams = S.adf_gram(shop_series(spark, tables_dir), KEY, "date", "traffic").filter(
        F.col("n") >= MIN_POINTS)
    cols = ADF_SCHEMA.fieldNames()

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        out = M.adf_from_buckets(_buckets(pdf), int(pdf["max_lag"].iloc[0]))
        return pd.DataFrame([{KEY: pdf[KEY].iloc[0], **out}], columns=cols)

    return M.spread_groups(grams, [KEY]).groupBy(KEY).applyInPandas(test, ADF_SCHEMA)


def kpss_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPSS level-stationarity test per shop (shops with at least 20 points), as window aggregates."""
    tested = S.kpss_level(shop_series(spark, tables_dir), KEY, "date", "traffic")
    return tested.filter(F.col("n") >= MIN_POINTS).select(*KPSS_SCHEMA.fieldNames())


ADF_P_SCHEMA = _schema((KEY, StringType()), ("d", IntegerType()), ("adf_p", DoubleType()))


def differencing_order(spark: SparkSession, tables_dir: str, alpha: float = 0.05, max_d: int = 6) -> DataFrame:
    """Differences each shop's traffic needs: the larger of the ADF and KPSS answers.

    d_adf is the smallest d whose d-times differenced series rejects a unit
    root (ADF p < alpha), d_kpss the smallest d that keeps level stationarity
    (KPSS p >= alpha); max_d when none does.  All orders of all shops are
    tested at once: the differenced series form one table keyed by (shop, d),
    KPSS runs as window aggregates, and ADF's per-order cross products come
    from Spark with only the small solves in Python.
    """
    return differencing_order_from(shop_series(spark, tables_dir), alpha, max_d)


def differencing_order_from(series: DataFrame, alpha: float = 0.05, max_d: int = 6) -> DataFrame:
    """:func:`differencing_order` for series rows (shop_code, date, traffic)."""
    ship_library()
    sizes = series.groupBy(KEY).count().filter(F.col("count") >= MIN_POINTS).select(KEY)
    diffs = sinks.checkpointed(S.differences(series.join(sizes, KEY, "left_semi"), KEY, "date", "traffic", max_d))
    keys = [KEY, "d"]
    kpss = S.kpss_level(diffs, keys, "date", "v").select(
        *keys, F.col("p_value").alias("kpss_p"))

    def adf_p(pdf: pd.DataFrame) -> pd.DataFrame:
        p = M.adf_from_buckets(_buckets(pdf), int(pdf["max_lag"].iloc[0]))["p_value"]
        return pd.DataFrame({KEY: [pdf[KEY].iloc[0]], "d": [int(pdf["d"].iloc[0])], "adf_p": [p]})

    grams = S.adf_gram(diffs, keys, "date", "v")
    adf = M.spread_groups(grams, keys).groupBy(*keys).applyInPandas(adf_p, ADF_P_SCHEMA)
    tested = kpss.join(adf, keys, "full_outer")
    first = (lambda cond: F.coalesce(F.min(F.when(cond, F.col("d"))), F.lit(max_d)).cast("int"))
    orders = tested.groupBy(KEY).agg(first(F.col("adf_p") < alpha).alias("d_adf"),
                                     first(F.col("kpss_p") >= alpha).alias("d_kpss"))
    return orders.select(KEY, "d_adf", "d_kpss", F.greatest("d_adf", "d_kpss").alias("d"))


# ------------------------------------------------------------- forecasts

AR_SCHEMA = _schema((KEY, StringType()), ("date", DateType()), ("actual", LongType()),
                    ("forecast", DoubleType()), ("rmse", DoubleType()))


def ar_fit_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 6, 1),
                    p: int = 7) -> DataFrame:
    """AR(7) per shop fitted before the cutoff and forecast over the held-out dates.

    Spark computes what the fit needs: the normal-equation sums over the
    training rows (:func:`storepulse.operators.series.ar_gram`), the last p
    training values and the held-out rows.  Each shop's small solve and its
    recursive forecast then run on those few numbers in a grouped Python
    worker.  Series are centred and scaled by their training mean and deviation
    for the fit.  Every held-out date has a row; its forecast is null where a
    shop has too few training days for p + 1 coefficients.
    """
    ship_library()
    series = shop_series(spark, tables_dir).select(KEY, "date", F.col("traffic").cast("double").alias("x"))
    whole = Window.partitionBy(KEY)
    spread = F.stddev_pop("x").over(whole)
    train = (series.filter(F.col("date") < F.lit(cutoff)).withColumn("mean", F.avg("x").over(whole))
             .withColumn("scale", F.when(spread > 0, spread).otherwise(F.lit(1.0)))
             .withColumn("x", (F.col("x") - F.col("mean")) / F.col("scale")))
    gram = S.ar_gram(train, KEY, "date", "x", p).filter(F.col("rows") > p)
    newest = Window.partitionBy(KEY).orderBy(F.col("date").desc())
    last = (train.withColumn("_k", F.row_number().over(newest)).filter(F.col("_k") <= p)
            .groupBy(KEY, "mean", "scale").agg(F.sort_array(F.collect_list(F.struct("date", "x"))).alias("_last"))
            .select(KEY, "mean", "scale", F.col("_last.x").alias("last")))
    held_out = series.filter(F.col("date") >= F.lit(cutoff))
    rows = held_out.join(gram.join(last, KEY), KEY, "left")
    cols = AR_SCHEMA.fieldNames()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if pdf["xtx"].iloc[0] is None:
            return pd.DataFrame({KEY: pdf[KEY], "date": pdf["date"], "actual": pdf["x"].astype("int64"),
                                 "forecast": None, "rmse": None}, columns=cols)
        xtx = np.array(pdf["xtx"].iloc[0], dtype=float).reshape(p + 1, p + 1)
        beta = np.linalg.lstsq(xtx, np.array(pdf["xty"].iloc[0], dtype=float), rcond=None)[0]
        actual = pdf["x"].to_numpy(dtype=float)
        fc = M.ar_forecast(np.array(pdf["last"].iloc[0], dtype=float), float(beta[0]), beta[1:], len(pdf))
        fc = fc * pdf["scale"].iloc[0] + pdf["mean"].iloc[0]
        rmse = float(np.sqrt(np.mean((actual - fc) ** 2)))
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "date": pdf["date"].to_numpy(),
                             "actual": actual.astype("int64"), "forecast": fc, "rmse": rmse}, columns=cols)

    return M.spread_groups(rows, [KEY]).groupBy(KEY).applyInPandas(fit, AR_SCHEMA)


def arima_fit_forecast(spark: SparkSession, tables_dir: str, order=(2, 1, 2), steps: int = 14) -> DataFrame:
    """ARIMA(2,1,2) per shop on the whole series, forecast 14 days ahead."""
    fits = A.fitted(shop_series(spark, tables_dir), [KEY], "date", "traffic", F.lit(steps), [order])
    return A.forecast_days(fits).select(KEY, "step", "date", "forecast")


def arima_order_grid(spark: SparkSession, tables_dir: str, max_order: int = 2) -> DataFrame:
    """Per shop, the (p, d, q) in 0..2 with the lowest AIC; failed fits are skipped."""
    orders = list(product(range(max_order + 1), repeat=3))
    fits = A.fitted(shop_series(spark, tables_dir), [KEY], "date", "traffic", F.lit(0), orders)
    best = fits.groupBy(KEY).agg(F.min(F.struct("aic", "p", "d", "q")).alias("b"))
    return best.select(KEY, "b.p", "b.d", "b.q", "b.aic")


def train_test_rmse(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 6, 1),
                    orders=((2, 1, 2), (4, 1, 0))) -> DataFrame:
    """Per shop and order, RMSE of forecasts over the dates from the cutoff on."""
    series = shop_series(spark, tables_dir)
    end = F.lit(series.agg(F.max("date")).first()[0]).cast("date")
    fits = A.fitted(series.filter(F.col("date") < F.lit(cutoff)), [KEY], "date", "traffic",
                    F.datediff(end, F.col("last")), orders)
    held_out = series.filter(F.col("date") >= F.lit(cutoff))
    return (A.forecast_days(fits).join(held_out, [KEY, "date"]).groupBy(KEY, "p", "d", "q")
            .agg(F.sqrt(F.avg(F.pow(F.col("traffic") - F.col("forecast"), 2))).alias("rmse"),
                 F.count("*").cast("int").alias("test_days")))


# ------------------------------------------------------ seasonal models

def seasonal_fits(series: DataFrame, steps: int) -> DataFrame:
    """Per shop, a seasonal ARIMA of daily traffic (shifted off zero), differenced once by day and once by week."""
    return A.fitted(series.withColumn("traffic", F.col("traffic") + 0.001), [KEY], "date", "traffic", F.lit(steps))


def seasonal_auto_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, seasonal ARIMA orders (m 7, d 1, D 1) chosen stepwise by AIC."""
    return seasonal_fits(shop_series(spark, tables_dir), 0).select(
        KEY, "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", F.lit(A.PERIOD).alias("m"), "aic")


FORECAST_SCHEMA = _schema((KEY, StringType()), ("date", DateType()), ("forecast", LongType()),
                          ("run_date", DateType()))


def footfall_forecast_rows(series: DataFrame, run_date: dt.date, steps: int = 7) -> DataFrame:
    """The next ``steps`` days of every shop in ``series``, whole visitors."""
    return A.forecast_days(seasonal_fits(series, steps)).select(
        KEY, "date", F.greatest("forecast", F.lit(0.0)).cast("long").alias("forecast"), F.lit(run_date).alias("run_date"))


def footfall_forecast(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2024, 7, 1),
                      out_path: str | None = None) -> DataFrame:
    """Per shop, a 7-day visitor forecast, clipped at 0 and truncated, stamped with run_date.

    Rows are stored partitioned by run_date: a rerun for the same run date
    replaces that run's rows and leaves other runs in place.
    """
    rows = footfall_forecast_rows(shop_series(spark, tables_dir), run_date)
    out_path = out_path or output_path(spark, "footfall_forecast")
    sinks.replace_partitions(rows, out_path, ["run_date"])
    return (spark.read.schema(FORECAST_SCHEMA).parquet(out_path)
            .filter(F.col("run_date") == F.lit(run_date)).select(*FORECAST_SCHEMA.fieldNames()))


def weekly_backtest(series: DataFrame, order: tuple[int, int, int, int] = (2, 1, 1, 1)) -> DataFrame:
    """Forecasts of every whole week of ``series`` (shop_code, date, traffic without gaps) from the days before it.

    ``order`` is that of the seasonal model: AR, MA, seasonal AR, seasonal MA.  Where its
    fit is not stationary, the week is forecast from the differences alone.  Fewer than 14
    earlier days give no forecast.
    """
    ship_library()
    in_order = Window.partitionBy(KEY).orderBy("date")
    mondays = (A.lag_sums_before(series, KEY, "date", "traffic")
               .withColumn("actual", F.collect_list("traffic").over(in_order.rowsBetween(0, 6)))
               .filter((F.weekday("date") == 0) & (F.size("actual") == 7) & (F.col("days") > 0)))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ahead = []
            for row in batch.to_dict("records"):
                fit = A.fitter(np.asarray(row["covariances"], float), row["days"])
                chosen = next(f for f in map(fit, (order, (0, 0, 0, 0))) if f.stationary)
                recent = np.asarray(row["recent"], float) - row["mean"]
                ahead.append([v + row["mean"] for v in A.forecast(chosen, recent, A.lag_weights(1, 1), 7)] if row["days"] >= 14 else None)
            yield batch[[KEY, "date", "actual"]].assign(ahead=ahead)

    rows = M.spread_groups(mondays.select(KEY, "date", "actual", "days", "mean", "covariances", "recent"), [KEY, "date"]).mapInPandas(
        solve, f"{KEY} string, date date, actual array<bigint>, ahead array<double>")
    days = rows.select(KEY, F.col("date").alias("origin"), F.posexplode("actual").alias("i", "actual"), "ahead").select(
        KEY, "origin", F.date_add("origin", F.col("i")).alias("date"), "actual",
        F.greatest(F.get("ahead", F.col("i")), F.when(F.col("ahead").isNotNull(), 0.0)).cast("long").alias("forecast"))
    errors = days.withColumn("error", F.col("actual") - F.col("forecast"))
    return errors.withColumn("rmse", F.sqrt(F.avg(F.col("error") * F.col("error")).over(Window.partitionBy(KEY, "origin"))))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and Monday, the 7-day visitor forecast made from earlier days against the week that followed."""
    return weekly_backtest(shop_series(spark, tables_dir))


# ----------------------------------------------------------------- holidays

def around_holidays(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Traffic on each holiday, the day before and the day after, against usual days of the same weekday.

    ``series`` has every date of each shop once; ``holidays`` holds holiday and descriptions,
    one row a date.  Usual days are neither a holiday nor next to one.  Neighbouring holidays
    each keep their own rows, so a date may stand in several.
    """
    days = holidays.select("holiday", "descriptions", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("day_offset")).withColumn(
        "date", F.date_add("holiday", F.col("day_offset")))
    usual = (series.join(days.select("date").distinct(), "date", "left_anti").groupBy(KEY, F.weekday("date").alias("weekday"))
             .agg(F.avg("traffic").alias("usual")))
    found = series.join(days, "date").withColumn("weekday", F.weekday("date")).join(usual, [KEY, "weekday"], "left")
    return found.select(KEY, "holiday", "day_offset", "date", "descriptions", "traffic", "usual",
                        ratio(F.col("traffic") - F.col("usual"), "usual").alias("change"))


def holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and public holiday, visitors on the day and around it against usual days."""
    return around_holidays(shop_series(spark, tables_dir), public_holidays(read_table(spark, tables_dir, "holiday_feed")))


# ---------------------------------------------------------------- oracles

_SERIES_SQL = """
with r as (
  select distinct replace(camera_name, ' ', '') as camera_name, store_name, store_tags,
         counter_type, reading_ts, people_in, received_ts
  from footfall
), d as (
  select split_part(camera_name, '_', 1) as shop_code, cast(reading_ts as date) as date,
         coalesce(sum(people_in), 0)::bigint as traffic
  from r
  where camera_name not in (select camera_name from shop_counters where excluded)
    and hour(reading_ts) between 7 and 23 and split_part(camera_name, '_', 2) = 'in'
  group by 1, 2
), span as (select shop_code, min(date) lo, max(date) hi from d group by 1),
days as (select shop_code, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date from span),
s as (select days.shop_code, days.date, coalesce(d.traffic, 0)::bigint as traffic
      from days left join d using (shop_code, date))
"""

FIRST_DIFFERENCE_SQL = _SERIES_SQL + """
select * from (
  select shop_code, date, traffic, lag(traffic) over (partition by shop_code order by date) as previous,
         traffic - lag(traffic) over (partition by shop_code order by date) as diff
  from s) where previous is not null
"""

ROLLING_STATS_SQL = _SERIES_SQL + """
, w as (select *, ln(traffic + 0.001) lx,
          count(*) over (partition by shop_code order by date rows between 6 preceding and current row) n7,
          count(*) over (partition by shop_code order by date rows between 11 preceding and current row) n12
        from s)
select shop_code, date, traffic,
  case when n7 = 7 then avg(traffic) over (partition by shop_code order by date rows between 6 preceding and current row) end mean7,
  case when n7 = 7 then stddev_samp(traffic) over (partition by shop_code order by date rows between 6 preceding and current row) end std7,
  case when n12 = 12 then avg(lx) over (partition by shop_code order by date rows between 11 preceding and current row) end log_mean12,
  case when n12 = 12 then stddev_samp(lx) over (partition by shop_code order by date rows between 11 preceding and current row) end log_std12
from w
"""

AUTOCORRELATION_SQL = _SERIES_SQL + """
, c as (select shop_code, date, traffic - avg(traffic) over (partition by shop_code) as c,
               row_number() over (partition by shop_code order by date) as t,
               count(*) over (partition by shop_code) as n from s),
k as (select unnest(range(0, 21)) as lag),
num as (select a.shop_code, k.lag, sum(a.c * b.c) as num
        from c a join k on true join c b on b.shop_code = a.shop_code and b.t = a.t - k.lag
        group by 1, 2),
den as (select shop_code, sum(c * c) as den, max(n) as n from c group by 1)
select den.shop_code, k.lag::int as lag, coalesce(num.num, 0) / nullif(den.den, 0) as acf
from den join k on k.lag < den.n left join num on num.shop_code = den.shop_code and num.lag = k.lag
"""

SEASONAL_DECOMPOSITION_SQL = _SERIES_SQL + """
, x as (select shop_code, date, ln(traffic + 0.001) as x,
               row_number() over (partition by shop_code order by date) - 1 as t,
               count(*) over (partition by shop_code order by date rows between 3 preceding and 3 following) as nw,
               avg(ln(traffic + 0.001)) over (partition by shop_code order by date
                                              rows between 3 preceding and 3 following) as mw
        from s),
tr as (select *, case when nw = 7 then mw end as trend from x),
ph as (select shop_code, t % 7 as phase, avg(x - trend) as m from tr group by 1, 2),
se as (select shop_code, phase, m - avg(m) over (partition by shop_code) as seasonal from ph)
select tr.shop_code, tr.date, tr.x, tr.trend, se.seasonal, tr.x - tr.trend - se.seasonal as residual
from tr join se on se.shop_code = tr.shop_code and se.phase = tr.t % 7
"""

FOOTFALL_ANOMALIES_SQL = _SERIES_SQL + """
, x as (select shop_code, date, traffic, ln(traffic + 0.001) as x,
               row_number() over (partition by shop_code order by date) - 1 as t,
               count(*) over (partition by shop_code order by date rows between 3 preceding and 3 following) as nw,
               avg(ln(traffic + 0.001)) over (partition by shop_code order by date
                                              rows between 3 preceding and 3 following) as mw
        from s),
tr as (select *, case when nw = 7 then mw end as trend from x),
ph as (select shop_code, t % 7 as phase, avg(x - trend) as m from tr group by 1, 2),
se as (select shop_code, phase, m - avg(m) over (partition by shop_code) as seasonal from ph),
dec as (select tr.shop_code, tr.date, tr.traffic, tr.trend, se.seasonal, tr.x - tr.trend - se.seasonal as residual
        from tr join se on se.shop_code = tr.shop_code and se.phase = tr.t % 7
        where tr.x - tr.trend - se.seasonal is not null),
med as (select shop_code, median(residual) as med from dec group by 1),
dev as (select dec.*, med.med, abs(residual - med.med) as dv from dec join med using (shop_code)),
mad as (select shop_code, median(dv) as mad from dev group by 1),
sc as (select dev.*, (residual - med) / case when mad > 0 then mad * 1.4826 end as score
       from dev join mad using (shop_code))
select shop_code, date, traffic, exp(trend + seasonal) - 0.001 as expected, residual, score,
       case when score > 0 then 'high' else 'low' end as direction
from sc where abs(score) > 3.5
"""

KPSS_TEST_SQL = _SERIES_SQL + """
, e as (select shop_code, date, traffic - avg(traffic) over (partition by shop_code) as e,
               row_number() over (partition by shop_code order by date) as t,
               count(*) over (partition by shop_code) as n
        from s),
c as (select *, sum(e) over (partition by shop_code order by date
                             rows between unbounded preceding and current row) as cs
      from e),
l as (select shop_code, any_value(n) as n, floor(3 * sqrt(any_value(n)) / 13)::int as lags,
             sum(e * e) as ee, sum(cs * cs) as ss
      from c group by 1),
g as (select a.shop_code, r.k, sum(a.e * b.e) as gk
      from c a
      join l on l.shop_code = a.shop_code
      join range(1, 64) r(k) on r.k <= l.lags
      join c b on b.shop_code = a.shop_code and b.t = a.t - r.k
      group by 1, 2),
v as (select l.shop_code, l.n, l.lags, l.ss,
             (l.ee + 2 * coalesce(sum((1 - g.k / (l.lags + 1)) * g.gk), 0)) / l.n as lrv
      from l left join g on g.shop_code = l.shop_code
      group by l.shop_code, l.n, l.lags, l.ss, l.ee),
st as (select shop_code, lags, case when lrv > 0 then ss / (n * n * lrv) end as statistic
       from v where n >= 20)
select shop_code, statistic,
       case when statistic is null then null
            when statistic <= 0.347 then 0.10
            when statistic <= 0.463 then 0.10 + (statistic - 0.347) * (0.05 - 0.10) / (0.463 - 0.347)
            when statistic <= 0.574 then 0.05 + (statistic - 0.463) * (0.025 - 0.05) / (0.574 - 0.463)
            when statistic <= 0.739 then 0.025 + (statistic - 0.574) * (0.01 - 0.025) / (0.739 - 0.574)
            else 0.01 end as p_value,
       lags
from st
"""

HOLIDAY_EFFECT_SQL = _SERIES_SQL + """
, d1 as (select year, unnest(months) as m from holiday_feed), d2 as (select year, m.month as month, unnest(m.days) as d from d1),
h as (select make_date(year, month, d.day) as holiday, list_sort(list_distinct(list_filter(list_transform(d.holidays, lambda x: x.description), lambda x: x is not null))) as descriptions
      from d2 where len(d.holidays) > 0),
o as (select holiday, descriptions, k::int as day_offset, (holiday + k * interval 1 day)::date as date from h, (values (-1), (0), (1)) t(k)),
u as (select shop_code, isodow(date) as wd, avg(traffic) as usual from s where date not in (select date from o) group by 1, 2)
select s.shop_code, holiday, day_offset, s.date, descriptions, traffic, usual, (traffic - usual) / nullif(usual, 0) as change
from s join o on o.date = s.date left join u on u.shop_code = s.shop_code and u.wd = isodow(s.date)
"""
