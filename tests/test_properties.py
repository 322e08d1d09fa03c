"""Properties the jobs' results must have, checked on the mid-size tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.plans import sectors, traffic_series, weekly_sheets
from storepulse.sources.tables import read_table


def test_promotion_shares_sum_to_one_per_group(spark, sf_mid):
    shares = weekly_sheets.promotion_share_subcategory(spark, sf_mid)
    sums = (shares.groupBy("shop_code", "under_category", "year", "week")
            .agg(F.sum("share").alias("s"), F.sum("turnover").alias("t")).collect())
    assert sums
    for r in sums:
        if r.t:
            assert r.s == pytest.approx(1.0)


def test_gap_fill_keeps_every_day_with_actuals(spark, sf_mid):
    actuals = sectors.sector_actuals(read_table(spark, sf_mid, "sector_sales_weekly"))
    filled = sectors.sector_daily_series(spark, sf_mid)
    changed = (actuals.join(filled, ["sector", "date"], "left")
               .filter(~actuals["sales"].eqNullSafe(filled["sales"]) | ~actuals["basket"].eqNullSafe(filled["basket"])))
    assert changed.count() == 0
    assert filled.count() >= actuals.count()


def test_month_and_day_rollups_agree_on_the_total(spark):
    days = [("Food", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i), 1.0) for i in range(60)]
    daily = spark.createDataFrame(days, "sector string, date date, sales double, basket double")
    rolled = sectors.stacked_rollup(daily, months=100, weeks=100, days=1000)
    totals = {r.time_period: r.v for r in rolled.filter(F.col("measure") == "sales")
              .groupBy("time_period").agg(F.sum("value").alias("v")).collect()}
    assert totals["month"] == pytest.approx(totals["day"]) == pytest.approx(totals["week"])
    assert totals["day"] == pytest.approx(sum(range(60)))


@pytest.mark.parametrize("job,horizon", [("footfall_forecast", 7), ("arima_fit_forecast", 14)])
def test_forecasts_have_the_horizon_from_the_day_after_the_last(spark, sf_mid, job, horizon):
    last = {r.shop_code: r.d for r in traffic_series.shop_series(spark, sf_mid)
            .groupBy("shop_code").agg(F.max("date").alias("d")).collect()}
    fc = getattr(traffic_series, job)(spark, sf_mid).collect()
    by_shop = {}
    for r in fc:
        by_shop.setdefault(r.shop_code, []).append(r.date)
    assert by_shop
    for shop, dates in by_shop.items():
        assert sorted(dates) == [last[shop] + dt.timedelta(days=i) for i in range(1, horizon + 1)]
