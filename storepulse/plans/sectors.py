"""Sector sheets: daily facts, filled daily series, forecasts and roll-ups.

A sector sheet row holds one ISO week of one shop and sector, with a sales
and a basket column per weekday.  Each row becomes seven daily rows (one
array explode, no per-column union), dated from (ISO year, week, weekday).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from storepulse.functions import calendar as cal
from storepulse.operators import arima as A
from storepulse.operators import series as S
from storepulse.session import output_path
from storepulse.sources import sinks
from storepulse.sources.tables import WEEKDAYS, read_table

FORECAST_DAYS = 10
FILL_AS_OF = dt.date(2024, 7, 5)


def sheet_days(sheets: DataFrame) -> DataFrame:
    """(shop_nr, sector, date, sales, basket) per weekday of each sheet row; banner rows dropped."""
    days = F.array(*[F.struct(F.lit(i).alias("wd"), F.col(f"sales_{d}").alias("sales"),
                              F.col(f"basket_{d}").alias("basket")) for i, d in enumerate(WEEKDAYS)])
    rows = (sheets.filter(F.col("shop_nr").isNotNull())
            .select("shop_nr", "sector", "year", "week", F.explode(days).alias("x")))
    return rows.select("shop_nr", "sector", cal.iso_week_date("year", "week", F.col("x.wd")).alias("date"),
                       F.col("x.sales").alias("sales"), F.col("x.basket").alias("basket"))


def daily_facts(sheets: DataFrame) -> DataFrame:
    """One row per (shop_nr, sector, date); repeated sheet rows averaged over non-null values."""
    return (sheet_days(sheets).groupBy("shop_nr", "sector", "date")
            .agg(F.avg("sales").alias("sales"), F.avg("basket").alias("basket"))
            .select("shop_nr", "sector", "date", cal.iso_week("date").alias("week"), "sales", "basket"))


def sector_sheet_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily sales and basket facts per shop and sector, appended idempotently by date.

    Returns the days of this run; the table keeps those of earlier ones.
    """
    facts = daily_facts(read_table(spark, tables_dir, "sector_sales_weekly"))
    out_path = out_path or output_path(spark, "sector_daily_facts")
    sinks.replace_partitions(facts, out_path, ["date"])
    days = facts.select("date").distinct()
    return (spark.read.schema(facts.schema).parquet(out_path).join(days, "date", "left_semi")
            .select("shop_nr", "sector", "date", "week", "sales", "basket"))


def sector_actuals(sheets: DataFrame) -> DataFrame:
    """(sector, date, sales, basket) summed over shops for days with facts."""
    return (daily_facts(sheets).groupBy("sector", "date")
            .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
                 F.coalesce(F.sum("basket"), F.lit(0.0)).alias("basket")))


def sector_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sector totals with every date from first to last; missing dates 0."""
    actuals = sector_actuals(read_table(spark, tables_dir, "sector_sales_weekly"))
    return S.fill_daily_gaps(actuals, "sector", "date", ["sales", "basket"], 0.0)


FORECAST_SCHEMA = StructType([StructField("sector", StringType()), StructField("date", DateType()),
                              StructField("sales", DoubleType()), StructField("baskets", DoubleType())])


def forecast_sectors(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Seasonal ARIMA on ln(x + 1) per sector and measure; dates follow the latest date of all sectors.

    Each series is differenced by week, with and without a difference by day;
    the fit with the lower AIC is used, unless its forecasts are too large to
    undo the logarithm.  Values are exp(forecast) - 1, rounded, at least 0.
    """
    series = sinks.checkpointed(series)
    # The horizon starts after the latest date of all sectors: one scalar.
    start = F.lit(series.agg(F.max("date")).first()[0]).cast("date")
    logs = series.unpivot(["sector", "date"], ["sales", "basket"], "measure", "value").withColumn(
        "value", F.log1p(F.greatest("value", F.lit(0.0))))
    keys = ["sector", "measure"]
    fits = A.fitted(logs, keys, "date", "value", F.datediff(start, F.col("last")) + days,
                    differencing=((0, 1), (1, 1)))
    usable = fits.filter(F.forall("forecast", lambda v: F.exp(v) < F.lit(float("inf"))))
    best = usable.groupBy(*keys).agg(F.min(F.struct("aic", "d", "last", "forecast")).alias("b")).select(*keys, "b.*")
    ahead = A.forecast_days(best).filter(F.col("date") > start).withColumn(
        "value", F.greatest(F.round(F.expm1("forecast")), F.lit(0.0)))
    return (ahead.groupBy("sector", "date").pivot("measure", ["sales", "basket"]).agg(F.first("value"))
            .select("sector", "date", "sales", F.col("basket").alias("baskets")))


def sector_forecast(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per sector, a 10-day forecast of sales and baskets; the forecast table is replaced."""
    fc = forecast_sectors(sector_daily_series(spark, tables_dir))
    out_path = out_path or output_path(spark, "sector_forecast")
    sinks.replace_table(fc, out_path)
    return spark.read.schema(FORECAST_SCHEMA).parquet(out_path)


def fill_with_forecast(actuals: DataFrame, forecast: DataFrame, as_of: dt.date) -> DataFrame:
    """Actual days unchanged; forecast days added where no actual exists, before as_of - 1 day."""
    fc = (forecast.filter(F.col("date") < F.lit(as_of - dt.timedelta(days=1)))
          .select("sector", "date", "sales", F.col("baskets").alias("basket")))
    missing = fc.join(actuals.select("sector", "date"), ["sector", "date"], "left_anti")
    return actuals.select("sector", "date", "sales", "basket").unionByName(missing)


def stacked_rollup(daily: DataFrame, months: int = 4, weeks: int = 8, days: int = 14) -> DataFrame:
    """Latest months, ISO weeks and days per sector with sums, then one row per measure."""
    grains = F.array(
        F.struct(F.lit("month").alias("time_period"), cal.month_label("date").alias("label")),
        F.struct(F.lit("week").alias("time_period"), cal.iso_week_label("date").alias("label")),
        F.struct(F.lit("day").alias("time_period"), cal.day_label("date").alias("label")))
    rows = daily.select("sector", "sales", "basket", F.explode(grains).alias("g"))
    agg = (rows.groupBy("sector", F.col("g.time_period").alias("time_period"), F.col("g.label").alias("label"))
           .agg(F.sum("sales").alias("sales"), F.sum("basket").alias("basket")))
    # Labels sort in time order within a grain ('yyyy-MM', 'yyyy-Www', 'yyyy-MM-dd').
    latest = Window.partitionBy("sector", "time_period").orderBy(F.col("label").desc())
    keep = (F.when(F.col("time_period") == "month", months)
            .when(F.col("time_period") == "week", weeks).otherwise(days))
    kept = agg.withColumn("k", F.row_number().over(latest)).filter(F.col("k") <= keep)
    return kept.unpivot(["sector", "time_period", "label"], ["sales", "basket"], "measure", "value")


def actuals_with_forecast_fill(spark: SparkSession, tables_dir: str,
                               as_of: dt.date = FILL_AS_OF) -> DataFrame:
    """Daily sector sales, gaps before as_of filled from forecasts, rolled up to month, week, day."""
    actuals = sinks.checkpointed(sector_actuals(read_table(spark, tables_dir, "sector_sales_weekly")))
    forecast = forecast_sectors(S.fill_daily_gaps(actuals, "sector", "date", ["sales", "basket"], 0.0))
    return stacked_rollup(fill_with_forecast(actuals, forecast, as_of))


# ---------------------------------------------------------------- oracles

_DAYS_SQL = """
with x as (
  select shop_nr, sector, year, week, unnest([0, 1, 2, 3, 4, 5, 6]) as wd,
         unnest([sales_monday, sales_tuesday, sales_wednesday, sales_thursday, sales_friday,
                 sales_saturday, sales_sunday]) as sales,
         unnest([basket_monday, basket_tuesday, basket_wednesday, basket_thursday, basket_friday,
                 basket_saturday, basket_sunday]) as basket
  from sector_sales_weekly where shop_nr is not null
), d as (
  select shop_nr, sector,
         cast(make_date(year, 1, 4) - cast(isodow(make_date(year, 1, 4)) - 1 as integer)
              + cast((week - 1) * 7 + wd as integer) as date) as date, sales, basket
  from x
), f as (
  select shop_nr, sector, date, weekofyear(date)::int as week, avg(sales) as sales, avg(basket) as basket
  from d group by 1, 2, 3
)
"""

SECTOR_SHEET_INGEST_SQL = _DAYS_SQL + "select * from f"

SECTOR_DAILY_SERIES_SQL = _DAYS_SQL + """
, a as (select sector, date, coalesce(sum(sales), 0) as sales, coalesce(sum(basket), 0) as basket
        from f group by 1, 2),
span as (select sector, min(date) lo, max(date) hi from a group by 1),
days as (select sector, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date from span)
select days.sector, days.date, coalesce(a.sales, 0) as sales, coalesce(a.basket, 0) as basket
from days left join a on a.sector is not distinct from days.sector and a.date = days.date
"""
