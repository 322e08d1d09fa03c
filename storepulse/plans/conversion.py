"""Visitor-to-transaction conversion and the weekly chain report.

Transactions and visitors are each reduced to one row per (shop, day) before
they meet, so the join is between two compact daily tables and never between
raw receipts and raw readings.  Weekly and monthly rates are then sums of the
daily rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import calendar as cal
from storepulse.functions.clean import half_even, ratio, relative_change, sum0
from storepulse.plans import activity as act
from storepulse.plans.footfall import clean_readings, opening_hours
from storepulse.session import output_path
from storepulse.sources import sinks
from storepulse.sources.tables import read_table


def daily_transactions(receipts: DataFrame) -> DataFrame:
    """(shop_id, date, transactions): distinct receipts per shop and day."""
    return (receipts.select("receipt_id", "shop_id", F.to_date("sold_ts").alias("date"))
            .groupBy("shop_id", "date").agg(F.count_distinct("receipt_id").alias("transactions")))


def daily_visitors(footfall: DataFrame, counters: DataFrame, shops: DataFrame) -> DataFrame:
    """(shop_id, date, people_in) from counters that count toward conversion."""
    r = opening_hours(clean_readings(footfall, counters))
    used = counters.filter(F.col("counters_used") == "yes").select("camera_name")
    r = r.join(used, "camera_name", "left_semi")
    per_day = (r.groupBy("shop_code", F.to_date("reading_ts").alias("date"))
               .agg(sum0("people_in").cast("long").alias("people_in")))
    return per_day.join(shops.select("shop_code", "shop_id"), "shop_code").drop("shop_code")


def conversion_rates(transactions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Weekly (ISO) and monthly rates per shop, half-even to 4 decimals."""
    daily = transactions.join(visitors, ["shop_id", "date"], "inner")
    periods = F.array(
        F.struct(F.lit("week").alias("period_type"), cal.iso_year("date").alias("year"),
                 cal.iso_week("date").cast("string").alias("label")),
        F.struct(F.lit("month").alias("period_type"), F.year("date").alias("year"),
                 cal.month_name("date").alias("label")))
    rows = daily.select("shop_id", "transactions", "people_in", F.explode(periods).alias("p"))
    agg = (rows.groupBy("shop_id", F.col("p.year").alias("year"),
                        F.col("p.period_type").alias("period_type"), F.col("p.label").alias("label"))
           .agg(F.sum("transactions").cast("long").alias("transactions"),
                F.sum("people_in").cast("long").alias("people_in")))
    return (agg.withColumn("conversion_rate", half_even(ratio("transactions", "people_in"), 4))
            .filter(F.col("conversion_rate").isNotNull())
            .select("shop_id", F.col("year").cast("int"), "period_type", "label",
                    "transactions", "people_in", "conversion_rate"))


def _inputs(spark: SparkSession, tables_dir: str):
    # Copies of a receipt share its id, so a distinct count needs no dedup pass,
    # and the line array is never read.
    receipts = read_table(spark, tables_dir, "receipts")
    footfall, counters, shops = (read_table(spark, tables_dir, n)
                                 for n in ("footfall", "shop_counters", "shops"))
    return daily_transactions(receipts), daily_visitors(footfall, counters, shops)


def conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-to-transaction conversion per shop by ISO week and by month."""
    return conversion_rates(*_inputs(spark, tables_dir))


def with_estimated_visitors(transactions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Every (shop, date) with transactions; where the counters show nobody, an estimate of its visitors.

    The estimate is what the day's transactions mean at the shop's usual conversion, kept
    between the least and the greatest visitors that the shop has had on that weekday, or on
    any day if that weekday was never counted.  A shop that was never counted has none.
    """
    counted = visitors.filter("people_in > 0")
    usual = (transactions.join(counted, ["shop_id", "date"]).groupBy("shop_id")
             .agg((F.sum("people_in") / F.sum("transactions")).alias("per_sale")))
    bounds = lambda name: (F.min("people_in").alias(f"least_{name}"), F.max("people_in").alias(f"most_{name}"),
                           F.avg("people_in").alias(f"mean_{name}"))
    by_weekday = counted.groupBy("shop_id", cal.weekday("date").alias("weekday")).agg(*bounds("weekday"))
    by_shop = counted.groupBy("shop_id").agg(*bounds("shop"))
    days = (transactions.join(visitors.withColumnRenamed("people_in", "measured"), ["shop_id", "date"], "left")
            .withColumn("weekday", cal.weekday("date"))
            .join(usual, "shop_id", "left").join(by_weekday, ["shop_id", "weekday"], "left").join(by_shop, "shop_id", "left"))
    of_day = {n: F.coalesce(f"{n}_weekday", f"{n}_shop") for n in ("least", "most", "mean")}
    expected = F.round(F.coalesce(F.col("transactions") * F.col("per_sale"), of_day["mean"])).cast("long")
    # greatest and least skip nulls, so a shop without counted days is left out explicitly.
    estimate = F.when(of_day["least"].isNotNull(), F.least(F.greatest(expected, of_day["least"]), of_day["most"]))
    estimated = F.coalesce(F.col("measured") <= 0, F.lit(True))
    return (days.withColumn("estimated", estimated)
            .withColumn("visitors", F.when(F.col("estimated"), estimate).otherwise(F.col("measured")))
            .select("shop_id", "date", "transactions", "measured", "estimated", "visitors",
                    half_even(ratio("transactions", "visitors"), 4).alias("conversion_rate")))


def visitor_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of every trading day, with visitors estimated where a shop sold but its counters show nobody."""
    transactions, visitors = _inputs(spark, tables_dir)
    return with_estimated_visitors(sinks.checkpointed(transactions), sinks.checkpointed(visitors))


def store_development_from(rates: DataFrame, year: int = 2024, week: int = 16,
                           month: int = 4) -> DataFrame:
    """Current week and month against the mean of earlier weeks and months."""
    wk = rates.filter((F.col("period_type") == "week") & (F.col("year") == year))
    mo = rates.filter((F.col("period_type") == "month") & (F.col("year") == year))
    wnum = F.col("label").cast("int")
    mnum = F.month(F.to_date(F.concat(F.lit(f"{year} "), F.col("label"), F.lit(" 1")), "yyyy MMMM d"))
    cur_week = wk.filter(wnum == week).select("shop_id", F.col("conversion_rate").alias("current_week"))
    earlier_weeks = (wk.filter(wnum.between(1, week - 1)).groupBy("shop_id")
                     .agg(F.avg("conversion_rate").alias("earlier_weeks")))
    earlier_months = (mo.filter(mnum.between(1, month - 1)).groupBy("shop_id")
                      .agg(F.avg("conversion_rate").alias("earlier_months")))
    cur_month = mo.filter(mnum == month).select("shop_id", F.col("conversion_rate").alias("current_month"))
    out = (cur_week.join(earlier_weeks, "shop_id").join(earlier_months, "shop_id")
           .join(cur_month, "shop_id"))
    return (out.withColumn("development", relative_change("current_week", "earlier_weeks", 4))
            .select("shop_id", "current_week", "earlier_weeks", "earlier_months", "current_month",
                    "development")
            .orderBy(F.col("current_week").desc(), "shop_id"))


def store_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, ISO week 16 of 2024 against weeks 1-15 and January-March.

    The rates (one row per shop and period) feed four branches; they are
    checkpointed once so the branches do not each recompute receipts and
    footfall.
    """
    return store_development_from(sinks.checkpointed(conversion_rates(*_inputs(spark, tables_dir))))


def hourly_transactions(receipts: DataFrame) -> DataFrame:
    """(shop_id, date, hour, transactions): distinct receipts per shop, day and hour of sale."""
    return (receipts.select("receipt_id", "shop_id", F.to_date("sold_ts").alias("date"),
                            F.hour("sold_ts").alias("hour"))
            .groupBy("shop_id", "date", "hour").agg(F.count_distinct("receipt_id").alias("transactions")))


def hourly_visitors(footfall: DataFrame, counters: DataFrame, shops: DataFrame) -> DataFrame:
    """(shop_id, date, hour, people_in) from counters that count toward conversion."""
    r = opening_hours(clean_readings(footfall, counters))
    used = counters.filter(F.col("counters_used") == "yes").select("camera_name")
    r = r.join(used, "camera_name", "left_semi")
    per_hour = (r.groupBy("shop_code", F.to_date("reading_ts").alias("date"), F.hour("reading_ts").alias("hour"))
                .agg(sum0("people_in").cast("long").alias("people_in")))
    return per_hour.join(shops.select("shop_code", "shop_id"), "shop_code").drop("shop_code")


def conversion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions against visitors per shop and hour of day.

    Only days on which a shop has both receipts and counter readings count, so
    a day missing from one feed does not skew the hour profile; within those
    days an hour with visitors but no sales counts 0 transactions, and the
    reverse 0 visitors (rate null).  Both sides are reduced to (shop, day,
    hour) before they meet.
    """
    receipts = read_table(spark, tables_dir, "receipts")
    footfall, counters, shops = (read_table(spark, tables_dir, n)
                                 for n in ("footfall", "shop_counters", "shops"))
    # Each side is read twice (covered days, hour sums): checkpointed once.
    tx = sinks.checkpointed(hourly_transactions(receipts))
    vis = sinks.checkpointed(hourly_visitors(footfall, counters, shops))
    days = (tx.select("shop_id", "date").distinct()
            .join(vis.select("shop_id", "date").distinct(), ["shop_id", "date"]))
    t = (tx.join(days, ["shop_id", "date"], "left_semi").groupBy("shop_id", "hour")
         .agg(F.sum("transactions").alias("transactions")))
    v = (vis.join(days, ["shop_id", "date"], "left_semi").groupBy("shop_id", "hour")
         .agg(F.sum("people_in").alias("people_in")))
    both = (t.join(v, ["shop_id", "hour"], "full_outer")
            .select("shop_id", F.col("hour").cast("int"),
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce("people_in", F.lit(0)).cast("long").alias("people_in")))
    return both.withColumn("conversion_rate", half_even(ratio("transactions", "people_in"), 4))


def weekly_store_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        year: int = 2024, week: int = 16) -> DataFrame:
    """The weekly chain report: activity list, regional usage, store development.

    The three tables are written under ``out_dir``; the store development rows
    are returned.  The report week's Monday..Sunday bounds the activity tables
    and the ISO (year, week) selects the conversion week.
    """
    out_dir = out_dir or output_path(spark, "weekly_store_report")
    monday = dt.date.fromisocalendar(year, week, 1)
    days = (monday, monday + dt.timedelta(days=6))
    activity = read_table(spark, tables_dir, "store_activity")
    dev = store_development_from(sinks.checkpointed(conversion_rates(*_inputs(spark, tables_dir))), year=year,
                                 week=week, month=days[0].month)
    sinks.replace_table(act.store_activity_list_from(activity, days), f"{out_dir}/store_activity_list")
    sinks.replace_table(act.regional_usage_from(activity, days), f"{out_dir}/regional_usage")
    sinks.replace_table(dev, f"{out_dir}/store_development")
    return spark.read.schema(dev.schema).parquet(f"{out_dir}/store_development").orderBy(
        F.col("current_week").desc(), "shop_id")


_DAILY_SQL = """
with t as (
  select shop_id, cast(sold_ts as date) as date, count(distinct receipt_id) as transactions
  from receipts group by 1, 2
), r as (
  select distinct replace(camera_name, ' ', '') as camera_name, store_name, store_tags,
         counter_type, reading_ts, people_in, received_ts
  from footfall
), v as (
  select s.shop_id, cast(r.reading_ts as date) as date, coalesce(sum(r.people_in), 0) as people_in
  from r
  join shop_counters c on c.camera_name = r.camera_name and c.counters_used = 'yes' and not c.excluded
  join shops s on s.shop_code = split_part(r.camera_name, '_', 1)
  where hour(r.reading_ts) between 7 and 23
  group by 1, 2
), d as (select t.shop_id, t.date, transactions, people_in from t join v using (shop_id, date)),
p as (
  select shop_id, isoyear(date)::int as year, 'week' as period_type, cast(weekofyear(date) as varchar) as label,
         sum(transactions)::bigint as transactions, sum(people_in)::bigint as people_in from d group by 1, 2, 3, 4
  union all
  select shop_id, year(date)::int, 'month', strftime(date, '%B'), sum(transactions)::bigint,
         sum(people_in)::bigint from d group by 1, 2, 3, 4
)
"""

CONVERSION_RATE_SQL = _DAILY_SQL + """
select *, round_even(transactions / nullif(people_in, 0), 4) as conversion_rate
from p where people_in <> 0
"""

STORE_DEVELOPMENT_SQL = _DAILY_SQL + """
, c as (select *, round_even(transactions / nullif(people_in, 0), 4) as rate from p where people_in <> 0),
cw as (select shop_id, rate as current_week from c where period_type = 'week' and year = 2024 and label = '16'),
ew as (select shop_id, avg(rate) as earlier_weeks from c
       where period_type = 'week' and year = 2024 and cast(label as int) between 1 and 15 group by 1),
em as (select shop_id, avg(rate) as earlier_months from c
       where period_type = 'month' and year = 2024 and label in ('January', 'February', 'March') group by 1),
cm as (select shop_id, rate as current_month from c where period_type = 'month' and year = 2024 and label = 'April')
select shop_id, current_week, earlier_weeks, earlier_months, current_month,
       round_even((current_week - earlier_weeks) / nullif(earlier_weeks, 0), 4) as development
from cw join ew using (shop_id) join em using (shop_id) join cm using (shop_id)
"""

CONVERSION_BY_HOUR_SQL = """
with t as (
  select shop_id, cast(sold_ts as date) as date, hour(sold_ts) as hour,
         count(distinct receipt_id) as transactions
  from receipts group by 1, 2, 3
), r as (
  select distinct replace(camera_name, ' ', '') as camera_name, store_name, store_tags,
         counter_type, reading_ts, people_in, received_ts
  from footfall
), v as (
  select s.shop_id, cast(r.reading_ts as date) as date, hour(r.reading_ts) as hour,
         coalesce(sum(r.people_in), 0) as people_in
  from r
  join shop_counters c on c.camera_name = r.camera_name and c.counters_used = 'yes' and not c.excluded
  join shops s on s.shop_code = split_part(r.camera_name, '_', 1)
  where hour(r.reading_ts) between 7 and 23
  group by 1, 2, 3
), days as (
  select distinct shop_id, date from t intersect select distinct shop_id, date from v
), th as (
  select shop_id, hour, sum(transactions) as transactions from t join days using (shop_id, date) group by 1, 2
), vh as (
  select shop_id, hour, sum(people_in) as people_in from v join days using (shop_id, date) group by 1, 2
)
select coalesce(th.shop_id, vh.shop_id) as shop_id, coalesce(th.hour, vh.hour)::int as hour,
       coalesce(transactions, 0)::bigint as transactions, coalesce(people_in, 0)::bigint as people_in,
       round_even(coalesce(transactions, 0) / nullif(coalesce(people_in, 0), 0), 4) as conversion_rate
from th full join vh on th.shop_id = vh.shop_id and th.hour = vh.hour
"""
