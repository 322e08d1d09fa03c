"""Footfall jobs: clean readings, reading table, dashboard, history, shares.

Counter feeds arrive per minute and per counter.  Every job starts from the
same cleaning: spaces removed from the counter id, exact repeats counted once,
excluded counters dropped.  Aggregates are first taken at the smallest grain
a job needs (counter, day, hour) with map-side partial aggregation, and all
period totals are then computed from that compact aggregate, so the raw feed
is shuffled once per job.  The counter and shop dimensions are joined by key;
AQE broadcasts them when their measured size is small and falls back to a
shuffle join when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from storepulse.functions import calendar as cal
from storepulse.functions.clean import (
    first_token, half_even, no_spaces, norm_name, ratio, sum0, token, trunc_long,
)
from storepulse.operators.dedupe import drop_repeats
from storepulse.session import output_path
from storepulse.sources import sinks
from storepulse.sources.landed import read_json_feed
from storepulse.sources.tables import read_table

OPEN_FROM, OPEN_TO = 7, 23  # counted opening hours, inclusive


# ---------------------------------------------------------------- cleaning

def normalize_readings(footfall: DataFrame) -> DataFrame:
    """Counter id without spaces, shop code, exact repeats once."""
    return (drop_repeats(footfall.withColumn("camera_name", no_spaces("camera_name")))
            .withColumn("shop_code", first_token("camera_name")))


def drop_excluded(readings: DataFrame, counters: DataFrame) -> DataFrame:
    excluded = counters.filter(F.col("excluded")).select("camera_name")
    return readings.join(excluded, "camera_name", "left_anti")


def clean_readings(footfall: DataFrame, counters: DataFrame) -> DataFrame:
    """Readings with spaces removed, excluded counters dropped, repeats once."""
    cleaned = footfall.withColumn("camera_name", no_spaces("camera_name"))
    return (drop_repeats(drop_excluded(cleaned, counters))
            .withColumn("shop_code", first_token("camera_name")))


def opening_hours(readings: DataFrame) -> DataFrame:
    return readings.filter(F.hour("reading_ts").between(OPEN_FROM, OPEN_TO))


# ------------------------------------------------------------ reading table

READING_COLUMNS = ["camera_name", "shop_code", "type_counter", "nr_counter", "ip", "store_name",
                   "reading_ts", "reading_date", "hour", "weekday", "iso_week", "iso_year",
                   "people_in", "received_ts", "entrance_name", "counters_used", "shop_id"]


def enriched_readings(footfall: DataFrame, counters: DataFrame, shops: DataFrame) -> DataFrame:
    """Clean readings in opening hours with counter parts, calendar parts and dimensions.

    One row per counter, reading time, count and arrival time; where copies
    spell the store differently, the first spelling in order stays.
    """
    cleaned = drop_excluded(footfall.withColumn("camera_name", no_spaces("camera_name")), counters)
    r = opening_hours(cleaned.groupBy("camera_name", "reading_ts", "people_in", "received_ts")
                      .agg(F.min(norm_name("store_name")).alias("store_name"))
                      .withColumn("shop_code", first_token("camera_name")))
    cam = F.col("camera_name")
    r = r.select(
        cam, F.col("shop_code"),
        token(cam, 2).alias("type_counter"), token(cam, 3).alias("nr_counter"),
        token(cam, 4).alias("ip"),
        "store_name", "reading_ts", F.to_date("reading_ts").alias("reading_date"),
        F.hour("reading_ts").alias("hour"),
        cal.weekday("reading_ts").alias("weekday"),
        cal.iso_week("reading_ts").alias("iso_week"),
        cal.iso_year("reading_ts").alias("iso_year"),
        "people_in", "received_ts")
    dims = counters.select("camera_name", "entrance_name", "counters_used")
    shop_ids = shops.select("shop_code", "shop_id")
    return (r.join(dims, "camera_name", "left")
             .join(shop_ids, "shop_code", "left")
             .select(*READING_COLUMNS))


def footfall_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean, enriched reading table written partitioned by reading_date.

    The input is the whole feed, so each run replaces the whole table; single
    days are loaded by the upsert job.
    """
    footfall, counters, shops = (read_table(spark, tables_dir, n)
                                 for n in ("footfall", "shop_counters", "shops"))
    out_path = out_path or output_path(spark, "footfall_readings")
    table = enriched_readings(footfall, counters, shops)
    sinks.replace_table(table, out_path, partition_by=["reading_date"])
    return spark.read.schema(table.schema).parquet(out_path).select(*READING_COLUMNS)


TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Documents of the counter vendor: one shop with its counters, each with its readings.  Times
# are text, as JSON has none; they keep their fractions of a second.
COUNTER_FEED = """shop struct<name: string, tags: string>,
    counters array<struct<camera: string, type: string, readings: array<struct<time: string, people_in: int, received: string>>>>"""


def load_counter_feed(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Flat reading table from the vendor's nested JSON documents, one a line; the table is replaced.

    Every reading gets the fields of its shop and counter.  A null in place of a counter that
    failed, and empty lists, give no rows.  Documents delivered twice change nothing.
    """
    feed = read_json_feed(spark, folder, _parse_datatype_string(COUNTER_FEED))
    counters = feed.select("shop", F.explode("counters").alias("c")).filter("c is not null")
    readings = counters.select("shop", "c.camera", "c.type", F.explode("c.readings").alias("r")).filter("r is not null")
    rows = drop_repeats(readings.select(
        F.col("shop.name").alias("store_name"), F.col("shop.tags").alias("store_tags"), F.col("camera").alias("camera_name"),
        F.col("type").alias("counter_type"), F.col("r.time").cast("timestamp_ntz").alias("reading_ts"), "r.people_in",
        F.col("r.received").cast("timestamp_ntz").alias("received_ts")))
    out_path = out_path or output_path(spark, "counter_feed_readings")
    size = spark.conf.get(TASK_SIZE)
    spark.conf.set(TASK_SIZE, "16m")  # readings shrink in the shuffle; larger tasks would spill while they look for copies
    try:
        sinks.replace_table(rows, out_path)
    finally:
        spark.conf.set(TASK_SIZE, size)
    return spark.read.schema(rows.schema).parquet(out_path)


# ---------------------------------------------------------------- dashboard

def hourly_sums(readings: DataFrame) -> DataFrame:
    """(shop_code, camera_name, date, hour) -> sum and count of non-null people_in."""
    return (readings.filter(F.col("people_in").isNotNull())
            .groupBy("shop_code", "camera_name",
                     F.to_date("reading_ts").alias("date"),
                     F.hour("reading_ts").alias("hour"))
            .agg(F.sum("people_in").alias("people"), F.count("*").alias("n")))


def dashboard_from_readings(readings: DataFrame, as_of: dt.date,
                            last_days: int = 14, last_weeks: int = 8) -> DataFrame:
    """The dashboard rows for clean readings in opening hours."""
    return dashboard_from_sums(hourly_sums(readings), as_of, last_days, last_weeks)


def dashboard_from_sums(sums: DataFrame, as_of: dt.date, last_days: int = 14, last_weeks: int = 8) -> DataFrame:
    """The dashboard rows for the hourly sums of all counters (see :func:`hourly_sums`).

    entrances_distr: counter totals for the day, ISO week and month of as_of;
    hourly_data: mean reading per hour for the same periods;
    traffic_mall: daily totals for the latest days, ISO-week totals for the
    latest weeks and every month's total.
    """
    as_of_lit = F.lit(as_of)
    agg = sums.filter(F.col("date") <= as_of_lit)

    periods = F.filter(F.array(
        F.when(F.col("date") == as_of_lit, F.lit("day")),
        F.when((cal.iso_year("date") == cal.iso_year(as_of_lit))
               & (cal.iso_week("date") == cal.iso_week(as_of_lit)), F.lit("week")),
        F.when((F.year("date") == F.year(as_of_lit))
               & (F.month("date") == F.month(as_of_lit)), F.lit("month"))),
        lambda p: p.isNotNull())
    in_period = agg.withColumn("time_period", F.explode(periods))

    entrances = (in_period.groupBy("shop_code", "time_period", F.col("camera_name").alias("label"))
                 .agg(F.sum("people").alias("people_in"))
                 .withColumn("type_request", F.lit("entrances_distr")))
    hourly = (in_period.groupBy("shop_code", "time_period", F.lpad(F.col("hour").cast("string"), 2, "0").alias("label"))
              .agg((F.sum("people") / F.sum("n")).alias("people_in"))
              .withColumn("type_request", F.lit("hourly_data")))

    daily = agg.groupBy("shop_code", "date").agg(F.sum("people").alias("people_in"))
    by_day = Window.partitionBy("shop_code").orderBy(F.col("date").desc())
    days = (daily.withColumn("k", F.row_number().over(by_day)).filter(F.col("k") <= last_days)
            .select("shop_code", F.lit("day").alias("time_period"),
                    cal.day_label("date").alias("label"), "people_in"))

    weekly = (daily.groupBy("shop_code", cal.iso_year("date").alias("y"), cal.iso_week("date").alias("w"))
              .agg(F.sum("people_in").alias("people_in")))
    by_week = Window.partitionBy("shop_code").orderBy(F.col("y").desc(), F.col("w").desc())
    weeks = (weekly.withColumn("k", F.row_number().over(by_week)).filter(F.col("k") <= last_weeks)
             .select("shop_code", F.lit("week").alias("time_period"),
                     F.lpad(F.col("w").cast("string"), 2, "0").alias("label"), "people_in"))

    months = (daily.groupBy("shop_code", cal.month_name("date").alias("label"))
              .agg(F.sum("people_in").alias("people_in"))
              .select("shop_code", F.lit("month").alias("time_period"), "label", "people_in"))

    traffic = (days.unionByName(weeks).unionByName(months)
               .withColumn("type_request", F.lit("traffic_mall")))
    cols = ["shop_code", "type_request", "time_period", "label", "people_in"]
    return (entrances.select(*cols).unionByName(hourly.select(*cols)).unionByName(traffic.select(*cols))
            .withColumn("people_in", trunc_long("people_in")))


DASHBOARD_AS_OF = dt.date(2024, 6, 15)


def mall_dashboard(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                   as_of: dt.date = DASHBOARD_AS_OF) -> DataFrame:
    """Dashboard table as of a date; the table is replaced on each run."""
    footfall, counters = (read_table(spark, tables_dir, n) for n in ("footfall", "shop_counters"))
    readings = opening_hours(clean_readings(footfall, counters))
    board = dashboard_from_readings(readings, as_of)
    out_path = out_path or output_path(spark, "mall_dashboard")
    sinks.replace_table(board, out_path)
    return spark.read.schema(board.schema).parquet(out_path)


# ------------------------------------------------------------------ history

def daily_traffic(footfall: DataFrame, counters: DataFrame) -> DataFrame:
    """(shop_code, date, traffic) from 'in' counters in opening hours."""
    r = opening_hours(clean_readings(footfall, counters))
    r = r.filter(token("camera_name", 2) == "in")
    return (r.groupBy("shop_code", F.to_date("reading_ts").alias("date"))
            .agg(sum0("people_in").cast("long").alias("traffic")))


def traffic_history(daily: DataFrame) -> DataFrame:
    by_date = Window.partitionBy("shop_code").orderBy("date")
    return daily.select(
        "shop_code", "date", "traffic",
        cal.iso_week("date").alias("week"), F.month("date").alias("month"),
        cal.weekday_name("date").alias("weekday"),
        (F.row_number().over(by_date) - 1).cast("long").alias("row_nr"))


def daily_traffic_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily visitor totals per shop with date parts; the history table is replaced."""
    footfall, counters = (read_table(spark, tables_dir, n) for n in ("footfall", "shop_counters"))
    hist = traffic_history(daily_traffic(footfall, counters))
    out_path = out_path or output_path(spark, "traffic_history")
    sinks.replace_table(hist, out_path)
    return spark.read.schema(hist.schema).parquet(out_path)


# ------------------------------------------------------------ late readings

def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings received more than 24 hours after they were taken, per shop and day."""
    r = normalize_readings(read_table(spark, tables_dir, "footfall"))
    late = r.filter(F.col("received_ts") > F.col("reading_ts") + F.expr("INTERVAL 24 HOURS"))
    return (late.groupBy("shop_code", F.to_date("reading_ts").alias("reading_date"))
            .agg(F.count("*").alias("late_rows"),
                 sum0("people_in").cast("long").alias("late_people_in"),
                 F.max(F.timestamp_diff("HOUR", "reading_ts", "received_ts")).cast("long")
                 .alias("max_delay_hours")))


# --------------------------------------------------------------- hour table

def hour_of_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and readings per shop and hour of day, with the hour's share."""
    r = normalize_readings(read_table(spark, tables_dir, "footfall"))
    per_hour = (r.groupBy("shop_code", F.hour("reading_ts").alias("hour"))
                .agg(sum0("people_in").cast("long").alias("people_in"),
                     F.count("*").alias("readings")))
    shop = Window.partitionBy("shop_code")
    return per_hour.withColumn("share", ratio("people_in", F.sum("people_in").over(shop)))


# ----------------------------------------------------------- entrance share

def entrance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entrance's share of a shop's visitors per ISO week."""
    footfall, counters = (read_table(spark, tables_dir, n) for n in ("footfall", "shop_counters"))
    r = opening_hours(clean_readings(footfall, counters))
    r = (r.join(counters.select("camera_name", "entrance_name"), "camera_name", "left")
          .withColumn("entrance_name", F.coalesce("entrance_name", F.lit("unknown"))))
    weekly = (r.groupBy("shop_code", cal.iso_year("reading_ts").alias("iso_year"),
                        cal.iso_week("reading_ts").alias("iso_week"), "entrance_name")
              .agg(sum0("people_in").cast("long").alias("people_in")))
    shop_week = Window.partitionBy("shop_code", "iso_year", "iso_week")
    return weekly.withColumn("share", ratio("people_in", F.sum("people_in").over(shop_week)))


# ------------------------------------------------------------- calendars

def week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date of the footfall span with ISO week, weekday and month names."""
    span = (read_table(spark, tables_dir, "footfall")
            .agg(F.min(F.to_date("reading_ts")).alias("lo"), F.max(F.to_date("reading_ts")).alias("hi")))
    days = span.select(cal.date_range_rows("lo", "hi").alias("date"))
    return days.select(
        "date", cal.iso_year("date").alias("iso_year"), cal.iso_week("date").alias("iso_week"),
        cal.weekday("date").alias("weekday"), cal.weekday_name("date").alias("weekday_name"),
        cal.month_name("date").alias("month_name"), cal.week_start("date").alias("week_start"))


def shop_name_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every spelling of a shop name in the feeds to its shop, when unambiguous."""
    footfall, activity, shops = (read_table(spark, tables_dir, n)
                                 for n in ("footfall", "store_activity", "shops"))
    spellings = (footfall.select(F.col("store_name").alias("spelling"))
                 .union(activity.select(F.col("store_name").alias("spelling")))
                 .filter(F.col("spelling").isNotNull()).distinct()
                 .withColumn("key", norm_name("spelling")))
    by_name = (shops.groupBy(F.upper("shop_name").alias("key"))
               .agg(F.count("*").alias("n"), F.min("shop_id").alias("only_id"))
               .select("key", F.when(F.col("n") == 1, F.col("only_id")).alias("shop_id")))
    return (spellings.join(by_name, "key", "left")
            .select("spelling", "key", "shop_id", F.col("shop_id").isNotNull().alias("matched")))


# ---------------------------------------------------------------- oracles

_CLEAN_READINGS_SQL = """
with cleaned as (
  select distinct replace(camera_name, ' ', '') as camera_name, store_name, store_tags,
         counter_type, reading_ts, people_in, received_ts
  from footfall
)
select c.*, split_part(c.camera_name, '_', 1) as shop_code
from cleaned c
where c.camera_name not in (select camera_name from shop_counters where excluded)
"""

DAILY_TRAFFIC_HISTORY_SQL = f"""
with r as ({_CLEAN_READINGS_SQL}),
d as (
  select shop_code, cast(reading_ts as date) as date, coalesce(sum(people_in), 0)::bigint as traffic
  from r
  where hour(reading_ts) between 7 and 23 and split_part(camera_name, '_', 2) = 'in'
  group by 1, 2
)
select shop_code, date, traffic, weekofyear(date)::int as week, month(date)::int as month,
       strftime(date, '%A') as weekday,
       (row_number() over (partition by shop_code order by date) - 1)::bigint as row_nr
from d
"""

HOUR_OF_DAY_COUNTS_SQL = """
with r as (
  select distinct replace(camera_name, ' ', '') as camera_name, store_name, store_tags,
         counter_type, reading_ts, people_in, received_ts
  from footfall
), h as (
  select split_part(camera_name, '_', 1) as shop_code, hour(reading_ts)::int as hour,
         coalesce(sum(people_in), 0)::bigint as people_in, count(*) as readings
  from r group by 1, 2
)
select *, people_in / nullif(sum(people_in) over (partition by shop_code), 0) as share from h
"""

LATE_READINGS_SQL = """
with r as (
  select distinct replace(camera_name, ' ', '') as camera_name, store_name, store_tags,
         counter_type, reading_ts, people_in, received_ts
  from footfall
)
select split_part(camera_name, '_', 1) as shop_code, cast(reading_ts as date) as reading_date,
       count(*) as late_rows, coalesce(sum(people_in), 0)::bigint as late_people_in,
       max(floor(epoch(received_ts - reading_ts) / 3600))::bigint as max_delay_hours
from r
where received_ts > reading_ts + interval 24 hour
group by 1, 2
"""

ENTRANCE_SHARE_SQL = f"""
with r as ({_CLEAN_READINGS_SQL}),
w as (
  select r.shop_code, isoyear(r.reading_ts)::int as iso_year, weekofyear(r.reading_ts)::int as iso_week,
         coalesce(c.entrance_name, 'unknown') as entrance_name,
         coalesce(sum(r.people_in), 0)::bigint as people_in
  from r left join shop_counters c on c.camera_name = r.camera_name
  where hour(r.reading_ts) between 7 and 23
  group by 1, 2, 3, 4
)
select *, people_in / nullif(sum(people_in) over (partition by shop_code, iso_year, iso_week), 0) as share
from w
"""

WEEK_CALENDAR_SQL = """
with span as (select min(cast(reading_ts as date)) lo, max(cast(reading_ts as date)) hi from footfall),
d as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date from span)
select date, isoyear(date)::int as iso_year, weekofyear(date)::int as iso_week,
       (isodow(date) - 1)::int as weekday, strftime(date, '%A') as weekday_name,
       strftime(date, '%B') as month_name,
       cast(date - cast(isodow(date) - 1 as integer) as date) as week_start
from d
"""

SHOP_NAME_RECONCILE_SQL = """
with s as (
  select distinct store_name as spelling from footfall where store_name is not null
  union select distinct store_name from store_activity where store_name is not null
), k as (
  select upper(shop_name) as key, case when count(*) = 1 then min(shop_id) end as shop_id
  from shops group by 1
)
select s.spelling, upper(trim(s.spelling)) as key, k.shop_id, k.shop_id is not null as matched
from s left join k on k.key = upper(trim(s.spelling))
"""

MALL_DASHBOARD_SQL = f"""
with r as ({_CLEAN_READINGS_SQL}),
a as (
  select shop_code, camera_name, cast(reading_ts as date) as date, hour(reading_ts) as hour,
         sum(people_in) as people, count(*) as n
  from r
  where hour(reading_ts) between 7 and 23 and people_in is not null
    and cast(reading_ts as date) <= date '2024-06-15'
  group by 1, 2, 3, 4
), p as (
  select a.*, t.time_period from a, (values ('day'), ('week'), ('month')) t(time_period)
  where (t.time_period = 'day' and a.date = date '2024-06-15')
     or (t.time_period = 'week' and isoyear(a.date) = isoyear(date '2024-06-15')
         and weekofyear(a.date) = weekofyear(date '2024-06-15'))
     or (t.time_period = 'month' and year(a.date) = 2024 and month(a.date) = 6)
), d as (
  select shop_code, date, sum(people) as people_in from a group by 1, 2
), wk as (
  select shop_code, isoyear(date) y, weekofyear(date) w, sum(people_in) as people_in from d group by 1, 2, 3
)
select shop_code, 'entrances_distr' as type_request, time_period, camera_name as label,
       trunc(sum(people))::bigint as people_in from p group by 1, 2, 3, 4
union all
select shop_code, 'hourly_data', time_period, lpad(cast(hour as varchar), 2, '0'), trunc(sum(people) / sum(n))::bigint
from p group by 1, 2, 3, 4
union all
select shop_code, 'traffic_mall', 'day', strftime(date, '%Y-%m-%d'), trunc(people_in)::bigint from (
  select *, row_number() over (partition by shop_code order by date desc) k from d) where k <= 14
union all
select shop_code, 'traffic_mall', 'week', lpad(cast(w as varchar), 2, '0'), trunc(people_in)::bigint from (
  select *, row_number() over (partition by shop_code order by y desc, w desc) k from wk) where k <= 8
union all
select shop_code, 'traffic_mall', 'month', strftime(date, '%B'), trunc(sum(people_in))::bigint
from d group by 1, 2, 3, 4
"""

COUNTER_FEED_SQL = """
select distinct store_name, store_tags, camera_name, counter_type, reading_ts, people_in, received_ts from footfall
"""
