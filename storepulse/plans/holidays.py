"""Holiday calendar from the nested holiday feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.tables import read_table

NO_HOLIDAY = "no holiday"


def flatten_holidays(feed: DataFrame) -> DataFrame:
    """One row per day and holiday; a day without holidays gets one 'no holiday' row.

    Parent fields (year, month, month name, day, week number) are copied to
    every row of the day, also to its second and later holidays.
    """
    months = feed.select("year", F.explode("months").alias("m"))
    days = months.select("year", F.col("m.month").alias("month"), F.col("m.name").alias("month_name"),
                         F.explode("m.days").alias("d"))
    rows = days.select("year", "month", "month_name", F.col("d.day").alias("day"),
                       F.col("d.week_number").alias("week_number"),
                       F.explode_outer("d.holidays").alias("h"))
    return rows.select(
        F.make_date("year", "month", "day").alias("date"), "year", "month", "month_name", "day",
        "week_number",
        F.when(F.col("h").isNull(), F.lit(NO_HOLIDAY)).otherwise(F.col("h.description")).alias("description"))


def public_holidays(feed: DataFrame) -> DataFrame:
    """(holiday, descriptions): one row for each date with at least one holiday, its distinct names in order."""
    days = feed.select("year", F.explode("months").alias("m")).select("year", "m.month", F.explode("m.days").alias("d"))
    names = F.filter(F.transform("d.holidays", lambda h: h["description"]), lambda name: name.isNotNull())
    return days.filter(F.size("d.holidays") > 0).select(
        F.make_date("year", "month", "d.day").alias("holiday"), F.sort_array(F.array_distinct(names)).alias("descriptions"))


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holiday feed as one row per day and holiday; days without one say 'no holiday'."""
    return flatten_holidays(read_table(spark, tables_dir, "holiday_feed"))


HOLIDAY_CALENDAR_SQL = """
with m as (select year, unnest(months) as m from holiday_feed),
d as (select year, m.month as month, m.name as month_name, unnest(m.days) as d from m),
h as (select year, month, month_name, d.day as day, d.week_number as week_number,
             unnest(case when len(d.holidays) > 0 then d.holidays else [null] end) as h from d)
select make_date(year, month, day) as date, year, month, month_name, day, week_number,
       case when h is null then 'no holiday' else h.description end as description
from h
"""
