"""Declared schemas of the input tables and their readers.

Every table is read with a declared ``StructType``: no inference pass over the
data, and a file whose layout drifts fails at read time instead of feeding a
wrong type into the jobs.  Parquet scans then get column pruning and filter
pushdown from Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINE_ITEM = _s(("product_name", StringType()), ("vendor_name", StringType()),
               ("category", StringType()), ("quantity", DoubleType()),
               ("amount", DoubleType()))

HOLIDAY = _s(("holiday_date", StringType()), ("description", StringType()))
HOLIDAY_DAY = _s(("day", IntegerType()), ("week_number", IntegerType()),
                 ("holidays", ArrayType(HOLIDAY)))
HOLIDAY_MONTH = _s(("month", IntegerType()), ("name", StringType()),
                   ("days", ArrayType(HOLIDAY_DAY)))

ACTIVITY_USER = _s(("user_id", LongType()), ("session_count", IntegerType()),
                   ("active_today", BooleanType()))

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

SCHEMAS: dict[str, StructType] = {
    "shops": _s(("shop_id", LongType()), ("shop_code", StringType()),
                ("shop_name", StringType()), ("region_name", StringType()),
                ("type_sales", StringType()), ("cr_group", StringType()),
                ("opened_on", DateType())),
    "shop_counters": _s(("camera_name", StringType()), ("shop_code", StringType()),
                        ("store_name", StringType()), ("entrance_name", StringType()),
                        ("type_counter", StringType()), ("nr_counter", StringType()),
                        ("ip", StringType()), ("counters_used", StringType()),
                        ("excluded", BooleanType())),
    "footfall": _s(("camera_name", StringType()), ("store_name", StringType()),
                   ("store_tags", StringType()), ("counter_type", StringType()),
                   ("reading_ts", TimestampNTZType()), ("people_in", IntegerType()),
                   ("received_ts", TimestampNTZType())),
    "receipts": _s(("receipt_id", LongType()), ("shop_id", LongType()),
                   ("sold_ts", TimestampNTZType()), ("line_items", ArrayType(LINE_ITEM))),
    "products": _s(("product_id", LongType()), ("ean", StringType()),
                   ("product_name", StringType()), ("vendor_name", StringType()),
                   ("category", StringType()), ("under_category", StringType()),
                   ("sub_category", StringType()), ("segment", StringType()),
                   ("unit_price", DoubleType()), ("sold_by_weight", BooleanType())),
    "weekly_product_sales": _s(("source_file", StringType()), ("row_no", IntegerType()),
                               ("week_year", StringType()), ("best_nr", LongType()),
                               ("ean_plu", LongType()), ("product", StringType()),
                               ("supplier", StringType()), ("category", StringType()),
                               ("under_category", StringType()), ("sub_category", StringType()),
                               ("turnover", DoubleType()), ("number_sold", DoubleType()),
                               ("number_sold_campaign", DoubleType()), ("wastage", DoubleType())),
    "campaign_calendar": _s(("best_nr", LongType()), ("product_name", StringType()),
                            ("year", IntegerType()), ("week", IntegerType())),
    "daily_movements": _s(("movement_date", DateType()), ("shop_id", LongType()),
                          ("product_id", LongType()), ("in_campaign", BooleanType()),
                          ("sold_qty", DoubleType()), ("wasted_qty", DoubleType()),
                          ("order_diff", DoubleType())),
    "sector_sales_weekly": _s(("year", IntegerType()), ("week", IntegerType()),
                              ("shop_nr", StringType()), ("sector", StringType()),
                              *[(f"sales_{d}", DoubleType()) for d in WEEKDAYS],
                              *[(f"basket_{d}", DoubleType()) for d in WEEKDAYS]),
    "holiday_feed": _s(("year", IntegerType()), ("months", ArrayType(HOLIDAY_MONTH))),
    "store_activity": _s(("activity_date", DateType()), ("store_name", StringType()),
                         ("region_name", StringType()), ("user_count", IntegerType()),
                         ("active_user_count", IntegerType()),
                         ("active_today_user_count", IntegerType()),
                         ("users", ArrayType(ACTIVITY_USER))),
    "events": _s(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
                 ("event_type", StringType()), ("value", DoubleType()), ("props", StringType())),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
