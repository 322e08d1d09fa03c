"""Landed-file readers: exact round trips through CSV and JSON, sheet exports, header names."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from storepulse.plans.weekly_sheets import load_sheet_exports
from storepulse.sources import sinks
from storepulse.sources.landed import (
    read_csv, read_dated_csv, read_json_feed, read_sheet_csv, snake_case, snake_case_columns, with_source_file,
)
from storepulse.sources.tables import SCHEMAS, read_table


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_csv_round_trip_of_a_table_with_nulls_and_dates(spark, sf_small):
    shops = read_table(spark, sf_small, "shops")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "shops")
    shops.write.option("header", True).csv(out)
    back = read_csv(spark, out, SCHEMAS["shops"])
    assert _rows(back) == _rows(shops)


def test_json_round_trip_of_nested_receipts(spark, sf_small):
    receipts = read_table(spark, sf_small, "receipts")
    out = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "receipts")
    receipts.write.json(out)
    back = read_json_feed(spark, out, SCHEMAS["receipts"])
    assert back.count() == receipts.count()
    assert back.exceptAll(receipts).count() == 0 and receipts.exceptAll(back).count() == 0


def test_sheet_export_with_banner_lines(spark):
    folder = tempfile.mkdtemp(prefix="sheet-test-")
    # A made-up sheet export: two banner lines, a header, rows, a blank line.
    text = ("Weekly sales report\n"
            "exported by the till system\n"
            "year,week,shop_nr,sector\n"
            "2024,3,S01,Food\n"
            "\n"
            "2024,4,,Drinks\n")
    with open(os.path.join(folder, "S01_2024.csv"), "w") as f:
        f.write(text)
    schema = "year int, week int, shop_nr string, sector string"
    df = read_sheet_csv(spark, folder, _parse_datatype_string(schema), skip_rows=2)
    rows = [(r.row_no, r.year, r.week, r.shop_nr, r.sector, r.source_file.endswith("S01_2024.csv"))
            for r in df.orderBy("row_no").collect()]
    assert rows == [(0, 2024, 3, "S01", "Food", True), (2, 2024, 4, None, "Drinks", True)]


def test_source_file_column_names_the_file(spark, sf_small):
    df = with_source_file(spark.read.parquet(os.path.join(sf_small, "holiday_feed.parquet")))
    paths = {r.source_file for r in df.select("source_file").collect()}
    assert len(paths) == 1 and paths.pop().endswith("/holiday_feed.parquet")


def test_snake_case_headers(spark):
    assert [snake_case(x) for x in ["Store Name", "N_P", "peopleIn", " Week-Year ", "%"]] == [
        "store_name", "n_p", "people_in", "week_year", "column"]
    df = spark.createDataFrame([(1, 2)], "`Store Name` int, `store name` int")
    assert snake_case_columns(df).columns == ["store_name", "store_name_2"]


def test_dated_files_take_the_day_from_their_names(spark):
    folder = tempfile.mkdtemp(prefix="dated-test-")
    # Made-up daily exports; the last one has no day in its name.
    for name, row in (("stock_20240115", "1,2.5"), ("stock_2024-01-16", "2,"), ("stock_latest", "3,1")):
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(f"shop_id,sold_qty\n{row}\n")
    df = read_dated_csv(spark, folder, _parse_datatype_string("shop_id long, sold_qty double"), "day")
    assert [tuple(r) for r in df.orderBy("shop_id").collect()] == [
        (dt.date(2024, 1, 15), 1, 2.5), (dt.date(2024, 1, 16), 2, None), (None, 3, 1.0)]


def test_weekly_facts_from_sheet_exports(spark):
    folder, out = tempfile.mkdtemp(prefix="sheets-test-"), tempfile.mkdtemp(prefix="facts-test-")
    columns = [f.name for f in SCHEMAS["weekly_product_sales"] if f.name not in ("source_file", "row_no")]
    # Made-up sheets: a title, the header, and a week label on the first row of its block only.
    rows = {"S1_2024": ['week 3 2024,7,70,"Bread, dark",Mill,Food,Bakery,,12.5,3,,', ",8,80,Milk,Farm,Food,Dairy,,2,1,1,0.5"],
            "S2_2024": ["week 4 2024,7,70,Rolls,Mill,Food,Bakery,,1,1,,"]}
    for name, lines in rows.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write("\n".join(["Weekly sales", ",".join(columns), *lines]) + "\n")
    facts = load_sheet_exports(spark, folder, os.path.join(out, "facts"))
    found = facts.orderBy("shop_code", "row_no").select(
        "shop_code", "year", "week", "row_no", "product", "turnover", "number_sold_campaign", "wastage").collect()
    assert [tuple(r) for r in found] == [
        ("S1", 2024, 3, 0, "Bread, dark", 12.5, 0.0, 0.0), ("S1", 2024, 3, 1, "Milk", 2.0, 1.0, 0.5),
        ("S2", 2024, 4, 0, "Rolls", 1.0, 0.0, 0.0)]


def test_many_small_folders_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sinks, "FOLDERS_PER_TASK", 4)
    out = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "out")
    sinks.export_partitioned(spark.range(12).selectExpr("concat('S/', id) as shop", "id"), out, ["shop"])
    files = [name for folder, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert len(files) == 12 and len({name.split("-")[1] for name in files}) > 1
    assert os.path.isdir(os.path.join(out, "shop_part=S_0"))


def test_shuffle_files_go_with_the_step_that_needed_them(spark):
    def on_disk() -> set[str]:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return set(re.findall(r"shuffle_\d+_", blocks.mkString(" ")))

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual, before = spark.conf.get(setting), on_disk()
    with sinks.shuffles_removed_early(spark):
        stored = sinks.checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
        until = time.monotonic() + 20
        while on_disk() - before and time.monotonic() < until:
            time.sleep(0.2)
        assert not on_disk() - before
    assert stored.count() == 7 and spark.conf.get(setting) == usual
