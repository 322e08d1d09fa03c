"""Weekly product sheets: typed weekly facts, promotion flags and shares.

Each shop delivers one sheet file per year.  A week label ('week W YYYY')
stands only on the first row of its block, so labels are carried down in row
order within each file (see :func:`storepulse.operators.ordered.forward_fill`),
and the shop code comes from the file name.

The campaign calendar is small (one year of weeks); it is broadcast after a
bounded row count confirms that, and joined by shuffle otherwise.  Its
repeated rows are removed before the join so they cannot multiply facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.clean import half_even, nz, ratio
from storepulse.operators.joins import substring_match
from storepulse.operators.ordered import forward_fill
from storepulse.session import output_path
from storepulse.sources import sinks
from storepulse.sources.landed import read_sheet_csv
from storepulse.sources.tables import SCHEMAS, read_table

MEASURES = ["turnover", "number_sold", "number_sold_campaign", "wastage"]
WEEKLY_COLUMNS = ["shop_code", "year", "week", "row_no", "best_nr", "ean_plu", "product", "supplier",
                  "category", "under_category", "sub_category", *MEASURES]


def weekly_rows(sheets: DataFrame) -> DataFrame:
    """Typed weekly rows: shop from the file name, (year, week) from the carried label."""
    filled = forward_fill(sheets, "source_file", "row_no", "week_year", "_label")
    label = F.regexp_extract("_label", r"week\s+(\d+)\s+(\d{4})", 0)
    out = (filled.filter(F.col("_label").isNotNull() & (label != ""))
           .withColumn("shop_code", F.substring_index(F.substring_index("source_file", "/", -1), "_", 1))
           .withColumn("week", F.regexp_extract("_label", r"week\s+(\d+)\s+(\d{4})", 1).cast("int"))
           .withColumn("year", F.regexp_extract("_label", r"week\s+(\d+)\s+(\d{4})", 2).cast("int")))
    for m in MEASURES:
        out = out.withColumn(m, nz(m, 0.0))
    return out.select(*WEEKLY_COLUMNS)


def _sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rows(read_table(spark, tables_dir, "weekly_product_sales"))


def weekly_sheet_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Weekly fact table written partitioned by shop_code."""
    facts = _sheets(spark, tables_dir)
    out_path = out_path or output_path(spark, "weekly_facts")
    sinks.replace_table(facts, out_path, partition_by=["shop_code"])
    return spark.read.schema(facts.schema).parquet(out_path).select(*WEEKLY_COLUMNS)


def delivered_rows(spark: SparkSession, folder: str, skip_rows: int) -> DataFrame:
    """Typed weekly rows of the sheets in a folder."""
    columns = StructType([f for f in SCHEMAS["weekly_product_sales"] if f.name not in ("source_file", "row_no")])
    return weekly_rows(read_sheet_csv(spark, folder, columns, skip_rows=skip_rows))


def load_sheet_exports(spark: SparkSession, folder: str, out_path: str | None = None, skip_rows: int = 1) -> DataFrame:
    """The weekly fact table from the sheets as shops deliver them: CSV exports named ``<shop_code>_<year>.csv``.

    ``skip_rows`` lines stand above each sheet's header.  The table is replaced.
    """
    facts = delivered_rows(spark, folder, skip_rows)
    out_path = out_path or output_path(spark, "weekly_facts_from_exports")
    sinks.replace_table(facts, out_path, partition_by=["shop_code"])
    return spark.read.schema(facts.schema).parquet(out_path).select(*WEEKLY_COLUMNS)


def with_promotion_flag(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """in_promotion: the calendar lists (best_nr, year, week), or a name-only row names the product."""
    by_nr = (calendar.filter(F.col("best_nr").isNotNull())
             .select("best_nr", "year", "week").distinct().withColumn("_nr_hit", F.lit(True)))
    by_name = (calendar.filter(F.col("best_nr").isNull())
               .select(F.col("product_name").alias("product"), "year", "week").distinct()
               .withColumn("_name_hit", F.lit(True)))
    flagged = (rows.join(by_nr, ["best_nr", "year", "week"], "left")
               .join(by_name, ["product", "year", "week"], "left"))
    return (flagged.withColumn("in_promotion", F.coalesce("_nr_hit", "_name_hit", F.lit(False)))
            .drop("_nr_hit", "_name_hit"))


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_promotion_flag(_sheets(spark, tables_dir), read_table(spark, tables_dir, "campaign_calendar"))


def promotion_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly product facts per shop with the in-promotion flag."""
    return (_flagged(spark, tables_dir)
            .groupBy("shop_code", "year", "week", "product", "in_promotion")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def promotion_share_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and week, the share of turnover from products in promotion."""
    rows = _flagged(spark, tables_dir)
    agg = rows.groupBy("shop_code", "year", "week").agg(
        F.sum(F.when(F.col("in_promotion"), F.col("turnover"))).alias("promo_turnover"),
        F.sum(F.when(~F.col("in_promotion"), F.col("turnover"))).alias("other_turnover"))
    share = ratio("promo_turnover", F.col("promo_turnover") + F.col("other_turnover"))
    return agg.withColumn("share", half_even(share, 4))


def category_share(spark: SparkSession, tables_dir: str, category: str = "Bakery") -> DataFrame:
    """Per shop and week, the share of turnover from one category."""
    rows = _sheets(spark, tables_dir)
    agg = rows.groupBy("shop_code", "year", "week").agg(
        F.sum(F.when(F.col("category") == category, F.col("turnover"))).alias("in_category"),
        F.sum("turnover").alias("total"))
    return (agg.withColumn("share", half_even(ratio("in_category", "total"), 4))
            .filter(F.col("share").isNotNull()))


def promotion_share_subcategory(spark: SparkSession, tables_dir: str,
                                out_path: str | None = None) -> DataFrame:
    """In-promotion products' shares of promotion turnover per shop, under-category and week.

    Exported with one folder per (shop_code, under_category).
    """
    result = sinks.checkpointed(subcategory_shares(_flagged(spark, tables_dir)))
    out_path = out_path or output_path(spark, "promotion_share_subcategory")
    sinks.export_partitioned(result, out_path, ["shop_code", "under_category"])
    return result


def subcategory_shares(flagged: DataFrame) -> DataFrame:
    rows = flagged.filter(F.col("in_promotion"))
    per_product = (rows.groupBy("shop_code", "under_category", "year", "week", "product")
                   .agg(F.sum("turnover").alias("turnover")))
    grp = Window.partitionBy("shop_code", "under_category", "year", "week")
    return per_product.withColumn("share", ratio("turnover", F.sum("turnover").over(grp)))


def top_products(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n products with the highest turnover per shop and week (ties: product name)."""
    return best_sellers(_sheets(spark, tables_dir), n)


def best_sellers(rows: DataFrame, n: int = 20) -> DataFrame:
    per_product = (rows.groupBy("shop_code", "year", "week", "product")
                   .agg(F.sum("turnover").alias("turnover")))
    order = Window.partitionBy("shop_code", "year", "week").orderBy(F.col("turnover").desc(), "product")
    return (per_product.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("shop_code", "year", "week", "rank", "product", "turnover"))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed with zero turnover per shop and week."""
    return never_sold(_sheets(spark, tables_dir))


def never_sold(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("turnover") == 0)
            .groupBy("shop_code", "year", "week", "category", "product")
            .agg(F.count("*").alias("rows")))


def campaign_report(spark: SparkSession, sheets_dir: str, calendar: DataFrame, out_dir: str | None = None,
                    skip_rows: int = 0) -> DataFrame:
    """Key figures per shop and week from delivered sheets, and three tables beside them.

    ``sheets_dir`` holds one CSV export a shop, named like ``S0000001_2024.csv``.  The sheets
    are read once; ``out_dir`` gets the folders campaign_report, promotion_share_subcategory,
    top_products and unsold_products, each replaced as a whole.
    """
    out_dir = out_dir or output_path(spark, "campaign_report_tables")
    with sinks.Scratch(spark, "campaign_report") as scratch:
        rows = scratch.keep(with_promotion_flag(delivered_rows(spark, sheets_dir, skip_rows), calendar), "rows")
        sinks.export_partitioned(subcategory_shares(rows), f"{out_dir}/promotion_share_subcategory", ["shop_code", "under_category"])
        sinks.replace_table(best_sellers(rows), f"{out_dir}/top_products")
        sinks.replace_table(never_sold(rows), f"{out_dir}/unsold_products")
        turnover_if = lambda condition: F.sum(F.when(condition, F.col("turnover")))
        in_promotion, others = turnover_if(F.col("in_promotion")), turnover_if(~F.col("in_promotion"))
        report = rows.groupBy("shop_code", "year", "week").agg(
            F.sum("turnover").alias("turnover"), F.sum("number_sold").alias("units"), F.sum("number_sold_campaign").alias("campaign_units"),
            half_even(ratio(in_promotion, in_promotion + others), 4).alias("promotion_share"),
            half_even(ratio(turnover_if(F.col("category") == "Bakery"), F.sum("turnover")), 4).alias("bakery_share"),
            F.count_distinct("product").alias("products"), F.count_if(F.col("turnover") == 0).alias("unsold"))
        sinks.replace_table(report, f"{out_dir}/campaign_report")
        return spark.read.schema(report.schema).parquet(f"{out_dir}/campaign_report")


def campaign_vs_total_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold in campaign against all units per week across shops."""
    agg = _sheets(spark, tables_dir).groupBy("year", "week").agg(
        F.sum("number_sold").alias("units"), F.sum("number_sold_campaign").alias("campaign_units"))
    return agg.withColumn("campaign_share", ratio("campaign_units", "units"))


def campaign_units_one_shop(spark: SparkSession, tables_dir: str, shop_code: str = "S0000001") -> DataFrame:
    """For one shop: weekly units of in-promotion products, and each product's weekly mean."""
    rows = _flagged(spark, tables_dir).filter((F.col("shop_code") == shop_code) & F.col("in_promotion"))
    weekly = rows.groupBy("year", "week").agg(F.sum("number_sold").alias("units")).select(
        F.lit("week").alias("kind"), "year", "week", F.lit(None).cast("string").alias("product"), "units")
    per_product_week = rows.groupBy("product", "year", "week").agg(F.sum("number_sold").alias("u"))
    means = per_product_week.groupBy("product").agg(F.avg("u").alias("units")).select(
        F.lit("product_mean").alias("kind"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("week"), "product", "units")
    return weekly.unionByName(means)


def turnover_by_campaign_flag(spark: SparkSession, tables_dir: str, category: str = "Vegetables") -> DataFrame:
    """For one category, turnover per shop and week split by a three-state campaign flag."""
    rows = _sheets(spark, tables_dir).filter(F.col("category") == category)
    c = F.col("number_sold_campaign")
    flag = F.when(c > 0, F.lit("true")).when(c == 0, F.lit("false")).otherwise(F.lit("null"))
    return (rows.withColumn("flag", flag).groupBy("shop_code", "year", "week")
            .pivot("flag", ["true", "false", "null"]).agg(F.sum("turnover"))
            .select("shop_code", "year", "week",
                    *[nz(v, 0.0).alias(f"turnover_{v}") for v in ("true", "false", "null")]))


def campaign_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign names matched to sheet products that contain them (case-sensitive)."""
    names = (read_table(spark, tables_dir, "campaign_calendar")
             .filter(F.col("best_nr").isNull() & F.col("product_name").isNotNull())
             .select(F.col("product_name").alias("campaign_name")).distinct())
    products = (read_table(spark, tables_dir, "weekly_product_sales")
                .filter(F.col("product").isNotNull()).select("product").distinct())
    return substring_match(products, "product", names, "campaign_name").select("campaign_name", "product")


# ---------------------------------------------------------------- oracles

_ROWS_SQL = r"""
with f as (
  select *, last_value(week_year ignore nulls) over (partition by source_file order by row_no
           rows between unbounded preceding and current row) as label
  from weekly_product_sales
), w as (
  select split_part(split_part(source_file, '/', -1), '_', 1) as shop_code,
         cast(regexp_extract(label, 'week\s+(\d+)\s+(\d{4})', 2) as int) as year,
         cast(regexp_extract(label, 'week\s+(\d+)\s+(\d{4})', 1) as int) as week,
         row_no, best_nr, ean_plu, product, supplier, category, under_category, sub_category,
         coalesce(turnover, 0) as turnover, coalesce(number_sold, 0) as number_sold,
         coalesce(number_sold_campaign, 0) as number_sold_campaign, coalesce(wastage, 0) as wastage
  from f where label is not null and regexp_matches(label, 'week\s+(\d+)\s+(\d{4})')
), p as (
  select w.*, (n.best_nr is not null or m.product is not null) as in_promotion
  from w
  left join (select distinct best_nr, year, week from campaign_calendar where best_nr is not null) n
    on n.best_nr = w.best_nr and n.year = w.year and n.week = w.week
  left join (select distinct product_name as product, year, week from campaign_calendar where best_nr is null) m
    on m.product = w.product and m.year = w.year and m.week = w.week
)
"""

WEEKLY_SHEET_INGEST_SQL = _ROWS_SQL + """
select shop_code, year, week, row_no, best_nr, ean_plu, product, supplier, category, under_category,
       sub_category, turnover, number_sold, number_sold_campaign, wastage from w
"""

PROMOTION_FACTS_SQL = _ROWS_SQL + """
select shop_code, year, week, product, in_promotion, sum(turnover) as turnover,
       sum(number_sold) as number_sold, sum(number_sold_campaign) as number_sold_campaign,
       sum(wastage) as wastage
from p group by 1, 2, 3, 4, 5
"""

PROMOTION_SHARE_BY_SHOP_SQL = _ROWS_SQL + """
, s as (select shop_code, year, week, sum(turnover) filter (where in_promotion) as promo_turnover,
               sum(turnover) filter (where not in_promotion) as other_turnover
        from p group by 1, 2, 3)
select *, round_even(promo_turnover / nullif(promo_turnover + other_turnover, 0), 4) as share from s
"""

CATEGORY_SHARE_SQL = _ROWS_SQL + """
, s as (select shop_code, year, week, sum(turnover) filter (where category = 'Bakery') as in_category,
               sum(turnover) as total from w group by 1, 2, 3)
select *, round_even(in_category / nullif(total, 0), 4) as share from s
where in_category / nullif(total, 0) is not null
"""

PROMOTION_SHARE_SUBCATEGORY_SQL = _ROWS_SQL + """
, s as (select shop_code, under_category, year, week, product, sum(turnover) as turnover
        from p where in_promotion group by 1, 2, 3, 4, 5)
select *, turnover / nullif(sum(turnover) over (partition by shop_code, under_category, year, week), 0) as share
from s
"""

TOP_PRODUCTS_SQL = _ROWS_SQL + """
, s as (select shop_code, year, week, product, sum(turnover) as turnover from w group by 1, 2, 3, 4),
r as (select *, row_number() over (partition by shop_code, year, week order by turnover desc, product)::int as rank
      from s)
select shop_code, year, week, rank, product, turnover from r where rank <= 20
"""

UNSOLD_PRODUCTS_SQL = _ROWS_SQL + """
select shop_code, year, week, category, product, count(*) as rows from w where turnover = 0
group by 1, 2, 3, 4, 5
"""

CAMPAIGN_VS_TOTAL_UNITS_SQL = _ROWS_SQL + """
select year, week, sum(number_sold) as units, sum(number_sold_campaign) as campaign_units,
       sum(number_sold_campaign) / nullif(sum(number_sold), 0) as campaign_share
from w group by 1, 2
"""

CAMPAIGN_UNITS_ONE_SHOP_SQL = _ROWS_SQL + """
, s as (select * from p where shop_code = 'S0000001' and in_promotion)
select 'week' as kind, year, week, null::varchar as product, sum(number_sold) as units from s group by 2, 3
union all
select 'product_mean', null::int, null::int, product, avg(u) from (
  select product, year, week, sum(number_sold) as u from s group by 1, 2, 3) group by product
"""

TURNOVER_BY_CAMPAIGN_FLAG_SQL = _ROWS_SQL + """
select shop_code, year, week,
       coalesce(sum(turnover) filter (where number_sold_campaign > 0), 0) as turnover_true,
       coalesce(sum(turnover) filter (where number_sold_campaign = 0), 0) as turnover_false,
       coalesce(sum(turnover) filter (where number_sold_campaign < 0), 0) as turnover_null
from w where category = 'Vegetables' group by 1, 2, 3
"""

CAMPAIGN_NAME_MATCH_SQL = """
with n as (select distinct product_name as campaign_name from campaign_calendar
           where best_nr is null and product_name is not null),
p as (select distinct product from weekly_product_sales where product is not null)
select campaign_name, product from n join p on contains(p.product, n.campaign_name)
"""

CAMPAIGN_REPORT_SQL = _ROWS_SQL + """
, s as (select shop_code, year, week, sum(turnover) as turnover, sum(number_sold) as units, sum(number_sold_campaign) as campaign_units,
               sum(turnover) filter (where in_promotion) as promo, sum(turnover) filter (where not in_promotion) as other,
               sum(turnover) filter (where category = 'Bakery') as bakery, count(distinct product) as products,
               count(*) filter (where turnover = 0) as unsold
        from p group by 1, 2, 3)
select shop_code, year, week, turnover, units, campaign_units, round_even(promo / nullif(promo + other, 0), 4) as promotion_share,
       round_even(bakery / nullif(turnover, 0), 4) as bakery_share, products, unsold
from s
"""
