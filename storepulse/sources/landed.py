"""Readers for landed files: CSV exports, sheet exports with banner lines, nested JSON feeds.

Feeds arrive as files (or database tables) before the jobs read them.  Every
reader takes a declared schema, so no inference pass runs over the data and a
drifting layout fails at read time.  The file a row came from is available as
a column, for labels that live in file names (a shop code, a sheet name).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def snake_case(name: str) -> str:
    """Header text as a snake_case column name: 'Store Name' -> 'store_name', 'N_P' -> 'n_p'."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "column"


def snake_case_columns(df: DataFrame) -> DataFrame:
    """All column names as snake_case; a name that repeats gets a numeric suffix."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = snake_case(c)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the path of the file each row was read from (file sources only)."""
    return df.select("*", F.col("_metadata.file_path").alias(name))


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True, sep: str = ",",
             date_format: str | None = None, timestamp_format: str | None = None,
             source_file: bool = False) -> DataFrame:
    """CSV files under ``path`` (a file, folder or glob) with a declared schema."""
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "FAILFAST")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    df = reader.csv(path)
    return with_source_file(df) if source_file else df


# A row up to a line break outside quotes.
SHEET_ROW = r'''((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|\z)'''


def read_sheet_csv(spark: SparkSession, path: str, schema: StructType, skip_rows: int = 0,
                   header: bool = True, sep: str = ",", date_format: str | None = None,
                   position: str = "row_no", source_file: str = "source_file") -> DataFrame:
    """Sheet exports: ``skip_rows`` banner lines, then an optional header line, then data.

    Row order carries meaning in a sheet (block labels stand on the first row
    of a block), and a split file loses it, so each file is read whole as one
    value and cut into rows: a sheet export is bounded by what a sheet holds,
    and the files themselves spread over tasks.  Each data row keeps its
    position in the file (from 0) in ``position`` and the file path in
    ``source_file``; blank lines are dropped.  Quoted values may hold line
    breaks and doubled quotes, and keep the white space at their ends.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias(source_file), "value")
    lines = files.select(source_file, F.posexplode(F.regexp_extract_all("value", F.lit(SHEET_ROW), 1)).alias("_line_no", "_line"))
    first_data = skip_rows + (1 if header else 0)
    data = lines.filter((F.col("_line_no") >= first_data) & (F.trim("_line") != ""))
    # A quoted empty text is a value, an empty cell is none; the reader needs a mark to tell them apart.
    empty = "\x00"
    options = {"sep": sep, "escape": '"', "multiLine": "true", "emptyValue": empty}
    if date_format:
        options["dateFormat"] = date_format
    parsed = data.select(source_file, (F.col("_line_no") - first_data).cast("int").alias(position),
                         F.from_csv("_line", schema.simpleString(), options).alias("_row"))
    fields = [F.when(F.col(f"_row.`{f.name}`") == empty, "").otherwise(F.col(f"_row.`{f.name}`")).alias(f.name)
              if isinstance(f.dataType, StringType) else F.col(f"_row.`{f.name}`") for f in schema]
    return parsed.select(source_file, position, *fields)


def read_dated_csv(spark: SparkSession, path: str, schema: StructType, date_column: str, sep: str = ",") -> DataFrame:
    """A family of CSV files, one a day, whose rows carry no date: it comes from the file name.

    ``path`` is a folder or glob; each name holds the day as ``YYYY-MM-DD`` or
    ``YYYYMMDD``.  A file without a date in its name gives null.
    """
    rows = read_csv(spark, path, schema, sep=sep, source_file=True)
    return rows.select(date_in_name().alias(date_column), *schema.fieldNames())


def read_wide_csv(spark: SparkSession, path: str, line: str, column: str, value: str) -> DataFrame:
    """CSV files whose columns differ from file to file, as one row for each filled cell.

    Each file names its own columns: the first one holds the line's key, the others one
    value each, all numbers.  Returns source_file, ``line``, ``column`` (the header's text)
    and ``value`` (text).  Lines find their file's header by a join, so neither the order of
    columns nor that of lines or files matters, and a large file may be split.
    """
    cells = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"), F.split("value", ",").alias("_cells"))
    is_header = ~F.col("_cells")[0].rlike("^-?[0-9]+$")
    headers = cells.filter(is_header).select("source_file", F.col("_cells").alias("_names"))
    named = cells.filter(~is_header).join(headers, "source_file")
    pairs = F.explode(F.slice(F.arrays_zip("_names", "_cells"), 2, F.greatest(F.size("_names") - 1, F.lit(0))))
    return (named.select("source_file", F.col("_cells")[0].alias(line), pairs.alias("_p"))
            .select("source_file", line, F.col("_p._names").alias(column), F.col("_p._cells").alias(value)).filter(F.col(value) != ""))


def date_in_name(source_file: str = "source_file"):
    """The day in a file's name, written ``YYYY-MM-DD`` or ``YYYYMMDD``; null without one."""
    name = F.substring_index(source_file, "/", -1)
    digits = F.regexp_replace(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2}|\d{8})", 1), "-", "")
    return F.try_to_date(digits, "yyyyMMdd")


def read_json_feed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False,
                   source_file: bool = False) -> DataFrame:
    """Nested JSON documents (one per line, or one per file with ``multi_line``) with a declared schema."""
    df = spark.read.schema(schema).option("multiLine", multi_line).option("mode", "FAILFAST").json(path)
    return with_source_file(df) if source_file else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A database table; with a numeric ``partition_column`` the read splits into ``partitions`` ranges.

    Credentials belong in ``properties`` supplied by the caller (or the
    cluster's secret store), never in code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partitioned read needs lower, upper and partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
