"""Removal of repeated rows delivered by the feeds.

Feeds deliver some rows more than once.  Rows are dealt out by their whole
content or by a receipt id first, and copies are removed where they meet.  Few
rows are copies, so removing them in the scan as well would save no traffic, but
make each scan task hold all its rows: its memory would grow with the files.
After the shuffle, the size of a task is up to Spark.  A row that comes very often
is still cheap, since its copies shrink to little on the way and need one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeats(df: DataFrame, keys: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """``df`` with exact repeats kept once, or one row per ``keys`` when its copies are identical.

    ``by`` names some of these columns to deal the rows by.  Rows that are alike then travel
    together and take less room; no combination of values may hold a large share of the rows.
    """
    keys = list(keys or df.columns)
    return df.repartition(*[F.col(f"`{k}`") for k in by or keys]).dropDuplicates(keys)
