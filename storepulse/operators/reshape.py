"""Reshape operators: positional pairing of two lists, wide-to-long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_lists(df: DataFrame, group: str, flag: str, value: str,
               true_name: str, false_name: str) -> DataFrame:
    """Two lists per group side by side, numbered by value ascending.

    Rows with ``flag`` true form the left list and the others the right one;
    the shorter list is padded with nulls.  One row per (group, position).
    """
    by_value = Window.partitionBy(group).orderBy(value)
    left = (df.filter(F.col(flag)).select(group, F.row_number().over(by_value).alias("position"),
                                          F.col(value).alias(true_name)))
    right = (df.filter(~F.col(flag)).select(group, F.row_number().over(by_value).alias("position"),
                                            F.col(value).alias(false_name)))
    return (left.join(right, [group, "position"], "full_outer")
            .select(group, F.col("position").cast("int"), true_name, false_name))


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str],
                    name_col: str, value_col: str) -> DataFrame:
    """Wide to long; null values are kept as rows."""
    return df.unpivot(ids, columns, name_col, value_col)
