"""Operators that give row order a meaning.

Spark rows have no order, so every operator here takes an explicit position
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, group: str, position: str, value: str, out: str,
                 chunk_rows: int = 1 << 16) -> DataFrame:
    """Carry the last non-null ``value`` down within ``group`` in ``position`` order.

    A window over a whole group would put the group in one task, and one file
    may hold a large share of all rows.  The fill is therefore a two-level
    prefix scan: rows are cut into chunks of ``chunk_rows`` positions, filled
    inside their chunk, and a chunk that starts without a value takes the last
    value of the nearest earlier chunk from a small per-chunk table.
    """
    chunk = F.floor(F.col(position) / F.lit(chunk_rows)).cast("long")
    rows = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(group, "_chunk").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.last(value, ignorenulls=True).over(inside))

    # Per chunk: its last non-null value (null when it has none); then, over
    # this small table, the last such value of the earlier chunks.
    per_chunk = rows.groupBy(group, "_chunk").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(position))).alias("_last"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(group, "_chunk",
                             F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (rows.join(carry, [group, "_chunk"], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_chunk", "_local", "_carry"))
