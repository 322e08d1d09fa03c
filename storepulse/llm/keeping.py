"""Keep the rows of a corpus that a deduplication step chose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_documents(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each value of ``key`` that ``chosen`` has in its column ``key``.

    The key must tell texts apart as well as doc_ids, and must not be null.  The
    window runs on the join's own partitions and order, so the texts move once.
    """
    one = Window.partitionBy("key").orderBy("key")
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(chosen.select("key").distinct(), "key", "left_semi")
            .withColumn("nr", F.row_number().over(one)).filter("nr = 1").select("row.*"))
