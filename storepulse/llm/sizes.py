"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def broadcast_if_small(narrow: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``narrow`` marked for broadcasting if it has at most ``most_rows`` rows, else as it is, to be shuffled.

    Counting stops one row beyond the limit.  Meant for checkpointed tables of a
    few numbers or names a row, so the limit bounds the bytes as well.
    """
    return F.broadcast(narrow) if narrow.limit(most_rows + 1).count() <= most_rows else narrow
