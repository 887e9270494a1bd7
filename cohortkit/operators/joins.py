"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is copied to every executor.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast when it holds at most ``max_rows`` rows.

    The row count is checked with one count of the lookup (a small table by
    intent). Beyond the limit the frame is returned unmarked and Spark plans
    a shuffle join.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
