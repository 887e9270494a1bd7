"""Duplicate removal and per-key picks.

Picks use ``max_by``/``min_by`` aggregates rather than a ranking window: the
aggregate is combined map-side, so a key holding a third of all rows reduces
to one partial row per task instead of one oversized window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import quoted


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    largest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    ``order`` is compared left to right, as a struct. Rows whose order values
    tie exactly are interchangeable. Columns keep their names and order.
    """
    names = [c for c in df.columns if c not in keys]
    row = F.struct(*[quoted(c) for c in names])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    pick = F.max_by(row, ordering) if largest else F.min_by(row, ordering)
    return (
        df.groupBy(*[quoted(k) for k in keys])
        .agg(pick.alias("_row"))
        .select(*[quoted(k) for k in keys], *[F.col("_row")[c].alias(c) for c in names])
        .select(*[quoted(c) for c in df.columns])
    )


def first_and_last(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carried: Sequence[str],
    distinct_on: str,
) -> DataFrame:
    """Per key, the first and last row by ``order`` plus the number of distinct ``distinct_on``.

    Returns ``key, answers, first, last`` where first/last are structs of
    ``order`` then ``carried`` columns; struct comparison breaks ties by the
    later order columns.
    """
    entry = F.struct(*[quoted(c) for c in list(order) + [c for c in carried if c not in order]])
    return df.groupBy(quoted(key)).agg(
        F.count_distinct(quoted(distinct_on)).alias("answers"),
        F.min(entry).alias("first"),
        F.max(entry).alias("last"),
    )
