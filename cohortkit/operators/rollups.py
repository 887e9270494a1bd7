"""Summaries that are stored once and merged later, so that no figure needs the old rows again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import quoted

# A sketch of 2**14 registers: the standard error is 0.8%, the size at most 16 kB.
SKETCH_SIZE = 14


def distinct_sketches(df: DataFrame, keys: Sequence[Column], value: str) -> DataFrame:
    """One sketch of the different ``value`` per combination of ``keys``; NULL values are passed over.

    Sketches of few values are small and exact. They merge map-side.
    """
    return df.where(quoted(value).isNotNull()).groupBy(*keys).agg(F.hll_sketch_agg(quoted(value), SKETCH_SIZE).alias("sketch"))


def merged_distinct(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The estimated number of different values over all sketches of each key combination."""
    return sketches.groupBy(*[quoted(k) for k in keys]).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))


def moments(value: Column) -> list[Column]:
    """Count, sum and sum of squares of a whole number, as columns ``n``, ``total`` and ``squares``."""
    whole = value.cast("long")
    return [F.count(whole).alias("n"), F.sum(whole).alias("total"), F.sum(whole * whole).alias("squares")]


def mean_of(n: str = "n", total: str = "total") -> Column:
    return F.col(total) / F.col(n)


def deviation_of(n: str = "n", total: str = "total", squares: str = "squares") -> Column:
    """Sample standard deviation from stored moments, NULL for a single value."""
    spread = F.col(squares) - F.col(total) * (F.col(total) / F.col(n))
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(F.lit(0.0), spread) / (F.col(n) - 1)))


def running_moments(added: DataFrame, before: DataFrame | None, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Moments of each group after each step: those in ``before`` plus all steps of ``added`` so far.

    ``added`` has moments per step and group, ``before`` the newest ones per
    group. Only groups in ``added`` have rows. ``added_n`` is what the step brought.
    """
    names = ["n", "total", "squares"]
    keys = [quoted(g) for g in group]
    so_far = Window.partitionBy(*keys).orderBy(*[quoted(o) for o in order]).rowsBetween(Window.unboundedPreceding, 0)
    sums = added.select("*", F.col("n").alias("added_n"), *[F.sum(n).over(so_far).alias(f"_{n}") for n in names]).drop(*names)
    if before is None:
        return sums.withColumnsRenamed({f"_{n}": n for n in names})
    old = before.select(F.struct(*keys).alias("_group"), *[F.col(n).alias(f"_old_{n}") for n in names])
    joined = sums.withColumn("_group", F.struct(*keys)).join(old, "_group", "left")
    total = [(F.col(f"_{n}") + F.coalesce(F.col(f"_old_{n}"), F.lit(0))).alias(n) for n in names]
    return joined.select(*[quoted(c) for c in sums.columns if c not in {f"_{n}" for n in names}], *total)
