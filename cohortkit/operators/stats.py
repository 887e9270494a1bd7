"""Grouped statistics, Pearson correlations, cross-tabulations and subtotal rollups.

All of these are hash aggregates: Spark combines partial results map-side
before the shuffle, so a hot group key (one city holding a large share of the
rows) costs one partial row per task, not a skewed reduce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import quoted


def grouped_mean_sd(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[tuple[str, str, str | None]],
    count_as: str | None = None,
) -> DataFrame:
    """Mean and sample standard deviation of measures per group.

    Each measure is ``(column, mean_name, sd_name)``; ``sd_name=None`` skips
    the deviation. A NULL key forms its own group; NULL measures are skipped;
    the deviation of a one-row group is NULL.
    """
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    for column, mean_name, sd_name in measures:
        aggs.append(F.avg(quoted(column)).alias(mean_name))
        if sd_name:
            aggs.append(F.stddev_samp(quoted(column)).alias(sd_name))
    return df.groupBy(*[quoted(k) for k in keys]).agg(*aggs)


def _pair_value(x: Column, y: Column, nulls: str) -> tuple[Column, Column]:
    if nulls == "zero":
        return F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    if nulls == "pairwise":
        both = x.isNotNull() & y.isNotNull()
        return F.when(both, x), F.when(both, y)
    raise ValueError("nulls must be 'zero' or 'pairwise'")


def _pearson(x: Column, y: Column, same: bool) -> Column:
    """Pearson r as one aggregate expression; NULL when undefined, never an error.

    A constant column is told by its bounds: merging partial variances can
    leave a tiny remainder where the variance is zero.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    if same:
        return F.when(varies, 1.0)
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))))


def correlation_pairs(columns: Sequence[str], diagonal: bool = True) -> list[tuple[int, int]]:
    """Index pairs of the upper triangle in list order."""
    n = len(columns)
    return [(i, j) for i in range(n) for j in range(i if diagonal else i + 1, n)]


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    nulls: str = "zero",
    diagonal: bool = True,
) -> DataFrame:
    """Pearson r for the upper triangle of ``columns`` (diagonal included) in one aggregate.

    ``nulls="zero"`` reads NULL as 0; ``"pairwise"`` drops a row from a pair
    when either value is NULL. r is NULL for a constant column or fewer than
    two rows. With ``by``, one matrix per group. Returns
    ``(*by, column1, column2, correlation)``.
    """
    pairs = correlation_pairs(columns, diagonal)
    values = [quoted(c).cast("double") for c in columns]
    aggs = []
    for n, (i, j) in enumerate(pairs):
        x, y = _pair_value(values[i], values[j], nulls)
        aggs.append(_pearson(x, y, i == j).alias(f"r{n}"))
    keys = [quoted(k) for k in by]
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(columns[i]).alias("column1"),
            F.lit(columns[j]).alias("column2"),
            F.col(f"r{n}").alias("correlation"),
        )
        for n, (i, j) in enumerate(pairs)
    ]
    return wide.select(*[quoted(k) for k in by], F.inline(F.array(*entries)))


def target_correlations(
    df: DataFrame, target: str, columns: Sequence[str], nulls: str = "zero"
) -> DataFrame:
    """Pearson r between ``target`` and each other column, in one aggregate.

    Returns ``(column1, position, correlation)`` with positions 1.. in list order.
    """
    others = [c for c in columns if c != target]
    t = quoted(target).cast("double")
    aggs = []
    for n, c in enumerate(others):
        x, y = _pair_value(t, quoted(c).cast("double"), nulls)
        aggs.append(_pearson(x, y, False).alias(f"r{n}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column1"), F.lit(n + 1).alias("position"), F.col(f"r{n}").alias("correlation"))
        for n, c in enumerate(others)
    ]
    return wide.select(F.inline(F.array(*entries)))


def top_by_magnitude(correlations: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest absolute correlation, sign kept.

    Ties go to the lower position, NULL last. The candidates are one row per
    measure, so they are ranked inside a single array rather than by a global
    window. Returns ``(rank, column1, correlation)``.
    """
    ranked = correlations.select(
        F.struct(
            F.isnull("correlation").alias("undefined"),
            (-F.abs("correlation")).alias("neg_abs"),
            F.col("position"),
            F.col("column1"),
            F.col("correlation"),
        ).alias("e")
    ).agg(F.array_sort(F.collect_list("e")).alias("sorted"))
    return (
        ranked.select(F.posexplode("sorted").alias("i", "e"))
        .where(F.col("i") < k)
        .select((F.col("i") + 1).cast("int").alias("rank"), F.col("e.column1"), F.col("e.correlation"))
    )


def crosstab_share(df: DataFrame, row_key: str, flag: Column, no: str, yes: str) -> DataFrame:
    """Counts of a 0/1 flag per row key with the share of ones."""
    return (
        df.groupBy(quoted(row_key))
        .agg(
            F.count_if(flag == 0).alias(no),
            F.count_if(flag == 1).alias(yes),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn(f"{yes}_share", F.col(yes) / F.col("total"))
    )


def rollup_rates(
    df: DataFrame,
    keys: Sequence[str],
    flag: Column,
    levels: Sequence[str],
    count_as: str = "responses",
    hits_as: str = "depressed",
    rate_as: str = "rate",
) -> DataFrame:
    """Counts and rate of a 0/1 flag at every rollup level of ``keys``.

    ``levels`` names the levels from the finest (all keys) to the grand total;
    the level comes from ``grouping_id``, so a NULL key value is never
    mistaken for a subtotal.
    """
    if len(levels) != len(keys) + 1:
        raise ValueError("levels needs one name per key plus one for the total")
    rolled = df.rollup(*[quoted(k) for k in keys]).agg(
        F.count(F.lit(1)).alias(count_as),
        F.count_if(flag == 1).alias(hits_as),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets one bit per rolled-up key, the last key being bit 0.
    level = None
    for depth, name in enumerate(levels):
        gid = (1 << depth) - 1
        level = F.when(F.col("_gid") == gid, name) if level is None else level.when(F.col("_gid") == gid, name)
    return rolled.select(
        level.alias("level"),
        *[quoted(k) for k in keys],
        count_as,
        hits_as,
        (F.col(hits_as) / F.col(count_as)).alias(rate_as),
    )


def grouping_sets_stats(
    df: DataFrame,
    sets: Sequence[Sequence[str]],
    aggs: Sequence[Column],
) -> DataFrame:
    """One aggregate over several groupings at once (a single scan of ``df``).

    Returns every key column (NULL where a set does not group by it), the
    aggregates and ``_set``: the index of the grouping in ``sets``. Use
    ``select_set`` to take one grouping back out.
    """
    keys: list[str] = []
    for s in sets:
        for k in s:
            if k not in keys:
                keys.append(k)
    grouped = df.groupingSets([[quoted(k) for k in s] for s in sets], *[quoted(k) for k in keys]).agg(
        *aggs, F.grouping_id().alias("_gid")
    )
    which = None
    for i, s in enumerate(sets):
        gid = sum(1 << (len(keys) - 1 - keys.index(k)) for k in keys if k not in s)
        which = F.when(F.col("_gid") == gid, i) if which is None else which.when(F.col("_gid") == gid, i)
    return grouped.withColumn("_set", which).drop("_gid")


def select_set(grouped: DataFrame, index: int, keys: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """Rows of one grouping from ``grouping_sets_stats``: its keys and the chosen columns."""
    return grouped.where(F.col("_set") == index).select(*[quoted(k) for k in keys], *columns)


def top_from_matrix(matrix: DataFrame, target: str, columns: Sequence[str], k: int) -> DataFrame:
    """Top-``k`` correlations with ``target`` taken from a correlation matrix (upper triangle) frame."""
    others = [c for c in columns if c != target]
    position = None
    for n, c in enumerate(others):
        position = F.when(F.col("column1") == c, n + 1) if position is None else position.when(F.col("column1") == c, n + 1)
    pairs = matrix.where((F.col("column1") != F.col("column2")) & ((F.col("column1") == target) | (F.col("column2") == target)))
    candidates = pairs.select(
        F.when(F.col("column1") == target, F.col("column2")).otherwise(F.col("column1")).alias("column1"),
        F.col("correlation"),
    ).select("column1", position.alias("position"), "correlation")
    return top_by_magnitude(candidates, k)


def standardized_rates(counts: DataFrame, unit: str, stratum: Sequence[str], rows: str, events: str) -> DataFrame:
    """Per ``unit`` its rows, its crude event rate and its rate standardised to the strata of all units together.

    ``counts`` holds ``rows`` and ``events`` per unit and stratum, one row each. A
    unit's rates per stratum are averaged with the stratum's rows in all units as
    weights, over the strata that the unit has. If all units had the same mix, both rates would be equal.
    """
    weight = F.sum(rows).over(Window.partitionBy(*[quoted(c) for c in stratum]))
    weighted = counts.withColumn("_weight", weight)
    rate = F.col(events) / F.col(rows)
    return weighted.groupBy(quoted(unit)).agg(
        F.sum(rows).alias("responses"),
        (F.sum(events) / F.sum(rows)).alias("crude_rate"),
        (F.sum(F.col("_weight") * rate) / F.sum("_weight")).alias("standardized_rate"),
    )
