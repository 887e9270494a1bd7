"""Combinations of traits in which an event is clearly more frequent than in every broader group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import quoted


def count_groups(df: DataFrame, traits: Sequence[str], event: Column, size: int = 3) -> DataFrame:
    """Rows and events of every group given by at most ``size`` of the text ``traits``; all rows together are a group too.

    Returns ``traits`` (an array in the given order, NULL where not part of the
    group), ``responses`` and ``events``. Traits must not be NULL in ``df``. Rows are
    counted per full combination first; the groupings add up these counts.
    """
    keys = [quoted(t) for t in traits]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(event).alias("_events"))
    sets = [[quoted(t) for t in chosen] for n in range(size + 1) for chosen in combinations(traits, n)]
    sums = counts.groupingSets(sets, *keys).agg(F.sum("_rows").alias("responses"), F.sum("_events").alias("events"))
    return sums.select(F.array(*keys).alias("traits"), "responses", "events")


def outstanding_groups(groups: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Groups whose event rate lies over ``deviations`` standard errors above the rate of each broader group.

    ``groups`` comes from ``count_groups`` with a ``size`` of at most 3; pass it as a
    written table, since it is read three times. A broader group has only some of the
    same traits, or none. Returns ``traits``, ``responses`` and ``rate``.
    """
    rated = groups.select("traits", "responses", (F.col("events") / F.col("responses")).alias("rate"))
    given = F.size(F.array_compact("traits"))
    everyone = rated.where(given == 0).select("rate").first()
    if everyone is None:
        return rated.limit(0)

    def stands_out(base: Column) -> Column:
        return F.col("rate") > base + F.lit(float(deviations)) * F.sqrt(base * (1 - base) / F.col("responses"))

    # Few groups differ from all rows; only these are compared with the groups between.
    candidates = rated.where((given > 0) & stands_out(F.lit(everyone["rate"])))
    place = F.sequence(F.lit(0), F.size("traits") - 1)
    used = F.filter(place, lambda i: F.get("traits", i).isNotNull())
    # Of three traits, leaving one out gives the pairs and keeping one the single traits.
    without = F.transform(used, lambda i: F.transform("traits", lambda value, at: F.when(at != i, value)))
    alone = F.transform(used, lambda i: F.transform("traits", lambda value, at: F.when(at == i, value)))
    broader = F.filter(F.array_union(without, alone), lambda group: (F.size(F.array_compact(group)) > 0) & (group != F.col("traits")))
    bases = rated.select(F.col("traits").alias("_broader"), F.col("rate").alias("_base"))
    surpassed = (
        candidates.select("*", F.explode_outer(broader).alias("_broader"))
        .join(bases, "_broader", "left")
        .groupBy("traits", "responses", "rate")
        .agg(F.bool_and(F.col("_base").isNull() | stands_out(F.col("_base"))).alias("_all"))
    )
    return surpassed.where("_all").drop("_all")
