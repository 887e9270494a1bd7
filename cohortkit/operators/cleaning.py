"""Row filters and type coercion: dropping incomplete rows, numeric text, ranges, cohort rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import is_missing, parse_decimal, quoted


def missing_any(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when any column of ``subset`` (all columns by default) is NULL, or NaN if floating."""
    names = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = [is_missing(quoted(n), types[n]) for n in names]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL in any column of ``subset``, or NaN in a floating one.

    Text values such as ``''`` or ``'NaN'`` are values, not gaps.
    """
    return df.where(~missing_any(df, subset))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column in place by its value as a double.

    Text is read as a plain decimal number; unreadable text becomes NULL.
    Every row is kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(columns)

    def convert(name: str) -> Column:
        c = quoted(name)
        if name not in wanted:
            return c
        if isinstance(types[name], T.StringType):
            return parse_decimal(c).alias(name)
        return c.cast("double").alias(name)

    return df.select(*[convert(n) for n in df.columns])


def in_range(
    column: Column,
    low: float | None,
    high: float | None,
    low_inclusive: bool = False,
    high_inclusive: bool = True,
) -> Column:
    """Predicate ``low < x <= high`` by default; NULL and NaN are outside every range."""
    cond = column.isNotNull() & ~F.isnan(column.cast("double"))
    if low is not None:
        cond = cond & ((column >= F.lit(low)) if low_inclusive else (column > F.lit(low)))
    if high is not None:
        cond = cond & ((column <= F.lit(high)) if high_inclusive else (column < F.lit(high)))
    return cond


def keep_range(
    df: DataFrame,
    column: str,
    low: float | None,
    high: float | None,
    low_inclusive: bool = False,
    high_inclusive: bool = True,
) -> DataFrame:
    """Keep rows whose ``column`` lies in the range; NULL and NaN rows go."""
    return df.where(in_range(quoted(column), low, high, low_inclusive, high_inclusive))


def all_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Conjunction of named rule predicates; a NULL outcome counts as failing."""
    cond = F.lit(True)
    for _, predicate in rules:
        cond = cond & F.coalesce(predicate, F.lit(False))
    return cond


def select_cohort(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows meeting every rule; all columns kept."""
    return df.where(all_rules(rules))


def rule_funnel(df: DataFrame, rules: Sequence[tuple[str, Column]], first_label: str = "all") -> DataFrame:
    """Rows passing rules 1..i for every step i, found in one pass.

    Returns ``(step int, rule string, rows bigint)`` with step 0 counting all rows.
    """
    aggs = [F.count(F.lit(1)).alias("s0")]
    cond = F.lit(True)
    for i, (_, predicate) in enumerate(rules, start=1):
        cond = cond & F.coalesce(predicate, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    counts = df.agg(*aggs)
    labels = [first_label] + [name for name, _ in rules]
    entries = [
        F.struct(F.lit(i).alias("step"), F.lit(label).alias("rule"), F.col(f"s{i}").alias("rows"))
        for i, label in enumerate(labels)
    ]
    return counts.select(F.inline(F.array(*entries)))


def first_failing_rule(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check that fails, or NULL when all pass.

    Each check is ``(reason, passes)``; a NULL outcome counts as failing.
    """
    expr = None
    for reason, passes in checks:
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, reason) if expr is None else expr.when(fails, reason)
    return expr if expr is not None else F.lit(None).cast("string")
