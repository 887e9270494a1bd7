"""Approximate summaries: distinct counts, heavy hitters and quantiles.

The sketches are Spark's own aggregates (HyperLogLog++, the frequent-items
summary, the percentile sketch). Each is merged map-side, so its cost does
not depend on how skewed the grouping key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import quoted


def _exact_key(name: str, data_type: T.DataType):
    """A value the distinct-count sketches accept (int, bigint or text), equal exactly when values are equal."""
    c = quoted(name)
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value; every NaN is one value.
        return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
    # The sketch passes over empty text, so every text gets a character in front.
    return F.concat(F.lit("="), c.cast("string"))


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, lg_config_k: int = 16) -> DataFrame:
    """Distinct non-NULL values per column, estimated in one pass.

    Each column has a DataSketches HLL sketch (standard error about 0.4% at
    ``lg_config_k=16``; counts of up to a few thousand come out exact). The
    sketches merge map-side and their size does not grow with the data. Returns
    ``(column_name, estimate)`` in column order.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(_exact_key(f.name, f.dataType), lg_config_k)) for f in fields]
    row = df.agg(*(e.cast("double").alias(f"e{i}") for i, e in enumerate(estimates)))
    named = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"e{i}").alias("estimate")) for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*named)))


def heavy_hitters(df: DataFrame, columns: Sequence[str], k: int = 5, support: float = 0.005) -> DataFrame:
    """Up to ``k`` most frequent non-NULL values per column with their counts.

    The frequent-items summary (one pass) keeps every value above
    ``support`` of the rows, at most ``1/support`` candidates per column.
    The bounded candidate list is broadcast and the candidates are counted
    exactly in a second pass. Values below ``support`` are not reported.
    """
    items = df.select(*[quoted(c) for c in columns]).stat.freqItems(list(columns), support)
    candidates = items.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_freqItems").cast("array<string>").alias("values"))
                    for c in columns
                ]
            )
        )
    ).select("column_name", F.explode("values").alias("value")).where(F.col("value").isNotNull())
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in columns]))
    )
    counted = long.join(F.broadcast(candidates), ["column_name", "value"]).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("estimate")
    )
    order = Window.partitionBy("column_name").orderBy(F.col("estimate").desc(), F.col("value"))
    return counted.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[tuple[str, Sequence[tuple[float, str]]]],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group; each reported value is a value of the group.

    Rank error is at most ``1/accuracy`` of the group size.
    """
    aggs, outs = [], []
    for n, (column, wanted) in enumerate(measures):
        probs = [p for p, _ in wanted]
        aggs.append(F.percentile_approx(quoted(column), probs, accuracy).alias(f"_q{n}"))
        outs += [F.col(f"_q{n}")[i].alias(name) for i, (_, name) in enumerate(wanted)]
    return df.groupBy(*[quoted(k) for k in keys]).agg(*aggs).select(*[quoted(k) for k in keys], *outs)
