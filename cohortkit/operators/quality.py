"""Upload and answer quality checks: batch validation, timestamp anomalies, spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import quoted
from cohortkit.functions.text import canonical


def batch_counts(rows: DataFrame, batch_key: str, row_key: str) -> DataFrame:
    """Rows and distinct row keys per batch, combined map-side before any join."""
    per_key = rows.groupBy(quoted(batch_key), quoted(row_key)).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(quoted(batch_key)).agg(
        F.sum("_n").alias("actual_rows"), F.count(F.lit(1)).alias("_distinct_keys")
    )


def validate_batches(
    batches: DataFrame,
    rows: DataFrame,
    batch_key: str = "batch_id",
    row_key: str = "response_id",
    declared: str = "declared_rows",
    status: str = "status",
    resent_status: str = "retry",
) -> DataFrame:
    """One row per batch: rows received against rows declared, repeats inside it, re-sends.

    Row counts are aggregated per batch first, so the join is between two
    tables of one row per batch.
    """
    counts = batch_counts(rows, batch_key, row_key)
    joined = batches.join(counts, batch_key, "left")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        quoted(batch_key),
        quoted(declared),
        actual.alias("actual_rows"),
        (actual - F.coalesce(F.col("_distinct_keys"), F.lit(0))).cast("bigint").alias("repeated_rows"),
        (quoted(declared) == actual).alias("count_ok"),
        quoted(status),
        (quoted(status) == F.lit(resent_status)).alias("resent"),
    )


def first_anomaly(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check that holds, or NULL."""
    expr = None
    for name, holds in checks:
        cond = F.coalesce(holds, F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr if expr is not None else F.lit(None).cast("string")


def text_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored values of text columns with their canonical form and how many variants share it.

    Values are counted first (one scan, combined map-side); the canonical
    form is then computed once per distinct stored value, and the variant
    count is a window over those few rows. Returns
    ``(column_name, value, canonical, rows, variants)``.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), quoted(c).alias("value")) for c in columns]
    counted = (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical(F.col("value")))
    )
    same_form = Window.partitionBy("column_name", "canonical")
    return counted.select(
        "column_name", "value", "canonical", "rows", F.count(F.lit(1)).over(same_form).alias("variants")
    )
