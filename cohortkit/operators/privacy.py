"""Releasing rows about persons only in groups that enough different persons share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import quoted
from cohortkit.operators.joins import broadcast_if_small


def release_in_groups(
    df: DataFrame, person: str, traits: Sequence[str], blank: Sequence[str] = (), least: int = 5
) -> DataFrame:
    """Rows whose combination of ``traits`` is shared by at least ``least`` different persons, without the person.

    The other rows lose the first trait of ``blank``; those that now share their
    remaining traits with enough persons among them are released too, and so
    on. What is left at the end is withheld. So every released combination,
    blanks included, belongs to at least ``least`` persons. A NULL trait is a
    value like any other; rows without a person protect nobody and count for none.

    Pass a written table: it is read twice for each step. Persons are counted
    per combination in two steps, so a very common combination is no single task.
    """
    released, rest = [], df
    for step in range(len(blank) + 1):
        hidden = list(blank[:step])
        # A struct compares NULL with NULL as equal.
        key = F.struct(*[quoted(t) for t in traits if t not in hidden])
        keyed = rest.withColumn("_group", key)
        shared = (
            keyed.groupBy("_group")
            .agg(F.count_distinct(quoted(person)).alias("_persons"))
            .where(F.col("_persons") >= least)
            .select("_group")
        )
        shared = broadcast_if_small(shared)
        kept = keyed.join(shared, "_group", "left_semi")
        types = {f.name: f.dataType for f in df.schema.fields}
        shown = [F.lit(None).cast(types[c]).alias(c) if c in hidden else quoted(c) for c in df.columns if c != person]
        released.append(kept.select(*shown))
        rest = keyed.join(shared, "_group", "left_anti").drop("_group")
    out = released[0]
    for frame in released[1:]:
        out = out.unionByName(frame)
    return out
