"""Connected components of a table of links, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import Shelf


def connected_components(links: DataFrame, shelf: Shelf | None = None) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two columns of node numbers; direction, repeats and loops do
    not matter. Returns ``node`` and ``component``, written to ``shelf``. Each round hangs a node's
    larger neighbours, then its smaller ones, on the smallest neighbour known,
    until every component is a star. The rounds grow with the logarithm of the
    longest path, and a node with very many links is never gathered in one task.
    """
    shelf = shelf or Shelf(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct()
    edges, before = shelf.put(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        larger = both.filter("low > high").join(nearest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        larger = larger.distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        last, edges = edges, shelf.put(smaller.filter("high > low").distinct())
        shelf.remove(last)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    labels = edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
    labelled = shelf.put(labels)
    shelf.remove(edges)
    return labelled
