"""Mixing the sources of a corpus to target weights.

A source's weight is its share of all tokens raised to an exponent. At 1 the
corpus stays as it is, at 0 all sources weigh the same. The exponent is found by
repeated division of its range, so that the weights reach a target entropy while
no source has to repeat its texts more often than allowed. The weights are then
realised as an order of documents: every block of the output holds tokens of all
sources by weight, and each source's documents come in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortkit.llm.frames import cut_lineage, row_key
from cohortkit.operators.joins import broadcast_if_small

PARTS = 16


def word_count(text: Column) -> Column:
    """Words between white space, as the measure of length where no tokenizer is at hand."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def find_exponent(totals: DataFrame, entropy_share: float, max_repeats: float, rounds: int = 5) -> float:
    """The largest exponent from 0 to 1 that reaches the entropy, or a larger one if repetition asks for it.

    ``totals`` has a row of ``tokens`` for each source. ``entropy_share`` is the
    part of the way from the corpus's own entropy to that of equal weights. Each
    round is one aggregate that tries sixteen exponents at once, so no list of
    sources reaches the driver.
    """
    size = F.log(F.col("tokens").cast("double"))

    def trial(exponents: list[float]) -> list[tuple[float, float]]:
        """Entropy, and the most that any source is repeated, for each exponent."""
        out = totals.agg(
            F.max(size).alias("top"), F.min(size).alias("least"), F.sum(F.col("tokens").cast("double")).alias("all")
        ).first()
        sums = []
        for e in exponents:
            weight = F.exp(e * (size - out["top"]))
            sums += [F.sum(weight), F.sum(weight * e * (size - out["top"]))]
        found = totals.agg(*sums).first()
        pairs = zip(found[::2], found[1::2], strict=True)
        # The smallest source is repeated most, as the exponent is 1 at most.
        return [
            (math.log(s) - w / s, math.exp(e * (out["least"] - out["top"])) / s * out["all"] / math.exp(out["least"]))
            for e, (s, w) in zip(exponents, pairs, strict=True)
        ]

    (own, _), (equal, _) = trial([1.0, 0.0])
    target = own + entropy_share * (equal - own)
    low, high = 0.0, 1.0
    for _ in range(rounds):
        steps = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        # Too flat: more repetition than allowed, or more entropy than asked for.
        flat = [repeats > max_repeats or entropy > target for entropy, repeats in trial(steps)]
        last = max((i for i, x in enumerate(flat[:-1]) if x), default=0)
        low, high = steps[last], steps[last + 1]
    return high


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    entropy_share: float = 0.5,
    max_repeats: float = 4.0,
    block_tokens: int = 1_000_000,
    seed: int = 3,
    bucket_tokens: int = 2_000_000,
) -> DataFrame:
    """The mixture: ids with ``row``, ``source``, ``tokens``, ``repeat``, ``block`` and ``place``, a row for each use of a document.

    The mixture has about as many tokens as ``docs``. A source with weight for n
    and a half of its own size appears n times whole and once as a random half, so
    that rich sources give up documents: this is a sampling operator. ``block``
    numbers blocks of about ``block_tokens``; within a block ``place`` is the
    order. A null source is a source of its own. Texts without words count as one
    token. Repeated rows are documents of their own; ``row`` is a hash of id and text that they share.
    ``bucket_tokens`` is about how much of a source one task puts in order.
    """
    tokens = F.greatest(F.lit(1), word_count(F.col(text_col)))
    # A struct takes a null source as a value like any other.
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.struct(source_col).alias("source"), tokens.alias("tokens"))
    rows = cut_lineage(rows)
    totals = cut_lineage(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    everything = totals.agg(F.sum("tokens")).first()[0]
    columns = [F.col("id").alias(id_col), "row", F.col("source")[source_col].alias("source"), "tokens"]
    if not everything:
        return rows.select(*columns, *(F.lit(0).cast(t).alias(c) for c, t in (("repeat", "int"), ("block", "long"), ("place", "double"))))
    exponent = find_exponent(totals, entropy_share, max_repeats)
    power = F.pow(F.col("tokens") / everything, F.lit(exponent))
    scale = totals.agg(F.sum(power)).first()[0]
    # How often each source is read: its share of the budget over its own tokens.
    reads = totals.select(
        "source",
        F.col("tokens").alias("size"),
        (power / scale * everything / F.col("tokens")).alias("reads"),
        F.ceil(F.col("tokens") / bucket_tokens).alias("buckets"),
    )

    # A random order within each source. Places are running sums of tokens: first over buckets of
    # the order, then inside each bucket, so that a large source is not sorted in one task. The list of
    # sources is copied to the tasks if it is short, so that a large source is not gathered in one either.
    repeat = F.explode(F.sequence(F.lit(0), F.ceil("reads").cast("int") - 1))
    drawn = rows.join(broadcast_if_small(reads), "source").select("*", repeat.alias("repeat"))
    drawn = drawn.withColumn("key", F.xxhash64("row", "repeat", F.lit(seed))).withColumn("bucket", F.pmod("key", "buckets"))
    stretch = Window.partitionBy("source", "repeat").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy("source", "repeat", "bucket").agg(F.sum("tokens").alias("n"))
    bases = sums.select("source", "repeat", "bucket", F.coalesce(F.sum("n").over(stretch), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "repeat", "bucket").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(bases, ["source", "repeat", "bucket"])
    # The place in the whole mixture, from 0 to 1: how far the source has been read.
    progress = (F.col("repeat") + (F.col("base") + F.col("before")) / F.col("size")) / F.col("reads")
    chosen = placed.withColumn("place", progress).filter("place < 1")
    return chosen.select(*columns, "repeat", F.floor(F.col("place") * everything / block_tokens).alias("block"), "place")
