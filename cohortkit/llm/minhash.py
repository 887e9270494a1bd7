"""Near-duplicate documents by min-max hashing.

A signature keeps the smallest and the largest value of the document's shingles
under each random permutation. Both agree between two documents with a
probability equal to their similarity, so half the permutations give the same
number of values, and the estimate varies less. Signatures are cut into bands,
and documents that share a band are candidates. Where many meet in one band, a
parity sketch of each set tells which pairs cannot be similar enough. The others
are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import hashing
from cohortkit.llm.components import connected_components
from cohortkit.llm.frames import Shelf, row_key

BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])

# 64-bit words in a parity sketch.
SKETCH_WORDS = 16


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word between white space; only A-Z are lower-cased."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    word = np.concatenate([[False], ~BLANKS[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return hashing.mix(hashing.span_hashes(hashing.prefix_hashes(data), edges[::2], edges[1::2]))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, an empty one none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    return np.unique(hashing.mix(hashing.window_hashes(hashing.prefix_hashes(hashes), min(words, len(hashes)))))


def signature(items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a non-empty set under each permutation."""
    low, high = np.full(len(factors), ~np.uint64(0)), np.zeros(len(factors), np.uint64)
    for block in np.array_split(items, len(items) // 1_000 + 1):
        values = factors[:, None] * block[None, :]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate([low, high])


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of a signature."""
    keys = np.arange(bands, dtype=np.uint64)
    for row in values.reshape(-1, bands):
        keys = hashing.mix(keys * np.uint64(hashing.BASE) + row)
    return keys.view(np.int64)


def parity_sketch(items: np.ndarray) -> np.ndarray:
    """Bits that each item of a set flips at a place given by its hash, as 64-bit words."""
    flips = np.bincount((items % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """Whether the sets behind (n, parity) and (head_n, head_parity) can have a similarity of ``percent`` or more.

    Common items flip the same bits, so two sketches differ in at most as many
    bits as there are items in only one of the sets. No similar pair is lost.
    """
    unequal = reduce(add, (F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("head_parity", F.lit(i)))) for i in range(SKETCH_WORDS)))
    return (100 + percent) * unequal <= (100 - percent) * (F.col("n") + F.col("head_n"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a similarity of ``percent`` or more."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("items").alias(f"{side}_items")), side)
    common = F.size(F.array_intersect("a_items", "b_items"))
    return pairs.filter(100 * common >= percent * (F.size("a_items") + F.size("b_items") - common)).select("a", "b")


def _members_in_doubt(members: DataFrame, labels: DataFrame, done: int) -> DataFrame:
    """Members of buckets that still hold several components, ranked; the first ``done`` have met all others."""
    labelled = (
        members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")).select(*members.columns, "component")
    )
    split = (
        labelled.filter(F.col("place") > done)
        .groupBy("bucket")
        .agg(F.min("component").alias("x"), F.max("component").alias("y"))
        .filter("x != y")
        .select("bucket")
    )
    return labelled.join(split, "bucket")


def grouped_rows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
    bands: int = 48,
    rows: int = 5,
    seed: int = 17,
) -> DataFrame:
    """The ``id``, ``row`` key, number of shingles ``n`` and ``group`` (null without shingles) of every row."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, bands * rows // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch.pop("text"):
                items = shingles(text, words)
                if not len(items):
                    out.append((0, None, None))
                    continue
                digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                out.append((len(items), digest, band_keys(signature(items, factors), bands)))
            yield batch.assign(**dict(zip(("n", "digest", "keys"), map(list, zip(*out, strict=True)), strict=True)))

    shelf = Shelf(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sketches = shelf.put(source.mapInPandas(sketch, f"id {kind}, row long, n long, digest binary, keys array<long>"))

    # Documents with equal sets count as one from here on.
    filled = sketches.filter("n > 0")
    sets = shelf.put(filled.groupBy("digest").agg(F.min("row").alias("node")))
    one_each = filled.join(sets, "digest").filter("row = node").dropDuplicates(["node"])
    banded = shelf.put(one_each.select("node", "n", F.explode("keys").alias("bucket")))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = shelf.put(banded.join(shared, "bucket"))
    shelf.remove(banded)
    # A document that meets many others is likely to be the one that the others were copied from.
    members = shelf.put(met.drop("size").join(met.groupBy("node").agg(F.sum("size").alias("meetings")), "node"))
    shelf.remove(met)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame(
                {"node": batch["row"], "items": [i.view(np.int64) for i in items], "parity": [parity_sketch(i) for i in items]}
            )

    wanted = members.select(F.col("node").alias("row")).distinct()
    # Copies of a whole row share its key; one of them has the set of all.
    texts = source.select("row", "text").join(wanted, "row", "left_semi").dropDuplicates(["row"])
    items = shelf.put(texts.mapInPandas(full_sets, "node long, items array<long>, parity array<long>"))

    # First each document meets the leader of its buckets with the most meetings, which settles most groups.
    leaders = members.groupBy("bucket").agg(F.max(F.struct("meetings", "node")).alias("leader"))
    tried = members.join(leaders, "bucket").groupBy("node").agg(F.max("leader")["node"].alias("leader")).filter("node != leader")
    tried = shelf.put(tried.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct())
    links = shelf.put(similar_pairs(tried, items, percent))
    labels = connected_components(links, shelf)
    # Then the first members of each bucket that still holds several components meet all others in it,
    # more of them each time, until no bucket has two members that could be linked and have not met.
    by_meetings = "row_number() over (partition by bucket order by meetings desc, node)"
    doubtful = _members_in_doubt(members.withColumn("place", F.lit(1)), labels, 0).drop("component", "place")
    doubtful = shelf.put(doubtful.withColumn("place", F.expr(by_meetings)).drop("meetings"))
    shelf.remove(members)
    parity = items.select("node", "parity")
    done, step = 0, 8
    while not (left := shelf.put(_members_in_doubt(doubtful, labels, done))).isEmpty():
        heads = left.filter(F.col("place").between(done + 1, done + step)).join(parity, "node")
        heads = heads.select("bucket", *(F.col(c).alias(f"head_{c}") for c in ("node", "n", "place", "component", "parity")))
        sizes = f"100 * least(n, head_n) >= {percent} * greatest(n, head_n)"
        open_ = f"place > head_place and component != head_component and {sizes}"
        met = left.join(parity, "node").join(heads, "bucket").filter(open_).filter(may_be_similar(percent))
        pairs = met.select(F.greatest("node", "head_node").alias("a"), F.least("node", "head_node").alias("b")).distinct()
        pairs = shelf.put(pairs.join(tried, ["a", "b"], "left_anti"))
        shelf.remove(left)
        tried = tried.unionByName(pairs)
        more = shelf.put(similar_pairs(pairs, items, percent))
        if not more.isEmpty():
            links, last = links.unionByName(more), labels
            labels = connected_components(links, shelf)
            shelf.remove(last)
        done, step = done + step, step * 4
    shelf.remove(left, doubtful, items)

    return (
        sketches.select("id", "row", "n", "digest")
        .join(sets.select("digest", "node"), "digest", "left")
        .join(labels, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
    bands: int = 48,
    rows: int = 5,
    seed: int = 17,
) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more, directly or through others.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id in the
    group) and ``kept`` (true where that is the row's own id). At the defaults a pair
    at the threshold misses all bands about twice in a million times. Null and empty texts
    have no shingles and are linked with nothing. Equal texts form one group.
    Rows that repeat an id are kept or dropped together; a null id is kept only
    in a group without other ids.
    Other columns are not read.
    """
    grouped = grouped_rows(docs, id_col, text_col, words, percent, bands, rows, seed)
    first = grouped.filter("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    smallest = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return grouped.join(first, "group", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        smallest.alias("component_id"),
        F.col("id").eqNullSafe(smallest).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group, and all rows without words.

    The row with the smallest id stays, one with a null id only where no other has
    one. Rows with the same id are told apart by their texts; of rows that share
    both, any one stays.
    """
    grouped = grouped_rows(docs, id_col, text_col)
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    chosen = grouped.filter("group is not null").groupBy("group").agg(F.min(order)["row"].alias("_row")).select("_row")
    chosen = chosen.unionByName(grouped.filter("group is null").select(F.col("row").alias("_row")))
    # Rows without words are no copies of one another, so each has a number of its own.
    wordless = ~F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    own = F.when(wordless, F.monotonically_increasing_id())
    keyed = docs.select(F.struct("*").alias("_doc"), row_key(id_col, text_col).alias("_row"), own.alias("_own"))
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row", "_own"]).select("_doc.*")
