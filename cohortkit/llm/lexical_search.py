"""Ranked search: the documents that share the most telling words with each item.

Documents are cut down to the words of the items. Those with the same word
counts and about the same length score alike for every item, so each such class is
scored once; its members are listed again, by ascending id, only where the class
made it to the top. Items are searched for in blocks of bounded size, each block
against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.frames import cut_lineage

# Letters and digits of ASCII and all other characters make up terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _bags(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document the number ``n`` of its terms and its ``bag``: numbers of vocabulary terms, then how often each occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = {term: i for i, term in enumerate(vocabulary, start=1)}
        for batch in batches:
            sizes, bags = [], []
            for text in batch.pop("text"):
                terms = terms_of(text)
                found = np.fromiter(filter(None, map(numbers.get, terms)), np.uint32)
                sizes.append(len(terms))
                bags.append(np.concatenate(np.unique(found, return_counts=True)).astype("<u4").tobytes())
            yield batch.assign(n=sizes, bag=bags)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(count, f"id {kind}, n long, bag binary")


def _document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each vocabulary term occurs; every task sends one sum a term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms + 1, np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                total[np.frombuffer(bag, "<u4", len(bag) // 8)] += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "df": total[held]})

    out = np.zeros(terms + 1, np.int64)
    for term, df in bags.select("bag").mapInPandas(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


class BestClasses:
    """The ``k`` best classes seen so far for each item; of equal scores the one seen first stays ahead."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.zeros(items, np.int64)
        self.item, self.score, self.order = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, first: int) -> None:
        """Take in the scores of the classes numbered from ``first`` on (rows) for all items (columns)."""
        row, item = np.nonzero(scores > self.least)
        self.item = np.append(self.item, item)
        self.score = np.append(self.score, scores[row, item])
        self.order = np.append(self.order, row + first)
        by = np.lexsort((self.order, -self.score, self.item))
        item = self.item[by]
        rank = np.arange(len(by)) - np.searchsorted(item, item)
        by = by[rank < self.k]
        self.item, self.score, self.order = self.item[by], self.score[by], self.order[by]
        full = rank[rank < self.k] == self.k - 1
        self.least[self.item[full]] = self.score[full]


def score_bags(bags: list[bytes], m: np.ndarray, weights: np.ndarray, postings: dict[int, tuple[np.ndarray, np.ndarray]], items: int) -> np.ndarray:
    """Scores of all bags (rows) for all items (columns), in whole numbers."""
    sizes = np.array([len(b) // 8 for b in bags])
    data = [np.frombuffer(b, "<u4").reshape(2, -1) for b in bags]
    term, tf = np.concatenate(data, axis=1).astype(np.int64)
    row = np.repeat(np.arange(len(bags)), sizes)
    value = weights[term] * ((1_000_000_000 * tf) // (1_000 * tf + 8 * m[row]))
    out = np.zeros((len(bags), items), np.int64)
    by = np.argsort(term, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(term[by]) > 0))
    for at in np.split(by, edges[1:]):
        item, times = postings[int(term[at[0]])]
        out[row[at][:, None], item] += value[at][:, None] * times
    return out


def _search_block(docs: DataFrame, block: pd.DataFrame, k: int, id_col: str, text_col: str, block_rows: int = 2_000) -> DataFrame | None:
    """Item number, rank, document id and score of the best documents for the items of one block."""
    counts = [Counter(terms_of(text)) for text in block["text"]]
    vocabulary = sorted(set().union(*counts))
    bags = cut_lineage(_bags(docs, vocabulary, id_col, text_col))
    filled, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not length or not vocabulary:
        return None
    df = _document_counts(bags, len(vocabulary))
    weights = np.array([math.floor(1_000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    numbers = {term: i for i, term in enumerate(vocabulary, start=1)}
    pairs = sorted((numbers[term], item, times) for item, c in enumerate(counts) for term, times in c.items())
    term, item, times = np.array(pairs, np.int64).T
    edges = np.flatnonzero(np.append(True, np.diff(term) > 0))
    postings = {int(term[at[0]]): (item[at], times[at]) for at in np.split(np.arange(len(term)), edges[1:])}
    items = len(counts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, seen, held = BestClasses(items, k), 0, {}
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch[at : at + block_rows]
                best.add(score_bags(part["bag"].tolist(), part["m"].to_numpy(), weights, postings, items), seen)
                rows = dict(enumerate(part.itertuples(index=False), start=seen))
                held = {order: rows[order] if order in rows else held[order] for order in np.unique(best.order).tolist()}
                seen += len(part)
        if held:
            found = pd.DataFrame([held[order] for order in best.order.tolist()], columns=["m", "bag", "first"])
            yield found.assign(item=best.item, score=best.score)[["item", "score", "m", "bag", "first"]]

    # Grouping hashes a bag with its length class and compares the bytes of those with equal hashes.
    measured = bags.where(F.octet_length("bag") > 0).withColumn("m", F.expr(f"25 + ({75 * filled} * n) div {length}"))
    classes = measured.groupBy("m", "bag").agg(F.min("id").alias("first"))
    kind = docs.schema[id_col].dataType.simpleString()
    # Sorted by their smallest ids, classes with equal scores are met in the order in which they count.
    scored = classes.sortWithinPartitions(F.asc_nulls_last("first")).mapInPandas(
        score, f"item long, score long, m long, bag binary, first {kind}"
    )
    rank = lambda *order: F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *order))
    top = cut_lineage(scored.withColumn("place", rank(F.asc_nulls_last("first"))).where(F.col("place") <= k).drop("place", "first"))
    # At most k classes an item are left, so this list is bounded by the size of a block.
    listed = F.broadcast(top.select("m", "bag").distinct())
    nearest = Window.partitionBy("m", "bag").orderBy(F.asc_nulls_last("id"))
    members = measured.join(listed, ["m", "bag"]).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)
    found = top.join(members.select("m", "bag", "id"), ["m", "bag"]).withColumn("rank", rank(F.asc_nulls_last("id")))
    return found.where(F.col("rank") <= k).select("item", "rank", "id", "score")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_items: int = 1_000,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """The ``k`` best documents for each item: its id, ``rank`` (from 1), the document's id and ``score`` (above 0).

    A term counts more the rarer it is, less the longer the document, and each further
    occurrence less than the one before. Equal scores rank by ascending document id, nulls last.
    Null and empty texts have no terms: such documents are never found, such items
    find nothing. Rows of a repeated document are found one by one; rows of ``items`` that are equal in id and
    text are one item, others that share an id are searched for separately. A block takes about ``block_items``
    items or ``block_bytes`` of their text, which is what the driver and each task hold. Other columns are not read.
    """
    spark = docs.sparkSession
    wanted = cut_lineage(items.select(F.col(item_id_col).alias("id"), F.coalesce(item_text_col, F.lit("")).alias("text")).distinct())
    number, size = wanted.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(1, math.ceil(number / block_items), math.ceil((size or 0) / block_bytes))
    item_kind, kind = items.schema[item_id_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {kind}, score long")
    for part in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == part).collect()
        best = _search_block(docs, pd.DataFrame({"text": [r.text for r in rows]}), k, id_col, text_col) if rows else None
        if best is not None:
            names = spark.createDataFrame([(i, r.id) for i, r in enumerate(rows)], f"item long, item_id {item_kind}")
            best = best.join(F.broadcast(names), "item")
            found = found.unionByName(best.select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    return found.withColumnsRenamed({"item_id": item_id_col, "doc_id": id_col})
