"""Passages of test sets in training texts, also where a few characters were changed.

Texts and items are compared in lower case with single blanks. An item counts as
leaked where an edit distance of at most ``edits`` of its length turns it into a
passage of the text.

1. An item within that distance keeps some of its eight-byte pieces. Where enough
   of them stand in a text at fitting places, an item-sized window is cut out.
2. Each window is confirmed by its edit distance.

Neither step loses an item within that distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8
SLOTS = 22


def plain(text: str | None) -> bytes:
    """Lower case, one blank between words."""
    return " ".join((text or "").lower().split()).encode()


def grams(data: bytes) -> np.ndarray:
    """The eight bytes from every place on, as numbers."""
    return np.ndarray(max(0, len(data) - GRAM + 1), "<u8", data, strides=(1,)) if len(data) >= GRAM else np.zeros(0, "<u8")


def slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)


def edit_distance(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into any passage of ``text``, with one bit of a long number for each byte."""
    places: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        places[byte] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for byte in text:
        match = places.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        best = min(best, distance)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
    return best


class ItemIndex:
    """A block of items prepared for search in texts."""

    def __init__(self, items: list[tuple[int, bytes]], edits: float):
        self.items = items
        self.budget = np.array([int(edits * len(text)) for _, text in items])
        pieces = [(grams(text)[::GRAM], i) for i, (_, text) in enumerate(items)]
        self.code = np.concatenate([p for p, _ in pieces])
        self.item = np.concatenate([np.full(len(p), i) for p, i in pieces])
        self.offset = np.concatenate([np.arange(len(p)) * GRAM for p, _ in pieces])
        # Each edit spoils one piece at most; what is left must be there.
        self.needed = np.array([max(1, len(p) - self.budget[i]) for p, i in pieces])
        order = np.argsort(self.code, kind="stable")
        self.code, self.item, self.offset = self.code[order], self.item[order], self.offset[order]
        self.table = np.zeros(1 << SLOTS, bool)
        self.table[slot(self.code)] = True
        self.length = max(len(t) for _, t in items)
        # Short items can lose every piece. Of one part more than there are edits, one is left unedited.
        self.parts = {}
        for i, (codes, _) in enumerate(pieces):
            if len(codes) <= (most := int(self.budget[i])):
                text, cuts = items[i][1], [len(items[i][1]) * k // (most + 1) for k in range(most + 2)]
                self.parts[i] = [text[a:b] for a, b in pairwise(cuts)]

    def windows(self, data: bytes) -> set[tuple[int, int]]:
        """Pairs of item and start where enough pieces of the item stand at fitting places."""
        codes = grams(data)
        at = np.flatnonzero(self.table[slot(codes)])
        low, high = np.searchsorted(self.code, codes[at], "left"), np.searchsorted(self.code, codes[at], "right")
        at, low, high = at[high > low], low[high > low], high[high > low]
        if not len(at):
            return set()
        counts = high - low
        piece = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item, start = self.item[piece], np.repeat(at, counts) - self.offset[piece]
        often = np.bincount(item, minlength=len(self.items)) >= self.needed
        item, start = item[often[item]], start[often[item]]
        span = 2 * np.maximum(1, self.budget[item])
        found = set()
        # Edits shift pieces by the budget at most, so all of them share one of two overlapping ranges.
        for shift in (0, span // 2) if len(item) else ():
            ranges = (start + shift) // span + self.length
            _, group, size = np.unique(item * (1 << 40) + ranges, return_inverse=True, return_counts=True)
            enough = size[group] >= self.needed[item]
            found.update(zip(item[enough].tolist(), start[enough].tolist(), strict=True))
        return found

    def leaks(self, data: bytes) -> list[int]:
        """Ids of the items found in a text."""
        by_item: dict[int, set[int]] = defaultdict(set)
        for item, start in self.windows(data):
            if item not in self.parts:
                by_item[item].add(max(0, start))
        out, padded = [], b" " + data + b" "
        for i, parts in self.parts.items():
            name, text = self.items[i]
            if len(text) < GRAM:
                # A few letters stand inside many words, so these items must be words of the text.
                if b" " + text + b" " in padded:
                    out.append(name)
            elif any(part in data for part in parts) and edit_distance(text, data) <= self.budget[i]:
                out.append(name)
        for item, starts in by_item.items():
            name, text = self.items[item]
            most, near = int(self.budget[item]), np.array(sorted(starts))
            # Starts close to one another belong to one passage and are confirmed together.
            for group in np.split(near, np.flatnonzero(np.diff(near) > 2 * most) + 1):
                if edit_distance(text, data[max(0, group[0] - most) : group[-1] + len(text) + most]) <= most:
                    out.append(name)
                    break
        return sorted(out)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edits: float = 0.1,
    block: int = 5_000,
) -> DataFrame:
    """Each row as ``doc`` with its id and ``leaked_items`` (sorted ids of benchmark items found in the text).

    The benchmark is a stated set of queries: it is searched in blocks of
    ``block`` items, all of which each task holds. Items shorter than eight bytes
    count where they stand between blanks; empty ones are in no text; equal items are
    all reported. Null and empty texts hold none. Each row is judged by itself.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).filter("item is not null and text is not null")
    blocks: list[list[tuple[int, bytes]]] = [[]]
    for row in rows.distinct().toLocalIterator():
        if text := plain(row.text):
            if len(blocks[-1]) == block:
                blocks.append([])
            blocks[-1].append((row.item, text))
    # Plain values are shared, not objects of this package, which the executors need not have.
    shared = spark.sparkContext.broadcast([items for items in blocks if items])

    @F.pandas_udf(f"array<{benchmark.schema[item_id].dataType.simpleString()}>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indexes = [ItemIndex(items, edits) for items in shared.value]
        for texts in batches:
            found = ([item for index in indexes for item in index.leaks(data)] for data in map(plain, texts))
            yield pd.Series([sorted(set(items)) for items in found], dtype=object)

    return docs.select(F.struct("*").alias("doc"), F.col(id_col), search(F.col(text_col)).alias("leaked_items"))
