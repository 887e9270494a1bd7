"""Removal of long repeated passages, found by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place of the corpus. Sorting every suffix of a corpus would shuffle the
corpus many times over, so the work is split without losing a match:

1. Of all ``core``-byte strings inside a ``length``-byte string, those with the
   smallest hash are its anchors. Equal strings have equal anchors, so a match
   shows as an anchor whose core stands at two places.
2. Places that agree in everything ``length``-byte strings around the anchor can
   reach are repeats as they stand. Only one place of each differing
   surrounding goes on.
3. Those places are gathered by core, and the suffixes that start around them
   are put in order by a mergesort, as far as a hash of their first bytes has a
   twin. Two suffixes are compared by a binary search
   for their common extension over prefix hashes. Neighbours that agree far
   enough are repeats, once their bytes are compared too.

A core with more than ``crowded`` surroundings is not gathered in one task:
its suffixes are counted by a digest of their contents instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import hashing
from cohortkit.llm.frames import Shelf, row_key, whole_groups

# Suffixes that a task holds at once.
SORTED_AT_ONCE = 400_000


def find_anchors(data: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text: positions, hashes of the cores, hashes of the surroundings."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    reach = length - core
    prefix = hashing.prefix_hashes(data)
    cores = hashing.mix(hashing.window_hashes(prefix, core))
    smallest = hashing.sliding(np.minimum, cores, reach + 1)
    chosen = hashing.sliding(np.maximum, np.pad(smallest, reach), reach + 1)
    at = np.flatnonzero(cores == chosen)
    start, end = np.maximum(at - reach, 0), np.minimum(at + length, len(data))
    around = hashing.mix(hashing.span_hashes(prefix, start, end) + (at - start).astype(np.uint64))
    return at, cores[at].view(np.int64), around.view(np.int64)


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How far the suffixes at ``a`` and ``b`` agree, up to ``limit``: a binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), limit.astype(np.int64).copy()
    while (open_ := low < high).any():
        mid = (low + high + 1) // 2
        same = hashing.span_hashes(prefix, a, a + mid) == hashing.span_hashes(prefix, b, b + mid)
        low = np.where(open_ & same, mid, low)
        high = np.where(open_ & ~same, mid - 1, high)
    return low


def merge_order(group: np.ndarray, compare) -> np.ndarray:
    """Order of items within their (contiguous) groups by a stable bottom-up mergesort.

    ``compare(a, b)`` gives the signs for arrays of items. All runs of one width
    are merged at once: an item's new place is its place in its own run plus its
    rank in the neighbouring run.
    """
    n = len(group)
    first = np.searchsorted(group, group, "left")
    last = np.searchsorted(group, group, "right")
    place = np.arange(n) - first
    order, width = np.arange(n), 1
    while n and width < (last - first).max():
        run = place // width
        begin = np.minimum(first + (run ^ 1) * width, last)
        low, high = begin.copy(), np.minimum(begin + width, last)
        while len(at := np.flatnonzero(low < high)):
            mid = (low[at] + high[at]) // 2
            sign = compare(order[mid], order[at])
            before = (sign < 0) | ((sign == 0) & (run[at] % 2 == 1))
            low[at[before]] = mid[before] + 1
            high[at[~before]] = mid[~before]
        merged = np.empty_like(order)
        merged[first + (run // 2) * 2 * width + place % width + low - begin] = order
        order, width = merged, width * 2
    return order


def repeated_starts(core: np.ndarray, left: list[bytes], right: list[bytes], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the farthest and the nearest start before its anchor of a string that another place has too.

    ``left`` and ``right`` hold up to ``reach`` bytes on either side of equal
    cores; places come sorted by core. Places without a repeat get -1.
    """
    n, span = len(core), 2 * reach
    data = np.zeros(n * span + 1, np.uint8)
    lefts, rights = (np.fromiter(map(len, x), np.int64, n) for x in (left, right))
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        data[i * span + reach - len(a) : i * span + reach + len(b)] = np.frombuffer(a + b, np.uint8)
    prefix = hashing.prefix_hashes(data)
    # Starts at different distances before the core never match, so the suffixes are sorted for some distances at a time.
    number = np.unique(core, return_inverse=True)[1]
    far, close = np.full(n, -1), np.full(n, reach + 1)
    step = max(1, SORTED_AT_ONCE // max(1, n))
    for first in range(0, reach + 1, step):
        distances = np.arange(first, min(first + step, reach + 1))
        owner, back = _repeated_suffixes(data, prefix, number, lefts, rights, distances, reach)
        np.maximum.at(far, owner, back)
        np.minimum.at(close, owner, back)
    return far, np.where(far < 0, -1, close)


def _repeated_suffixes(
    data: np.ndarray, prefix: np.ndarray, core: np.ndarray, lefts: np.ndarray, rights: np.ndarray, distances: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances before their cores of suffixes that agree with another one for ``reach`` bytes around the core."""
    n, span = len(core), 2 * reach
    # One suffix for each start; the core, being equal, is left out of the comparison.
    back = np.tile(distances, n)
    owner = np.repeat(np.arange(n), len(distances))
    fits = (back <= lefts[owner]) & (reach - back <= rights[owner])
    back, owner = back[fits], owner[fits]
    at = owner * span + reach - back
    group = core[owner] * (reach + 1) + back

    # Only suffixes whose first bytes have a twin's hash can repeat, and of each place only the outermost two count.
    mark = hashing.mix(hashing.span_hashes(prefix, at, at + reach) + hashing.mix(group.astype(np.uint64)))
    by = np.argsort(mark)
    twin = np.zeros(len(by) + 1, bool)
    twin[1:-1] = mark[by[1:]] == mark[by[:-1]]
    twins = np.sort(by[twin[1:] | twin[:-1]])
    edge = np.append(True, owner[twins[1:]] != owner[twins[:-1]])
    outer = twins[edge | np.append(edge[1:], True)] if len(twins) else twins
    chosen = twins[np.isin(mark[twins], mark[outer])]
    chosen = chosen[np.argsort(group[chosen], kind="stable")]
    back, owner, group, at, mark = back[chosen], owner[chosen], group[chosen], at[chosen], mark[chosen]

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Nearly all suffixes that meet here are copies, which their marks tell at once; only others need the search.
        sign, differ = np.zeros(len(a), np.int64), np.flatnonzero(mark[a] != mark[b])
        a, b = at[a[differ]], at[b[differ]]
        agree = common_extension(prefix, a, b, np.full(len(a), reach))
        sign[differ] = data[a + agree].astype(np.int64) - data[b + agree]
        return sign

    order = merge_order(group, compare)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(group[a] == group[b])
    # Equal hashes are not proof: the bytes of neighbours are compared, in blocks.
    rows = np.lib.stride_tricks.sliding_window_view(data, reach)
    proven = [(rows[at[a[x]]] == rows[at[b[x]]]).all(axis=1) for x in np.array_split(near, len(near) // 50_000 + 1)]
    near = near[np.concatenate(proven)]
    hits = np.concatenate([a[near], b[near]])
    return owner[hits], back[hits]


def removed_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the given intervals."""
    by = np.argsort(starts, kind="stable")
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True))


def repeated_intervals(texts: DataFrame, length: int, core: int, crowded: int) -> DataFrame:
    """Intervals (row, start, end) that cover every repeated string of ``texts`` (row, data)."""
    reach = length - core
    shelf = Shelf(texts.sparkSession, "passages")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_anchors(np.frombuffer(data, np.uint8), length, core) for data in batch["data"]]
            at, cores, around = (np.concatenate(x) for x in zip(*found, strict=True))
            rows = batch.loc[batch.index.repeat([len(x[0]) for x in found]), "row"].to_numpy()
            sizes = np.repeat(batch["data"].map(len).to_numpy(), [len(x[0]) for x in found])
            yield pd.DataFrame({"row": rows, "at": at, "core": cores, "around": around, "size": sizes})

    places = texts.mapInPandas(anchors, "row long, at int, core long, around long, size int")
    shared = (
        places.groupBy("core")
        .agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
        .filter("n > 1")
        .select("core", (F.col("low") != F.col("high")).alias("differ"))
    )
    found = shelf.put(places.join(shared, "core"))
    interval = ["row", F.greatest(F.lit(0), F.col("at") - F.col("far")).alias("start")]
    interval.append(F.least("size", F.col("at") - F.col("close") + length).alias("end"))
    alike = found.filter("not differ").withColumns({"far": F.lit(reach), "close": F.lit(0)}).select(interval)

    differing = found.filter("differ")
    kinds = differing.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("place"))
    wanted = kinds.groupBy(F.col("place.row").alias("row")).agg(
        F.collect_list(F.struct("core", "around", "n", F.col("place.at").alias("at"))).alias("places")
    )

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data, places in zip(batch["data"], batch["places"], strict=True):
                for p in places:
                    at = p["at"]
                    sides = data[max(0, at - reach) : at], data[at + core : at + length]
                    out.append((p["core"], p["around"], p["n"], *sides))
            yield pd.DataFrame(out, columns=["core", "around", "n", "left", "right"])

    schema = "core long, around long, n long, left binary, right binary"
    sides = shelf.put(texts.join(wanted, "row").select("data", "places").mapInPandas(surroundings, schema))
    busy = sides.groupBy("core").agg(F.count("*").alias("kinds")).filter(F.col("kinds") > crowded).select("core")

    def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "core", 2_000):
            far, close = repeated_starts(frame["core"].to_numpy(), list(frame["left"]), list(frame["right"]), reach)
            copied = frame["n"].to_numpy() > 1
            far, close = np.where(copied, reach, far), np.where(copied, 0, close)
            yield frame[["core", "around"]].assign(far=far, close=close)[far >= 0]

    result = "core long, around long, far int, close int"
    gathered = sides.join(busy, "core", "left_anti").repartition("core").sortWithinPartitions("core")
    counted = _counted_starts(sides.join(busy, "core"), reach)
    starts = shelf.put(gathered.mapInPandas(sort_suffixes, result).unionByName(counted))
    # The surroundings are the largest table, and only their sorting reads them.
    shelf.remove(sides)
    return differing.join(starts, ["core", "around"]).select(interval).unionByName(alike)


def _counted_starts(sides: DataFrame, reach: int) -> DataFrame:
    """The same as sorting the suffixes, by counting a 256-bit digest of each; for cores too common for one task."""
    left, right = F.octet_length("left"), F.octet_length("right")
    back = F.explode(F.sequence(F.greatest(F.lit(0), F.lit(reach) - right), F.least(left, F.lit(reach))))
    whole = F.concat(F.expr("substring(left, length(left) - back + 1, back)"), F.expr(f"substring(right, 1, {reach} - back)"))
    strings = (
        sides.filter(left + right >= reach)
        .withColumn("back", back)
        .select("core", "around", "n", "back", F.unhex(F.sha2(whole, 256)).alias("digest"))
    )
    keys = ["core", "back", "digest"]
    repeats = strings.groupBy(keys).agg(F.sum("n").alias("places")).filter("places > 1").select(keys)
    return (
        strings.join(repeats, keys)
        .groupBy("core", "around")
        .agg(F.max("back").cast("int").alias("far"), F.min("back").cast("int").alias("close"))
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, core: int = 200, crowded: int = 20_000
) -> DataFrame:
    """Each document with its repeated passages cut out.

    Returns the id, ``n_bytes``, ``removed`` (maximal runs as byte offsets, end
    exclusive) and ``kept`` (the remaining bytes). Texts are UTF-8 bytes; a null
    text counts as empty. Every row is a document of its own, also where ids are
    null or repeat, so repeated rows remove each other's passages. Other columns
    are not read.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("data"),
    )
    intervals = repeated_intervals(texts.select("row", "data"), length, core, crowded)
    by_row = intervals.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for data, spans in zip(batch["data"], batch["spans"], strict=True):
                if spans is None:
                    removed.append([])
                    kept.append(data)
                    continue
                runs = removed_runs(*np.array([(s["start"], s["end"]) for s in spans]).T)
                edges = [0, *(x for run in runs for x in run), len(data)]
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["data"].map(len), "removed": removed, "kept": kept})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.join(by_row, "row", "left").select("id", "data", "spans").mapInPandas(cut, schema).withColumnRenamed("id", id_col)
