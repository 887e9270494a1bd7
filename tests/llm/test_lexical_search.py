"""Ranked search against a direct computation; texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cohortkit.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(docs, items, k=10):
    bags = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    filled, length = sum(map(bool, bags.values())), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 100 - 75 + (75 * bag.total() * filled) // length
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if bag[t]:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
                    score += weight * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(out)


def test_matches_direct_computation(spark):
    rng = random.Random(2)
    words = ["Über", "the", "THE", "a1", "x-y", "ñ", "don't", "Río", "kelp", "moss", "İ", " "] + [f"w{i}" for i in range(40)]
    texts = [None, "", " .,; ", "the " * 3000] + [" ".join(rng.choices(words, k=rng.choice([1, 2, 9, 40]))) for _ in range(200)]
    # Copies far beyond the list's length, stored out of order.
    texts += ["kelp and moss"] * 30
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)] + [(100, None), (101, "kelp kelp, moss!"), (102, "nowhere"), (103, "the")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, bag string").repartition(5)
    queries = spark.createDataFrame([(*i, 0) for i in items + items[:1]], "item_id long, text string, score int")
    want = expected(docs, items)
    assert len(want) > 200
    assert sorted(map(tuple, search(table, queries).collect())) == want
    # Smaller blocks of items change nothing.
    assert sorted(map(tuple, search(table, queries, block_items=10).collect())) == want


def test_ids_may_be_missing_or_repeated(spark):
    docs = spark.createDataFrame([(None, "kelp"), (3, "kelp"), (3, "kelp"), (1, "moss")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "kelp")], "item_id long, text string")
    assert [tuple(r)[:3] for r in search(docs, items).orderBy("rank").collect()] == [(None, 1, 3), (None, 2, 3), (None, 3, None)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "kelp")], "item_id long, text string")
    assert search(none, items).count() == 0
    assert search(spark.createDataFrame([(1, "kelp")], "doc_id long, text string"), items.limit(0)).count() == 0
