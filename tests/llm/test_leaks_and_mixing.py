"""Benchmark leaks against a plain search, and source mixtures; all texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import subprocess
import sys
from pathlib import Path

import cohortkit
from cohortkit.llm.decontamination import ItemIndex, edit_distance, find_leaks
from cohortkit.llm.mixing import mix_sources


def passage_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (bytes(rng.choices(b"abc", k=rng.randint(1, 30))) for _ in range(2))
        assert edit_distance(a, b) == passage_distance(a, b)


def test_leaks_with_edits(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop é", k=rng.randint(2, 8))).strip() or "x" for _ in range(n))
    items = [(i, prose(rng.randint(15, 50))) for i in range(30)]
    rows, expected = [(0, None), (1, ""), (2, "short"), (3, prose(900))], {0: [], 1: [], 2: [], 3: []}
    for i in range(4, 200):
        item, text = rng.choice(items)
        edited, share = list(text), rng.choice([0, 0.03, 0.07, 0.3])
        for _ in range(int(share * len(text))):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
        rows.append((i, f"{prose(40)} {''.join(edited).upper() if i % 2 else ''.join(edited)}\n{prose(rng.randint(0, 40))}"))
        expected[i] = [item] if share < 0.1 else []
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int").repartition(4)
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    out = {r.doc_id: r.leaked_items for r in find_leaks(docs, benchmark, block=13).collect()}
    assert out == expected
    assert all(not r.leaked_items for r in find_leaks(docs, benchmark.limit(0)).collect())
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_are_whole_words(spark):
    docs = spark.createDataFrame([(1, "Say  YES\nnow"), (2, "yesterday it was"), (3, "yes"), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "yes"), (6, "yes  now"), (7, "YES"), (8, "say yes no"), (9, " ")], "item_id long, text string")
    out = {r.doc_id: r.leaked_items for r in find_leaks(docs, benchmark).collect()}
    assert out == {1: [5, 6, 7, 8], 2: [], 3: [5, 7], 4: []}


def test_workers_need_no_installed_library():
    # The library is found by the driver alone: neither the working folder nor the search path of the workers holds it.
    code = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from cohortkit.llm.decontamination import find_leaks
rows = spark.createDataFrame([(1, "one long passage of a test")], "doc_id long, text string")
print([r.leaked_items for r in find_leaks(rows, rows.withColumnRenamed("doc_id", "item_id")).collect()])
"""
    root = str(Path(cohortkit.__file__).parents[1])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, root], cwd="/", env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.strip().endswith("[[1]]"), done.stderr[-2000:]


def test_no_leak_at_the_edit_limit_is_lost():
    rng = random.Random(4)
    letters = lambda n: bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz ", k=n))
    for length in (12, 22, 31, 45, 120, 300):
        item = letters(length)
        index = ItemIndex([(7, item)], 0.1)
        for _ in range(100):
            edited = bytearray(item)
            for _ in range(length // 10):
                at = rng.randrange(len(edited))
                edited[at : at + rng.randint(0, 1)] = letters(rng.randint(0, 1))
            assert index.leaks(letters(200) + edited + letters(200)) == [7]
        assert index.leaks(letters(400)) == []


def test_mixture_reaches_entropy_and_spreads_sources(spark):
    sizes = {"a": 6000, "b": 1500, "c": 400, None: 100}
    rows = [(i, "w " * (1 + i % 9), s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = sum(1 + r[0] % 9 for r in rows)
    out = mix_sources(docs, block_tokens=total // 8).selectExpr("source", "tokens", "repeat", "block").toPandas()
    assert abs(out["tokens"].sum() / total - 1) < 0.02
    entropy = lambda shares: -sum(p * math.log(p) for p in shares)
    own = entropy([n / sum(sizes.values()) for n in sizes.values()])
    mixed = out.groupby("source", dropna=False)["tokens"].sum() / out["tokens"].sum()
    assert own + 0.01 < entropy(mixed) <= own + 0.5 * (math.log(4) - own) + 0.02
    assert out["repeat"].max() < 4
    by_block = out.pivot_table(index="block", columns="source", values="tokens", aggfunc="sum")
    shares = by_block.div(by_block.sum(axis=1), axis=0)
    assert len(by_block) == 8 and (shares.max() - shares.min()).max() < 0.06


def test_mixture_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (2, "a b", "s")], "doc_id long, text string, source string")
    assert mix_sources(docs, entropy_share=0.0).count() == 3
    assert mix_sources(docs.limit(0)).count() == 0
