"""Near-duplicate groups against a comparison of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from cohortkit.llm.components import connected_components
from cohortkit.llm.minhash import near_duplicates, one_of_each_group


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label, strict=True))]


def corpus():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "One two", "one  TWO", "É b c d e f", "é b c d e f"]
    common = rng.choices(words, k=60)
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(40, 200))
        for _ in range(rng.randint(1, 8)):
            # Each copy changes the one before it, so that chains of links arise.
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    texts += [" ".join(common + rng.choices(words, k=25)) for _ in range(60)]
    return texts


def test_groups_match_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(4)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(texts)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c")], "doc_id long, text string")
    out = sorted(((r.doc_id or 0), r.component_id, r.kept) for r in near_duplicates(docs).collect() if r.component_id)
    assert out == [(0, 5, False), (5, 5, True), (5, 5, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(90, 100)] + [(7, 7), (200, 200), (3, 2)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(90, 101), 90)}


def test_exactly_one_row_of_each_group_stays(spark):
    prose = lambda seed: " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=80))
    a, b, c, d = map(prose, range(4))
    near = f"{a} end"
    rows = [(1, a), (1, a), (2, a), (1, near), (None, b), (None, b), (None, c), (5, c), (None, d), (6, d), (6, d), (7, None), (7, None), (None, " ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string").repartition(3)
    out = [(r.doc_id, {near: a}.get(r.text, r.text), r.source) for r in one_of_each_group(docs).collect()]
    expected = [(1, a), (None, b), (5, c), (6, d), (7, None), (7, None), (None, " ")]
    assert sorted(out, key=str) == sorted(((*r, "x") for r in expected), key=str)
