"""Repeated passages against a brute-force search; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from cohortkit.llm import suffix_dedup
from cohortkit.llm.suffix_dedup import remove_repeats
from cohortkit.runtime import checkpoint_root


def brute_force(texts, length):
    places = defaultdict(list)
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for p in range(len(d) - length + 1):
            places[d[p : p + length]].append((i, p))
    gone = [bytearray(len(d)) for d in data]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i][p : p + length] = b"\1" * length
    return [bytes(b for b, g in zip(d, x, strict=True) if not g) for d, x in zip(data, gone, strict=True)]


def corpus():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(4)]
    texts = [None, "", "a" * 150, "ab" * 90, prose(9), "é" * 70]
    for _ in range(50):
        parts = [prose(rng.randint(0, 25)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared)[rng.randint(0, 40) :][: rng.randint(30, 120)])
        texts.append("".join(parts))
    texts += [texts[10], texts[11][:-5] + "x", "y" + texts[12], texts[13][:30] + "!" + texts[13][30:]]
    return texts


@pytest.mark.parametrize("crowded", [1000, 2])
def test_removes_what_brute_force_removes(spark, crowded):
    texts = corpus()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    out = {r.doc_id: r for r in remove_repeats(docs, length=40, core=22, crowded=crowded).collect()}
    expected = brute_force(texts, 40)
    assert {i: bytes(r.kept) for i, r in out.items()} == dict(enumerate(expected))
    assert all(r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept) for r in out.values())


def test_rows_without_ids_and_repeated_rows(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(None, text), (None, text), (None, "short"), (3, None)], "doc_id long, text string")
    out = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in out) == [(0, 0), (0, 0), (0, 5), (3, 0)]


def test_surroundings_leave_the_disk_once_sorted(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    shared = prose(900)
    texts = [prose(400) + shared + prose(400) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = Path(checkpoint_root(spark).removeprefix("file:"))
    used = lambda: sum(f.stat().st_size for f in kept.rglob("*") if f.is_file())
    before = used()
    cut = remove_repeats(docs)
    assert used() - before < sum(map(len, texts)) / 4
    assert cut.filter("length(kept) between 790 and 800").count() == 400


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_sorted_in_portions_give_the_same_repeats(monkeypatch):
    rng = random.Random(6)
    core = np.sort(np.array([rng.randrange(12) for _ in range(80)]))
    left, right = ([bytes(rng.choices(b"ab", k=rng.randint(0, 6))) for _ in core] for _ in range(2))
    whole = suffix_dedup.repeated_starts(core, left, right, 6)
    assert (whole[0] >= 0).any() and (whole[0] < 0).any()
    monkeypatch.setattr(suffix_dedup, "SORTED_AT_ONCE", 160)
    for x, y in zip(whole, suffix_dedup.repeated_starts(core, left, right, 6), strict=True):
        assert (x == y).all()


def test_copies_are_ordered_without_a_search_for_where_they_differ(monkeypatch):
    rng = random.Random(7)
    shared = [bytes(rng.choices(b"abc", k=8)) for _ in range(3)]
    left = [bytes(rng.choices(b"abc", k=8)) for _ in range(60)]
    right = [rng.choice(shared) for _ in left]
    searched, search = [], suffix_dedup.common_extension

    def counted(prefix, a, b, limit):
        agree = search(prefix, a, b, limit)
        searched.extend(agree < limit)
        return agree

    monkeypatch.setattr(suffix_dedup, "common_extension", counted)
    far, close = suffix_dedup.repeated_starts(np.zeros(60, np.int64), left, right, 8)
    whole = [[x[8 - back :] + y[: 8 - back] for back in range(9)] for x, y in zip(left, right, strict=True)]
    twice = [[b for b in range(9) if sum(other[b] == own[b] for other in whole) > 1] for own in whole]
    assert far.tolist() == [max(b, default=-1) for b in twice]
    assert close.tolist() == [min(b, default=-1) for b in twice]
    assert searched and all(searched)
