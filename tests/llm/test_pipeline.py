"""All stages of the corpus pipeline on a few rows, with ids that repeat or are missing; texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = ["amber", "bridge", "candle", "dune", "ember", "forest", "garden", "harbour", "island", "juniper", "kettle", "lantern"]


def sentence(rng: random.Random, words: int = 60) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(5)
    root = str(tmp_path_factory.mktemp("corpus"))
    leak = sentence(rng, 30)
    texts = [sentence(rng) for _ in range(60)]
    rows = [(i, text, "web" if i % 3 else "books", "uses") for i, text in enumerate(texts)]
    rows += [
        (100, texts[0] + " more", "web", None),  # a near copy of document 0
        (None, sentence(rng), None, None),
        (None, sentence(rng), None, None),
        (7, sentence(rng), "web", None),  # shares its id with another document
        (3, texts[3], "books", "uses"),  # a repeated row
        (101, f"{sentence(rng)} {leak} {sentence(rng)}", "web", None),
        (102, "too short", "web", None),
        (103, None, None, None),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, source string, uses string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_each_stage_takes_effect(spark, corpus, tmp_path):
    root, texts = corpus
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        kept.append([(r.doc_id, r.text) for r in docs.collect()])
    good, single, clean, mixed = kept
    assert len(good) == 66 and not {102, 103} & {i for i, _ in good}
    assert len(single) == 64 and 100 not in {i for i, _ in single}
    assert sorted(set(single) - set(clean)) == [(i, t) for i, t in single if i == 101]
    assert set(mixed) <= set(clean) and abs(len(mixed) - len(clean)) < 20
    # Token files hold the documents in the order that the mixture stored them in.
    name, tokens = corpus_pipeline.STAGES[-1]
    written = tokens(spark, docs, root).orderBy("start").collect()
    stored = docs.select("doc_id", *corpus_pipeline.STORED_ORDER).orderBy("file_name", "row_index").collect()
    assert [r.doc_id for r in written] == [r.doc_id for r in stored]
    assert [r.doc_id for r in written] != sorted([r.doc_id for r in written], key=lambda i: (i is not None, i))


def test_whole_run(spark, corpus):
    root, _ = corpus
    out = corpus_pipeline.run(spark, root)
    assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and out.count() > 40
