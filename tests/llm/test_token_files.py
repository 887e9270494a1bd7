"""Token files: exact round trips; texts are made up for the tests."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from cohortkit.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [
    "Hello  World! it's 42 o'clock", None, "", " \t\n", "ÉCOLE école ΣΑΣ ΑΣ x y", "<|endoftext|> a<|startoftext|>b",
    "x" * 5000, "a\x1cb\x85c​d \U0001f600́", "don't we'll\vI'd", "line\r\nline " * 3000,
]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_out):
    rows = [(900 - i, t, -1) for i, t in enumerate(TEXTS)] * 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    with open(TOKENIZER) as f:
        write_token_files(docs, f"file://{tmp_out}/t", f.read(), 1)
    found = sorted(read_token_files(spark, f"file://{tmp_out}/t").collect())
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    for row, (_, text, _) in zip(found, sorted(rows), strict=True):
        assert row.start == start
        assert row.ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        start += len(row.ids)


def test_missing_and_repeated_ids_and_small_type(spark, tmp_out):
    docs = spark.createDataFrame([(None, "b"), (2, "b"), (2, "a"), (None, None)], "doc_id long, text string")
    with open(TOKENIZER) as f:
        write_token_files(docs, f"{tmp_out}/t", f.read(), 1, dtype="<u2")
    rows = sorted(read_token_files(spark, f"{tmp_out}/t").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, len(r.ids)) for r in rows] == [(None, 0, 1), (None, 1, 2), (2, 3, 2), (2, 5, 2)]


def test_empty_table(spark, tmp_out):
    with open(TOKENIZER) as f:
        write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_out}/t", f.read(), 1)
    assert read_token_files(spark, f"{tmp_out}/t").count() == 0
