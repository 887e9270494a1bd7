"""Text measures against plain Python; texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from cohortkit.llm.quality_rules import default_rules, judge_quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(words), len(repeated), failed)


def texts():
    rng = random.Random(3)
    out = [None, "", "\n \n", "a b c", "one two three four five", "a " * 40, "\x0b\x0cx\r\ny\r\ny", "É|é<>" * 3]
    for size in (8, 12, 60, 300, 5000):
        for few in (3, 9, 400):
            out.append("".join(rng.choice(["a", "b", "cé", "#"]) * rng.randint(1, few) + rng.choice("  \n\t") for _ in range(size)))
    return out


def test_measures_match_plain_python(spark):
    rows = [(i, t, True) for i, t in enumerate(texts())]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, kept boolean"))
    cols = ["word_chars", "n_symbols", "n_dup_lines", "n_words", "n_repeat_words", "base_failed"]
    assert {r.doc_id: tuple(r[c] for c in cols) for r in out.collect()} == {i: expected(t) for i, t, _ in rows}


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    good = "The quick brown fox jumps over the lazy dog while a calm river runs past old stone bridges."
    docs = spark.createDataFrame([(1, good), (2, good.upper()), (3, good.replace(" ", " | ")), (None, None)], "doc_id long, text string")
    out = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert out == {1: True, 2: False, 3: False, None: False}
    rules = dict(reversed(default_rules().items()))
    assert {r.doc_id: r.kept for r in judge_quality(docs, rules=rules).collect()} == out
    assert judge_quality(docs, rules={"none": F.lit(False)}).filter("kept").count() == 3


def test_kept_texts_of_any_length_are_filtered_in_linear_time(spark):
    words = " ".join(f"someword{i}" for i in range(200_000))
    docs = spark.createDataFrame([(i, f"{i} {words}") for i in range(4)], "doc_id long, text string")
    start = time.monotonic()
    assert judge_quality(docs).filter("kept").count() == 4
    assert time.monotonic() - start < 60


def test_named_rule_is_the_first_given(spark):
    docs = spark.createDataFrame([(1, "A # B! " + " ".join(f"W{i}" for i in range(20)))], "doc_id long, text string")
    rules = {"marks": F.col("text").contains("!"), "symbols": F.col("n_symbols") > 0}
    assert judge_quality(docs, rules=rules).first().rejected_by == "marks"
    assert judge_quality(docs, rules=dict(reversed(rules.items()))).first().rejected_by == "symbols"


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
