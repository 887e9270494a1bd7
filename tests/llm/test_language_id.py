"""The language network: its gradients, its accuracy on documents it has not seen, and odd texts made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm import language_id, queries


def test_gradients_match_small_steps():
    rng = np.random.default_rng(3)
    model = language_id.new_model(["a", "b", "c"], 3, rng)
    letters, label = rng.integers(97, 100, (5, 6)), rng.integers(0, 3, 6)
    _, slopes = language_id.gradients(model, letters, label)
    for part in ("ahead", "back", "out"):
        for name, weights in model[part].items():
            for at in np.ndindex(weights.shape):
                if name == "inputs" and not 97 <= at[1] < 100:
                    continue
                losses = []
                for move in (1e-2, -2e-2):
                    weights[at] += move
                    losses.append(language_id.gradients(model, letters, label)[0])
                weights[at] += 1e-2
                assert abs((losses[0] - losses[1]) / 2e-2 - slopes[part][name][at]) < 1e-3


def test_held_out_accuracy(spark, sf001):
    found = queries.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held = found.where("held_out").join(truth, "doc_id")
    right, number = held.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert number > 250 and right / number > 0.97
    assert found.where("score < 0 or score > 1 or score is null or lang_pred is null").isEmpty()


def test_odd_texts(spark):
    rows = [(i, f"the other thing {i}", "en", "x") for i in range(20)] + [(i, f"für das schöne {i}", "de", "x") for i in range(20, 40)]
    odd = [(None, "the thing", None, None), (50, None, "en", None), (50, "", "de", None), (51, "12 %", "en", None), (52, "the " * 600_000, None, None)]
    odd += [(53, "ü" * 100_000, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = language_id.fit_language_id(docs)
    found = [tuple(r)[:2] for r in language_id.identify_languages(docs, model).collect()]
    assert found == [(i, "en") for i in range(20)] + [(i, "de") for i in range(20, 40)] + [
        (None, "en"), (50, "und"), (50, "und"), (51, "und"), (52, "en"), (53, "de"),
    ]
    nothing = language_id.fit_language_id(docs.limit(0))
    assert language_id.identify_languages(docs, nothing).where("lang_pred != 'und' or score != 0").isEmpty()
    assert language_id.identify_languages(docs.limit(0), model).count() == 0
