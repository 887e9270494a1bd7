"""Toxic texts, found by a string kernel that sees through gaps and inserted characters.

Two words are alike as far as they share subsequences of three letters; each
counts less the more letters lie between its own. A few landmark words stand for
the whole kernel (Nystroem's method): a text is described by its closest word to
each landmark, and a linear support vector machine, trained on labelled texts,
weighs these values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import hashing

DECAY = 0.6
# Distances between the three letters of a subsequence.
GAPS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]
CODES = 32
# Letters have codes of their own, bytes of other letters share a few, marks and digits are passed over.
CODE = np.zeros(256, np.uint8)
CODE[97:123] = np.arange(1, 27)
CODE[65:91] = np.arange(1, 27)
CODE[128:192] = 27 + np.arange(64) % 5
FLOOR = 0.5


def distinct_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words of a text with a hash of the word before each; white space alone separates words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    word, codes = np.cumsum(blank), CODE[data]
    return codes[codes > 0], word[codes > 0]


def subsequences(codes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of three letters within words: word, number of the subsequence, weight."""
    out = []
    for a, b in GAPS:
        n = len(codes) - a - b
        if n > 0:
            at = np.flatnonzero(word[:n] == word[a + b :])
            number = (codes[at].astype(np.int64) * CODES + codes[at + a]) * CODES + codes[at + a + b]
            out.append((word[at], number, np.full(len(at), DECAY ** (a + b - 2))))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def landmark_table(landmarks: list[str]) -> np.ndarray:
    """Weights of every subsequence (rows) in every landmark (columns), each landmark scaled to length one."""
    table = np.zeros((CODES**3, len(landmarks)), np.float32)
    for i, landmark in enumerate(landmarks):
        _, number, weight = subsequences(*distinct_words(landmark))
        np.add.at(table[:, i], number, weight)
    return table / np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-9)


def describe(texts: list[str | None], table: np.ndarray) -> np.ndarray:
    """For every text, how close its closest word comes to each landmark; values under ``FLOOR`` count as it."""
    out = np.full((len(texts), table.shape[1]), FLOOR, np.float32)
    peak = table.max(axis=1, initial=0)
    for i, text in enumerate(texts):
        codes, word = distinct_words(text)
        if not len(codes):
            continue
        # Each distinct word is looked at once.
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        ends = np.append(starts[1:], len(codes))
        marks = hashing.span_hashes(hashing.prefix_hashes(codes), starts, ends)
        first = np.sort(np.unique(marks, return_index=True)[1])
        chosen = np.zeros(len(starts), bool)
        chosen[first] = True
        inside = np.repeat(chosen, ends - starts)
        codes, word = codes[inside], np.repeat(np.arange(len(first)), (ends - starts)[first])
        owner, number, weight = subsequences(codes, word)
        size = np.sqrt(np.bincount(owner, weight**2, len(first)))
        # No landmark can be closer to a word than the best ones for each of its subsequences together.
        bound = np.bincount(owner, weight * peak[number], len(first))
        hit = (bound > FLOOR * size)[owner] & (peak[number] > 0)
        owner, number, weight = owner[hit], number[hit], weight[hit]
        if len(owner):
            by = np.argsort(owner, kind="stable")
            owner, first_of = np.unique(owner[by], return_index=True)
            close = np.add.reduceat(table[number[by]] * weight[by, None].astype(np.float32), first_of) / size[owner, None]
            out[i] = np.maximum(out[i], close.max(axis=0))
    return out - FLOOR


def choose_landmarks(texts: list[str], toxic: np.ndarray, count: int) -> list[str]:
    """Words typical of toxic texts, no two of them nearly alike."""
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        seen[bool(label)].update({w for w in (text or "").lower().split() if 3 <= sum(map(str.isalpha, w)) <= 30})
    share = lambda word, label: (seen[label][word] + 0.5) / (np.sum(toxic == label) + 1)
    gain = {w: n * np.log(share(w, True) / share(w, False)) for w, n in seen[True].items()}
    chosen: list[str] = []
    vectors = np.zeros((CODES**3, 0), np.float32)
    for word in sorted(gain, key=lambda w: (-gain[w], w))[: 20 * count]:
        vector = landmark_table([word])
        if len(chosen) < count and vector.any() and (vectors.T @ vector < 0.8).all():
            chosen.append(word)
            vectors = np.hstack([vectors, vector])
    return chosen


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 2_000) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge, classes weighted alike) by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    sign = np.where(y > 0, 1.0, -1.0)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (-2 * x.T @ (weight * sign * slack) + penalty * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def inverse_root(table: np.ndarray) -> np.ndarray:
    """Inverse square root of the kernel between the landmarks; it turns similarities to them into Nystroem's coordinates."""
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    return vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 4_000, landmarks: int = 64) -> dict:
    """Train on labelled texts: at most ``sample_rows`` of each class, chosen by a hash of the text.

    The sample is all that reaches the driver. Rows without a label are passed over.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    order = [F.xxhash64("text"), "text"]
    parts = [rows.filter(F.col("label") == k).orderBy(*order).limit(sample_rows).toPandas() for k in (0, 1)]
    sample = pd.concat(parts, ignore_index=True)
    toxic = sample["label"].to_numpy()
    words = choose_landmarks(sample["text"].tolist(), toxic, landmarks)
    if not words:
        return {"landmarks": [], "weights": np.zeros(0), "bias": -1.0, "scale": 1.0}
    table = landmark_table(words)
    root = inverse_root(table)
    weights, bias = fit_svm(describe(sample["text"].tolist(), table) @ root, toxic)
    # Scoring applies the root and the weights in one product.
    return {"landmarks": words, "weights": root @ weights, "bias": bias, "scale": 3.0}


def score_toxicity(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every text, from 0 to 1; 0.5 is the border between the classes.

    Null and empty texts score as texts without any word near a landmark. Each row
    is judged by itself. Other columns are not read.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = landmark_table(model["landmarks"])
        for batch in batches:
            margin = describe(batch.pop("text").tolist(), table) @ model["weights"] + model["bias"]
            yield batch.assign(score=1 / (1 + np.exp(-model["scale"] * margin.astype(np.float64))))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
