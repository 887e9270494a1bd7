"""Language of a text, read byte by byte by a small recurrent network.

A gated recurrent network runs over the bytes of every word in both directions and
gives each position a probability for each language. The probabilities of all
positions of a document are pooled. The network is trained by backpropagation
through time on a bounded sample of labelled documents. It starts afresh at every
word, so equal words have equal labels and each distinct word is read only once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.frames import row_key

# Longer words are read in pieces of this many bytes.
PIECE = 24
# Texts are split into words a stretch at a time, which bounds the memory for very long ones.
STRETCH = 1_000_000
UNDETERMINED = "und"
# Documents are surer than a single position: factor from the mean log probability to that of the document.
SHARPNESS = 5.0


def gate(x: np.ndarray) -> np.ndarray:
    """A straight line from 0 to 1 in place of the sigmoid, which takes ten times as long; changes ``x``."""
    x *= np.float32(0.2)
    x += np.float32(0.5)
    return np.clip(x, 0, 1, out=x)


def squash(x: np.ndarray) -> np.ndarray:
    """From -1 to 1, in place of the hyperbolic tangent for the same reason; changes ``x``."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


class Reader:
    """One direction of the network: rows of its weights are update, reset and candidate units, in this order.

    Letters come with one row for each step and one column for each word.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.inputs, self.state = weights["inputs"], weights["state"]

    def forward(self, letters: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states after each step and what the way back needs."""
        width = self.state.shape[1]
        hidden, trace = np.zeros((width, letters.shape[1]), np.float32), []
        states = np.empty((len(letters), *hidden.shape), np.float32)
        for t, letter in enumerate(letters):
            given, own = np.take(self.inputs, letter, axis=1), self.state @ hidden
            gates = gate(given[: 2 * width] + own[: 2 * width])
            update, reset = gates[:width], gates[width:]
            candidate = squash(given[2 * width :] + reset * own[2 * width :])
            trace.append((hidden, update, reset, candidate, own[2 * width :]))
            hidden = np.multiply(update, hidden - candidate, out=states[t])
            hidden += candidate
        return states, trace

    def backward(self, letters: np.ndarray, trace: list[tuple], errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights for the errors at each hidden state, from the last letter to the first."""
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        later, steps = np.zeros_like(errors[0]), []
        for t in reversed(range(len(trace))):
            hidden, update, reset, candidate, own = trace[t]
            error = errors[t] + later
            d_candidate = error * (1 - update) * (1 - np.abs(candidate)) ** 2
            d_update = error * (hidden - candidate) * 0.2 * ((update > 0) & (update < 1))
            d_reset = d_candidate * own * 0.2 * ((reset > 0) & (reset < 1))
            steps.append(np.concatenate([d_update, d_reset, d_candidate]))
            inner = np.concatenate([d_update, d_reset, d_candidate * reset])
            state += inner @ hidden.T
            later = error * update + self.state.T @ inner
        seen = letters[::-1].ravel()
        by = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(seen[by]) != 0))
        inputs[:, seen[by][first]] = np.add.reduceat(np.concatenate(steps, axis=1)[:, by], first, axis=1)
        return {"inputs": inputs, "state": state}


def label_positions(model: dict, letters: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Probability of each language at each position, by step, language and word, and the traces; all words are equally long."""
    ahead, ahead_trace = Reader(model["ahead"]).forward(letters)
    back, back_trace = Reader(model["back"]).forward(letters[::-1])
    states = np.concatenate([ahead, back[::-1]], axis=1)
    odds = np.exp(np.minimum(model["out"]["weights"] @ states + model["out"]["bias"][:, None], 80))
    return odds / odds.sum(axis=1, keepdims=True), (states, ahead_trace, back_trace)


def new_model(languages: list[str], width: int, rng: np.random.Generator) -> dict:
    """A network with small random weights."""
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = {name: {"inputs": draw(3 * width, 256), "state": draw(3 * width, width)} for name in ("ahead", "back")}
    return model | {"out": {"weights": draw(len(languages), 2 * width), "bias": np.zeros(len(languages), np.float32)}, "languages": languages}


def gradients(model: dict, letters: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
    """Mean loss over all positions of a batch of words, and its gradient for every weight."""
    labels, (states, ahead_trace, back_trace) = label_positions(model, letters)
    steps, words, width = len(letters), letters.shape[1], states.shape[1] // 2
    loss = -float(np.log(labels[:, label, np.arange(words)] + 1e-9).mean())
    error = labels.copy()
    error[:, label, np.arange(words)] -= 1
    error /= steps * words
    down = model["out"]["weights"].T @ error
    return loss, {
        "ahead": Reader(model["ahead"]).backward(letters, ahead_trace, down[:, :width]),
        "back": Reader(model["back"]).backward(letters[::-1], back_trace, down[::-1, width:]),
        "out": {"weights": (error @ states.transpose(0, 2, 1)).sum(axis=0), "bias": error.sum(axis=(0, 2))},
    }


def pieces_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text as UTF-8, long ones in pieces, a stretch of the text at a time."""
    data = (text or "").encode()
    for at in range(0, len(data), STRETCH):
        words = data[at : at + STRETCH].split()
        if max(map(len, words), default=0) > PIECE:
            words = [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)]
        yield words


def train(texts: list[str], languages: list[str], width: int = 8, steps: int = 1_000, batch: int = 512, seed: int = 7) -> dict:
    """Train on labelled texts; every language counts alike, however many texts it has."""
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, language in zip(texts, languages, strict=True):
        for words in pieces_of(text):
            counts[language].update(words)
    model = new_model(names, width, rng)
    # Words by length, each with its language and its share of the language's text.
    groups: dict[int, list] = defaultdict(list)
    for number, name in enumerate(names):
        total = sum(len(w) * n for w, n in counts[name].items())
        for word, n in counts[name].items():
            groups[len(word)].append((word, number, n / total))
    if not groups:
        return model
    tables = {}
    for size, rows in groups.items():
        words, number, share = zip(*rows, strict=True)
        share = np.array(share)
        tables[size] = np.frombuffer(b"".join(words), np.uint8).reshape(-1, size), np.array(number), share / share.sum(), share.sum() * size
    sizes = np.array(list(tables))
    chance = np.array([tables[s][3] for s in sizes])
    moments: dict = {}
    for step in range(1, steps + 1):
        letters, number, share, _ = tables[int(rng.choice(sizes, p=chance / chance.sum()))]
        chosen = rng.choice(len(letters), batch, p=share)
        _, slopes = gradients(model, letters[chosen].T, number[chosen])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, weights in slopes.items():
            for name, slope in weights.items():
                mean, square = moments.get((part, name), (0.0, 0.0))
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                moments[part, name] = mean, square
                move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                model[part][name] -= move.astype(np.float32)
    return model


class Labeller:
    """Pools the labels of documents; remembers those of up to ``held`` distinct words."""

    def __init__(self, model: dict, held: int = 300_000):
        self.model, self.held = model, held
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(model["languages"])), np.float32)

    def learn(self, words: list[bytes]) -> None:
        """Label all positions of new words and keep the sums per word."""
        words.sort(key=len)
        sizes = np.array([len(w) for w in words])
        out = np.empty((len(words), self.sums.shape[1]), np.float32)
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(words)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            for at in range(start, end, 4_096):
                part = words[at : min(end, at + 4_096)]
                letters = np.frombuffer(b"".join(part), np.uint8).reshape(len(part), -1).T
                out[at : at + len(part)] = np.log(label_positions(self.model, letters)[0] + 1e-3).sum(axis=0).T
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.sums = np.concatenate([self.sums, out])

    def pool(self, text: str | None) -> np.ndarray:
        """Mean log probability of each language over all positions of a text."""
        total, size = np.zeros(self.sums.shape[1]), 0
        for words in pieces_of(text):
            total += self.sums[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
            size += sum(map(len, words))
        return total / max(1, size)

    def label(self, texts: list[str | None]) -> list[np.ndarray]:
        """The pooled probabilities of each text."""
        new: set[bytes] = set()
        for text in texts:
            for words in pieces_of(text):
                new.update(words)
        if len(self.known) + len(new) > self.held:
            self.known.clear()
            self.sums = self.sums[:0]
        self.learn(list(new.difference(self.known)))
        out = []
        for text in texts:
            odds = np.exp(SHARPNESS * self.pool(text))
            out.append(odds / odds.sum())
        return out


def fit_language_id(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 300) -> dict:
    """Train on labelled documents: at most ``sample_rows`` of each language, chosen by a hash of the row.

    The sample is all that reaches the driver. Rows without a text or a language are passed over.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    rows = rows.where("lang is not null and text is not null")
    # First a share of each language a little above the bound, so that few rows are sorted.
    share = rows.groupBy("lang").agg((1.5 * sample_rows / F.count("*")).alias("share"))
    near = rows.join(F.broadcast(share), "lang").where(F.pmod("key", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    sample = near.withColumn("place", place).where(F.col("place") <= sample_rows).orderBy("lang", "place").select("text", "lang").toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every text with ``lang_pred`` and ``score``, the pooled probability of that language.

    Texts without a letter, null and empty ones included, are ``und`` with score 0, as are all texts if nothing was
    learned. Each row is judged by itself. Other columns are not read.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller, names = Labeller(model), model["languages"]
        for batch in batches:
            found: list[tuple[str, float]] = []
            texts, start, size = batch.pop("text").tolist(), 0, 0
            for end, text in enumerate(texts, start=1):
                # Some texts at a time, by length, so that their words fit in memory.
                size += len(text or "")
                if size >= STRETCH or end == len(texts):
                    odds = labeller.label(texts[start:end])
                    found += [(names[int(x.argmax())], float(x.max())) for x in odds]
                    start, size = end, 0
            yield batch.assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    kind = docs.schema[id_col].dataType.simpleString()
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), lettered.alias("lettered"), F.when(lettered, F.col(text_col)).alias("text"))
    schema = f"id {kind}, lettered boolean, lang_pred string, score double"
    if model["languages"]:
        labelled = rows.mapInPandas(identify, schema)
    else:
        labelled = rows.select("id", F.lit(False).alias("lettered"), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    return labelled.select(
        F.col("id").alias(id_col),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
