"""Quality rules for texts, tried in the order that rejects most for the least work.

Every rule is a condition on the text or on its measures that marks a text as
unfit. A sample tells what a rule costs and how many texts it rejects; the rules
then form one CASE expression, which stops at the first that applies. The order
changes the work, never the verdict.
"""

from __future__ import annotations

import time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import SPACES, cut_lineage, row_key

WINDOW = 5


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def words_of(text: Column) -> Column:
    """The words between white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def run_hashes(words: Column) -> Column:
    """A hash for each run of five words."""
    # Taking single words costs the same in a text of any length; slice() would copy the whole array each time.
    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    return F.slice(F.transform(words, lambda _, i: run(i)), 1, F.greatest(F.lit(0), F.size(words) - (WINDOW - 1)))


def repeated_words(hashes: Column) -> Column:
    """How many words stand in a run that occurs twice or more in the same text."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(marks: Column) -> Column:
        same = lambda mark, other: F.coalesce(mark["hash"] == other["hash"], F.lit(False))
        twice = F.filter(marks, lambda m, i: same(m, F.get(marks, i - 1)) | same(m, F.get(marks, i + 1)))
        return bind(F.array_sort(F.transform(twice, lambda m: m["place"])), covered)

    marks = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(unique, 0).otherwise(bind(F.array_sort(marks), repeats)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row as ``doc``, its id, the text (null becomes empty) and its measures: words, characters in words, symbols, repeated lines and words."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A filter on the verdict is pushed below these columns and repeats their expressions, so a text that
    # is split inside a function of each word would be split again for every word. Bound values are not.
    repeats = bind(words_of(F.col("text")), lambda words: bind(run_hashes(words), repeated_words))
    text, lines = F.col("text"), F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return rows.select(
        "doc",
        id_col,
        "text",
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        count_of(text, "#*$%&|<>").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(words_of(text)).cast("long").alias("n_words"),
        repeats.alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated runs."""
    return F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")


def default_rules() -> dict[str, Column]:
    """Conditions on a measured text that mark it as unfit."""
    text, words = F.col("text"), F.col("n_words")
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n")),
        "word_length": ~F.col("word_chars").between(2 * words, 15 * words),
        "capitals": 2 * count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") > F.col("word_chars"),
        "exclamations": 5 * count_of(text, "!") > words,
        "digits": 2 * count_of(text, "0123456789") > F.col("word_chars"),
        "stutter": 5 * F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?=\s+\1(?!\S))")) > words,
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], id_col: str, text_col: str, sample_rows: int = 2_000) -> list[str]:
    """Names of the rules by texts rejected for each second of work, as found on at most ``sample_rows`` rows.

    The rows are chosen by a hash before anything is measured, so only they are measured.
    """
    part = min(1.0, 1.2 * sample_rows / max(1, docs.count()))
    chosen = docs.filter(F.pmod(row_key(id_col, text_col), F.lit(1 << 30)) <= F.lit(int(part * (1 << 30)))).limit(sample_rows)
    sample = cut_lineage(measure(chosen, id_col, text_col).drop("doc"))

    def trial(rule: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - start, rejected

    trial(F.lit(False))
    idle, _ = trial(F.lit(False))
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = trial(rule)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Column] | None = None, sample_rows: int = 2_000
) -> DataFrame:
    """Measures and verdict of every text.

    Returns the row itself as ``doc``, its id, the measures, ``base_failed``, ``rejected_by`` (the first of
    ``rules`` that applies, in their given order; null if none does or the base rule had failed) and ``kept``.
    Null and empty texts fail the base rule. Each row is judged by itself, so
    repeated rows and ids make no difference.
    """
    rules = default_rules() if rules is None else rules
    measured = measure(docs, id_col, text_col)
    verdict = F.lit(None).cast("string")
    if rules:
        # The cascade stops at its first hit. Only rejected rows go through the rules again, for a name that
        # does not depend on how long the trials took.
        order = order_rules(docs, rules, id_col, text_col, sample_rows)
        rejected = reduce(or_, (F.coalesce(rules[name], F.lit(False)) for name in order))
        verdict = F.when(~base_failed() & rejected, F.coalesce(*(F.when(rule, name) for name, rule in rules.items())))
    return measured.select(
        *(c for c in measured.columns if c != "text"), base_failed().alias("base_failed"), verdict.alias("rejected_by")
    ).withColumn("kept", F.expr("not base_failed and rejected_by is null"))
