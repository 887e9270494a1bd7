"""Secrets in texts: known forms, and strings that look random.

Known forms are found by patterns. Any other long string is scored by two Markov
models of characters, one of random strings and one of ordinary identifiers: the
mean log-likelihood ratio of its character pairs tells which it resembles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import row_key
from cohortkit.llm.quality_rules import bind

# Kind -> pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (
        r"([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
        r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIDE = len(ALPHABET) + 1


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Matches of a pattern from left to right, as structs of start, end, kind and string; short ones are dropped."""

    def placed(parts: Column) -> Column:
        # What lies between the matches gives their places.
        start = lambda i: F.aggregate(
            F.slice(parts["gaps"], 1, i + 1), F.lit(0), lambda total, gap: total + F.length(gap)
        ) + F.aggregate(F.slice(parts["hits"], 1, i), F.lit(0), lambda total, hit: total + F.length(hit))
        return F.transform(
            parts["hits"],
            lambda hit, i: bind(
                start(i), lambda s: F.struct(s.alias("start"), (s + F.length(hit)).alias("end"), F.lit(kind).alias("kind"), hit.alias("string"))
            ),
        )

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = bind(F.struct(F.split(text, pattern, -1).alias("gaps"), whole.alias("hits")), placed)
    if least:
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["string"], pattern, group)) >= least)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,string:string>>"))


def pair_codes(string: Column) -> Column:
    """The character pairs of a string as numbers."""
    place = lambda c: F.locate(c, F.lit(ALPHABET)) if isinstance(c, str) else F.instr(F.lit(ALPHABET), c)
    codes = lambda chars: F.transform(chars, place)
    pairs = lambda c: F.transform(F.slice(c, 1, F.size(c) - 1), lambda x, i: x * SIDE + F.get(c, i + 1))
    return bind(codes(F.split(string, "")), pairs)


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from labelled samples (string, is_secret).

    Positive where a pair is likelier in secrets, given its first character. The
    counts are made by Spark; only one number for each pair of characters and
    label reaches the driver.
    """
    pairs = samples.filter(F.length("string") > 1).select("is_secret", F.explode(pair_codes(F.col("string"))).alias("pair"))
    count = {True: [1.0] * SIDE**2, False: [1.0] * SIDE**2}
    for row in pairs.groupBy("is_secret", "pair").count().collect():
        count[row[0]][row[1]] += row[2]
    total = {k: [sum(v[i * SIDE : (i + 1) * SIDE]) for i in range(SIDE)] for k, v in count.items()}
    share = lambda k, i: count[k][i] / total[k][i // SIDE]
    return [math.log(share(True, i) / share(False, i)) for i in range(SIDE**2)]


def labelled_samples(docs: DataFrame, text_col: str = "text", sample_rows: int = 5_000, id_col: str = "doc_id") -> DataFrame:
    """Training strings: digests in the usual spellings as secrets, words and identifiers made of words as ordinary.

    The words come from about ``sample_rows`` whole texts, chosen by a hash of their
    rows, so that the order of rows and files does not matter.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = [digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 20))]
    secrets = spark.range(5_000).select(F.explode(F.array(*random)).alias("string"), F.lit(True).alias("is_secret"))
    chosen = docs.filter(F.pmod(row_key(id_col, text_col), F.lit(max(1, docs.count()))) < sample_rows)
    words = chosen.select(F.regexp_extract_all(F.col(text_col), F.lit("[A-Za-z]{2,}"), F.lit(0)).alias("w"))
    joined = lambda f: F.transform("w", lambda x, i: f(x, F.coalesce(F.get("w", i + 1), F.lit("id"))))
    shapes = [
        F.col("w"),
        joined(lambda a, b: F.concat_ws("_", F.lower(a), F.lower(b))),
        joined(lambda a, b: F.concat_ws("-", a, b)),
        joined(lambda a, b: F.concat(F.lower(a), F.initcap(b))),
        joined(lambda a, b: F.concat(F.upper(a), F.lit("_"), F.upper(b))),
        joined(lambda a, b: F.concat(F.lit("/"), a, F.lit("/"), b, F.lit("2024"))),
    ]
    ordinary = words.select(F.explode(F.flatten(F.array(*shapes))).alias("string"), F.lit(False).alias("is_secret"))
    return secrets.unionByName(ordinary)


def scan_secrets(
    docs: DataFrame, ratio: list[float], id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """The id and ``secrets``: spans (start, end, kind, string) in code points, by start, then by kind.

    Kinds are those of ``FORMS``, and ``random`` for other strings of 20 or more
    characters whose mean log-likelihood ratio exceeds ``threshold``; these never
    overlap a known form. Null and empty texts have none. Each row is judged by
    itself. Other columns are not read.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*(spans(text, pattern, kind, group, least) for kind, (pattern, group, least) in FORMS.items()))

    def looks_random(span: Column) -> Column:
        total = lambda pairs: F.aggregate(pairs, F.lit(0.0), lambda t, p: t + F.get(table, p)) / F.size(pairs)
        return bind(pair_codes(span["string"]), total) > threshold

    def add_random(both: Column) -> Column:
        free = lambda s: ~F.exists(both["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.concat(both["known"], F.filter(both["long"], lambda s: free(s) & looks_random(s)))

    found = bind(F.struct(known.alias("known"), spans(text, CANDIDATE, "random").alias("long")), add_random)
    rank = {kind: i for i, kind in enumerate([*FORMS, "random"])}
    order = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    keyed = F.transform(found, lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"], s["string"]))
    plain = lambda s: F.struct(s["start"], s["end"], s["kind"], s["string"])
    return docs.select(F.col(id_col), F.transform(F.array_sort(keyed), plain).alias("secrets"))
