"""Unwanted sites by their addresses.

Listed rules decide first. Other addresses are judged by their words: names that
run together, like ``freebets``, are split by a unigram model (the most probable
split, found by Viterbi's method), and multinomial naive Bayes scores the words
of host and path.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import cut_lineage

# Words of unwanted sites, as the starting labels for training.
UNWANTED = """ads adult bet bets betting bonus casino cheap clicks escort farm free jackpot loan loans lottery
pharmacy pills poker porn prize sex spam track tracker tracking viagra warez win winner xxx""".split()
# Words of ordinary sites that would otherwise be split into smaller ones.
ORDINARY = """about archive article blog book books city club college data docs forum garden health help history home
info journal kitchen library mail music news online page photo press school science shop sport store travel
university weather web wiki world www""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)


def match_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path``) that fits a host or one of its parents, and the start of the path; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        out = F.when(fits, rule).otherwise(out)
    return out


def pieces(host: Column, path: Column) -> Column:
    """Runs of letters in the host, without its last label, and in the path."""
    named = F.regexp_extract(host, r"(?s)^(.*)\.", 1)
    return F.regexp_extract_all(F.concat_ws(" ", named, F.lower(path)), F.lit("[a-z]+"), F.lit(0))


def split_words(text: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The most probable split of ``text`` into words; ``unknown`` is the cost of each letter outside known words."""
    lengths = sorted(set(map(len, cost)))
    best: list[tuple[float, int]] = [(0.0, 0)]
    # Where the cheapest unknown word up to here starts. It costs a start as well, so that few of them are made.
    free = 0
    for end in range(1, len(text) + 1):
        options = [(best[free][0] + unknown * (end - free + 2), free)]
        options += [(best[end - n][0] + cost[text[end - n : end]], end - n) for n in lengths if n <= end and text[end - n : end] in cost]
        best.append(min(options))
        if best[end][0] - unknown * end < best[free][0] - unknown * free:
            free = end
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_pieces(found: DataFrame, model: dict) -> DataFrame:
    """Each distinct ``piece`` with its ``words``; a task holds only the known words that stand in its pieces."""
    unknown = model["unknown"]

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series, words: pd.Series, costs: pd.Series) -> pd.Series:
        known = ({} if w is None else dict(zip(w, c, strict=True)) for w, c in zip(words, costs, strict=True))
        return pd.Series([split_words(t, k, unknown) for t, k in zip(texts, known, strict=True)], dtype=object)

    length = F.length("piece")
    fitting = F.filter(F.array(*map(F.lit, model["lengths"])), lambda n: n <= length)
    parts = F.transform(fitting, lambda n: F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substr("piece", i, n)))
    inside = found.select("piece", F.explode(F.array_distinct(F.flatten(parts))).alias("word")).join(model["lexicon"], "word")
    known = inside.groupBy("piece").agg(F.collect_list(F.struct("word", "cost")).alias("known"))
    return found.join(known, "piece", "left").select("piece", split("piece", "known.word", "known.cost").alias("words"))


def fit_filter(pages: DataFrame, url_col: str = "url", unwanted: list[str] = UNWANTED, ordinary: list[str] = ORDINARY) -> dict:
    """Word costs and naive Bayes weights, learned from the addresses of ``pages``.

    All words of all addresses count, and both are kept as tables. Addresses whose
    host holds an unwanted word are the first class, all others the second; the
    words of host and path count for the class of their address.
    """
    host, path = host_and_path(F.col(url_col))
    addresses = cut_lineage(pages.groupBy(host.alias("host"), path.alias("path")).count())
    found = addresses.select("host", "count", F.explode(pieces(F.col("host"), F.col("path"))).alias("piece"))
    counted = cut_lineage(found.groupBy("piece").agg(F.sum("count").alias("count")))

    known = sorted({*unwanted, *ordinary})
    least = max(10, (counted.agg(F.max("count")).first()[0] or 0) // 100)
    spark = pages.sparkSession
    # A name made of known words only is left to the split.
    single = counted.filter((F.length("piece") > 1) & ~F.col("piece").rlike(f"^(?:{'|'.join(known)}){{2,}}$"))
    lexicon = single.union(spark.createDataFrame([(w, least) for w in known], "piece string, count long"))
    lexicon = cut_lineage(lexicon.groupBy(F.col("piece").alias("word")).agg(F.max("count").alias("count")))
    total, lengths = lexicon.agg(F.sum("count"), F.collect_set(F.length("word"))).first()
    model = {
        "lexicon": lexicon.select("word", (-F.log(F.col("count") / total)).alias("cost")),
        "lengths": sorted(lengths),
        "unknown": math.log(total) / 2 + 1,
        "prior": math.log(0.1 / 0.9),
    }

    split = cut_lineage(split_pieces(counted.select("piece"), model))
    bad = split.filter(F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))).select("piece")
    in_hosts = addresses.select("host").distinct().select("host", F.explode(pieces(F.col("host"), F.lit(""))).alias("piece"))
    bad_hosts = in_hosts.join(bad, "piece", "left_semi").select("host", F.lit(1).alias("bad")).distinct()
    classed = found.join(bad_hosts, "host", "left").withColumn("bad", F.coalesce("bad", F.lit(0)) * F.col("count"))
    by_piece = classed.groupBy("piece").agg(F.sum("bad").alias("bad"), F.sum(F.col("count") - F.col("bad")).alias("good"))
    by_word = by_piece.join(split, "piece").select(F.explode("words").alias("word"), "bad", "good")
    # The seeds count once more in their own class, so that a table without unwanted sites still has a model.
    seeds = spark.createDataFrame([(w, 1, 0) for w in unwanted] + [(w, 0, 1) for w in ordinary], "word string, bad long, good long")
    counts = cut_lineage(by_word.union(seeds).groupBy("word").agg((F.sum("bad") + 1).alias("bad"), (F.sum("good") + 1).alias("good")))
    all_bad, all_good = counts.agg(F.sum("bad"), F.sum("good")).first()
    weight = F.log(F.col("bad") / all_bad) - F.log(F.col("good") / all_good)
    return model | {"weights": counts.select("word", weight.alias("weight"))}


def filter_urls(pages: DataFrame, rules: dict[str, str], model: dict, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The id, host, path, rule, score and verdict of every address.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Without a rule the
    verdict is ``block`` where the log-odds ``score`` is above zero. An address
    that is null or has no ``://`` has an empty host and path and is allowed.
    Each row is judged by itself. Other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    found = parts.select("host", "path").distinct().select("host", "path", F.explode(pieces(F.col("host"), F.col("path"))).alias("piece"))
    words = split_pieces(found.select("piece").distinct(), model).select("piece", F.explode("words").alias("word"))
    weighed = words.join(model["weights"], "word").groupBy("piece").agg(F.sum("weight").alias("weight"))
    sums = found.join(weighed, "piece").groupBy("host", "path").agg(F.sum("weight").alias("score"))

    judged = parts.join(sums, ["host", "path"], "left").select(
        id_col, "host", "path", match_rule(rules, F.col("host"), F.col("path")).alias("rule"), (F.coalesce("score", F.lit(0.0)) + model["prior"]).alias("score")
    )
    verdict = F.when(F.col("score") > 0, "block").otherwise("allow")
    for rule, listed in rules.items():
        verdict = F.when(F.col("rule") == rule, listed).otherwise(verdict)
    return judged.withColumn("verdict", verdict)
