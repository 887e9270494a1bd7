"""Address filter and toxicity scores; addresses and insults here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from cohortkit.llm.toxicity import fit_toxicity, inverse_root, landmark_table, score_toxicity
from cohortkit.llm.url_filter import filter_urls, fit_filter, split_words

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_hosts_and_learned_verdicts(spark):
    rng = random.Random(2)
    urls = [f"http://{rng.choice(['news', 'blog', 'city'])}{i % 7}.example.org/en/{i}" for i in range(60)]
    urls += [f"http://{rng.choice(['cheap', 'free'])}-{rng.choice(['casino', 'pills'])}.example.org/{i}" for i in range(20)]
    cases = {
        "HTTP://Blog.Example.NET/en/1?q#x": ("blog.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://example.com/de/://b": ("example.com", "/de/://b", "example.com/de/", "block"),
        "http://freecasino.example.org/en/": ("freecasino.example.org", "/en/", None, "block"),
        "http://x.org/fr/a\nb#c": ("x.org", "/fr/a\nb", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, *urls])], "page_id long, url string, host string")
    out = filter_urls(pages, RULES, fit_filter(pages)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in out[: len(cases)]] == list(cases.values())
    assert [r.verdict for r in out[len(cases) :]] == ["allow"] * 60 + ["block"] * 20
    assert filter_urls(pages.limit(0), RULES, fit_filter(pages.limit(0))).count() == 0


def test_words_of_paths_are_evidence(spark):
    urls = [f"http://casino{i}.example.org/roulette/{i}" for i in range(40)] + [f"http://news{i}.example.org/weekly/{i}" for i in range(60)]
    pages = spark.createDataFrame([*enumerate(urls), (100, "http://zq.example.org/roulette/"), (101, "http://zq.example.org/weekly/")], "page_id long, url string")
    out = {r.page_id: r.score for r in filter_urls(pages, {}, fit_filter(pages)).filter("page_id >= 100").collect()}
    assert out[100] > out[101] + 2


def test_rare_words_keep_their_weight_on_a_large_table(spark):
    letters = "abcdefghij"
    name = lambda i: "q" + "".join(letters[int(d)] for d in f"{i:05}")
    # Every common host stands there twice, so that the words of the last pages are the rarest.
    urls = [f"http://{name(i // 2)}.example.org/" for i in range(44_000)] + ["http://casino.example.org/zzroulette/", "http://zq.example.org/zzroulette/", "http://zq.example.org/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    out = [r.score for r in filter_urls(pages, {}, fit_filter(pages)).filter("page_id >= 44001").orderBy("page_id").collect()]
    assert out[0] > out[1] + 1


def test_most_probable_split():
    assert split_words("freebetsnow", {"free": 3.0, "bets": 4.0, "now": 3.0, "be": 2.0}, 5.0) == ["free", "bets", "now"]
    assert split_words("", {"a": 1.0}, 5.0) == []


def test_insults_with_gaps_on_held_out_texts(spark):
    rng = random.Random(6)
    syllables = ["an", "er", "th", "on", "re", "st", "ing", "en", "ou", "ha"]
    prose = lambda n: ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    insults = ["idiot", "worthless", "scumbag"]
    rows = []
    for i in range(600):
        words, toxic = prose(rng.randint(5, 60)), i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.filter("doc_id < 400"))
    scores = {r.doc_id: r.score for r in score_toxicity(labelled.filter("doc_id >= 400"), model).collect()}
    assert sum((s >= 0.5) == (i % 3 == 0) for i, s in scores.items()) >= 0.97 * len(scores)
    odd = [(1, "you i.d.i.o.t there"), (2, "wor-th.lesss thing"), (3, None), (4, ""), (5, "ingan erthon")]
    out = {r.doc_id: r.score >= 0.5 for r in score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert out == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert score_toxicity(labelled.limit(0), fit_toxicity(labelled.limit(0))).count() == 0


def test_coordinates_keep_the_kernel_of_the_landmarks():
    table = landmark_table(["idiot", "worthless", "scumbag", "idiotic"])
    kernel = table.T @ table
    coordinates = kernel @ inverse_root(table)
    assert np.allclose(coordinates @ coordinates.T, kernel, atol=1e-4)
