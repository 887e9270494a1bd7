"""The corpus operators applied to a folder of tables; each query takes (spark, root)."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (
    decontamination,
    language_id,
    lexical_search,
    license_rules,
    minhash,
    mixing,
    quality_rules,
    secret_scan,
    suffix_dedup,
    token_files,
    toxicity,
    url_filter,
)
from cohortkit.runtime import new_output_root

# The id that ends each document in the token files.
END_OF_TEXT = 1

# Listed sites: host and start of the path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 400 bytes that stand at two places of the corpus are cut out."""
    cut = suffix_dedup.remove_repeats(_table(spark, root, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, root, "documents"))


def tokenized(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Write ``docs`` to token files in a fresh shared folder and describe each document as read back from them.

    The files follow the ``order`` columns, or the document ids.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        tokenizer = file.read()
    folder = new_output_root(docs.sparkSession, "tokens")
    # The vocabulary has fewer than 65,536 entries, so two bytes hold an id.
    token_files.write_token_files(docs, folder, tokenizer, END_OF_TEXT, dtype="<u2", order=order)

    def checksums(ids: pd.Series, start: np.ndarray, tokens: list[np.ndarray]) -> pd.DataFrame:
        sums = [zlib.crc32(t.astype("<u4").tobytes()) for t in tokens]
        return pd.DataFrame({"doc_id": ids, "start": start, "n_tokens": list(map(len, tokens)), "ids_crc32": sums})

    return token_files.map_token_files(docs.sparkSession, folder, checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of the corpus."""
    return tokenized(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, root, "documents")).drop("doc")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states."""
    return license_rules.scan_licenses(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all of them stand."""
    docs = _table(spark, root, "documents")
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(docs))
    found = secret_scan.scan_secrets(docs, ratio)
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(number, secret_scan.FORMS),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by listed sites or by the words in it."""
    pages = _table(spark, root, "pages")
    judged = url_filter.filter_urls(pages, SITE_RULES, url_filter.fit_filter(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, root: str, sample_rows: int = 4_000) -> DataFrame:
    """Toxicity of each document by a model trained on four fifths of the labels, at most ``sample_rows`` of each class."""
    docs, fold = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    labels = _table(spark, root, "labels").filter(fold != 0)
    # The sample has a fixed bound, so it goes to the documents and no text is shuffled.
    classes = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for k in (0, 1)]
    sample = F.broadcast(classes[0].unionByName(classes[1]).select("doc_id", "toxic"))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(sample, "doc_id"), sample_rows=sample_rows)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document."""
    found = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "leaked_items", (F.size("leaked_items") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a mixture in which small sources weigh more than they do in the corpus."""
    return mixing.mix_sources(_table(spark, root, "documents")).drop("row")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document by a model trained on two thirds of the labelled ones."""
    docs, held_out = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_language_id(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
