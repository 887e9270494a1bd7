"""From raw documents to token files, in five stages.

Each stage takes what the one before it kept, written as Parquet under the
shared folder of the cluster, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import queries
from cohortkit.llm.decontamination import find_leaks
from cohortkit.llm.frames import row_key
from cohortkit.llm.minhash import one_of_each_group
from cohortkit.llm.mixing import mix_sources
from cohortkit.llm.quality_rules import judge_quality
from cohortkit.runtime import new_output_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return judge_quality(docs).filter("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return find_leaks(docs, benchmark).filter(F.size("leaked_items") == 0).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source weights ask for, in the order of the mixture: its blocks hold all sources by weight."""
    mixture = mix_sources(docs).select(F.col("row").alias("_row"), "block", "place")
    # Copies of a whole row are alike, so one of them stands for all uses of any.
    texts = docs.select(row_key("doc_id", "text").alias("_row"), F.struct("*").alias("_doc")).dropDuplicates(["_row"])
    return texts.join(mixture, "_row").orderBy("block", "place", "_row").select("_doc.*")


# Where a row stands in the files that hold the table; files are numbered in the order of a sorted write.
STORED_ORDER = ["_metadata.file_name", "_metadata.row_index"]


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the final corpus in its stored order, and what they hold of each document."""
    return queries.tokenized(docs, STORED_ORDER)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; returns the last stage's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_output_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
