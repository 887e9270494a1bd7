"""Where jobs put the tables they write when the caller gives no folder.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder, so every
executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). A
    single-machine session without one gets a fresh folder of its own, which
    is then its checkpoint folder for the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cohortkit/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting another value inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


# Tasks of a long scan for each core: with about one each, a single task too many doubles the time.
TASKS_PER_CORE = 4


@contextmanager
def even_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside the block, files are dealt into several tasks for each core, so that all cores end at about the same time."""
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.files.minPartitionNum", str(tasks)):
        yield
