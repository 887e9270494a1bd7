"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.runtime import checkpoint_root, new_output_root, session_setting

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that a lost executor costs no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class Shelf:
    """Tables written in between by one run of an operator, in a fresh shared folder, each removed once it has served.

    Written tables cut the lineage as checkpoints do, but are compressed and read by column.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.paths = spark, new_output_root(spark, name), []

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{len(self.paths)}"
        # Once the table is written, nothing reads the shuffles that led to it.
        with session_setting(self.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            df.write.option("compression", "zstd").parquet(path)
        self.paths.append(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.shelf_path = path
        return table

    def remove(self, *tables: DataFrame | None) -> None:
        """Delete tables that ``put`` returned; nothing may read them any more."""
        for table in tables:
            path = getattr(table, "shelf_path", None)
            if path in self.paths:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def row_key(id_col: str, text_col: str) -> Column:
    """A number for one row of a text table, also where ids are null or repeat; copies of a whole row share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` into frames of about ``rows`` rows that never split a key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            frame = pd.concat(held, ignore_index=True)
            last = (frame[key] == frame[key].iloc[-1]).to_numpy()
            if not last.all():
                yield frame[~last].reset_index(drop=True)
            held = [frame[last]]
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
