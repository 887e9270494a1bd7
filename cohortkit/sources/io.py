"""Table sources and sinks.

Parquet is the storage format between stages: Snappy-compressed, written in
replace mode so a rerun after a failure overwrites partial output. CSV is
read with a declared schema (no inference scan) and fails on malformed lines.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep every value as exported: NULL is an empty unquoted
# field, '' is a quoted empty field, white space is kept, timestamps keep
# their microseconds and quoted fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}
# Writing: NULL as an empty unquoted field, '' as a quoted empty field.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# Reading: Spark turns any field equal to ``nullValue`` into NULL, quoted or
# not. The parser hands an empty unquoted field over as ``nullValue`` and a
# quoted empty field as '', so a marker that never occurs in text keeps the
# two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as Snappy Parquet at ``path``, replacing earlier output by default."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(frames: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each frame to ``<root>/<relative path>`` in order; returns the paths written.

    Each write replaces its own folder; outputs written before a failure stay.
    """
    written = {}
    for relative, frame in frames.items():
        written[relative] = write_table(frame, os.path.join(root, relative))
    return written


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV files.

    With a schema there is no inference scan and a malformed line fails the
    read; without one the types are inferred (one extra pass over the files).
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write headered UTF-8 CSV that ``read_csv`` reads back unchanged."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
