"""Outstanding groups, words of comments and adjusted odds against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import subgroups


def test_group_must_surpass_each_broader_one(spark):
    rng = random.Random(3)
    # Only the pair (a, x) has a high rate; c carries no information.
    rows = [(a, b, rng.choice("pq"), int(rng.random() < (0.9 if a + b == "ax" else 0.2))) for a in "ab" for b in "xy" for _ in range(2_000)]
    df = spark.createDataFrame(rows, "a string, b string, c string, hit int")
    found = subgroups.outstanding_groups(subgroups.count_groups(df, ["a", "b", "c"], F.col("hit") == 1)).collect()
    assert {tuple(r.traits) for r in found} == {("a", None, None), (None, "x", None), ("a", "x", None)}
    assert subgroups.outstanding_groups(subgroups.count_groups(df.limit(0), ["a", "b"], F.col("hit") == 1)).isEmpty()
