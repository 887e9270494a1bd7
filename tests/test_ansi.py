"""Edge cases give the same answers with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import parse_decimal


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_text_to_number(spark, ansi):
    df = spark.createDataFrame([("7",), ("5-6 hours",), ("NaN",), ("7d",)], "s string")
    assert [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()] == [7.0, None, None, None]
