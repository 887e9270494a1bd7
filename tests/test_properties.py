"""Property checks on generated input: text parsing against a plain-Python rule, bands against their definition."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions import parse_decimal
from cohortkit.plans import wellbeing as wb

PLAIN = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
texts = st.lists(st.text(alphabet="0123456789+-.eEdfNaInity x\t", max_size=8), min_size=1, max_size=300)


def expected_number(s: str):
    return float(s.strip()) if PLAIN.fullmatch(s) else None


@settings(max_examples=5, deadline=None)
@given(texts)
def test_parse_decimal_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(parse_decimal(F.col("s"))).collect()]
    assert got == [expected_number(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=30), st.sampled_from([6.0, 8.0, 5.999999, 8.000001])), min_size=1, max_size=200))
def test_sleep_bands_match_definition(spark, hours):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(hours)], "i int, sleep_duration double")
    got = [r[0] for r in df.orderBy("i").select(wb.sleep_category()).collect()]

    def band(h):
        if h is None or h != h:
            return "High"
        return "Low" if h < 6 else "Normal" if h <= 8 else "High"

    assert got == [band(h) for h in hours]
