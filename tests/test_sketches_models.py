"""Approximate summaries against exact counts, models against their acceptance rules, corrections against a brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import sketches
from cohortkit.plans import queries
from cohortkit.plans import wellbeing as wb


def test_approx_distinct_within_bounds(spark, sf001):
    raw = wb.read_responses(spark, sf001)
    got = {r.column_name: r.estimate for r in queries.approx_distinct_values(spark, sf001).collect()}
    assert list(got) == wb.COLUMNS
    for f in raw.schema.fields:
        exact = raw.where(F.col(f.name).isNotNull()).select(f.name).distinct().count()
        if exact <= 100:
            assert got[f.name] == exact, f.name
        else:
            assert abs(got[f.name] - exact) <= 0.05 * exact, f.name


def test_approx_distinct_counts_empty_text(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "x string")
    assert sketches.approx_distinct(rows).first().estimate == 3


def test_heavy_hitters_find_frequent_values(spark, sf001):
    raw = wb.read_responses(spark, sf001)
    got = {(r.column_name, r.value): r.estimate for r in queries.approx_top_values(spark, sf001).collect()}
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    for c in text:
        counts = raw.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count")).limit(5).collect()
        total = raw.where(F.col(c).isNotNull()).count()
        for r in counts:
            if r["count"] > 0.01 * total:
                assert (c, r[c]) in got, (c, r[c])
                assert abs(got[(c, r[c])] - r["count"]) <= 0.005 * total
        assert sum(1 for k in got if k[0] == c) <= 5


def test_quantiles_have_bounded_rank_error(spark, sf001):
    feats = wb.with_features(queries.clean_responses(spark, sf001))
    got = queries.approx_quantiles_by_sleep(spark, sf001).collect()
    for r in got:
        group = feats.where(F.col("sleep_category") == r.sleep_category)
        n = group.count()
        for column, names in (("cgpa", ("cgpa_q1", "cgpa_median", "cgpa_q3")), ("stress_index", ("stress_q1", "stress_median", "stress_q3"))):
            for q, name in zip((0.25, 0.5, 0.75), names):
                value = r[name]
                below = group.where(F.col(column) < value).count()
                upto = group.where(F.col(column) <= value).count()
                assert upto > below, "reported value must occur in the group"
                target = q * n
                assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_median_by_city_counts_exact(spark, sf001):
    got = {r.city: r.responses for r in queries.approx_median_stress_by_city(spark, sf001).collect()}
    exact = {r.city: r["count"] for r in queries.clean_responses(spark, sf001).groupBy("city").count().collect()}
    assert got == exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_variants_group_canonical_forms(spark, scale):
    import os
    import unicodedata

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = queries.text_variant_report(spark, root).collect()
    for r in rows:
        assert r.canonical == unicodedata.normalize("NFC", r.value).strip().casefold()
    by_canon = {}
    for r in rows:
        by_canon.setdefault((r.column_name, r.canonical), set()).add(r.value)
    for r in rows:
        assert r.variants == len(by_canon[(r.column_name, r.canonical)])
