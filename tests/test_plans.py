"""Physical plan shape of core queries: scans, pushdown, pruning, Python nodes and windows."""

from __future__ import annotations

import re

import pytest

from cohortkit.plans import queries
from cohortkit.plans import wellbeing as wb


@pytest.fixture(autouse=True)
def full_metadata(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> int:
    return len(re.findall(r"FileScan parquet", text))


def test_correlations_take_one_scan_and_one_aggregate(spark, sf0001):
    # Partial and final aggregate of all pairs; the top five add one small ranking aggregate over five rows.
    for name, aggregates in (("correlation_matrix", 2), ("top_correlations", 4)):
        text = plan(getattr(queries, name)(spark, sf0001))
        assert scans(text) == 1
        assert len(re.findall(r"HashAggregate\(keys=\[\]", text)) == aggregates


def test_clean_rule_reaches_the_reader_and_prunes_columns(spark, sf0001):
    df = queries.stress_by_age_gender(spark, sf0001)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(student_id)" in text
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "notes" not in read and "received_at" not in read


def test_text_canonical_form_runs_after_grouping(spark, sf0001):
    # The plan prints from the last operator down: the Python step must sit above every aggregate.
    text = plan(queries.text_variant_report(spark, sf0001))
    assert text.count("ArrowEvalPython") == 1
    assert text.index("ArrowEvalPython") < text.index("HashAggregate")


def test_lookup_joins_are_broadcast_after_a_size_check(spark, sf0001):
    for name in ("degree_level_stats", "zone_depression_by_normalized_city"):
        assert "BroadcastHashJoin" in plan(getattr(queries, name)(spark, sf0001))


def test_report_stage_reads_only_used_columns(spark, sf0001, tmp_path):
    from cohortkit.plans import jobs

    out = str(tmp_path)
    raw = spark.read.schema(wb.RESPONSES_SCHEMA).parquet(f"{sf0001}/survey_responses.parquet")
    processed = jobs.ingest_clean_job(spark, raw, out, profile=False)
    feature_path = jobs.feature_engineering_job(spark, processed, out)
    table = spark.read.parquet(feature_path).select(*sorted(set(jobs.HIGH_RISK_COLUMNS + ["sleep_category", "age_group"])))
    text = plan(jobs._grouped_report_stats(table))
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "gender_" not in read.replace("gender:", "") and "city_" not in read
    assert scans(text) == 1 and "Expand" in text
