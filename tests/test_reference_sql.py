"""Each deterministic query equals its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cohortkit.plans import  queries, releases_sql, summaries
from cohortkit.plans.reference_sql import REFERENCE
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


@pytest.mark.parametrize(
    "name",
    [
        "high_risk_cohort",
        "correlation_matrix",
        "depression_rollup_city_degree",
        "dedupe_exact_rows",
        "latest_response_per_student",
        "campus_wellbeing_summary",
        "zone_depression_by_normalized_city",
        "incremental_batch_ingest",
    ],
)
def test_odd_tables_match_reference_sql(spark, odd, name):
    actual = spark_rows(getattr(queries, name)(spark, odd))
    expected = duck_for(odd).execute(REFERENCE[name]).fetchall()
    assert_same_rows(actual, expected)


def test_students_reached_within_five_percent(spark, sf001):
    exact = {r[:3]: r[3] for r in duck_for(sf001).execute(releases_sql.STUDENTS_REACHED_EXACT_SQL).fetchall()}
    got = {tuple(r)[:3]: r.students for r in summaries.student_reach_by_period(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
