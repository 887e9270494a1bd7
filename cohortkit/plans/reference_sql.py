"""Reference SQL (DuckDB dialect) stating what the deterministic questionnaire queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (``survey_responses``, ``survey_batches``,
``response_corrections``, ``city_regions``, ``degree_levels``). The tests run
them in DuckDB and compare with the Spark queries of the same name.
"""

from __future__ import annotations

# Raw columns in table order.
_COLUMNS = [
    "response_id", "batch_id", "student_id", "submitted_at", "received_at", "gender", "age", "city",
    "profession", "degree", "academic_pressure", "work_pressure", "cgpa", "study_satisfaction",
    "job_satisfaction", "sleep_duration", "dietary_habits", "suicidal_thoughts", "work_study_hours",
    "financial_stress", "family_history", "depression", "notes",
]
_DOUBLES = [
    "academic_pressure", "work_pressure", "cgpa", "study_satisfaction", "job_satisfaction",
    "work_study_hours", "financial_stress",
]
_REQUIRED = ["student_id"] + _COLUMNS[_COLUMNS.index("gender"):_COLUMNS.index("depression") + 1]
_NUMERIC = [
    "response_id", "batch_id", "student_id", "age", "academic_pressure", "work_pressure", "cgpa",
    "study_satisfaction", "job_satisfaction", "sleep_duration", "work_study_hours", "financial_stress", "depression",
]
_TEXT = ["gender", "city", "profession", "degree", "dietary_habits", "suicidal_thoughts", "family_history", "notes"]
_MEASURES = ["academic_pressure", "work_pressure", "financial_stress", "sleep_duration", "depression", "cgpa"]

HOURS = (
    "CASE WHEN regexp_full_match(sleep_duration, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim(sleep_duration) AS DOUBLE) END"
)
COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in _REQUIRED] + [f"NOT isnan({c})" for c in _DOUBLES]
)
VALID_SLEEP = f"({HOURS}) > 0 AND ({HOURS}) <= 24"
STRESS = "(0.33e0 * academic_pressure + 0.33e0 * work_pressure + 0.33e0 * financial_stress)"
SLEEP_CATEGORY = "CASE WHEN sleep_duration < 6 THEN 'Low' WHEN sleep_duration >= 6 AND sleep_duration <= 8 THEN 'Normal' ELSE 'High' END"
AGE_GROUP = (
    "CASE WHEN age BETWEEN 18 AND 21 THEN '18-21' WHEN age BETWEEN 22 AND 25 THEN '22-25' "
    "WHEN age BETWEEN 26 AND 30 THEN '26-30' ELSE '>30' END"
)
HIGH_RISK = f"{STRESS} > 0.7 AND sleep_duration < 6 AND study_satisfaction < 3 AND financial_stress > 7"

_CLEAN_SELECT = ", ".join(f"({HOURS}) AS sleep_duration" if c == "sleep_duration" else c for c in _COLUMNS)
CLEAN = f"SELECT {_CLEAN_SELECT} FROM survey_responses WHERE {COMPLETE} AND {VALID_SLEEP}"


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN}) {body}"


CLEAN_RESPONSES_SQL = CLEAN

DROP_INCOMPLETE_SQL = f"SELECT * FROM survey_responses WHERE {COMPLETE}"

COERCE_SLEEP_NUMERIC_SQL = f"SELECT response_id, batch_id, sleep_duration, {HOURS} AS sleep_hours FROM survey_responses"

SLEEP_RANGE_FILTER_SQL = (
    f"SELECT {_CLEAN_SELECT} FROM survey_responses WHERE {VALID_SLEEP}"
)

STRESS_INDEX_SQL = f"SELECT response_id, batch_id, {STRESS} AS stress_index FROM survey_responses"

SLEEP_CATEGORY_SQL = (
    f"SELECT response_id, batch_id, h AS sleep_hours, "
    f"CASE WHEN h < 6 THEN 'Low' WHEN h >= 6 AND h <= 8 THEN 'Normal' ELSE 'High' END AS sleep_category "
    f"FROM (SELECT response_id, batch_id, {HOURS} AS h FROM survey_responses)"
)

AGE_GROUP_SQL = f"SELECT response_id, batch_id, age, {AGE_GROUP} AS age_group FROM survey_responses"

FEATURES_ON_CLEAN_SQL = _with_clean(
    f"SELECT response_id, batch_id, {STRESS} AS stress_index, {SLEEP_CATEGORY} AS sleep_category, "
    f"{AGE_GROUP} AS age_group FROM clean"
)

HIGH_RISK_COHORT_SQL = _with_clean(f"SELECT *, {STRESS} AS stress_index FROM clean WHERE {HIGH_RISK}")

RISK_RULE_FUNNEL_SQL = _with_clean(
    f"SELECT * FROM (VALUES (0, 'all'), (1, 'stress_index'), (2, 'sleep'), (3, 'study_satisfaction'), "
    f"(4, 'financial_stress')) r(step, rule), LATERAL (SELECT count(*) FILTER (WHERE "
    f"(step < 1 OR {STRESS} > 0.7) AND (step < 2 OR sleep_duration < 6) AND (step < 3 OR study_satisfaction < 3) "
    f"AND (step < 4 OR financial_stress > 7)) AS rows FROM clean)"
)

_BOUNDS = ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in _MEASURES)

MIN_MAX_SCALE_SQL = _with_clean(
    f", b AS (SELECT {_BOUNDS} FROM clean) SELECT response_id, batch_id, "
    + ", ".join(
        f"CASE WHEN hi_{c} > lo_{c} THEN ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}_normalized" for c in _MEASURES
    )
    + " FROM clean, b"
)

COLUMN_BOUNDS_SQL = _with_clean(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM clean"
        for i, c in enumerate(_MEASURES)
    )
)

DISTINCT_CATEGORIES_SQL = _with_clean(
    "SELECT DISTINCT 'gender' AS column_name, gender AS value FROM clean "
    "UNION SELECT DISTINCT 'city', city FROM clean"
)

_MISSING_RAW = " UNION ALL ".join(
    f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLES else "")
    + ") AS missing FROM survey_responses"
    for c in _COLUMNS
)
_MISSING_CLEAN = " UNION ALL ".join(
    f"SELECT 'clean', '{c}', count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLES else "")
    + ") FROM clean"
    for c in _COLUMNS
)
MISSING_COUNTS_SQL = _with_clean(f"{_MISSING_RAW} UNION ALL {_MISSING_CLEAN}")

NUMERIC_SUMMARY_SQL = _with_clean(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev FROM clean"
        for c in _NUMERIC
    )
)

TOP_VALUES_SQL = _with_clean(
    "SELECT column_name, rank::INTEGER AS rank, value, count FROM (SELECT column_name, value, count, "
    "row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM clean GROUP BY {c}" for c in _TEXT
    )
    + ")) WHERE rank <= 5"
)


def _grouped(keys: str, measures: str, features: bool = True) -> str:
    source = (
        f"(SELECT *, {STRESS} AS stress_index, {SLEEP_CATEGORY} AS sleep_category, {AGE_GROUP} AS age_group FROM clean)"
        if features
        else "clean"
    )
    return _with_clean(f"SELECT {keys}, {measures} FROM {source} GROUP BY {keys}")


DEPRESSION_BY_AGE_PROFESSION_SQL = _grouped(
    "age_group, profession", "avg(depression) AS avg_depression, stddev_samp(depression) AS stddev_depression"
)
CGPA_BY_SLEEP_SQL = _grouped("sleep_category", "avg(cgpa) AS avg_cgpa, stddev_samp(cgpa) AS stddev_cgpa")
DEPRESSION_BY_CITY_DEGREE_SQL = _grouped(
    "city, degree", "avg(depression) AS avg_depression, stddev_samp(depression) AS stddev_depression", False
)
STRESS_BY_AGE_GENDER_SQL = _grouped(
    "age_group, gender", "avg(stress_index) AS avg_stress_index, stddev_samp(stress_index) AS stddev_stress_index"
)
PERFORMANCE_BY_SLEEP_SQL = _grouped(
    "sleep_category",
    "avg(academic_pressure) AS avg_academic_pressure, avg(work_pressure) AS avg_work_pressure, avg(cgpa) AS avg_cgpa",
)
SLEEP_DEPRESSION_CROSSTAB_SQL = _grouped(
    "sleep_category",
    "count(*) FILTER (WHERE depression = 0) AS not_depressed, count(*) FILTER (WHERE depression = 1) AS depressed, "
    "count(*) AS total, (count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS depressed_share",
)


def _pearson(x: str, y: str) -> str:
    if x == y:
        return f"CASE WHEN var_pop({x}::DOUBLE) > 0 THEN 1.0 END"
    return (
        f"covar_pop({x}::DOUBLE, {y}::DOUBLE) / nullif(sqrt(var_pop({x}::DOUBLE) * var_pop({y}::DOUBLE)), 0)"
    )


_PAIRS = [(i, j) for i in range(len(_MEASURES)) for j in range(i, len(_MEASURES))]

CORRELATION_MATRIX_SQL = _with_clean(
    " UNION ALL ".join(
        f"SELECT '{_MEASURES[i]}' AS column1, '{_MEASURES[j]}' AS column2, {_pearson(_MEASURES[i], _MEASURES[j])} AS correlation FROM clean"
        for i, j in _PAIRS
    )
)

CORRELATION_BY_GENDER_SQL = _with_clean(
    " UNION ALL ".join(
        f"SELECT gender, '{_MEASURES[i]}' AS column1, '{_MEASURES[j]}' AS column2, "
        f"{_pearson(_MEASURES[i], _MEASURES[j])} AS correlation FROM clean GROUP BY gender"
        for i, j in _PAIRS
    )
)

_TARGETS = [c for c in _MEASURES if c != "depression"]

TARGET_CORRELATIONS_SQL = _with_clean(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column1, {n + 1} AS position, {_pearson('depression', c)} AS correlation FROM clean"
        for n, c in enumerate(_TARGETS)
    )
)

TOP_CORRELATIONS_SQL = (
    f"SELECT (row_number() OVER (ORDER BY correlation IS NULL, abs(correlation) DESC, position))::INTEGER AS rank, "
    f"column1, correlation FROM ({TARGET_CORRELATIONS_SQL}) ORDER BY rank LIMIT 5"
)

DEPRESSION_ROLLUP_CITY_DEGREE_SQL = _with_clean(
    "SELECT CASE grouping(city, degree) WHEN 0 THEN 'city_degree' WHEN 1 THEN 'city' ELSE 'all' END AS level, "
    "city, degree, count(*) AS responses, count(*) FILTER (WHERE depression = 1) AS depressed, "
    "(count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS rate FROM clean GROUP BY ROLLUP (city, degree)"
)

DEGREE_LEVEL_STATS_SQL = _with_clean(
    f"SELECT l.level, l.field, count(*) AS responses, (count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS rate, "
    f"avg({STRESS}) AS avg_stress_index FROM clean c LEFT JOIN degree_levels l ON c.degree = l.degree GROUP BY l.level, l.field"
)

_UTC_DAY = "CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)"

MONTHLY_DEPRESSION_TREND_SQL = _with_clean(
    f"SELECT date_trunc('month', {_UTC_DAY})::DATE AS month, count(*) AS responses, "
    f"(count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS rate, avg({STRESS}) AS avg_stress_index "
    f"FROM clean WHERE {_UTC_DAY} BETWEEN DATE '2024-08-01' AND DATE '2026-07-31' GROUP BY 1"
)

HIGH_RISK_BY_CITY_MONTH_SQL = _with_clean(
    f"SELECT city, date_trunc('month', {_UTC_DAY})::DATE AS month, count(*) AS responses, "
    f"count(*) FILTER (WHERE {HIGH_RISK}) AS high_risk, (count(*) FILTER (WHERE {HIGH_RISK}))::DOUBLE / count(*) AS share "
    f"FROM clean WHERE submitted_at IS NOT NULL GROUP BY 1, 2"
)

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM survey_responses"

LATEST_RESPONSE_PER_STUDENT_SQL = _with_clean(
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY student_id "
    "ORDER BY submitted_at DESC, response_id DESC, received_at ASC) AS rn FROM clean WHERE submitted_at IS NOT NULL) WHERE rn = 1"
)

STUDENT_FIRST_LAST_CHANGE_SQL = _with_clean(
    f", one AS (SELECT DISTINCT student_id, response_id, submitted_at, depression, {STRESS} AS s FROM clean "
    f"WHERE submitted_at IS NOT NULL), "
    f"ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at, response_id) AS a, "
    f"row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, response_id DESC) AS z, "
    f"count(*) OVER (PARTITION BY student_id) AS answers FROM one) "
    f"SELECT f.student_id, f.answers, f.depression AS depression_first, l.depression AS depression_last, "
    f"l.s - f.s AS stress_change, "
    f"CAST(floor((epoch_us(l.submitted_at) - epoch_us(f.submitted_at)) / 86400000000.0) AS INTEGER) AS days_between "
    f"FROM ranked f JOIN ranked l ON f.student_id = l.student_id AND f.a = 1 AND l.z = 1 WHERE f.answers >= 2"
)

CAMPUS_WELLBEING_SUMMARY_SQL = (
    f"WITH r AS (SELECT batch_id, ({COMPLETE} AND {VALID_SLEEP}) IS TRUE AS ok, depression, "
    f"({HIGH_RISK.replace('sleep_duration', '(' + HOURS + ')')}) IS TRUE AS risky FROM survey_responses) "
    f"SELECT b.campus_code, count(*) AS received, count(*) FILTER (WHERE ok) AS clean, "
    f"(count(*) FILTER (WHERE ok AND depression = 1))::DOUBLE / nullif(count(*) FILTER (WHERE ok), 0) AS depression_rate, "
    f"count(*) FILTER (WHERE ok AND risky) AS high_risk "
    f"FROM r JOIN survey_batches b ON r.batch_id = b.batch_id WHERE b.status <> 'retry' GROUP BY b.campus_code"
)

BATCH_FILE_VALIDATION_SQL = (
    "SELECT b.batch_id, b.declared_rows, coalesce(r.n, 0) AS actual_rows, coalesce(r.n - r.d, 0) AS repeated_rows, "
    "b.declared_rows = coalesce(r.n, 0) AS count_ok, b.status, b.status = 'retry' AS resent FROM survey_batches b "
    "LEFT JOIN (SELECT batch_id, count(*) AS n, count(DISTINCT response_id) AS d FROM survey_responses GROUP BY batch_id) r "
    "ON b.batch_id = r.batch_id"
)

TIMESTAMP_ANOMALIES_SQL = (
    "SELECT response_id, batch_id, submitted_at, received_at, CASE WHEN submitted_at IS NULL THEN 'missing' "
    "WHEN submitted_at < TIMESTAMPTZ '2024-08-01 00:00:00+00' THEN 'before_period' "
    "WHEN submitted_at >= TIMESTAMPTZ '2026-08-01 00:00:00+00' THEN 'after_period' "
    "WHEN submitted_at > received_at THEN 'after_arrival' END AS anomaly FROM survey_responses "
    "WHERE submitted_at IS NULL OR submitted_at < TIMESTAMPTZ '2024-08-01 00:00:00+00' "
    "OR submitted_at >= TIMESTAMPTZ '2026-08-01 00:00:00+00' OR submitted_at > received_at"
)

QUARANTINE_REJECTED_ROWS_SQL = (
    f"SELECT response_id, batch_id, CASE WHEN NOT coalesce({COMPLETE}, false) THEN 'missing' "
    f"WHEN ({HOURS}) IS NULL THEN 'unreadable_sleep' ELSE 'sleep_out_of_range' END AS reason, "
    f"sleep_duration AS raw_sleep FROM survey_responses WHERE NOT coalesce({COMPLETE} AND {VALID_SLEEP}, false)"
)

_FIELD = "replace(lower(trim(field_name)), ' ', '_')"

CORRECTION_CONFLICTS_SQL = (
    f"WITH c AS (SELECT *, {_FIELD} AS field FROM response_corrections), "
    f"r AS (SELECT *, count(*) OVER w AS corrections, count(*) OVER (PARTITION BY response_id, field, corrected_at) AS same, "
    f"row_number() OVER (PARTITION BY response_id, field ORDER BY corrected_at DESC, correction_id DESC) AS rn "
    f"FROM c WINDOW w AS (PARTITION BY response_id, field)) "
    f"SELECT response_id, field, corrections, same AS same_instant, correction_id AS winner_id, new_value AS winner_value "
    f"FROM r WHERE rn = 1 AND corrections > 1"
)

ORPHAN_CORRECTIONS_SQL = (
    "SELECT correction_id, response_id, field_name, new_value, corrected_at FROM response_corrections c "
    "WHERE NOT EXISTS (SELECT 1 FROM survey_responses r WHERE r.response_id = c.response_id)"
)

STREAM_LATE_ARRIVALS_SQL = (
    "SELECT response_id, batch_id, submitted_at, received_at, "
    "CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0) AS BIGINT) AS lateness_seconds "
    "FROM survey_responses WHERE submitted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(submitted_at) > 604800000000"
)

STREAM_CITY_DEGREE_RUNNING_STATS_SQL = _grouped(
    "city, degree",
    "count(*) AS responses, avg(depression) AS avg_depression, stddev_samp(depression) AS stddev_depression",
    False,
)

STREAM_DAILY_CITY_DEPRESSION_SQL = _with_clean(
    f"SELECT (CAST({_UTC_DAY} AS TIMESTAMP) AT TIME ZONE 'UTC') AS window_start, city, count(*) AS responses, "
    f"count(*) FILTER (WHERE depression = 1) AS depressed, (count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS rate "
    f"FROM clean WHERE submitted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(submitted_at) <= 604800000000 GROUP BY 1, 2"
)


RAW_ROWS_SQL = "SELECT * FROM survey_responses"

PARTITIONED_FEATURE_SINK_SQL = _with_clean(f"SELECT city, {AGE_GROUP} AS age_group, count(*) AS rows FROM clean GROUP BY 1, 2")

STREAM_DEDUPE_RESPONSES_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at, batch_id) AS rn "
    "FROM survey_responses) WHERE rn = 1"
)

STREAM_HIGH_RISK_ALERTS_SQL = _with_clean(
    f"SELECT response_id, student_id, batch_id, received_at, s AS stress_index, sleep_duration, study_satisfaction, financial_stress "
    f"FROM (SELECT *, {STRESS} AS s, row_number() OVER (PARTITION BY response_id ORDER BY received_at, batch_id) AS rn "
    f"FROM clean WHERE {HIGH_RISK}) WHERE rn = 1"
)

STREAM_STUDENT_LATEST_UPSERT_SQL = (
    f"SELECT student_id, response_id, submitted_at, depression, sleep_duration, financial_stress "
    f"FROM ({LATEST_RESPONSE_PER_STUDENT_SQL})"
)

INCREMENTAL_BATCH_INGEST_SQL = _with_clean(
    "SELECT * EXCLUDE (rn, uploaded_at) FROM (SELECT c.*, b.uploaded_at, row_number() OVER (PARTITION BY c.response_id "
    "ORDER BY b.uploaded_at, c.batch_id, c.received_at) AS rn FROM clean c JOIN survey_batches b ON c.batch_id = b.batch_id) "
    "WHERE rn = 1"
)

_CANONICAL = "lower(trim(nfc_normalize({})))"

TEXT_VARIANT_REPORT_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM survey_responses WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in ("gender", "city", "degree")
    ) + f"), k AS (SELECT *, {_CANONICAL.format('value')} AS canonical FROM v) "
    "SELECT column_name, value, canonical, rows, count(*) OVER (PARTITION BY column_name, canonical) AS variants FROM k"
)

ZONE_DEPRESSION_BY_NORMALIZED_CITY_SQL = _with_clean(
    f", m AS (SELECT r.zone, r.state, r.city AS canonical_city, c.depression FROM clean c LEFT JOIN city_regions r "
    f"ON {_CANONICAL.format('c.city')} = {_CANONICAL.format('r.city')}) "
    "SELECT CASE grouping(zone, state, canonical_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'zone' ELSE 'all' END "
    "AS level, zone, state, canonical_city AS city, count(*) AS responses, count(*) FILTER (WHERE depression = 1) AS depressed, "
    "(count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS rate FROM m GROUP BY ROLLUP (zone, state, canonical_city)"
)

ANSWER_DEPRESSION_RATES_SQL = _with_clean(
    ", c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS responses, count(*) FILTER (WHERE depression = 1) AS depressed "
        f"FROM clean GROUP BY {c}"
        for c in ("gender", "profession", "dietary_habits", "suicidal_thoughts", "family_history")
    ) + ") SELECT column_name, value, responses, depressed, depressed::DOUBLE / responses AS rate, "
    "(depressed::DOUBLE / responses) / nullif(sum(depressed) OVER (PARTITION BY column_name)::DOUBLE / "
    "sum(responses) OVER (PARTITION BY column_name), 0) AS lift FROM c"
)

CAMPUS_REJECTION_TREND_SQL = (
    f"WITH r AS (SELECT batch_id, date_trunc('month', CAST(received_at AT TIME ZONE 'UTC' AS DATE))::DATE AS month, "
    f"CASE WHEN NOT coalesce({COMPLETE}, false) THEN 'missing' WHEN ({HOURS}) IS NULL THEN 'unreadable_sleep' "
    f"WHEN NOT coalesce({VALID_SLEEP}, false) THEN 'sleep_out_of_range' END AS reason FROM survey_responses), "
    f"g AS (SELECT b.campus_code, r.month, r.reason, count(*) AS rows FROM r JOIN survey_batches b ON r.batch_id = b.batch_id "
    f"GROUP BY 1, 2, 3) SELECT campus_code, month, reason, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY campus_code, month) "
    f"AS share FROM g QUALIFY reason IS NOT NULL"
)

DEPRESSION_BY_WORK_STUDY_HOURS_SQL = _with_clean(
    f"SELECT CAST(floor(work_study_hours) AS INTEGER) AS hours, count(*) AS responses, "
    f"count(*) FILTER (WHERE depression = 1) AS depressed, (count(*) FILTER (WHERE depression = 1))::DOUBLE / count(*) AS rate, "
    f"avg({STRESS}) AS avg_stress_index FROM clean GROUP BY 1"
)

# Query name -> reference SQL.
REFERENCE = {
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "coerce_sleep_numeric": COERCE_SLEEP_NUMERIC_SQL,
    "sleep_range_filter": SLEEP_RANGE_FILTER_SQL,
    "stress_index": STRESS_INDEX_SQL,
    "sleep_category": SLEEP_CATEGORY_SQL,
    "age_group": AGE_GROUP_SQL,
    "features_on_clean": FEATURES_ON_CLEAN_SQL,
    "high_risk_cohort": HIGH_RISK_COHORT_SQL,
    "risk_rule_funnel": RISK_RULE_FUNNEL_SQL,
    "depression_by_age_profession": DEPRESSION_BY_AGE_PROFESSION_SQL,
    "cgpa_by_sleep": CGPA_BY_SLEEP_SQL,
    "depression_by_city_degree": DEPRESSION_BY_CITY_DEGREE_SQL,
    "stress_by_age_gender": STRESS_BY_AGE_GENDER_SQL,
    "performance_by_sleep": PERFORMANCE_BY_SLEEP_SQL,
    "sleep_depression_crosstab": SLEEP_DEPRESSION_CROSSTAB_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "target_correlations": TARGET_CORRELATIONS_SQL,
    "top_correlations": TOP_CORRELATIONS_SQL,
    "correlation_by_gender": CORRELATION_BY_GENDER_SQL,
    "depression_rollup_city_degree": DEPRESSION_ROLLUP_CITY_DEGREE_SQL,
    "degree_level_stats": DEGREE_LEVEL_STATS_SQL,
    "monthly_depression_trend": MONTHLY_DEPRESSION_TREND_SQL,
    "high_risk_by_city_month": HIGH_RISK_BY_CITY_MONTH_SQL,
    "dedupe_exact_rows": DEDUPE_EXACT_ROWS_SQL,
    "latest_response_per_student": LATEST_RESPONSE_PER_STUDENT_SQL,
    "student_first_last_change": STUDENT_FIRST_LAST_CHANGE_SQL,
    "campus_wellbeing_summary": CAMPUS_WELLBEING_SUMMARY_SQL,
    "batch_file_validation": BATCH_FILE_VALIDATION_SQL,
    "timestamp_anomalies": TIMESTAMP_ANOMALIES_SQL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
    "ingest_clean_job": CLEAN_RESPONSES_SQL,
    "parquet_sink_roundtrip": RAW_ROWS_SQL,
    "csv_ingest_with_schema": RAW_ROWS_SQL,
    "partitioned_feature_sink": PARTITIONED_FEATURE_SINK_SQL,
    "incremental_batch_ingest": INCREMENTAL_BATCH_INGEST_SQL,
    "text_variant_report": TEXT_VARIANT_REPORT_SQL,
    "zone_depression_by_normalized_city": ZONE_DEPRESSION_BY_NORMALIZED_CITY_SQL,
    "answer_depression_rates": ANSWER_DEPRESSION_RATES_SQL,
    "campus_rejection_trend": CAMPUS_REJECTION_TREND_SQL,
    "depression_by_work_study_hours": DEPRESSION_BY_WORK_STUDY_HOURS_SQL,
}
