"""Reference SQL (DuckDB dialect) of the queries in ``releases`` and ``summaries``, over the raw tables as views."""

from __future__ import annotations

from cohortkit.plans.history_sql import RESPONSE_VERSION_HISTORY_SQL
from cohortkit.plans.reference_sql import AGE_GROUP, CLEAN, COMPLETE, HIGH_RISK, HOURS, STRESS, VALID_SLEEP

_ANSWERS = "academic_pressure, work_pressure, financial_stress, sleep_duration, cgpa, depression"

ANONYMIZED_RELEASE_SQL = f"""
WITH clean AS ({CLEAN}),
one AS (SELECT *, {AGE_GROUP} AS age_group FROM clean QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at, batch_id) = 1),
full_groups AS (SELECT age_group, gender, city, degree FROM one GROUP BY ALL HAVING count(DISTINCT student_id) >= 5),
rest AS (SELECT * FROM one ANTI JOIN full_groups USING (age_group, gender, city, degree)),
coarse AS (SELECT age_group, gender, degree FROM rest GROUP BY ALL HAVING count(DISTINCT student_id) >= 5)
SELECT age_group, gender, city, degree, {_ANSWERS} FROM one SEMI JOIN full_groups USING (age_group, gender, city, degree)
UNION ALL
SELECT age_group, gender, NULL, degree, {_ANSWERS} FROM rest SEMI JOIN coarse USING (age_group, gender, degree)
"""

CAMPUS_OUTREACH_LISTS_SQL = f"""
WITH corrected AS (SELECT * FROM ({RESPONSE_VERSION_HISTORY_SQL}) WHERE valid_to IS NULL),
clean AS (SELECT * REPLACE ({HOURS} AS sleep_duration) FROM corrected WHERE {COMPLETE} AND {VALID_SLEEP} AND submitted_at IS NOT NULL),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, response_id DESC) = 1)
SELECT student_id, campus_code, response_id, submitted_at, {STRESS} AS stress_index, sleep_duration, study_satisfaction, financial_stress
FROM latest LEFT JOIN survey_batches USING (batch_id) WHERE {HIGH_RISK}
"""

STANDARDIZED_CITY_DEPRESSION_SQL = f"""
WITH clean AS ({CLEAN}),
m AS (
  SELECT r.city, {AGE_GROUP} AS age_group, lower(trim(gender)) AS gender, CAST(depression = 1 AS INTEGER) AS d
  FROM clean c JOIN city_regions r ON lower(trim(nfc_normalize(c.city))) = lower(trim(nfc_normalize(r.city)))
),
weights AS (SELECT age_group, gender, count(*) AS w FROM m GROUP BY ALL),
strata AS (SELECT city, age_group, gender, avg(d) AS rate FROM m GROUP BY ALL),
fair AS (SELECT city, sum(w * rate) / sum(w) AS standardized_rate FROM strata JOIN weights USING (age_group, gender) GROUP BY city)
SELECT city, count(*) AS responses, avg(d) AS crude_rate, any_value(standardized_rate) AS standardized_rate
FROM m JOIN fair USING (city) GROUP BY city
"""

INCREMENTAL_CITY_DEGREE_REPORT_SQL = f"""
WITH clean AS ({CLEAN}),
first AS (
  SELECT c.*, b.uploaded_at FROM clean c JOIN survey_batches b USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY uploaded_at, batch_id) = 1
),
steps AS (SELECT DISTINCT uploaded_at, batch_id, city, degree FROM first)
SELECT s.batch_id, s.city, s.degree, count(*) FILTER (WHERE f.batch_id = s.batch_id) AS added, count(*) AS responses,
  avg(f.depression) AS avg_depression, stddev_samp(f.depression) AS stddev_depression
FROM steps s JOIN first f ON f.city = s.city AND f.degree = s.degree AND (f.uploaded_at, f.batch_id) <= (s.uploaded_at, s.batch_id)
GROUP BY 1, 2, 3
"""

# Exact counts, which the estimates are compared with.
STUDENTS_REACHED_EXACT_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, campus_code, student_id
  FROM survey_responses JOIN survey_batches USING (batch_id) WHERE student_id IS NOT NULL AND submitted_at IS NOT NULL
),
periods AS (
  SELECT CAST(m AS DATE) AS first_day, last_day(m) AS last_day FROM range(DATE '2024-08-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m)
  UNION ALL VALUES (DATE '2024-08-01', DATE '2025-07-31'), (DATE '2025-08-01', DATE '2026-07-31'), (DATE '2024-08-01', DATE '2026-07-31')
)
SELECT first_day, last_day, campus_code, count(DISTINCT student_id) AS students
FROM periods JOIN days ON day BETWEEN first_day AND last_day GROUP BY GROUPING SETS ((first_day, last_day, campus_code), (first_day, last_day))
"""

# Query name -> reference SQL.
REFERENCE = {
    "anonymized_release_job": ANONYMIZED_RELEASE_SQL,
    "campus_outreach_lists": CAMPUS_OUTREACH_LISTS_SQL,
    "standardized_city_depression": STANDARDIZED_CITY_DEPRESSION_SQL,
    "incremental_city_degree_report": INCREMENTAL_CITY_DEGREE_REPORT_SQL,
}
