"""Reference SQL (DuckDB dialect) of the queries in ``findings``, over the raw tables as views."""

from __future__ import annotations

from cohortkit.plans.findings import TRAITS
from cohortkit.plans.reference_sql import AGE_GROUP, CLEAN, SLEEP_CATEGORY

_TRAITS = ", ".join(TRAITS)
_GIVEN = " + ".join(f"CAST({t} IS NOT NULL AS INTEGER)" for t in TRAITS)
_BROADER = " AND ".join(f"(b.{t} IS NULL OR b.{t} = g.{t})" for t in TRAITS)

VULNERABLE_GROUPS_SQL = f"""
WITH clean AS ({CLEAN}),
traits AS (SELECT *, {SLEEP_CATEGORY} AS sleep_category, {AGE_GROUP} AS age_group FROM clean),
groups AS (
  SELECT {_TRAITS}, {_GIVEN} AS given, count(*) AS responses, avg(CAST(depression = 1 AS INTEGER)) AS rate
  FROM traits GROUP BY CUBE ({_TRAITS}) HAVING {_GIVEN} <= 3
),
candidates AS (
  SELECT g.* FROM groups g, (SELECT rate AS p FROM groups WHERE given = 0)
  WHERE g.given > 0 AND g.rate > p + 4 * sqrt(p * (1 - p) / g.responses)
)
SELECT {_TRAITS}, responses, rate FROM candidates g
WHERE NOT EXISTS (
  SELECT 1 FROM groups b WHERE b.given < g.given AND {_BROADER} AND g.rate <= b.rate + 4 * sqrt(b.rate * (1 - b.rate) / g.responses)
)
"""

COMMENT_WORDS_BY_DEPRESSION_SQL = f"""
WITH clean AS ({CLEAN}),
commented AS (SELECT notes, CAST(depression = 1 AS INTEGER) AS d FROM clean WHERE notes IS NOT NULL),
total AS (SELECT count(*) AS n, sum(d) AS d FROM commented),
words AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(notes)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word, d FROM commented
)
SELECT word, count(*) AS responses, avg(w.d) AS rate, (any_value(t.d) - sum(w.d)) / nullif(any_value(t.n) - count(*), 0) AS other_rate
FROM words w, total t GROUP BY word
"""

# Query name -> reference SQL.
REFERENCE = {
    "vulnerable_groups": VULNERABLE_GROUPS_SQL,
    "comment_words_by_depression": COMMENT_WORDS_BY_DEPRESSION_SQL,
}
