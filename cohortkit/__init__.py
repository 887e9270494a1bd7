"""cohortkit: questionnaire analytics on Spark DataFrames.

Cleaning, feature derivation, profiling, grouped statistics, correlations,
cohort rules, sketches, models and streaming ingest for student wellbeing
questionnaires, each written as composable DataFrame functions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
