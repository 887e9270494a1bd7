"""Preset for the student wellbeing questionnaire.

Names, weights, bands and thresholds of the questionnaire live here; the
operators they feed are general. Every function returns a ``DataFrame`` and
composes with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import assign_bands, parse_decimal, weighted_sum
from cohortkit.functions.expressions import DECIMAL_PATTERN
from cohortkit.operators import cleaning, features
from cohortkit.sources import read_table

RESPONSES = "survey_responses"
BATCHES = "survey_batches"
CORRECTIONS = "response_corrections"
CITY_REGIONS = "city_regions"
DEGREE_LEVELS = "degree_levels"

# Declared schema of one uploaded questionnaire row.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("academic_pressure", T.DoubleType()),
        T.StructField("work_pressure", T.DoubleType()),
        T.StructField("cgpa", T.DoubleType()),
        T.StructField("study_satisfaction", T.DoubleType()),
        T.StructField("job_satisfaction", T.DoubleType()),
        T.StructField("sleep_duration", T.StringType()),
        T.StructField("dietary_habits", T.StringType()),
        T.StructField("suicidal_thoughts", T.StringType()),
        T.StructField("work_study_hours", T.DoubleType()),
        T.StructField("financial_stress", T.DoubleType()),
        T.StructField("family_history", T.StringType()),
        T.StructField("depression", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)
COLUMNS = [f.name for f in RESPONSES_SCHEMA.fields]

# Answers that must all be present for a row to be clean: the respondent and
# every answer from gender through depression (submission time and notes may
# be missing).
REQUIRED_ANSWERS = [
    "student_id", "gender", "age", "city", "profession", "degree", "academic_pressure",
    "work_pressure", "cgpa", "study_satisfaction", "job_satisfaction", "sleep_duration",
    "dietary_habits", "suicidal_thoughts", "work_study_hours", "financial_stress",
    "family_history", "depression",
]
# Answer columns that corrections may change.
CORRECTABLE = COLUMNS[COLUMNS.index("gender"):]

# The six analysed measures, in report order.
MEASURES = ["academic_pressure", "work_pressure", "financial_stress", "sleep_duration", "depression", "cgpa"]
TARGET = "depression"
ENCODED = ["gender", "city"]

# Stress index weights; they sum to 0.99 and nothing divides by that.
STRESS_WEIGHTS = [("academic_pressure", 0.33), ("work_pressure", 0.33), ("financial_stress", 0.33)]
# Sleep hours bands: under 6 Low, 6 to 8 inclusive Normal, else High.
SLEEP_BANDS = [("Low", None, 6, "neither"), ("Normal", 6, 8)]
SLEEP_FALLBACK = "High"
# Age bands, inclusive; anything else (under 18 and NULL included) is '>30'.
AGE_BANDS = [("18-21", 18, 21), ("22-25", 22, 25), ("26-30", 26, 30)]
AGE_FALLBACK = ">30"
# Valid sleep hours: more than 0 and at most 24.
SLEEP_RANGE = (0.0, 24.0)
# Survey period, UTC dates inclusive.
PERIOD_START = "2024-08-01"
PERIOD_END = "2026-07-31"


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """The raw questionnaire table under ``root``, with its declared columns."""
    return read_table(spark, root, RESPONSES).select(*COLUMNS)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BATCHES)


def read_corrections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CORRECTIONS)


def read_city_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CITY_REGIONS)


def read_degree_levels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DEGREE_LEVELS)


def period_start_micros() -> Column:
    """First instant of the survey period (UTC midnight of its first day), in microseconds."""
    return F.unix_micros(F.timestamp_micros(F.unix_date(F.lit(PERIOD_START).cast("date")) * F.lit(86_400_000_000)))


def period_end_micros() -> Column:
    """First instant after the survey period (UTC midnight after its last day), in microseconds."""
    return (F.unix_date(F.lit(PERIOD_END).cast("date")) + 1) * F.lit(86_400_000_000)


def sleep_hours(df_or_col: Column | None = None) -> Column:
    """Sleep hours read from the typed ``sleep_duration`` text, NULL when unreadable."""
    return parse_decimal(F.col("sleep_duration") if df_or_col is None else df_or_col)


def stress_index() -> Column:
    """0.33 * academic + 0.33 * work + 0.33 * financial, left to right."""
    return weighted_sum([(F.col(c), w) for c, w in STRESS_WEIGHTS])


def sleep_category(hours: Column | None = None) -> Column:
    return assign_bands(F.col("sleep_duration") if hours is None else hours, SLEEP_BANDS, SLEEP_FALLBACK)


def age_group() -> Column:
    return assign_bands(F.col("age"), AGE_BANDS, AGE_FALLBACK)


def answers_complete(required: list[str] = REQUIRED_ANSWERS) -> Column:
    """No NULL in a required answer and no NaN in a floating one."""
    types = {f.name: f.dataType for f in RESPONSES_SCHEMA.fields}
    from cohortkit.functions import is_missing

    out = F.lit(True)
    for name in required:
        out = out & ~is_missing(F.col(name), types[name])
    return out


def sleep_valid(hours: Column | None = None) -> Column:
    """Sleep hours readable and in (0, 24]; the text pattern is tested once per row."""
    if hours is not None:
        return cleaning.in_range(hours, *SLEEP_RANGE)
    text = F.col("sleep_duration")
    value = F.trim(text).try_cast("double")
    low, high = SLEEP_RANGE
    return F.when(text.rlike(DECIMAL_PATTERN), (value > F.lit(low)) & (value <= F.lit(high))).otherwise(F.lit(False))


def is_clean(required: list[str] = REQUIRED_ANSWERS) -> Column:
    """Row predicate on the raw table: complete answers and readable sleep hours in (0, 24]."""
    return answers_complete(required) & sleep_valid()


def clean(df: DataFrame, required: list[str] = REQUIRED_ANSWERS) -> DataFrame:
    """Clean rows of a raw table, all columns in order, ``sleep_duration`` as double.

    Repeated rows stay. Running it on its own output returns the same rows.
    """
    raw = df.withColumn("sleep_duration", F.col("sleep_duration").cast("string"))
    return raw.where(is_clean(required)).withColumn("sleep_duration", sleep_hours())


def with_features(df: DataFrame) -> DataFrame:
    """Append stress index, sleep category and age group to a clean table."""
    return df.select(
        "*",
        stress_index().alias("stress_index"),
        sleep_category().alias("sleep_category"),
        age_group().alias("age_group"),
    )


def risk_rules() -> list[tuple[str, Column]]:
    """The four high-risk thresholds, all strict, in the order they are applied."""
    return [
        ("stress_index", F.col("stress_index") > 0.7),
        ("sleep", F.col("sleep_duration") < 6),
        ("study_satisfaction", F.col("study_satisfaction") < 3),
        ("financial_stress", F.col("financial_stress") > 7),
    ]


def high_risk() -> Column:
    return cleaning.all_rules(risk_rules())


def add_indicators(df: DataFrame, categories: dict[str, list[str]]) -> DataFrame:
    """Append the indicator columns of the encoded answers; names that differ only in case are numbered."""
    return features.one_hot(df, ENCODED, categories=categories, on_collision="number")


def featurize(df: DataFrame, categories: dict[str, list[str]] | None = None) -> DataFrame:
    """Feature table of a clean table: bands, stress index, scaled measures and indicators.

    Categories are looked up before scaling so the lookup does not include
    the scaling step; indicator names that differ only in case are numbered.
    """
    if categories is None:
        categories = features.fit_categories(df, ENCODED)
    derived = with_features(df)
    scaled = features.min_max_scale(derived, MEASURES)
    return add_indicators(scaled, categories)
