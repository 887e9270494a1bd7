"""Ready-made questionnaire queries: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is the folder holding the Parquet tables (``survey_responses``,
``survey_batches``, ``response_corrections``, ``city_regions``,
``degree_levels``). Every query reads whole tables.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import utc_day_number, utc_month
from cohortkit.functions.text import canonical
from cohortkit.operators import cleaning, dedupe, joins, quality, sketches, stats
from cohortkit.plans import jobs
from cohortkit.plans import wellbeing as wb
from cohortkit.runtime import new_output_root
from cohortkit.sources import table_path, write_table

# ---------------------------------------------------------------- row-level steps


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with every required answer present (no NULL, no NaN); columns unchanged."""
    return wb.read_responses(spark, root).where(wb.answers_complete())


def coerce_sleep_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its sleep text read as a number (NULL when unreadable)."""
    return wb.read_responses(spark, root).select(
        "response_id", "batch_id", "sleep_duration", wb.sleep_hours().alias("sleep_hours")
    )


def sleep_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose sleep hours lie in (0, 24], sleep_duration as the number."""
    raw = wb.read_responses(spark, root)
    return raw.where(wb.sleep_valid()).withColumn("sleep_duration", wb.sleep_hours())


def stress_index(spark: SparkSession, root: str) -> DataFrame:
    """Stress index of every raw row (no cleaning)."""
    return wb.read_responses(spark, root).select("response_id", "batch_id", wb.stress_index().alias("stress_index"))


def sleep_category(spark: SparkSession, root: str) -> DataFrame:
    """Sleep hours and their Low / Normal / High label for every raw row."""
    return (
        wb.read_responses(spark, root)
        .select("response_id", "batch_id", wb.sleep_hours().alias("sleep_hours"))
        .withColumn("sleep_category", wb.sleep_category(F.col("sleep_hours")))
    )


def age_group(spark: SparkSession, root: str) -> DataFrame:
    """Age and its band for every raw row."""
    return wb.read_responses(spark, root).select("response_id", "batch_id", "age", wb.age_group().alias("age_group"))


def clean_responses(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of the raw table, sleep_duration as double."""
    return wb.clean(wb.read_responses(spark, root))


def features_on_clean(spark: SparkSession, root: str) -> DataFrame:
    """Stress index, sleep category and age group of every clean row."""
    return wb.with_features(clean_responses(spark, root)).select(
        "response_id", "batch_id", "stress_index", "sleep_category", "age_group"
    )


def high_risk_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows meeting all four high-risk thresholds, with their stress index."""
    clean = clean_responses(spark, root).withColumn("stress_index", wb.stress_index())
    return cleaning.select_cohort(clean, wb.risk_rules())


def risk_rule_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows passing the high-risk rules 1..i for each step i, in one pass."""
    clean = clean_responses(spark, root).withColumn("stress_index", wb.stress_index())
    return cleaning.rule_funnel(clean, wb.risk_rules())


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every non-clean raw row with the first rule it fails and its raw sleep text."""
    raw = wb.read_responses(spark, root)
    hours = wb.sleep_hours()
    reason = cleaning.first_failing_rule(
        [
            ("missing", wb.answers_complete()),
            ("unreadable_sleep", hours.isNotNull()),
            ("sleep_out_of_range", wb.sleep_valid(hours)),
        ]
    )
    return (
        raw.select("response_id", "batch_id", reason.alias("reason"), F.col("sleep_duration").alias("raw_sleep"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- feature steps


# ---------------------------------------------------------------- profiles


# ---------------------------------------------------------------- grouped reports


def _clean_features(spark: SparkSession, root: str) -> DataFrame:
    return wb.with_features(clean_responses(spark, root))


def depression_by_age_profession(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_mean_sd(
        _clean_features(spark, root), ["age_group", "profession"], [("depression", "avg_depression", "stddev_depression")]
    )


def cgpa_by_sleep(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_mean_sd(_clean_features(spark, root), ["sleep_category"], [("cgpa", "avg_cgpa", "stddev_cgpa")])


def depression_by_city_degree(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_mean_sd(
        clean_responses(spark, root), ["city", "degree"], [("depression", "avg_depression", "stddev_depression")]
    )


def stress_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_mean_sd(
        _clean_features(spark, root), ["age_group", "gender"], [("stress_index", "avg_stress_index", "stddev_stress_index")]
    )


def performance_by_sleep(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_mean_sd(
        _clean_features(spark, root),
        ["sleep_category"],
        [
            ("academic_pressure", "avg_academic_pressure", None),
            ("work_pressure", "avg_work_pressure", None),
            ("cgpa", "avg_cgpa", None),
        ],
    )


def sleep_depression_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return stats.crosstab_share(
        _clean_features(spark, root), "sleep_category", F.col("depression"), "not_depressed", "depressed"
    )


def depression_rollup_city_degree(spark: SparkSession, root: str) -> DataFrame:
    return stats.rollup_rates(
        clean_responses(spark, root), ["city", "degree"], F.col("depression"), ["city_degree", "city", "all"]
    )


def monthly_depression_trend(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean_features(spark, root)
    day = utc_day_number(F.col("submitted_at"))
    start = F.unix_date(F.lit(wb.PERIOD_START).cast("date"))
    end = F.unix_date(F.lit(wb.PERIOD_END).cast("date"))
    in_period = clean.where(day.between(start, end))
    return in_period.groupBy(utc_month(F.col("submitted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("depression") == 1).alias("_depressed"),
        F.avg("stress_index").alias("avg_stress_index"),
    ).select("month", "responses", (F.col("_depressed") / F.col("responses")).alias("rate"), "avg_stress_index")


def high_risk_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_responses(spark, root).withColumn("stress_index", wb.stress_index())
    return (
        clean.where(F.col("submitted_at").isNotNull())
        .groupBy("city", utc_month(F.col("submitted_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("responses"), F.count_if(wb.high_risk()).alias("high_risk"))
        .withColumn("share", F.col("high_risk") / F.col("responses"))
    )


# ---------------------------------------------------------------- correlations


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of the six measures (upper triangle with diagonal) in one aggregate."""
    return stats.correlation_matrix(clean_responses(spark, root), wb.MEASURES)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.target_correlations(clean_responses(spark, root), wb.TARGET, wb.MEASURES)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_by_magnitude(target_correlations(spark, root), k=5)


def correlation_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(clean_responses(spark, root), wb.MEASURES, by=["gender"])


# ---------------------------------------------------------------- duplicates and per-student picks


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct raw row; re-sent rows differ in batch and arrival, so they stay."""
    return dedupe.drop_exact_duplicates(wb.read_responses(spark, root))


def latest_response_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Each student's most recent clean answer: latest submission, then larger id, then earliest arrival."""
    clean = clean_responses(spark, root).where(F.col("submitted_at").isNotNull())
    return dedupe.pick_per_key(
        clean,
        ["student_id"],
        [F.col("submitted_at"), F.col("response_id"), -F.unix_micros("received_at")],
    )


def student_first_last_change(spark: SparkSession, root: str) -> DataFrame:
    """For students with two or more answers: first and last depression label and stress change."""
    clean = (
        clean_responses(spark, root)
        .where(F.col("submitted_at").isNotNull())
        .withColumn("stress_index", wb.stress_index())
    )
    picked = dedupe.first_and_last(
        clean, "student_id", ["submitted_at", "response_id"], ["depression", "stress_index"], "response_id"
    ).where(F.col("answers") >= 2)
    gap = F.unix_micros("last.submitted_at") - F.unix_micros("first.submitted_at")
    return picked.select(
        "student_id",
        "answers",
        F.col("first.depression").alias("depression_first"),
        F.col("last.depression").alias("depression_last"),
        (F.col("last.stress_index") - F.col("first.stress_index")).alias("stress_change"),
        F.floor(gap / F.lit(86_400_000_000)).cast("int").alias("days_between"),
    )


# ---------------------------------------------------------------- uploads and data quality


def campus_wellbeing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per campus: rows received, clean rows, depression rate among clean rows, high-risk count.

    Rows are summed per upload first, so the join with the upload table is
    between two tables of one row per upload.
    """
    raw = wb.read_responses(spark, root)
    flagged = raw.select("batch_id", wb.is_clean().alias("_clean"), wb.sleep_hours().alias("sleep_duration"), *[
        c for c in ("depression", "academic_pressure", "work_pressure", "financial_stress", "study_satisfaction")
    ])
    risky = F.col("_clean") & cleaning.all_rules(
        [("stress_index", wb.stress_index() > 0.7)] + wb.risk_rules()[1:]
    )
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("_clean")).alias("clean"),
        F.count_if(F.col("_clean") & (F.col("depression") == 1)).alias("depressed"),
        F.count_if(risky).alias("high_risk"),
    )
    batches = wb.read_batches(spark, root).where(F.col("status") != "retry").select("batch_id", "campus_code")
    return (
        per_batch.join(batches, "batch_id")
        .groupBy("campus_code")
        .agg(
            F.sum("received").alias("received"),
            F.sum("clean").alias("clean"),
            F.sum("depressed").alias("_depressed"),
            F.sum("high_risk").alias("high_risk"),
        )
        .select(
            "campus_code",
            "received",
            "clean",
            F.try_divide(F.col("_depressed"), F.col("clean")).cast("double").alias("depression_rate"),
            "high_risk",
        )
    )


def batch_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: rows received against declared, repeats inside the file, re-sent files."""
    return quality.validate_batches(wb.read_batches(spark, root), wb.read_responses(spark, root))


def timestamp_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose submission time is missing, outside the survey period or after arrival."""
    raw = wb.read_responses(spark, root)
    sub = F.unix_micros("submitted_at")
    anomaly = quality.first_anomaly(
        [
            ("missing", F.col("submitted_at").isNull()),
            ("before_period", sub < wb.period_start_micros()),
            ("after_period", sub >= wb.period_end_micros()),
            ("after_arrival", F.col("submitted_at") > F.col("received_at")),
        ]
    )
    return raw.select("response_id", "batch_id", "submitted_at", "received_at", anomaly.alias("anomaly")).where(
        F.col("anomaly").isNotNull()
    )


def text_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored gender, city and degree answers with their canonical form and variant count."""
    return quality.text_variants(wb.read_responses(spark, root), ["gender", "city", "degree"])


# ---------------------------------------------------------------- lookups


def zone_depression_by_normalized_city(spark: SparkSession, root: str) -> DataFrame:
    """Depression by zone, state and matched canonical city, with subtotals.

    Clean rows are first reduced to one row per stored city answer; matching
    to the canonical list and the rollup then run on that small table.
    """
    per_answer = clean_responses(spark, root).groupBy("city").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("depression") == 1).alias("depressed")
    )
    regions = wb.read_city_regions(spark, root).select(
        canonical(F.col("city")).alias("_key"),
        F.col("city").alias("canonical_city"),
        "state",
        "zone",
    )
    matched = per_answer.withColumn("_key", canonical(F.col("city"))).join(
        joins.broadcast_if_small(regions), "_key", "left"
    )
    rolled = matched.rollup("zone", "state", "canonical_city").agg(
        F.sum("responses").alias("responses"),
        F.sum("depressed").alias("depressed"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").when(F.col("_gid") == 3, "zone").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "zone",
        "state",
        F.col("canonical_city").alias("city"),
        F.col("responses").cast("bigint").alias("responses"),
        F.col("depressed").cast("bigint").alias("depressed"),
        (F.col("depressed") / F.col("responses")).alias("rate"),
    )


def degree_level_stats(spark: SparkSession, root: str) -> DataFrame:
    """Depression rate and mean stress index by programme level and field.

    Clean rows are summed per stored degree first; the lookup join runs on
    that table of one row per degree answer.
    """
    per_degree = (
        clean_responses(spark, root)
        .withColumn("stress_index", wb.stress_index())
        .groupBy("degree")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("depression") == 1).alias("depressed"),
            F.sum("stress_index").alias("stress_sum"),
        )
    )
    levels = joins.broadcast_if_small(wb.read_degree_levels(spark, root).select("degree", "level", "field"))
    return (
        per_degree.join(levels, "degree", "left")
        .groupBy("level", "field")
        .agg(F.sum("responses").alias("responses"), F.sum("depressed").alias("_d"), F.sum("stress_sum").alias("_s"))
        .select(
            "level",
            "field",
            F.col("responses").cast("bigint").alias("responses"),
            (F.col("_d") / F.col("responses")).alias("rate"),
            (F.col("_s") / F.col("responses")).alias("avg_stress_index"),
        )
    )


# ---------------------------------------------------------------- corrections


# ---------------------------------------------------------------- sketches


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL values per raw column, estimated (exact for small counts)."""
    return sketches.approx_distinct(wb.read_responses(spark, root))


def approx_top_values(spark: SparkSession, root: str) -> DataFrame:
    """Heavy hitters of every raw text column, NULL excluded."""
    raw = wb.read_responses(spark, root)
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return sketches.heavy_hitters(raw, text, k=5)


def approx_quantiles_by_sleep(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of grade average and stress index per sleep category."""
    def quartiles(prefix: str) -> list[tuple[float, str]]:
        return [(0.25, f"{prefix}_q1"), (0.5, f"{prefix}_median"), (0.75, f"{prefix}_q3")]

    return sketches.grouped_quantiles(
        _clean_features(spark, root), ["sleep_category"], [("cgpa", quartiles("cgpa")), ("stress_index", quartiles("stress"))]
    )


def approx_median_stress_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Exact clean-row count and approximate median stress index per stored city."""
    clean = clean_responses(spark, root).withColumn("stress_index", wb.stress_index())
    return clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("stress_index", 0.5, 10_000).alias("median_stress"),
    )


# ---------------------------------------------------------------- jobs that write tables
#
# These run a stage or a side job into a fresh folder under the session's
# shared checkpoint folder and return what they wrote, read back.


def _raw_declared(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(wb.RESPONSES_SCHEMA).parquet(table_path(root, wb.RESPONSES))


def ingest_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest stage: the processed table it writes, read back."""
    out = new_output_root(spark, "ingest")
    return spark.read.parquet(jobs.ingest_clean_job(spark, _raw_declared(spark, root), out))


def feature_engineering_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature stage on a freshly ingested processed table: the feature table, read back."""
    out = new_output_root(spark, "features")
    processed = jobs.ingest_clean_job(spark, _raw_declared(spark, root), out, profile=False)
    return spark.read.parquet(jobs.feature_engineering_job(spark, processed, out))


def analysis_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Report stage on a freshly built feature table: rows of each of the eight written reports."""
    out = new_output_root(spark, "reports")
    processed = jobs.ingest_clean_job(spark, _raw_declared(spark, root), out, profile=False)
    feature_path = jobs.feature_engineering_job(spark, processed, out)
    return jobs.analysis_reports_job(spark, feature_path, out)


def wellbeing_end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    """All three stages from raw responses to the ten written outputs, with their row counts."""
    return jobs.run_pipeline(spark, root, new_output_root(spark, "pipeline"))


def parquet_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The raw table written twice in replace mode as Snappy Parquet, then read back."""
    raw = wb.read_responses(spark, root)
    path = new_output_root(spark, "roundtrip")
    write_table(raw, path)
    write_table(raw, path)
    return spark.read.parquet(path)


def partitioned_feature_sink(spark: SparkSession, root: str) -> DataFrame:
    """Feature table written with one folder per (city, age group); rows per partition, read back.

    Partition values are read back as text with the declared schema. Spark
    stores an empty partition value as its default-partition marker and
    reads it as NULL; clean rows never have a NULL city, so NULL maps back to ''.
    """
    table = jobs.features_for_sink(spark, root)
    path = new_output_root(spark, "partitioned")
    jobs.partitioned_sink(table, path, ["city", "age_group"], spread_by="response_id")
    back = jobs.read_partitioned(spark, path, table.schema)
    return back.groupBy(F.coalesce(F.col("city"), F.lit("")).alias("city"), "age_group").agg(
        F.count(F.lit(1)).alias("rows")
    )


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with their first failing rule, written beside the clean rows; read back."""
    raw = wb.read_responses(spark, root)
    quarantine, _ = jobs.quarantine_job(spark, raw, quarantine_reasons(spark, root), new_output_root(spark, "quarantine"))
    return spark.read.parquet(quarantine)


def timestamp_anomaly_table(spark: SparkSession, root: str) -> DataFrame:
    """Timestamp anomalies written to a side table, read back."""
    path = write_table(timestamp_anomalies(spark, root), new_output_root(spark, "timestamp_anomalies"))
    return spark.read.parquet(path)


def batch_validation_table(spark: SparkSession, root: str) -> DataFrame:
    """Upload validation written as a table, plus the failing uploads as a report; the table read back."""
    out = new_output_root(spark, "batch_validation")
    path = write_table(batch_file_validation(spark, root), f"{out}/validation")
    write_table(spark.read.parquet(path).where(~F.col("count_ok")), f"{out}/count_mismatches")
    return spark.read.parquet(path)


def incremental_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Uploads loaded in two rounds (those finished by the median upload time, then the rest).

    The second round skips the uploads in the ledger and the responses
    already loaded; the final table is the same as loading every upload
    one at a time.
    """
    raw = wb.read_responses(spark, root)
    batches = wb.read_batches(spark, root)
    table_root = new_output_root(spark, "incremental")
    cut = batches.agg(F.percentile_approx("uploaded_at", 0.5)).collect()[0][0]
    jobs.incremental_ingest(spark, raw, batches, table_root, until=cut)
    jobs.incremental_ingest(spark, raw, batches, table_root)
    return jobs.loaded_table(spark, table_root).select(*wb.COLUMNS)


# ---------------------------------------------------------------- models

CLASSIFIER_NUMERIC = [
    "age", "academic_pressure", "work_pressure", "cgpa", "study_satisfaction", "job_satisfaction",
    "sleep_duration", "work_study_hours", "financial_stress",
]
# City and degree are left out: spread over hundreds of free-text spellings
# they carry little signal and make the model overfit small training sets.
CLASSIFIER_TEXT = ["gender", "profession", "dietary_habits", "suicidal_thoughts", "family_history"]
CLASSIFIER_COLUMNS = ["response_id", "batch_id", "received_at", "depression", *CLASSIFIER_NUMERIC, *CLASSIFIER_TEXT]
SEGMENT_FEATURES = ["academic_pressure", "work_pressure", "financial_stress", "sleep_duration", "cgpa"]


def first_clean_copies(raw: DataFrame, columns: list[str] = wb.COLUMNS) -> DataFrame:
    """One clean row per response, the copy that arrived first (then the smaller upload id), with the given columns."""
    clean = wb.clean(raw).select(*columns)
    return dedupe.pick_per_key(clean, ["response_id"], [F.col("received_at"), F.col("batch_id")], largest=False)


def classifier_answers(responses: DataFrame, *others: str) -> DataFrame:
    """The answers that the classifier sees, text without case and outer spaces, with the id, the label and ``others``."""
    text = [F.lower(F.trim(F.col(c))).alias(c) for c in CLASSIFIER_TEXT]
    return responses.select("response_id", "depression", *others, *CLASSIFIER_NUMERIC, *text)


# k-means holds each point as an object of some 400 bytes, so a task gets so many however large the table's files are.
POINTS_PER_TASK = 250_000


# ---------------------------------------------------------------- further reports

RATE_ANSWERS = ["gender", "profession", "dietary_habits", "suicidal_thoughts", "family_history"]


def answer_depression_rates(spark: SparkSession, root: str) -> DataFrame:
    """Depression rate per value of each categorical answer, and its lift over the overall rate.

    One scan: answers are unpivoted and counted per (answer, value), then a
    window over those few rows per answer gives the overall rate.
    """
    clean = clean_responses(spark, root)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RATE_ANSWERS]
    counts = (
        clean.select(F.col("depression"), F.inline(F.array(*entries)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("responses"), F.count_if(F.col("depression") == 1).alias("depressed"))
    )
    per_answer = Window.partitionBy("column_name")
    overall = F.sum("depressed").over(per_answer) / F.sum("responses").over(per_answer)
    rate = F.col("depressed") / F.col("responses")
    return counts.select(
        "column_name", "value", "responses", "depressed", rate.alias("rate"), F.try_divide(rate, overall).alias("lift")
    )


def campus_rejection_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per campus, UTC arrival month and first failing rule, with the share of the month's rows.

    Rows are reduced per (upload, month, reason) before the join with the
    upload table, so the join runs on small pre-aggregates.
    """
    raw = wb.read_responses(spark, root)
    hours = wb.sleep_hours()
    reason = cleaning.first_failing_rule(
        [
            ("missing", wb.answers_complete()),
            ("unreadable_sleep", hours.isNotNull()),
            ("sleep_out_of_range", wb.sleep_valid(hours)),
        ]
    )
    per_batch = raw.groupBy("batch_id", utc_month(F.col("received_at")).alias("month"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    batches = wb.read_batches(spark, root).select("batch_id", "campus_code")
    per_campus = (
        per_batch.join(batches, "batch_id")
        .groupBy("campus_code", "month", "reason")
        .agg(F.sum("rows").alias("rows"))
    )
    month_total = F.sum("rows").over(Window.partitionBy("campus_code", "month"))
    return per_campus.select(
        "campus_code",
        "month",
        "reason",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / month_total).alias("share"),
    ).where(F.col("reason").isNotNull())


def depression_by_work_study_hours(spark: SparkSession, root: str) -> DataFrame:
    """Depression rate of clean rows per whole hour of daily work or study (hours rounded down)."""
    clean = clean_responses(spark, root)
    return clean.groupBy(F.floor("work_study_hours").cast("int").alias("hours")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("depression") == 1).alias("depressed"),
        (F.count_if(F.col("depression") == 1) / F.count(F.lit(1))).alias("rate"),
        F.avg(wb.stress_index()).alias("avg_stress_index"),
    )
