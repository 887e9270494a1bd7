"""Tables that leave the data team: the anonymised release, outreach lists per campus, a fair comparison of cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import canonical
from cohortkit.operators import dedupe, joins, privacy, stats
from cohortkit.plans import jobs, queries
from cohortkit.plans import wellbeing as wb
from cohortkit.runtime import new_output_root
from cohortkit.sources import write_table

TRAITS = ["age_group", "gender", "city", "degree"]
RELEASED_ANSWERS = ["academic_pressure", "work_pressure", "financial_stress", "sleep_duration", "cgpa", "depression"]


def anonymized_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean answers without identifiers, in groups of personal traits that at least five students share; read back.

    One row per response. Where a combination of traits is rarer, the city is
    blanked; where that is not enough, the response is withheld.
    """
    clean = wb.clean(wb.read_responses(spark, root)).withColumn("age_group", wb.age_group())
    rows = clean.select("response_id", "received_at", "batch_id", "student_id", *TRAITS, *RELEASED_ANSWERS)
    single = dedupe.pick_per_key(rows, ["response_id"], [F.col("received_at"), F.col("batch_id")], largest=False)
    out = new_output_root(spark, "release")
    # The release goes to a folder of its own: the table it is made from names the students.
    source = write_table(single.select("student_id", *TRAITS, *RELEASED_ANSWERS), f"{out}/internal")
    release = privacy.release_in_groups(spark.read.parquet(source), "student_id", TRAITS, blank=["city"], least=5)
    return spark.read.parquet(write_table(release, f"{out}/release"))


def outreach_students(spark: SparkSession, root: str) -> DataFrame:
    """Students whose latest clean answer, corrections included, is high risk, with the campus that sent it."""
    clean = wb.clean(queries.corrected_responses(spark, root)).where(F.col("submitted_at").isNotNull())
    answers = clean.select(
        "student_id", "batch_id", "response_id", "submitted_at", wb.stress_index().alias("stress_index"),
        "sleep_duration", "study_satisfaction", "financial_stress",
    )
    latest = dedupe.pick_per_key(answers, ["student_id"], [F.col("submitted_at"), F.col("response_id")])
    campuses = joins.broadcast_if_small(wb.read_batches(spark, root).select("batch_id", "campus_code"))
    return (
        latest.where(wb.high_risk())
        .join(campuses, "batch_id", "left")
        .select(
            "student_id", "campus_code", "response_id", "submitted_at", "stress_index",
            "sleep_duration", "study_satisfaction", "financial_stress",
        )
    )


def campus_outreach_lists(spark: SparkSession, root: str) -> DataFrame:
    """The outreach lists, one folder per campus so that each can be handed over alone; all of them read back."""
    students = spark.read.parquet(write_table(outreach_students(spark, root), new_output_root(spark, "outreach_students")))
    lists = jobs.partitioned_sink(students, new_output_root(spark, "outreach_lists"), ["campus_code"], spread_by="student_id")
    return jobs.read_partitioned(spark, lists, students.schema).select(*students.columns)


def standardized_city_depression(spark: SparkSession, root: str) -> DataFrame:
    """Depression rate per canonical city, as it is and with all cities' mix of age groups and genders.

    Clean rows are counted per stored city answer and stratum first; matching the
    spellings and the standardisation work on these counts.
    """
    gender = F.lower(F.trim("gender")).alias("gender")
    counts = (
        wb.clean(wb.read_responses(spark, root))
        .groupBy("city", wb.age_group().alias("age_group"), gender)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("depression") == 1).alias("depressed"))
    )
    regions = wb.read_city_regions(spark, root).select(canonical(F.col("city")).alias("_key"), F.col("city").alias("_name"))
    stratum = ["age_group", "gender"]
    matched = (
        counts.withColumn("_key", canonical(F.col("city")))
        .join(joins.broadcast_if_small(regions), "_key")
        .groupBy(F.col("_name").alias("city"), *stratum)
        .agg(F.sum("rows").alias("rows"), F.sum("depressed").alias("depressed"))
    )
    return stats.standardized_rates(matched, "city", stratum, "rows", "depressed")
