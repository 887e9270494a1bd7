"""Reports kept current from stored summaries: city-degree figures per upload, and how many students a campus reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import utc_day_number
from cohortkit.operators import dedupe, joins, rollups
from cohortkit.plans import wellbeing as wb
from cohortkit.plans.jobs import committed, read_or_none
from cohortkit.runtime import new_output_root
from cohortkit.sources import write_table

GROUP = ["city", "degree"]


# ---------------------------------------------------------------- city-degree report, upload by upload


def update_city_degree_report(spark: SparkSession, raw: DataFrame, batches: DataFrame, report_root: str, until=None) -> int | None:
    """Add the uploads that the report lacks (finished by ``until``, if given); returns the load's number or None.

    ``report`` gets one row per upload and group that gains clean responses from
    it, with the group's count, sum and sum of squares so far. Earlier rows are
    never rewritten: the newest row of a touched group gives the figures to add
    to. Of earlier uploads only the ids of counted responses are read, so that a
    response counts once. The load's entry under ``loads`` is written last; a
    stopped load counts for nothing and is replaced by the next one.
    """
    loads = read_or_none(spark, f"{report_root}/loads")
    pending = batches.select("batch_id", "uploaded_at")
    if until is not None:
        pending = pending.where(F.col("uploaded_at") <= F.lit(until))
    load = 0
    if loads is not None:
        pending = pending.join(loads.select("batch_id"), "batch_id", "left_anti")
        load = loads.agg(F.max("load")).first()[0] + 1
    if pending.isEmpty():
        return None
    rows = wb.clean(raw).join(joins.broadcast_if_small(pending), "batch_id")
    columns = ["response_id", "uploaded_at", "batch_id", *GROUP, "depression"]
    first = dedupe.pick_per_key(rows.select(*columns), ["response_id"], [F.col("uploaded_at"), F.col("batch_id")], largest=False)
    counted = committed(spark, report_root, "counted", "loads")
    if counted is not None:
        first = first.join(counted.select("response_id"), "response_id", "left_anti")
    new = spark.read.parquet(write_table(first, f"{report_root}/counted/load={load}"))
    added = new.groupBy("uploaded_at", "batch_id", *GROUP).agg(*rollups.moments(F.col("depression")))
    figures = rollups.running_moments(added, latest_figures(spark, report_root), GROUP, ["uploaded_at", "batch_id"])
    write_table(figures, f"{report_root}/report/load={load}")
    write_table(pending.select("batch_id"), f"{report_root}/loads/load={load}")
    return load


def latest_figures(spark: SparkSession, report_root: str) -> DataFrame | None:
    """The newest row of every group in the report."""
    report = committed(spark, report_root, "report", "loads")
    return report and dedupe.pick_per_key(report.drop("load"), GROUP, [F.col("n")])


def city_degree_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The report's rows: per upload and group what it gained, and its figures from then on."""
    return committed(spark, report_root, "report", "loads").select(
        "batch_id",
        *GROUP,
        F.col("added_n").alias("added"),
        F.col("n").alias("responses"),
        rollups.mean_of().alias("avg_depression"),
        rollups.deviation_of().alias("stddev_depression"),
    )


def incremental_city_degree_report(spark: SparkSession, root: str) -> DataFrame:
    """The city-degree depression report after every upload, brought up to date in three loads.

    A load takes all uploads finished since the one before; the rows are those of
    loading every upload by itself.
    """
    raw, batches = wb.read_responses(spark, root), wb.read_batches(spark, root)
    report_root = new_output_root(spark, "city_degree_report")
    for until in batches.agg(F.percentile_approx("uploaded_at", [0.5, 0.95])).first()[0] or []:
        update_city_degree_report(spark, raw, batches, report_root, until)
    update_city_degree_report(spark, raw, batches, report_root)
    return city_degree_report(spark, report_root)


# ---------------------------------------------------------------- students reached


def write_daily_reach(spark: SparkSession, root: str, path: str) -> str:
    """Write a sketch of the different students per campus and UTC day of submission, for days of the survey period."""
    submitted = F.unix_micros("submitted_at")
    rows = wb.read_responses(spark, root).where((submitted >= wb.period_start_micros()) & (submitted < wb.period_end_micros()))
    campuses = joins.broadcast_if_small(wb.read_batches(spark, root).select("batch_id", "campus_code"))
    day = F.date_from_unix_date(utc_day_number(F.col("submitted_at"))).alias("day")
    return write_table(rollups.distinct_sketches(rows.join(campuses, "batch_id"), ["campus_code", day], "student_id"), path)


def students_reached(daily: DataFrame) -> DataFrame:
    """Different students per period and campus, and of all campuses together, from the daily sketches alone.

    Periods are the calendar months, the academic years (from 1 August) and the whole survey period.
    """
    month = F.trunc("day", "month")
    august = F.make_date(F.year(F.add_months("day", -7)), F.lit(8), F.lit(1))
    period = lambda first, last: F.struct(first.alias("first_day"), last.alias("last_day"))
    periods = F.array(
        period(month, F.last_day("day")),
        period(august, F.date_sub(F.add_months(august, 12), 1)),
        period(F.lit(wb.PERIOD_START).cast("date"), F.lit(wb.PERIOD_END).cast("date")),
    )
    # A campus's day counts for itself and for all campuses; the flag keeps a campus without a code apart from these.
    level = F.array(F.struct(F.lit(False).alias("everywhere"), "campus_code"), F.struct(F.lit(True).alias("everywhere"), F.lit(None).cast("string").alias("campus_code")))
    spread = daily.select("sketch", F.explode(periods).alias("p"), F.explode(level).alias("l")).select("sketch", "p.*", "l.*")
    merged = rollups.merged_distinct(spread, ["first_day", "last_day", "everywhere", "campus_code"])
    return merged.select("first_day", "last_day", "campus_code", F.col("estimate").cast("double").alias("students"))


def student_reach_by_period(spark: SparkSession, root: str) -> DataFrame:
    """How many different students each campus reached in every month, academic year and overall."""
    daily = write_daily_reach(spark, root, new_output_root(spark, "daily_reach"))
    return students_reached(spark.read.parquet(daily))
