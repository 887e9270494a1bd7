"""Stage jobs of the wellbeing pipeline and the loaders around them.

Stages talk only through written Parquet tables:

    raw responses --ingest--> processed_data --features--> feature_engineered_data
                  --reports--> distributions/, correlations/, aggregations/, risk_analysis/

Every write replaces its folder, so rerunning a stopped stage reproduces its
outputs without duplicates; ``run_pipeline(resume=True)`` also skips stages
that already finished.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import quoted
from cohortkit.operators import cleaning, features, joins, profiling, stats
from cohortkit.plans import wellbeing as wb
from cohortkit.runtime import even_tasks
from cohortkit.sources import table_path, write_table
from cohortkit.sources.io import CSV_READ_OPTIONS

PROCESSED = "processed_data"
FEATURES = "feature_engineered_data"

# Report outputs, in the order they are written: (name, folder under the output root).
REPORTS = [
    ("depression_by_demographics", "distributions/depression_by_demographics.parquet"),
    ("academic_performance", "distributions/academic_performance.parquet"),
    ("correlation_matrix", "correlations/correlation_matrix.parquet"),
    ("depression_correlations", "correlations/depression_correlations.parquet"),
    ("city_degree_stats", "aggregations/city_degree_stats.parquet"),
    ("demographic_stress", "aggregations/demographic_stress.parquet"),
    ("sleep_performance", "aggregations/sleep_performance.parquet"),
    ("high_risk_students", "risk_analysis/high_risk_students.parquet"),
]

HIGH_RISK_COLUMNS = wb.COLUMNS + ["stress_index"]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _mark(spark: SparkSession, root: str, stage: str, source: str, run: str | None) -> None:
    """Note the run of a stage and what it read; ``run`` is null while the stage is at work."""
    marker = spark.createDataFrame([(source, run)], "source string, run string")
    marker.write.mode("overwrite").parquet(f"{root}/_stages/{stage}")


def _marker(spark: SparkSession, root: str, stage: str, source: str) -> Row | None:
    """The note of a stage, if it read ``source``."""
    try:
        marker = spark.read.schema("source string, run string").parquet(f"{root}/_stages/{stage}").first()
    except AnalysisException:
        return None
    return marker if marker and marker["source"] == source else None


def _finished_run(spark: SparkSession, root: str, stage: str, source: str) -> str | None:
    """The finished run of a stage that read ``source``, if there is one."""
    marker = _marker(spark, root, stage, source)
    return marker and marker["run"]


def _under_way(spark: SparkSession, root: str, stage: str, source: str) -> bool:
    """Whether a run of a stage on ``source`` was begun and not finished."""
    marker = _marker(spark, root, stage, source)
    return marker is not None and marker["run"] is None


def _files_read(table: DataFrame) -> str:
    """A short text that changes when files of the table are added, removed or rewritten."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    return ":".join(map(str, files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()))


def row_counts(spark: SparkSession, outputs: list[tuple[str, str]]) -> DataFrame:
    """``(output_name, rows)`` for written Parquet outputs, counted from the files."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output_name"), "rows")
        for name, path in outputs
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------- stage 1: ingest


def ingest_clean_job(
    spark: SparkSession,
    raw: DataFrame,
    output_root: str,
    profile: bool = True,
    required: list[str] = wb.REQUIRED_ANSWERS,
) -> str:
    """Clean raw questionnaire rows and write ``processed_data`` as Snappy Parquet.

    Drops rows with a missing ``required`` answer, reads the sleep text as a number, keeps
    hours in (0, 24]. Profiles are written beside it under ``profile/``: the
    missing counts (raw and clean rows) and the numeric summary of the clean
    rows are observed during the write itself, so they cost no extra scan;
    the top values are counted from the written table.
    """
    processed = os.path.join(output_root, PROCESSED)
    if not profile:
        with even_tasks(spark):
            write_table(wb.clean(raw, required), processed)
        return processed
    missing_aggs, missing_frame = profiling.missing_count_metrics(
        raw, stages={"raw": F.lit(True), "clean": wb.is_clean(required)}
    )
    raw_seen = Observation("raw_missing")
    clean = wb.clean(raw.observe(raw_seen, *missing_aggs), required)
    summary_aggs, summary_frame = profiling.numeric_summary_metrics(clean)
    clean_seen = Observation("clean_summary")
    with even_tasks(spark):
        write_table(clean.observe(clean_seen, *summary_aggs), processed)
    write_table(missing_frame(spark, raw_seen.get), os.path.join(output_root, "profile", "missing_counts"))
    write_table(summary_frame(spark, clean_seen.get), os.path.join(output_root, "profile", "numeric_summary"))
    text_columns = [f.name for f in spark.read.parquet(processed).schema.fields if f.dataType.simpleString() == "string"]
    write_table(
        profiling.top_values(spark.read.parquet(processed).select(*text_columns), k=5),
        os.path.join(output_root, "profile", "top_values"),
    )
    return processed


# ---------------------------------------------------------------- stage 2: features


def feature_engineering_job(
    spark: SparkSession, processed_path: str, output_root: str, partition_by: list[str] | None = None
) -> str:
    """Read the processed table, add derived, scaled and indicator columns, write ``feature_engineered_data``.

    Two small lookups run first (categories and bounds, one pass each); the
    feature table itself is one narrow pass with no shuffle, unless it is
    written with one folder per value of ``partition_by`` (text columns).
    """
    clean = spark.read.parquet(processed_path)
    out = os.path.join(output_root, FEATURES)
    if partition_by:
        # Indicators are most of the table and follow from the row itself, so rows get them once they are in place.
        categories = features.fit_categories(clean, wb.ENCODED)
        narrow = wb.featurize(clean, {name: [] for name in wb.ENCODED})
        partitioned_sink(narrow, out, partition_by, widen=lambda rows: wb.add_indicators(rows, categories))
    else:
        with even_tasks(spark):
            write_table(wb.featurize(clean), out)
    return out


def read_features(spark: SparkSession, path: str, columns: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """The given columns of a written feature table; partition values come back as the text that was written."""
    if not partition_by:
        return spark.read.parquet(path).select(*columns)
    written = spark.read.parquet(path).schema
    for field in written.fields:
        if field.name in partition_by:
            field.dataType = T.StringType()
    # Empty text has no folder name of its own and would be read as NULL, which clean rows never hold.
    table = read_partitioned(spark, path, written)
    return table.select(*[F.coalesce(c, F.lit("")).alias(c) if c in partition_by else c for c in columns])


# ---------------------------------------------------------------- stage 3: reports


# The four groupings of the grouped reports, computed in one aggregate.
REPORT_GROUPINGS = [["age_group", "profession"], ["sleep_category"], ["city", "degree"], ["age_group", "gender"]]


def _grouped_report_stats(feature_table: DataFrame) -> DataFrame:
    return stats.grouping_sets_stats(
        feature_table,
        REPORT_GROUPINGS,
        [
            F.avg("depression").alias("avg_depression"),
            F.stddev_samp("depression").alias("stddev_depression"),
            F.avg("cgpa").alias("avg_cgpa"),
            F.stddev_samp("cgpa").alias("stddev_cgpa"),
            F.avg("stress_index").alias("avg_stress_index"),
            F.stddev_samp("stress_index").alias("stddev_stress_index"),
            F.avg("academic_pressure").alias("avg_academic_pressure"),
            F.avg("work_pressure").alias("avg_work_pressure"),
        ],
    )


def analysis_reports_job(
    spark: SparkSession, feature_path: str, output_root: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write the eight reports under ``output_root`` and return ``(output_name, rows)`` of what was written.

    Three scans of the feature table serve all eight reports: one
    grouping-sets aggregate for the five grouped reports, one aggregate for
    the correlation matrix (the top correlations are taken from the written
    matrix) and one filter for the high-risk list. The feature table is read
    with only the columns the reports use, so indicator columns are never read.
    The high-risk list has the questionnaire columns that the table holds.
    """
    present = set(spark.read.parquet(feature_path).columns)
    listed = [c for c in HIGH_RISK_COLUMNS if c in present]
    feature_table = read_features(spark, feature_path, sorted({*listed, "sleep_category", "age_group"}), partition_by)
    work = os.path.join(output_root, "_work")

    grouped_path = write_table(_grouped_report_stats(feature_table), os.path.join(work, "grouped"))
    grouped = spark.read.parquet(grouped_path)
    col = F.col
    frames = {
        "depression_by_demographics": stats.select_set(
            grouped, 0, ["age_group", "profession"], [col("avg_depression"), col("stddev_depression")]
        ),
        "academic_performance": stats.select_set(grouped, 1, ["sleep_category"], [col("avg_cgpa"), col("stddev_cgpa")]),
        "city_degree_stats": stats.select_set(
            grouped, 2, ["city", "degree"], [col("avg_depression"), col("stddev_depression")]
        ),
        "demographic_stress": stats.select_set(
            grouped, 3, ["age_group", "gender"], [col("avg_stress_index"), col("stddev_stress_index")]
        ),
        "sleep_performance": stats.select_set(
            grouped, 1, ["sleep_category"], [col("avg_academic_pressure"), col("avg_work_pressure"), col("avg_cgpa")]
        ),
    }
    outputs = {name: os.path.join(output_root, relative) for name, relative in REPORTS}
    write_table(stats.correlation_matrix(feature_table, wb.MEASURES), outputs["correlation_matrix"])
    matrix = spark.read.parquet(outputs["correlation_matrix"])
    frames["depression_correlations"] = stats.top_from_matrix(matrix, wb.TARGET, wb.MEASURES, k=5)
    frames["high_risk_students"] = cleaning.select_cohort(feature_table, wb.risk_rules()).select(*listed)
    for name, _ in REPORTS:
        if name != "correlation_matrix":
            write_table(frames[name], outputs[name])
    return row_counts(spark, [(name, outputs[name]) for name, _ in REPORTS])


# ---------------------------------------------------------------- the whole run


def run_pipeline(spark: SparkSession, source_root: str, output_root: str, resume: bool = True) -> DataFrame:
    """Ingest, feature and report stages in order; returns the row count of all ten outputs.

    With ``resume`` a stage is skipped if it has finished on the same input: the
    same source files, or the same run of the stage before it. So a run stopped
    midway restarts at the first unfinished stage, and new input is never mixed
    with old results. Each stage replaces its own outputs.
    """
    raw = spark.read.schema(wb.RESPONSES_SCHEMA).parquet(table_path(source_root, wb.RESPONSES))
    return _run_stages(spark, raw, _files_read(raw), output_root, resume)


def run_from_csv(
    spark: SparkSession,
    path: str,
    output_root: str,
    names: Mapping[str, str],
    partition_by: list[str] | None = None,
    resume: bool = True,
) -> DataFrame:
    """The whole run on a headered CSV file or folder with its own column names.

    ``names`` maps the file's column names to those of the questionnaire; they
    may stand in any order beside others, which are not read. Every mapped
    column must be filled in a clean row. A value that does not fit the type of its
    column fails the run. The feature table has one folder per value of
    ``partition_by``. Returns the row count of all ten outputs.
    """
    export = spark.read.options(**CSV_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    types = {f.name: f.dataType for f in wb.RESPONSES_SCHEMA.fields}
    raw = export.select(*[quoted(theirs).cast(types[ours]).alias(ours) for theirs, ours in names.items()])
    source = f"{_files_read(export)} {sorted(names.items())} {partition_by}"
    return _run_stages(spark, raw, source, output_root, resume, list(names.values()), partition_by)


def _run_stages(
    spark: SparkSession,
    raw: DataFrame,
    source: str,
    output_root: str,
    resume: bool,
    required: list[str] = wb.REQUIRED_ANSWERS,
    partition_by: list[str] | None = None,
) -> DataFrame:
    processed = os.path.join(output_root, PROCESSED)
    feature_path = os.path.join(output_root, FEATURES)
    stages = [
        ("ingest", lambda: ingest_clean_job(spark, raw, output_root, required=required)),
        ("features", lambda: feature_engineering_job(spark, processed, output_root, partition_by)),
        ("reports", lambda: analysis_reports_job(spark, feature_path, output_root, partition_by)),
    ]
    for name, job in stages:
        run = _finished_run(spark, output_root, name, source) if resume else None
        if run is None:
            _mark(spark, output_root, name, source, None)
            job()
            run = uuid.uuid4().hex
            _mark(spark, output_root, name, source, run)
        source = run
    return row_counts(spark, _outputs(output_root))


def _outputs(output_root: str) -> list[tuple[str, str]]:
    """Name and folder of each of the ten outputs."""
    written = [(PROCESSED, PROCESSED), (FEATURES, FEATURES), *REPORTS]
    return [(name, os.path.join(output_root, relative)) for name, relative in written]


def withdraw_students(spark: SparkSession, source_root: str, output_root: str, students: DataFrame) -> DataFrame:
    """Write all outputs of ``run_pipeline`` under ``output_root`` anew without the given students (``student_id``).

    Scaled measures, indicator columns and reports change with every row, so all
    stages run again on the other students' responses; the profiles beside the
    tables are replaced as well. The responses themselves stay as they are. A
    stopped removal goes on at its first unfinished stage, and a finished one is
    not repeated. Later runs need the same request again. Returns the row count of
    each output before and after.
    """
    raw = spark.read.schema(wb.RESPONSES_SCHEMA).parquet(table_path(source_root, wb.RESPONSES))
    gone = students.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    request = gone.agg(F.count("*"), F.sum(F.xxhash64("student_id").cast("decimal(38,0)"))).first()
    source = f"{_files_read(raw)} without {request[0]}:{request[1]}" if request[0] else _files_read(raw)
    counted = f"{output_root}/_stages/rows_before"
    # A removal that was stopped has changed some outputs already, so its first counts stand.
    if not _under_way(spark, output_root, "withdrawal", source):
        write_table(row_counts(spark, _outputs(output_root)), counted)
        _mark(spark, output_root, "withdrawal", source, None)
    rest = raw.join(joins.broadcast_if_small(gone), "student_id", "left_anti").select(*wb.COLUMNS)
    after = _run_stages(spark, rest, source, output_root, resume=True)
    _mark(spark, output_root, "withdrawal", source, uuid.uuid4().hex)
    before = spark.read.parquet(counted).withColumnRenamed("rows", "rows_before")
    return before.join(after.withColumnRenamed("rows", "rows_after"), "output_name")


# ---------------------------------------------------------------- side tables


def quarantine_job(spark: SparkSession, raw: DataFrame, rejected: DataFrame, output_root: str) -> tuple[str, str]:
    """Write the rejected rows (with their reason) and the clean rows side by side."""
    quarantine = write_table(rejected, os.path.join(output_root, "quarantine"))
    clean = write_table(wb.clean(raw), os.path.join(output_root, "clean"))
    return quarantine, clean


def partitioned_sink(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    rows_per_file: int = 1_000_000,
    spread_by: str | None = None,
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Write ``df`` as Parquet with one folder per value combination of ``partition_by``.

    Rows per partition value are counted first (a small aggregate); each
    value then gets ``ceil(rows / rows_per_file)`` writer tasks, chosen by a
    hash of ``spread_by`` (or of the whole row). A value holding a large
    share of the rows is written by many tasks, a small one by one task into
    one file. Readers filtering on the partition columns prune to their folders.

    ``widen`` appends columns to the rows just before they are written, so that
    these columns are neither shuffled nor sorted.
    """
    keys = [F.col(c) for c in partition_by]
    sizes = df.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(float(rows_per_file))).cast("int").alias("_files")
    )
    sizes = joins.broadcast_if_small(sizes.select(*[F.col(c).alias(f"_k_{c}") for c in partition_by], "_files"))
    match = None
    for c in partition_by:
        cond = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        match = cond if match is None else match & cond
    spread = F.col(spread_by) if spread_by else F.struct(*[quoted(c) for c in df.columns])
    sized = df.join(sizes, match, "inner")
    salt = F.pmod(F.xxhash64(spread), F.col("_files"))
    clustered = sized.repartition(*keys, salt).select(*[quoted(c) for c in df.columns])
    if widen:
        # Empty text and NULL share a folder. Spark takes over this order only if text columns can't be NULL.
        text = {f.name for f in df.schema.fields if f.name in partition_by and isinstance(f.dataType, T.StringType)}
        folders = {c: F.coalesce(quoted(c), F.lit("")) if c in text else quoted(c) for c in partition_by}
        wide = widen(clustered.sortWithinPartitions(*folders.values()))
        clustered = wide.select(*[folders.get(c, quoted(c)).alias(c) for c in wide.columns])
    return write_table(clustered, path, partition_by=partition_by)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table back with declared types, so partition values stay text."""
    return spark.read.schema(schema).parquet(path)


def features_for_sink(spark: SparkSession, root: str) -> DataFrame:
    """The feature table built from the raw table under ``root`` (without writing intermediates)."""
    return wb.featurize(wb.clean(wb.read_responses(spark, root)))


# ---------------------------------------------------------------- incremental upload loading


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def committed(spark: SparkSession, root: str, table: str, log: str) -> DataFrame | None:
    """Rows of ``table`` written by finished loads, with their ``load`` number; ``log`` lists these loads.

    Loads are numbered in order, so what a stopped load left behind has a higher
    number than any finished one. It is not read, and the next load replaces it.
    """
    finished, rows = read_or_none(spark, f"{root}/{log}"), read_or_none(spark, f"{root}/{table}")
    if finished is None or rows is None:
        return None
    return rows.where(F.col("load") <= finished.agg(F.max("load")).first()[0])


def loaded_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The processed table of an incremental load: data of committed loads only."""
    data = committed(spark, table_root, "data", "_ledger")
    return data and data.drop("load")


def incremental_ingest(
    spark: SparkSession,
    raw: DataFrame,
    batches: DataFrame,
    table_root: str,
    until=None,
) -> int | None:
    """Load pending uploads into the processed table; returns the load number written, or None.

    Uploads already in the ledger are skipped. Pending uploads (optionally
    only those finished by ``until``) are cleaned, and each response keeps
    its first row in upload order (``uploaded_at``, then ``batch_id``, then
    ``received_at``) unless the table already holds that response. The data
    is written first to its own folder (replaced on a retry) and the ledger
    entry last, so a stop at any point leaves either a complete load or none.
    """
    ledger = read_or_none(spark, f"{table_root}/_ledger")
    pending = batches.select("batch_id", "uploaded_at")
    if until is not None:
        pending = pending.where(F.col("uploaded_at") <= F.lit(until))
    load = 0
    if ledger is not None:
        pending = pending.join(ledger.select("batch_id"), "batch_id", "left_anti")
        load = ledger.agg(F.max("load")).collect()[0][0] + 1
    pending = pending.cache()
    try:
        if pending.isEmpty():
            return None
        # The pending list is one row per upload of this load; broadcasting it
        # (after a size check) keeps a hot upload from becoming one join task.
        rows = wb.clean(raw).join(joins.broadcast_if_small(pending), "batch_id")
        from cohortkit.operators import dedupe

        first = dedupe.pick_per_key(
            rows,
            ["response_id"],
            [F.col("uploaded_at"), F.col("batch_id"), F.col("received_at")],
            largest=False,
        ).drop("uploaded_at")
        present = loaded_table(spark, table_root)
        if present is not None:
            first = first.join(present.select("response_id"), "response_id", "left_anti")
        write_table(first.select(*wb.COLUMNS), f"{table_root}/data/load={load}")
        write_table(pending.select("batch_id"), f"{table_root}/_ledger/load={load}")
    finally:
        pending.unpersist()
    return load
