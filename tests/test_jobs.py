"""Stage jobs: written outputs equal the standalone queries; reruns and resumes reproduce them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import jobs, queries
from cohortkit.plans import wellbeing as wb
from cohortkit.plans.reference_sql import REFERENCE
from cohortkit.sources import table_path
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

REPORT_QUERIES = {
    "depression_by_demographics": "depression_by_age_profession",
    "academic_performance": "cgpa_by_sleep",
    "correlation_matrix": "correlation_matrix",
    "depression_correlations": "top_correlations",
    "city_degree_stats": "depression_by_city_degree",
    "demographic_stress": "stress_by_age_gender",
    "sleep_performance": "performance_by_sleep",
    "high_risk_students": "high_risk_cohort",
}


@pytest.fixture(scope="module")
def pipeline(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("pipeline"))
    counts = {r["output_name"]: r["rows"] for r in jobs.run_pipeline(spark, sf001, out).collect()}
    return out, counts


def test_pipeline_writes_ten_outputs(pipeline, spark, sf001):
    out, counts = pipeline
    clean_rows = queries.clean_responses(spark, sf001).count()
    assert set(counts) == {"processed_data", "feature_engineered_data", *REPORT_QUERIES}
    assert counts["processed_data"] == clean_rows == counts["feature_engineered_data"]


@pytest.mark.parametrize("report", sorted(REPORT_QUERIES))
def test_written_report_equals_reference(pipeline, spark, sf001, report):
    out, _ = pipeline
    path = os.path.join(out, dict(jobs.REPORTS)[report])
    written = spark.read.parquet(path)
    expected = duck_for(sf001).execute(REFERENCE[REPORT_QUERIES[report]]).fetchall()
    assert_same_rows(spark_rows(written), expected)


def test_stopped_run_resumes_and_new_input_gives_new_results(spark, sf0001, sf001, tmp_path, monkeypatch):
    counts = lambda df: {r["output_name"]: r["rows"] for r in df.collect()}
    out = str(tmp_path / "a")
    with monkeypatch.context() as m:
        m.setattr(jobs, "feature_engineering_job", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.run_pipeline(spark, sf0001, out)
    with monkeypatch.context() as m:
        m.setattr(jobs, "ingest_clean_job", lambda *args: 1 / 0)
        resumed = counts(jobs.run_pipeline(spark, sf0001, out))
    assert len(resumed) == 10 and resumed == counts(jobs.run_pipeline(spark, sf0001, str(tmp_path / "b")))
    larger = counts(jobs.run_pipeline(spark, sf001, out))
    assert larger["processed_data"] == larger["feature_engineered_data"] > resumed["processed_data"]


def test_ingest_is_idempotent_on_its_output(spark, sf0001, tmp_path):
    raw = spark.read.schema(wb.RESPONSES_SCHEMA).parquet(table_path(sf0001, wb.RESPONSES))
    processed = jobs.ingest_clean_job(spark, raw, str(tmp_path / "a"), profile=False)
    once = spark.read.parquet(processed)
    twice = wb.clean(once)
    assert_same_rows(spark_rows(twice), spark_rows(once))


def test_feature_table_scaled_columns_in_unit_range(pipeline, spark):
    out, _ = pipeline
    features = spark.read.parquet(os.path.join(out, jobs.FEATURES))
    for c in wb.MEASURES:
        row = features.agg(F.min(f"{c}_normalized"), F.max(f"{c}_normalized")).collect()[0]
        assert row[0] == 0.0 and row[1] == 1.0
    gender_cols = [c for c in features.columns if c.startswith("gender_")]
    sums = features.select(sum(F.col(f"`{c}`") for c in gender_cols).alias("s")).distinct().collect()
    assert [r["s"] for r in sums] == [1]


def test_feature_table_is_written_by_several_tasks_per_core(spark, sf0001, tmp_path):
    processed = str(tmp_path / "processed")
    files = 8 * spark.sparkContext.defaultParallelism
    wb.clean(wb.read_responses(spark, sf0001)).repartition(files).write.parquet(processed)
    out = jobs.feature_engineering_job(spark, processed, str(tmp_path / "out"))
    written = [name for name in os.listdir(out) if name.startswith("part-")]
    assert len(written) >= 3 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(out).count() == spark.read.parquet(processed).count()


def test_incremental_ingest_matches_brute_force(spark, sf001, tmp_path):
    raw = wb.read_responses(spark, sf001)
    batches = wb.read_batches(spark, sf001)
    root = str(tmp_path / "inc")
    order = [r["uploaded_at"] for r in batches.orderBy("uploaded_at").collect()]
    # Three loads, then a repeated load that finds nothing pending.
    assert jobs.incremental_ingest(spark, raw, batches, root, until=order[len(order) // 3]) == 0
    assert jobs.incremental_ingest(spark, raw, batches, root, until=order[2 * len(order) // 3]) == 1
    assert jobs.incremental_ingest(spark, raw, batches, root) == 2
    assert jobs.incremental_ingest(spark, raw, batches, root) is None
    loaded = jobs.loaded_table(spark, root).select(*wb.COLUMNS)
    # Brute force: the first clean copy of each response in upload order.
    from pyspark.sql import Window

    ranked = (
        wb.clean(raw)
        .join(batches.select("batch_id", "uploaded_at"), "batch_id")
        .withColumn("rn", F.row_number().over(Window.partitionBy("response_id").orderBy("uploaded_at", "batch_id", "received_at")))
        .where("rn = 1")
        .select(*wb.COLUMNS)
    )
    assert_same_rows(spark_rows(loaded), spark_rows(ranked))


def test_incremental_ingest_ignores_uncommitted_load(spark, sf0001, tmp_path):
    raw = wb.read_responses(spark, sf0001)
    batches = wb.read_batches(spark, sf0001)
    root = str(tmp_path / "inc")
    jobs.incremental_ingest(spark, raw, batches, root)
    full = spark_rows(jobs.loaded_table(spark, root))
    # A data folder written by a load that stopped before its ledger entry is not part of the table.
    spark.read.parquet(f"{root}/data/load=0").write.mode("overwrite").parquet(f"{root}/data/load=1")
    assert_same_rows(spark_rows(jobs.loaded_table(spark, root)), full)


def test_partitioned_sink_prunes_to_one_partition(spark, sf0001, tmp_path):
    table = jobs.features_for_sink(spark, sf0001)
    path = str(tmp_path / "parts")
    jobs.partitioned_sink(table, path, ["city", "age_group"])
    back = jobs.read_partitioned(spark, path, table.schema)
    one = back.where((F.col("city") == "Varanor") & (F.col("age_group") == "18-21"))
    expected = table.where((F.col("city") == "Varanor") & (F.col("age_group") == "18-21")).count()
    assert one.count() == expected > 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "Varanor" in plan.split("PartitionFilters: [")[1].split("]")[0]
    counts = queries.partitioned_feature_sink(spark, sf0001)
    assert counts.agg(F.sum("rows")).collect()[0][0] == table.count()


def test_partitioned_features_equal_the_plain_feature_table(spark, sf0001, tmp_path):
    rows = wb.clean(wb.read_responses(spark, sf0001)).limit(300)
    # Made up for the test: cities that are NULL, empty or differ only in case, and rows that come twice.
    kind = F.pmod(F.xxhash64("response_id"), F.lit(9))
    city = F.when(kind == 0, F.lit(None)).when(kind == 1, "").when(kind == 2, "Lorvik").when(kind == 3, "LORVIK")
    odd = rows.withColumn("city", city.otherwise(F.col("city")))
    processed = str(tmp_path / "processed")
    odd.unionByName(odd.limit(40)).write.parquet(processed)
    plain = spark.read.parquet(jobs.feature_engineering_job(spark, processed, str(tmp_path / "plain")))
    parts = jobs.feature_engineering_job(spark, processed, str(tmp_path / "parts"), ["city", "age_group"])
    # Empty text and NULL share a folder and are read as NULL.
    expected = plain.withColumn("city", F.nullif("city", F.lit("")))
    assert_same_rows(spark_rows(jobs.read_partitioned(spark, parts, plain.schema).select(*plain.columns)), spark_rows(expected))
    assert plain.where("city is null").count() and plain.where("city = ''").count()


def test_indicators_are_added_after_rows_are_dealt_and_sorted(spark, sf0001, tmp_path, monkeypatch):
    processed, written, write = str(tmp_path / "processed"), [], jobs.write_table
    wb.clean(wb.read_responses(spark, sf0001)).write.parquet(processed)
    monkeypatch.setattr(jobs, "write_table", lambda df, *args, **kwargs: written.append(df) or write(df, *args, **kwargs))
    jobs.feature_engineering_job(spark, processed, str(tmp_path / "out"), ["city", "age_group"])
    plan = written[-1]._jdf.queryExecution().optimizedPlan()
    indicators = lambda node: sum(node.output().apply(i).name().startswith("city_") for i in range(node.output().size()))
    assert "Sort [" in plan.toString()
    sort = plan
    while sort.nodeName() != "Sort":
        sort = sort.children().apply(0)
    assert indicators(plan) > 10 and indicators(sort) == 0
    assert "RepartitionByExpression" in sort.toString()
    # The writer sorts once more, over whole rows, unless they come ordered by text that can't be NULL.
    order = [plan.outputOrdering().apply(i).child() for i in range(plan.outputOrdering().size())]
    assert [column.name() for column in order] == ["city", "age_group"]
    assert not any(column.nullable() for column in order)


# Made up for the test: an export with its own column names, another column order and a column that no report uses.
EXPORT = """Remarks,City,Sleep Duration,Gender,Age,id,Depression,CGPA,Academic Pressure,Work Pressure,Financial Stress,Degree,Profession,Study Satisfaction
x,Lorvik,5.0,Female,20,1,1,7.5,8.0,0.0,9.0,MSc,Student,2.0
,"",7,Male,24,2,0,8.0,3.0,0.0,2.0,BSc,Student,4.0
y,3.0, 9 ,Male,28,3,0,6.5,4.0,0.0,5.0,BSc,Student,3.0
y,,8,Male,28,4,0,6.5,4.0,0.0,5.0,BSc,Student,3.0
y,Lorvik,often,Male,28,5,0,6.5,4.0,0.0,5.0,BSc,Student,3.0
"""
OWN_NAMES = {
    name: {"id": "response_id"}.get(name, name.lower().replace(" ", "_")) for name in EXPORT.split("\n")[0].split(",")[1:]
}


def test_csv_with_its_own_names_gives_all_outputs(spark, tmp_path):
    source, out = tmp_path / "export.csv", str(tmp_path / "out")
    source.write_text(EXPORT)
    run = lambda: {r["output_name"]: r["rows"] for r in jobs.run_from_csv(spark, str(source), out, OWN_NAMES, ["city", "age_group"]).collect()}
    counts = run()
    assert len(counts) == 10 and counts["processed_data"] == counts["feature_engineered_data"] == 3
    assert counts["high_risk_students"] == 1 and counts["correlation_matrix"] == 21
    assert os.path.isdir(f"{out}/{jobs.FEATURES}/city=Lorvik/age_group=18-21")
    cities = spark.read.parquet(os.path.join(out, dict(jobs.REPORTS)["city_degree_stats"]))
    assert sorted((r["city"], r["avg_depression"]) for r in cities.collect()) == [("", 0.0), ("3.0", 0.0), ("Lorvik", 1.0)]
    source.write_text("\n".join(EXPORT.split("\n")[:2]) + "\n")
    assert run()["feature_engineered_data"] == 1
