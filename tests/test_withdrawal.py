"""Students leave all written outputs, also when the removal is stopped midway."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import jobs
from cohortkit.plans import wellbeing as wb
from tests.compare import assert_same_rows, spark_rows


def test_stopped_removal_is_completed(spark, sf0001, tmp_out, monkeypatch):
    raw = wb.read_responses(spark, sf0001)
    gone = raw.where("student_id % 7 = 0").select("student_id")
    rest = raw.where("student_id is null or student_id % 7 <> 0")
    rest.write.parquet(f"{tmp_out}/rest/{wb.RESPONSES}.parquet")
    expected = {r.output_name: r["rows"] for r in jobs.run_pipeline(spark, f"{tmp_out}/rest", f"{tmp_out}/fresh").collect()}
    before = {r.output_name: r["rows"] for r in jobs.run_pipeline(spark, sf0001, f"{tmp_out}/out").collect()}

    with monkeypatch.context() as m:
        m.setattr(jobs, "analysis_reports_job", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.withdraw_students(spark, sf0001, f"{tmp_out}/out", gone)
    counts = {r.output_name: (r.rows_before, r.rows_after) for r in jobs.withdraw_students(spark, sf0001, f"{tmp_out}/out", gone).collect()}
    assert counts == {name: (before[name], expected[name]) for name in before}
    for name, folder in jobs._outputs(""):
        same = [spark.read.parquet(f"{tmp_out}/{run}/{folder}") for run in ("out", "fresh")]
        assert same[0].columns == same[1].columns, name
        assert_same_rows(*map(spark_rows, same))

    # No file under the folder, working files included, still names one of the students.
    folders = {os.path.dirname(f) for f in glob.glob(f"{tmp_out}/out/**/*.parquet", recursive=True) if os.path.isfile(f)}
    tables = [spark.read.parquet(folder) for folder in folders]
    assert all(t.where(F.col("student_id") % 7 == 0).isEmpty() for t in tables if "student_id" in t.columns)

    again = jobs.withdraw_students(spark, sf0001, f"{tmp_out}/out", gone).collect()
    assert all(r.rows_before == r.rows_after == expected[r.output_name] for r in again)
