"""Versions, corrections, releases and stored summaries on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import privacy, rollups
from cohortkit.plans import summaries
from cohortkit.plans import wellbeing as wb

CORRECTION = "correction_id long, record long, field_name string, new_value string, corrected_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def records(spark):
    base = spark.createDataFrame([(1, "Ava", 5.0), (2, "Bo", 6.0), (3, "Cy", None)], "record long, name string, hours double")
    starts = base.select("record", F.lit(day(10)).alias("valid_from"))
    corrections = spark.createDataFrame(
        [
            (1, 1, " Hours", "7", day(5)),  # before the record arrived, so part of its first version
            (2, 1, "hours", "8", day(12)),
            (3, 1, "hours", "9", day(12)),  # same instant: the larger id wins
            (4, 1, "name", "n/a", day(15)),
            (5, 2, "hours", "many", day(11)),
            (6, 9, "hours", "1", day(11)),  # no such record
            (7, 3, "shoe size", "44", day(11)),  # no such field
        ],
        CORRECTION,
    )
    return base, starts, corrections


def test_released_groups_have_enough_persons(spark, tmp_out):
    rows = [(p, "A", "x") for p in range(4)] + [(p, "A", "y") for p in range(10, 12)] + [(20, "B", None)] * 9
    rows += [(p, "C", None) for p in range(30, 35)]
    spark.createDataFrame(rows, "person long, trait string, city string").write.parquet(f"{tmp_out}/rows")
    source = spark.read.parquet(f"{tmp_out}/rows")
    released = privacy.release_in_groups(source, "person", ["trait", "city"], blank=["city"], least=5)
    # Six persons share A only without their cities; one person with nine rows is no group.
    assert sorted(map(tuple, released.collect()), key=str) == [("A", None)] * 6 + [("C", None)] * 5


def test_stored_moments_give_mean_and_deviation(spark):
    values = spark.createDataFrame([(1, "a", x) for x in (0, 1, 1, 5)] + [(1, "b", 3)], "step int, g string, x int")
    first = rollups.running_moments(values.groupBy("step", "g").agg(*rollups.moments(F.col("x"))), None, ["g"], ["step"])
    more = values.where("g = 'a'").withColumn("step", F.lit(2)).groupBy("step", "g").agg(*rollups.moments(F.col("x")))
    then = rollups.running_moments(more, first, ["g"], ["step"])
    exact = values.where("g = 'a'").unionAll(values.where("g = 'a'")).agg(F.avg("x"), F.stddev_samp("x")).first()
    row = then.select(rollups.mean_of(), rollups.deviation_of(), "added_n", "n").first()
    assert row[0] == exact[0] and abs(row[1] - exact[1]) < 1e-12 and row[2:] == (4, 8)
    assert first.where("g = 'b'").select(rollups.deviation_of()).first()[0] is None


def test_stopped_load_is_done_again(spark, sf0001, tmp_out, monkeypatch):
    raw, batches = wb.read_responses(spark, sf0001), wb.read_batches(spark, sf0001)
    half = batches.agg(F.percentile_approx("uploaded_at", 0.5)).first()[0]
    rows = lambda root: sorted(map(tuple, summaries.city_degree_report(spark, root).collect()), key=str)
    summaries.update_city_degree_report(spark, raw, batches, f"{tmp_out}/a", half)
    before = rows(f"{tmp_out}/a")
    write = summaries.write_table
    with monkeypatch.context() as m:
        m.setattr(summaries, "write_table", lambda df, path: 1 / 0 if "/loads/" in path else write(df, path))
        with pytest.raises(ZeroDivisionError):
            summaries.update_city_degree_report(spark, raw, batches, f"{tmp_out}/a")
    assert rows(f"{tmp_out}/a") == before
    assert summaries.update_city_degree_report(spark, raw, batches, f"{tmp_out}/a") == 1
    assert summaries.update_city_degree_report(spark, raw, batches, f"{tmp_out}/a") is None
    summaries.update_city_degree_report(spark, raw, batches, f"{tmp_out}/b")
    assert rows(f"{tmp_out}/a") == rows(f"{tmp_out}/b")
