"""Operators on small frames built here, including awkward rows (NULL, NaN, ties, odd text)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import parse_decimal
from cohortkit.operators import cleaning, stats
from cohortkit.plans import wellbeing as wb
from cohortkit.sources import write_tables

NAN = float("nan")

def test_parse_decimal_cases(spark):
    texts = ["7", " 7 ", "24", "0", "24.5", "5-6 hours", "NaN", "Infinity", "7d", "", "  ", None, "-3", "1e1", ".5", "+2."]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [7.0, 7.0, 24.0, 0.0, 24.5, None, None, None, None, None, None, None, -3.0, 10.0, 0.5, 2.0]


def test_sleep_cleaning_keeps_only_valid_hours(spark):
    df = spark.createDataFrame([(t,) for t in ["7", " 7 ", "24", "0", "24.5", "5-6 hours", "NaN"]], "s string")
    kept = cleaning.keep_range(cleaning.coerce_numeric(df, ["s"]), "s", 0.0, 24.0)
    assert sorted(r[0] for r in kept.collect()) == [7.0, 7.0, 24.0]


def test_drop_incomplete_treats_text_nan_as_value(spark):
    df = spark.createDataFrame([(1.0, "NaN"), (NAN, "x"), (2.0, None), (3.0, "")], "x double, s string")
    kept = cleaning.drop_incomplete(df).collect()
    assert [(r.x, r.s) for r in kept] == [(1.0, "NaN"), (3.0, "")]


def test_stress_weights_sum_to_point_99(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0)], "academic_pressure double, work_pressure double, financial_stress double")
    assert df.select(wb.stress_index()).collect()[0][0] == 0.99


def test_sleep_bands(spark):
    df = spark.createDataFrame([(5.99,), (6.0,), (8.0,), (8.01,), (None,), (NAN,)], "sleep_duration double")
    got = [r[0] for r in df.select(wb.sleep_category()).collect()]
    assert got == ["Low", "Normal", "Normal", "High", "High", "High"]


def test_age_bands(spark):
    df = spark.createDataFrame([(17.0,), (21.0,), (21.5,), (22.0,), (30.0,), (31.0,), (None,)], "age double")
    got = [r[0] for r in df.select(wb.age_group()).collect()]
    assert got == [">30", "18-21", ">30", "22-25", "26-30", ">30", ">30"]


def test_correlation_null_handling(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (None, 9.0), (4.0, 5.0)], "a double, b double")

    def r(nulls):
        rows = stats.correlation_matrix(df, ["a", "b"], nulls=nulls).collect()
        return {(x.column1, x.column2): x.correlation for x in rows}

    assert round(r("zero")[("a", "b")], 6) == -0.312268
    assert round(r("pairwise")[("a", "b")], 6) == 0.838628
    assert r("zero")[("a", "a")] == 1.0


def test_correlation_undefined_is_null(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    for df in (const, one, const.limit(0)):
        rows = stats.correlation_matrix(df, ["a", "b"]).collect()
        got = {(x.column1, x.column2): x.correlation for x in rows}
        assert got[("a", "b")] is None


def test_target_correlations_read_null_as_zero(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0), (3, 6.0, 5.0), (4, None, 5.0)], "y int, `x one` double, flat double")
    got = {r.column1: r.correlation for r in stats.target_correlations(df, "y", ["y", "x one", "flat"]).collect()}
    assert math.isclose(got["x one"], -0.2) and got["flat"] is None


@pytest.mark.parametrize("by", [[], ["g"]])
def test_constant_columns_have_no_correlation_in_any_partitioning(spark, by):
    df = spark.range(0, 196, 1, 4).selectExpr("1.0D as c", "cast(id as double) as x", "'a' as g")
    got = [(r.column1, r.column2, r.correlation) for r in stats.correlation_matrix(df, ["c", "x"], by=by).collect()]
    assert got == [("c", "c", None), ("c", "x", None), ("x", "x", 1.0)]


def test_top_by_magnitude_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.5), ("b", 2, -0.5), ("c", 3, None), ("d", 4, 0.9), ("e", 5, 0.1)],
        "column1 string, position int, correlation double",
    )
    got = [(r["rank"], r.column1) for r in stats.top_by_magnitude(df, 3).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
    assert [r.column1 for r in stats.top_by_magnitude(df, 10).collect()][-1] == "c"


def test_high_risk_thresholds_are_strict(spark):
    schema = "academic_pressure double, work_pressure double, financial_stress double, sleep_duration double, study_satisfaction double"
    base = (5.0, 0.0, 8.0, 5.0, 2.0)
    rows = [base, (5.0, 0.0, 7.0, 5.0, 2.0), (5.0, 0.0, 8.0, 6.0, 2.0), (5.0, 0.0, 8.0, 5.0, 3.0), (0.0, 0.0, 0.0, 5.0, 2.0)]
    df = spark.createDataFrame(rows, schema).withColumn("stress_index", wb.stress_index())
    assert cleaning.select_cohort(df, wb.risk_rules()).count() == 1


def test_rule_funnel_counts_each_step(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    rules = [("pos", F.col("x") > 0), ("big", F.col("x") > 1), ("odd", F.col("x") % 2 == 1)]
    got = [(r.step, r.rule, r.rows) for r in cleaning.rule_funnel(df, rules).collect()]
    assert got == [(0, "all", 4), (1, "pos", 3), (2, "big", 2), (3, "odd", 1)]


def test_write_tables_round_trip_with_empty_frame(spark, tmp_out):
    full = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    empty = spark.createDataFrame([], "k int, w double")
    frames = {"one/full.parquet": full, "two/empty.parquet": empty}
    write_tables(frames, tmp_out)
    write_tables(frames, tmp_out)
    back_full = spark.read.parquet(f"{tmp_out}/one/full.parquet")
    back_empty = spark.read.parquet(f"{tmp_out}/two/empty.parquet")
    assert sorted(back_full.collect()) == sorted(full.collect())
    assert back_empty.schema == empty.schema and back_empty.count() == 0


def test_cleaning_does_not_depend_on_partitioning(spark, sf0001):
    raw = wb.read_responses(spark, sf0001)
    a = wb.clean(raw).agg(F.count("*"), F.sum("sleep_duration")).collect()[0]
    b = wb.clean(raw.repartition(7, "city")).agg(F.count("*"), F.sum("sleep_duration")).collect()[0]
    assert a[0] == b[0] and math.isclose(a[1], b[1])


def test_csv_without_schema_infers_types(spark, tmp_out):
    from cohortkit.sources import read_csv, write_csv

    df = spark.createDataFrame([(1, 2.5, "a b"), (2, None, "c")], "id int, x double, s string")
    path = f"{tmp_out}/inferred"
    write_csv(df, path)
    back = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "double", "string"]
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_with_schema_fails_on_malformed_lines(spark, tmp_out):
    import os

    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from cohortkit.sources import read_csv

    path = os.path.join(tmp_out, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("id,x\n1,2.0\nnot-a-number,3.0\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, path, T.StructType([T.StructField("id", T.IntegerType()), T.StructField("x", T.DoubleType())])).collect()
