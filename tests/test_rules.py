"""Edge cases of the value rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import checks

NUMERIC_PASS = ["12", "007", "1.5", "12.50", "9" * 40]
NUMERIC_FAIL = ["7", "0", "", "-12", "+12", ".5", "5.", "1.2.3", "1e5", "1,000", " 12", "12 ", "12\n", "１２", "NaN"]


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def test_numeric_format(spark):
    df = _one_col(spark, NUMERIC_PASS + NUMERIC_FAIL + [None])
    got = {r["c"]: r["ok"] for r in df.select("c", R.is_numeric_text("c").alias("ok")).collect()}
    assert all(got[v] for v in NUMERIC_PASS)
    assert not any(got[v] for v in NUMERIC_FAIL)
    assert got[None] is None


def test_numeric_summary_partitions_rows(spark):
    df = _one_col(spark, NUMERIC_PASS + NUMERIC_FAIL + [None, None])
    s = checks.numeric_summary(df, "c").first()
    assert (s["total_rows"], s["null_rows"], s["violation_rows"]) == (22, 2, len(NUMERIC_FAIL))
    assert checks.non_numeric_rows(df, "c").count() == len(NUMERIC_FAIL)


# Length 5 cases: value, UTF-16 units, code points.
LENGTHS = [
    ("12345", 5, 5),
    ("1234 ", 5, 5),
    ("一二三四五", 5, 5),
    ("123\U00020000", 5, 4),
    ("1234\U00020000", 6, 5),
    ("12345 ", 6, 6),
    ("1234", 4, 4),
    ("", 0, 0),
]


def test_lengths(spark):
    df = _one_col(spark, [v for v, _, _ in LENGTHS])
    rows = df.select("c", R.text_length("c").alias("u"), R.text_length("c", "codepoint").alias("p")).collect()
    assert {(r["c"], r["u"], r["p"]) for r in rows} == set(LENGTHS)


def test_wrong_length_nulls(spark):
    df = _one_col(spark, [v for v, _, _ in LENGTHS] + [None])
    bad = {r["c"] for r in checks.wrong_length_rows(df, "c", 5).collect()}
    assert bad == {"1234\U00020000", "12345 ", "1234", "", None}
    skip = {r["c"] for r in checks.wrong_length_rows(df, "c", 5, nulls="skip").collect()}
    assert skip == bad - {None}
    cp = {r["c"] for r in checks.wrong_length_rows(df, "c", 5, unit="codepoint").collect()}
    assert cp == {"123\U00020000", "12345 ", "1234", "", None}


def test_has_length_never_null(spark):
    df = _one_col(spark, ["12345", None])
    assert [r[0] for r in df.select(R.has_length("c", 5)).collect()] == [True, False]
    with pytest.raises(ValueError):
        R.has_length("c", -1)
    with pytest.raises(ValueError):
        R.text_length("c", "bytes")


def test_missing_only_null(spark):
    df = _one_col(spark, [None, "", " ", "null"])
    assert checks.null_rows(df, "c").count() == 1
    s = checks.null_summary(df, "c").first()
    assert (s["total_rows"], s["violation_rows"]) == (4, 1)


def test_empty_input_gives_zeros(spark):
    df = spark.createDataFrame([], "c string")
    s = checks.numeric_summary(df, "c").first()
    assert (s["total_rows"], s["null_rows"], s["violation_rows"]) == (0, 0, 0)


def test_shape_and_integer_key(spark):
    df = _one_col(spark, ["Ab-12 x", "１２", None, " 0042 ", "+7", "1e5", "99999999999999999999", "12\n"])
    rows = df.select("c", R.value_shape("c").alias("s"), R.integer_key("c").alias("k")).collect()
    got = {r["c"]: (r["s"], r["k"]) for r in rows}
    assert got["Ab-12 x"][0] == "AA-99 A"
    assert got["１２"] == ("１２", None)
    assert got[None] == (None, None)
    assert got[" 0042 "][1] == 42
    assert got["+7"][1] == 7
    assert got["1e5"][1] is None
    assert got["99999999999999999999"][1] is None
    assert got["12\n"][1] is None


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1,)], "x int").select(F.lit("2026-03-01 23:30:00").cast("timestamp_ntz").alias("t"))
    df = df.select(F.to_utc_timestamp(F.col("t").cast("timestamp"), "UTC").alias("t"))
    assert df.select(R.utc_day("t")).first()[0].isoformat() == "2026-03-01"


def test_checks_stay_in_the_jvm(spark):
    df = _one_col(spark, ["12"])
    plan = checks.rule_failures(
        df.withColumn("d", F.col("c")),
        [checks.Rule.missing("m", "c"), checks.Rule.not_numeric("n", "c"), checks.Rule.wrong_length("w", "d", 5)],
        ["c"],
    )._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
