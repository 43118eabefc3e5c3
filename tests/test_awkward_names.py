"""Column names from spreadsheet headers may hold dots, spaces and backticks."""

from __future__ import annotations

import datetime as dt

from tableaudit.operators import checks, compare, duplicates, profile

T0 = dt.datetime(2026, 1, 5)
SCHEMA = "`site id` string, `addr.id` string, `x``y` string, `ts` timestamp"
# Made-up rows for the test.
ROWS = [("1", "12", "a", T0), ("1", "7", None, T0), ("2", None, "b", T0), (None, "1.5", "c", T0)]


def test_checks_and_profiles(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert checks.null_rows(df, "addr.id").count() == 1
    assert checks.non_numeric_rows(df, "addr.id").count() == 1
    assert checks.wrong_length_rows(df, "x`y", 1).count() == 1
    s = checks.numeric_summary(df, "addr.id").first()
    assert (s["total_rows"], s["null_rows"], s["violation_rows"]) == (4, 1, 1)
    fails = checks.rule_failures(df, [checks.Rule.missing("m", "addr.id"), checks.Rule.not_numeric("n", "addr.id")], ["site id"])
    assert fails.columns == ["rule", "site id", "value"] and fails.count() == 2
    prof = {r["column_name"]: r["null_rows"] for r in profile.column_profile(df, ["site id", "addr.id", "x`y"]).collect()}
    assert prof == {"site id": 1, "addr.id": 1, "x`y": 1}
    assert profile.column_null_profile(df).count() == 4
    assert {r["column_name"] for r in profile.approx_distinct(df, ["addr.id"]).collect()} == {"addr.id"}
    assert profile.rare_shape_rows(df, "addr.id", 0.5, keep=["site id"]).count() == 3


def test_compare_and_duplicates(spark):
    a = spark.createDataFrame(ROWS, SCHEMA)
    b = spark.createDataFrame(ROWS[:2], SCHEMA)
    diff = compare.key_difference(a, b, "site id", "site id")
    assert diff.columns == ["DR1_site id", "DR2_site id"] and diff.count() == 2
    cmp = compare.compare_cells(a, b, "site id", "site id", [("addr.id", "addr.id"), ("x`y", "x`y")], "left")
    assert cmp.columns == ["site id", "addr.id_diff", "x`y_diff"]
    assert compare.differing_rows(cmp, ["addr.id_diff", "x`y_diff"]).count() == 4
    assert duplicates.duplicate_keys(a, "site id").count() == 1
    latest = duplicates.latest_rows(a, "site id", "ts", ["site id", "addr.id", "x`y"])
    assert {r["site id"]: r["addr.id"] for r in latest.collect()} == {"1": "12", "2": None}
    assert duplicates.conflicting_versions(a, "site id", ["site id", "addr.id", "x`y"]).first()["differing_columns"] == ["addr.id", "x`y"]
