"""Saving results: exact CSV round trips, one file or many, overwrite, input protection."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tableaudit.sources import files, sinks

# Made-up rows for the test: NULL, empty text, spaces, line breaks, quotes and a character above U+FFFF.
ROWS = [
    ("a", None, dt.datetime(2026, 1, 5, 6, 47, 55, 701824)),
    ("", "", dt.datetime(2026, 1, 5, 6, 47, 55)),
    (" 12 ", "12\n", None),
    ("\\N", 'x,"y"', dt.datetime(2026, 7, 4, 0, 0)),
    (None, "  ", dt.datetime(2026, 2, 1, 12, 0)),
    ("null", "一二\U00020000", dt.datetime(2026, 2, 1, 12, 0)),
]
SCHEMA = "a string, b string, ts timestamp"


def test_exact_round_trip_one_file(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(scratch, "out")
    sinks.save_result(df, out)
    assert len(sinks.data_files(out)) == 1
    back = sinks.read_saved_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)
    sinks.save_result(df.limit(1), out)
    assert sinks.read_saved_csv(spark, out, df.schema).count() == 1


def test_many_files_each_with_header(spark, scratch):
    df = spark.createDataFrame(ROWS * 10, SCHEMA)
    out = os.path.join(scratch, "many")
    sinks.save_result(df, out, num_files=4)
    parts = sinks.data_files(out)
    assert len(parts) == 4
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            assert fh.readline().strip() == "a,b,ts"
    assert sinks.read_saved_csv(spark, out, df.schema).count() == 60


def test_empty_result_keeps_header(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    out = os.path.join(scratch, "empty")
    sinks.save_result(df, out)
    assert sinks.read_saved_csv(spark, out, df.schema).count() == 0


def test_refuses_output_over_input(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        sinks.save_result(df, src)
    with pytest.raises(ValueError):
        sinks.save_result(df, scratch)


def test_counts_observed_during_write(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(ROWS, SCHEMA)
    n = sinks.save_with_counts(df, F.col("a").isNull(), os.path.join(scratch, "o"), {"total": F.count(F.lit(1)), "bad": F.count_if(F.col("a").isNull())})
    assert n == {"total": 6, "bad": 1}


def test_text_json_readers(spark, scratch):
    path = os.path.join(scratch, "t.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\t\\N\t\n2\tb\tc\n3\n")
    got = [tuple(r) for r in files.read_delimited_text(spark, path, ["x", "y", "z"]).collect()]
    assert got == [("1", None, ""), ("2", "b", "c"), ("3", None, None)]
    jpath = os.path.join(scratch, "j.jsonl")
    with open(jpath, "w", encoding="utf-8") as fh:
        fh.write('{"x": "1", "y": null}\n{"x": "2"}\n{"y": " s "}\n')
    got = [tuple(r) for r in files.read_json(spark, jpath, ["x", "y"]).collect()]
    assert got == [("1", None), ("2", None), (None, " s ")]


def test_one_column_keeps_null_rows(spark, scratch):
    rows = spark.createDataFrame([(None,), ("a",), (None,), ("",)], "v string")
    sinks.save_result(rows, f"{scratch}/one")
    assert sorted(map(repr, (r.v for r in sinks.read_saved_csv(spark, f"{scratch}/one", rows.schema).collect()))) == ["''", "'a'", "None", "None"]


def test_large_results_take_more_files(spark, scratch, monkeypatch):
    """Without a number of files, each has a bounded number of rows, also if one task writes them all."""
    monkeypatch.setattr(sinks, "MOST_ROWS", 10)
    table = spark.range(95).selectExpr("CAST(id AS STRING) AS id", "'two\\nlines' AS note").coalesce(1)
    sinks.save_result(table, f"{scratch}/out", num_files=None)
    assert len(sinks.data_files(f"{scratch}/out")) == 10
    back = sinks.read_saved_csv(spark, f"{scratch}/out", table.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
