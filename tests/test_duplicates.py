"""Repeated rows, conflicting versions and the latest version, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from tableaudit.operators import duplicates as D

T0 = dt.datetime(2026, 1, 5, 0, 0)
SCHEMA = "id string, a string, b string, ts timestamp"
# Made-up rows for the test: repeated ids, exact copies, ties on the timestamp and NULL ids.
ROWS = [
    ("1", "x", "p", T0),
    ("1", "x", "p", T0),
    ("1", "y", None, T0 + dt.timedelta(days=1)),
    ("2", "x", None, T0),
    ("2", None, None, T0),
    ("3", "z", "q", T0 + dt.timedelta(days=2)),
    ("3", "a", "q", T0 + dt.timedelta(days=2)),
    ("3", "a", None, T0 + dt.timedelta(days=2)),
    (None, "n", "n", T0),
    (None, "n", "n", T0),
]


def test_duplicate_keys_and_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    keys = {r["id"]: (r["row_count"], r["distinct_rows"]) for r in D.duplicate_keys(df, "id").collect()}
    assert keys == {"1": (3, 2), "2": (2, 2), "3": (3, 3)}
    dups = {tuple(r) for r in D.exact_duplicate_rows(df).collect()}
    assert dups == {("1", "x", "p", T0, 2), (None, "n", "n", T0, 2)}


def test_conflicting_versions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["id"]: (r["versions"], r["differing_columns"]) for r in D.conflicting_versions(df, "id", ["id", "a", "b"]).collect()}
    assert got == {"1": (2, ["a", "b"]), "2": (2, ["a"]), "3": (3, ["a", "b"])}


def test_latest_rows_tie_break(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["id"]: tuple(r) for r in D.latest_rows(df, "id", "ts", ["id", "a", "b"]).collect()}
    assert got["1"] == ("1", "y", None, T0 + dt.timedelta(days=1))
    assert got["2"] == ("2", None, None, T0)
    assert got["3"] == ("3", "a", None, T0 + dt.timedelta(days=2))
    assert None not in got


def test_site_master_against_python(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    rows = [tuple(r) for r in df.collect()]
    counts = Counter(rows)
    per_id = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            per_id[r[0]].append(r)
    expected = {}
    for i, rs in per_id.items():
        if len(rs) >= 2:
            expected[i] = (len(rs), len(set(rs)))
    got = {r["id"]: (r["row_count"], r["distinct_rows"]) for r in D.duplicate_keys(df, "id").collect()}
    assert got == expected
    got_dups = {tuple(r)[:-1]: r["copies"] for r in D.exact_duplicate_rows(df).collect()}
    assert got_dups == {r: n for r, n in counts.items() if n >= 2}
