"""Histories, change sets, shared values and boxes on small tables with NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import compare, history, positions, references
from tableaudit.operators import hierarchy as H
from tableaudit.plans import jobs
from tableaudit.session import materialize
from tableaudit.sources.sinks import read_saved_csv
from tests.test_hierarchy import ROWS


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=8 * n)


def test_versions_of_a_site(spark):
    # (id, a, b, time): content returns, ties at one time, NULL against '', late and repeated rows.
    rows = [
        ("k", "x", None, 1), ("k", "x", None, 0), ("k", "y", None, 2), ("k", "y", "z", 2), ("k", "x", None, 9), ("k", "x", None, 9), ("k", "x", "", 12),
        (None, "x", None, 1), ("m", None, None, 5), ("n", None, None, 5), ("n", None, None, 8),
    ]
    df = spark.createDataFrame([(i, a, b, day(n)) for i, a, b, n in rows], "id string, a string, b string, seen timestamp")
    got = sorted((tuple(r) for r in history.history(df, "id", "seen", ["a", "b"]).collect()), key=lambda r: (r[0], r[3]))
    assert got == [
        ("k", "x", None, day(0), day(2)), ("k", "y", None, day(2), day(9)), ("k", "x", None, day(9), day(12)), ("k", "x", "", day(12), None),
        ("m", None, None, day(5), None), ("n", None, None, day(5), None),
    ]


def test_failure_periods(spark):
    states = [("k", 0, "ok"), ("k", 1, None), ("k", 1, "ok"), ("k", 5, None), ("k", 6, "ok"), ("k", 20, None), ("m", 3, None), ("n", 1, "ok"), (None, 1, None)]
    df = spark.createDataFrame([(i, day(n), v) for i, n, v in states], "id string, seen timestamp, v string")
    got = sorted((tuple(r) for r in history.failure_periods(df, "id", "seen", {"missing": F.col("v").isNull(), "never": F.lit(False)}).collect()), key=str)
    assert got == [("missing", "k", day(1), day(6)), ("missing", "k", day(20), None), ("missing", "m", day(3), None)]


def test_rules_are_compared_in_one_row(spark, monkeypatch):
    """A site and time are one row however many rules there are; repeated rows and those without an id change nothing."""
    kept = {}
    monkeypatch.setattr(history, "materialize", lambda df, name: kept.setdefault(name, materialize(df, name)))
    states = [("k", 0, None, "x"), ("k", 0, None, "x"), ("k", 1, "a", "x"), ("k", 7, None, None), (None, 1, None, None), (None, 2, "a", "x"), ("m", 4, "", "")]
    df = spark.createDataFrame([(i, day(n), v, w) for i, n, v, w in states], "id string, seen timestamp, v string, w string")
    rules = {"v": F.col("v").isNull(), "w": F.col("w").isNull(), "empty": F.coalesce(F.col("v") == "", F.lit(False))}
    got = {tuple(r) for r in history.failure_periods(df, "id", "seen", rules).collect()}
    assert got == {("v", "k", day(0), day(1)), ("v", "k", day(7), None), ("w", "k", day(7), None), ("empty", "m", day(4), None)}
    assert kept["rule-states"].count() == 4
    assert kept["rule-changes"].count() == 5


@pytest.mark.parametrize("later,beside", [(False, [None, 0, 1, None]), (True, [1, 9, None, None])])
def test_rows_are_shuffled_once_to_find_those_beside(spark, later, beside):
    rows = materialize(spark.createDataFrame([("k", day(0), 0), ("k", day(1), 1), ("k", day(9), 9), ("m", day(1), 5), (None, day(2), 7)], "id string, seen timestamp, v int"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = history.beside(rows, ["id"], "seen", F.col("v"), "other", later)
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
        assert [r.other for r in found.orderBy("id", "seen").collect()] == beside
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sync_changes_leave_nothing_to_change(spark):
    source = [("1", "a", None, 1), (" 1", "b", None, 2), ("2", None, "", 1), ("3", "c", "d", 1), ("3", "a", "z", 1), ("x", "a", "a", 1), (None, "a", "a", 1), ("5", "e", None, 1)]
    target = [(1, "b", None), (1, "b", "old"), (2, None, None), (3, "a", "z"), (3, "a", "z"), (4, "gone", None), (None, "a", "a")]
    new = spark.createDataFrame([(i, a, b, day(n)) for i, a, b, n in source], "id string, a string, b string, seen timestamp")
    old = spark.createDataFrame(target, "id long, a string, b string")

    def changes(table):
        found = compare.sync_changes(new, table, "id", "id", "seen", ["a", "b"], ["id", "a", "b"])
        return {r.id: tuple(r)[1:] for r in found.collect()}

    first = changes(old)
    assert first == {1: ("update", ["b"], "b", None), 2: ("update", ["b"], None, ""), 4: ("delete", None, None, None), 5: ("insert", None, "e", None)}
    kept = [r for r in target if r[0] not in first] + [(i, a, b) for i, (action, _, a, b) in first.items() if action != "delete"]
    assert changes(spark.createDataFrame(kept, "id long, a string, b string")) == {}


def test_subtree_sums_follow_every_chain(spark):
    links = H.parent_links(spark.createDataFrame(ROWS, "id string, parent_id string"))
    parent = {r.id: r.parent for r in links.collect()}
    amounts = {i: n for n, i in enumerate(sorted(parent), 1) if n % 4}
    total = dict.fromkeys(parent, 0)
    for i, n in amounts.items():
        seen = []
        while i is not None and i not in seen:
            total[i] += n
            seen.append(i)
            i = parent[i]
    table = spark.createDataFrame([*amounts.items(), ("unknown", 5)], "id string, n long")
    assert dict(map(tuple, H.subtree_sums(links, table).collect())) == total


def test_column_references(spark):
    one = spark.createDataFrame([("1", "x", None), ("2", "", "1"), ("2", "2", "1.0")], "a string, `b.c` string, d string")
    two = spark.createDataFrame([(1,), (1,), (7,), (None,)], "a long")
    got = {tuple(r) for r in references.column_references({"one": one, "two": two}, {"one": one.columns, "two": ["a"]}).collect()}
    pairs = [("one", "a", "one", "b.c", 2, 3), ("one", "a", "one", "d", 2, 2), ("one", "a", "two", "a", 2, 2), ("one", "d", "two", "a", 2, 2)]
    assert got == {(*p[:4], p[4], 1) for p in pairs} | {(*p[2:4], *p[:2], p[5], 1) for p in pairs}


def test_each_column_is_read_alone_for_references(spark):
    """No task has to hold the values of several columns; none is read twice."""
    rows = [("1", None, ""), ("1", None, "1"), (None, None, "1"), ("2", None, " 1")]
    one = materialize(spark.createDataFrame(rows, "a string, b string, c string"))
    none = materialize(spark.createDataFrame([], "a string"))
    found = references.column_references({"one": one, "none": none}, {"one": one.columns, "none": none.columns})
    assert {tuple(r) for r in found.collect()} == {("one", "a", "one", "c", 2, 1), ("one", "c", "one", "a", 3, 1)}
    read = re.findall(r"ReadSchema: struct<(.*?)>", found._jdf.queryExecution().sparkPlan().toString())
    assert sorted(read) == ["a:string", "a:string", "b:string", "c:string"]


@pytest.mark.parametrize("rows,outside", [
    ([("a", "1"), ("a", "9"), ("b", "5")], {("a", "1"), ("a", "9"), ("b", "5")} - {("b", "5")}),
    ([(None, "1"), (None, "1"), ("b", "5"), ("c", "5")], set()),
    ([(None, "1"), ("b", "5"), ("c", "6"), ("c", "6")], {(None, "1"), ("c", "6")}),
    ([("a", "1"), ("a", "2"), ("a", "113,2"), ("a", None)], set()),
    ([("a", "-3"), ("b", "0"), ("c", "2.5"), ("d", "E4"), ("d", " 9")], {("a", "-3"), ("c", "2.5")}),
])
def test_positions_outside_the_others(spark, rows, outside):
    df = spark.createDataFrame([("r", i, x, "0") for i, x in rows] + [(None, "z", "99", "0"), ("q", "z", "99", "0")], "g string, id string, x string, y string")
    found = positions.outside_box_of_others(df, "g", "id", "x", "y").collect()
    assert {(r.id, r.x) for r in found} == outside
    assert all(not r.min_x <= float(r.x) <= r.max_x and r.min_y == r.max_y == 0 for r in found)


def test_gate_and_evidence_of_one_column(spark, scratch):
    df = spark.createDataFrame([(None,), ("12",), ("x",), (None,)], "v string")
    rules = [{"rule_id": 7, "check_kind": "null", "column_name": "v"}, {"rule_id": 3, "check_kind": "length", "column_name": "v", "length": 2}]
    rejected = jobs.quality_gate(spark, df, rules, f"{scratch}/gate")
    assert sorted(map(str, (tuple(r) for r in rejected.collect()))) == ["('x', [3])", "(None, [3, 7])", "(None, [3, 7])"]
    assert [r.v for r in spark.read.parquet(f"{scratch}/gate/quarantined=false").collect()] == ["12"]
    assert jobs.quality_gate(spark, df, [], f"{scratch}/gate").count() == 0
    assert spark.read.parquet(f"{scratch}/gate").count() == 4
    counts = jobs.run_table_rules(spark, df, rules[:1], f"{scratch}/evidence")
    assert counts[7]["violation_rows"] == read_saved_csv(spark, f"{scratch}/evidence/rule_id=7", df.schema).count() == 2
