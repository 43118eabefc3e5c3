"""Key differences and cell comparison on hand-built tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import compare


@pytest.fixture()
def keys(spark):
    a = spark.createDataFrame([(k,) for k in ["1", "2", "2", "3", None]], "id string")
    b = spark.createDataFrame([(k,) for k in ["1", "1", "4", None, None]], "id string")
    return a, b


def _first(df):
    return Counter(r[0] for r in df.collect())


def test_key_difference_modes(keys):
    a, b = keys
    assert _first(compare.key_difference(a, b, "id", "id", "left")) == Counter(["2", "2", "3", None])
    assert _first(compare.key_difference(b, a, "id", "id", "left")) == Counter(["4", None, None])
    assert _first(compare.key_difference(a, b, "id", "id", "inner")) == Counter()
    assert _first(compare.key_difference(a, b, "id", "id", "right")) == Counter([None, None])
    assert _first(compare.key_difference(a, b, "id", "id", "full")) == Counter(["2", "2", "3", None, None, None])
    out = compare.key_difference(a, b, "id", "id", "left")
    assert out.columns == ["DR1_id", "DR2_id"]
    assert all(r[1] is None for r in out.collect())
    with pytest.raises(ValueError):
        compare.key_difference(a, b, "id", "id", "left_anti")


def test_counts_and_symmetry(keys):
    a, b = keys
    c = compare.key_difference_counts(a, b, "id", "id").first()
    assert (c["only_left_rows"], c["only_right_rows"]) == (4, 3)
    d = compare.key_difference_counts(b, a, "id", "id").first()
    assert (d["only_left_rows"], d["only_right_rows"]) == (3, 4)


def test_anti_plus_semi_is_input(keys):
    a, b = keys
    left, right = compare.align_common_keys(a, b, "id", "id")
    assert _first(left) == Counter(["1"])
    assert _first(right) == Counter(["1", "1"])
    assert compare.unmatched_rows(a, b, "id", "id").count() + left.count() == a.count()


def test_text_key_against_integer_key(spark):
    a = spark.createDataFrame([(" 12 ",), ("0013",), ("x",), (None,), ("14",)], "id string")
    b = spark.createDataFrame([(12,), (13,), (None,)], "id bigint")
    assert _first(compare.key_difference(a, b, "id", "id")) == Counter(["x", None, "14"])
    assert _first(compare.key_difference(b, a, "id", "id")) == Counter([None])


@pytest.fixture()
def cells(spark):
    # (id, u, v) on both sides, as in the comparison cases of the fixtures.
    t1 = [("1", "x", None), ("2", "x", "p"), ("3", None, "p"), ("4", "x", None), ("6", "x", "p"), (None, "x", None)]
    t2 = [("1", "x", None), ("2", "X", "p "), ("3", "", "p"), ("5", "x", None), ("6", "x", "p"), ("6", "y", "q")]
    schema = "id string, u string, v string"
    return spark.createDataFrame(t1, schema), spark.createDataFrame(t2, schema)


EXPECTED = {
    "left": Counter([("1", True, True), ("2", False, False), ("3", False, True), ("4", False, True), ("6", True, True), ("6", False, False), (None, False, True)]),
    "inner": Counter([("1", True, True), ("2", False, False), ("3", False, True), ("6", True, True), ("6", False, False)]),
    "right": Counter([("1", True, True), ("2", False, False), ("3", False, True), ("5", False, True), ("6", True, True), ("6", False, False)]),
}
EXPECTED["full"] = EXPECTED["left"] + Counter([("5", False, True)])


@pytest.mark.parametrize("how", ["left", "inner", "right", "full"])
def test_compare_cells(cells, how):
    a, b = cells
    out = compare.compare_cells(a, b, "id", "id", [("u", "u"), ("v", "v")], how)
    assert out.columns == ["id", "u_diff", "v_diff"]
    assert Counter(tuple(r) for r in out.collect()) == EXPECTED[how]


def test_compare_is_one_join(cells):
    a, b = cells
    out = compare.compare_cells(a, b, "id", "id", [("u", "u"), ("v", "v"), ("id", "id")], "left")
    plan = out._jdf.queryExecution().executedPlan().toString()
    joins = sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
    assert joins == 1


def test_compare_rejects_bad_pairs(cells):
    a, b = cells
    with pytest.raises(ValueError):
        compare.compare_cells(a, b, "id", "id", [])
    with pytest.raises(ValueError):
        compare.compare_cells(a, b, "id", "id", [("u", "u"), ("u", "v")])
    with pytest.raises(ValueError):
        compare.compare_cells(a, b, "id", "id", [("nope", "u")])


def test_table_agrees_with_itself(cells):
    a, _ = cells
    uniq = a.where(F.col("id").isNotNull())
    out = compare.compare_cells(uniq, uniq, "id", "id", [("u", "u"), ("v", "v")], "inner")
    assert out.where(~F.col("u_diff") | ~F.col("v_diff")).count() == 0


def test_mismatch_cells_and_counts(cells):
    a, b = cells
    pairs = [("u", "u"), ("v", "v")]
    cellsout = Counter(tuple(r) for r in compare.mismatch_cells(a, b, "id", "id", pairs).collect())
    assert cellsout == Counter([("2", "u", "x", "X"), ("2", "v", "p", "p "), ("3", "u", None, ""), ("6", "u", "x", "y"), ("6", "v", "p", "q")])
    counts = {r["column_name"]: (r["compared_pairs"], r["unequal_pairs"]) for r in compare.mismatch_counts(a, b, "id", "id", pairs).collect()}
    assert counts == {"u": (5, 3), "v": (5, 2)}
    summary, differing = compare.reconcile(a, b, "id", "id", pairs)
    assert differing.count() == 3
    s = summary.first()
    assert (s["only_left_rows"], s["only_right_rows"]) == (2, 1)


def test_prefix_columns(cells):
    a, _ = cells
    assert compare.prefix_columns(a, "DR1_").columns == ["DR1_id", "DR1_u", "DR1_v"]
