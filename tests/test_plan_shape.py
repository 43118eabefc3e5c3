"""Physical plans: filters reach the scan, scans read only what they need, one pass per summary."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tableaudit.operators import checks, compare
from tableaudit.plans import site_checks
from tableaudit.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return plan.count("FileScan parquet")


def test_null_check_is_pushed_to_the_scan(spark, tables_dir):
    plan = _plan(site_checks.null_rows(spark, tables_dir))
    assert "PushedFilters: [IsNull(region_id)]" in plan


def test_summary_is_one_scan(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    plan = _plan(checks.numeric_summary(df, "address_id"))
    assert _scans(plan) == 1
    assert "ReadSchema: struct<address_id:string>" in plan


def test_difference_counts_read_only_keys(spark, tables_dir):
    a = spark.read.parquet(os.path.join(tables_dir, "area_master.parquet"))
    b = spark.read.parquet(os.path.join(tables_dir, "area_replica.parquet"))
    plan = _plan(compare.key_difference_counts(a, b, "id", "id"))
    assert plan.count("ReadSchema: struct<id:string>") == 2
    assert "Join" not in plan


def test_rule_failures_one_scan(spark, tables_dir):
    plan = _plan(site_checks.multi_rule_violations(spark, tables_dir))
    assert _scans(plan) == 1
    assert "Python" not in plan


def test_grouped_counts_aggregate_before_the_shuffle(spark, tables_dir):
    plan = _plan(site_checks.violations_by_region(spark, tables_dir))
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.rindex("partial_count")


def test_rare_shapes_broadcast_the_checked_side(spark, tables_dir):
    plan = _plan(site_checks.rare_shape_rows(spark, tables_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_null_keys_skip_the_shuffle(spark, tables_dir):
    a = spark.read.parquet(os.path.join(tables_dir, "area_master.parquet"))
    b = spark.read.parquet(os.path.join(tables_dir, "area_replica.parquet"))
    df = compare.key_difference(a, b, "id", "id", "left")
    node = df._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Union":
        node = node.children().apply(0)
    null_branch = node.children().apply(0).toString()
    assert "isnull(id" in null_branch and "Exchange" not in null_branch
    assert "Exchange" in node.children().apply(1).toString() or "Broadcast" in node.children().apply(1).toString()


def test_staged_tables_broadcast_by_their_size_in_bytes(spark):
    rows = spark.range(100_000).withColumn("k", F.col("id") % 7)
    staged = materialize(spark.range(3).toDF("k"))
    assert "BroadcastHashJoin" in _plan(rows.join(staged, "k"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10b")
    try:
        assert "SortMergeJoin" in _plan(rows.join(staged, "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
