"""Sketch and sample estimates against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.plans import estimates, reconciliation
from tableaudit.plans.tables import SITE_COLUMNS


def test_distinct_estimates_within_five_percent(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in SITE_COLUMNS]).first().asDict()
    for r in estimates.approx_column_distinct(spark, tables_dir).collect():
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * max(exact[r["column_name"]], 1)
    for r in estimates.approx_distinct_ids(spark, tables_dir).collect():
        t = spark.read.parquet(os.path.join(tables_dir, f"{r['table_name']}.parquet"))
        n = t.agg(F.count_distinct("id")).first()[0]
        assert abs(r["approx_distinct_ids"] - n) <= 0.05 * n


def test_key_difference_estimate_within_one_percent(spark, tables_dir):
    m = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet")).select(R.integer_key("id").alias("k")).where("k IS NOT NULL").distinct()
    r = spark.read.parquet(os.path.join(tables_dir, "site_replica.parquet")).select(F.col("id").alias("k")).where("k IS NOT NULL").distinct()
    union = m.union(r).distinct().count()
    only_l = m.join(r, "k", "left_anti").count()
    only_r = r.join(m, "k", "left_anti").count()
    est = reconciliation.approx_key_difference_counts(spark, tables_dir).first()
    assert abs(est["only_left_ids"] - only_l) <= 0.01 * union
    assert abs(est["only_right_ids"] - only_r) <= 0.01 * union


def test_quantiles_rank_error(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    vals = sorted(float(r[0]) for r in df.where(R.is_numeric_text("coordinate_x")).select("coordinate_x").collect())
    n = len(vals)
    for r in estimates.coordinate_quantiles(spark, tables_dir).collect():
        at_most = sum(1 for v in vals if v <= r["longitude"])
        assert (r["q"] - 0.01) * n <= at_most <= (r["q"] + 0.01) * n


def test_sampled_share_close(spark, tables_dir):
    df = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    exact = df.where(R.not_numeric(F.col("address_id"))).count() / df.count()
    r = estimates.sampled_violation_share(spark, tables_dir).first()
    assert r["sampled_rows"] >= 1000
    assert abs(r["violation_share"] - exact) <= 0.03


def test_outlier_model_flags_far_sites(spark, tables_dir):
    out = estimates.coordinate_outliers(spark, tables_dir)
    flagged = out.where("is_outlier").collect()
    normal = out.where("NOT is_outlier").count()
    assert normal > 10 * len(flagged) > 0
    assert out.where("(longitude = 0 OR latitude = 0) AND NOT is_outlier").count() == 0


def test_format_rules_are_supported(spark, tables_dir):
    rules = estimates.format_rule_suggestion(spark, tables_dir).collect()
    assert rules and all(r["support"] >= 0.95 for r in rules)
    kinds = {(r["column_name"], r["check_kind"]) for r in rules}
    assert ("code", "length") in kinds


def test_planted_outlier(spark):
    from tableaudit.operators import profile

    # Made-up positions: two tight groups, one far point planted in group "a", and a far group too small for a model of its own.
    rows = [("a", 100.0 + i * 0.01, 30.0 + (i % 5) * 0.01) for i in range(40)]
    rows += [("a", 120.0, 50.0), ("b", 10.0, 10.0), ("b", 10.01, 10.02)]
    rows += [(None, 50.0 + i * 0.01, 20.0) for i in range(10)]
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "id string, g string, x double, y double")
    out = {r["id"]: (r["is_outlier"], r["score"]) for r in profile.location_outliers(df, "g", "x", "y").collect()}
    flagged = {i for i, (o, _) in out.items() if o}
    # The small group is judged by all points together, and lies far from them.
    assert flagged == {"40", "41", "42"}
    assert out["43"][0] is False


def test_suggested_rules_on_small_rows(spark):
    from tableaudit.operators import profile

    # Made-up codes: "c" is always 5 digits, "d" is 3 letters in 19 of 20 rows, "e" is mixed.
    rows = [(f"{10000 + i}", "abc" if i else "toolong", "x" if i % 2 else "12") for i in range(20)]
    df = spark.createDataFrame(rows, "c string, d string, e string")
    got = {(r["column_name"], r["check_kind"]): (r["length"], r["support"], r["dominant_shape"]) for r in profile.suggest_format_rules(df, ["c", "d", "e"], "t").collect()}
    assert got == {("c", "length"): (5, 1.0, "99999"), ("c", "numeric"): (None, 1.0, "99999"), ("d", "length"): (3, 0.95, "AAA")}
