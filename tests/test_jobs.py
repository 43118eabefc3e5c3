"""Configured jobs: YAML descriptions, rule validation and the rule catalog."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import compare
from tableaudit.plans import jobs
from tableaudit.sources.files import CSV_READ_OPTIONS

SCHEMAS = {"t": ["id", "a", "b"], "u": ["id", "a"]}


@pytest.mark.parametrize(
    "rule,ok",
    [
        ({"check_kind": "null", "table_name": "t", "column_name": "a"}, True),
        ({"check_kind": "Null", "table_name": "t", "column_name": "a"}, False),
        ({"check_kind": "null", "table_name": "t", "column_name": "zz"}, False),
        ({"check_kind": "null", "table_name": "nope", "column_name": "a"}, False),
        ({"check_kind": "length", "table_name": "t", "column_name": "a", "length": 0}, False),
        ({"check_kind": "length", "table_name": "t", "column_name": "a", "length": 3}, True),
        ({"check_kind": "key_difference", "table_name": "t", "column_name": "id", "other_table": "u", "other_column": "id", "join_mode": "left"}, True),
        ({"check_kind": "key_difference", "table_name": "t", "column_name": "id", "other_table": "u", "other_column": "id", "join_mode": "anti"}, False),
        ({"check_kind": "compare", "table_name": "t", "column_name": "id", "other_table": "u", "other_column": "id", "join_mode": "inner", "column_pairs": []}, False),
        ({"check_kind": "compare", "table_name": "t", "column_name": "id", "other_table": "u", "other_column": "id", "join_mode": "inner",
          "column_pairs": [{"left": "a", "right": "a"}, {"left": "a", "right": "id"}]}, False),
        ({"check_kind": "compare", "table_name": "t", "column_name": "id", "other_table": "u", "other_column": "id", "join_mode": "inner",
          "column_pairs": [{"left": "b", "right": "zz"}]}, False),
        ({"check_kind": "compare", "table_name": "t", "column_name": "id", "other_table": "u", "other_column": "id", "join_mode": "full",
          "column_pairs": [{"left": "a", "right": "a"}]}, True),
    ],
)
def test_validate_rule(rule, ok):
    assert (jobs.validate_rule(rule, SCHEMAS) == []) == ok


def test_run_job_from_yaml(spark, tables_dir, scratch):
    path = os.path.join(tables_dir, "site_master.parquet")
    cfg = jobs.load_config(
        f"""
check: numeric
source: {{kind: parquet, path: "{path}"}}
column: address_id
save_path: "{scratch}/numeric"
"""
    )
    result = jobs.run_job(spark, cfg)
    df = spark.read.parquet(path)
    c = F.col("address_id")
    assert result.summary == {
        "total_rows": df.count(),
        "violation_rows": df.where(R.not_numeric(c)).count(),
        "null_rows": df.where(c.isNull()).count(),
    }
    assert result.rows.count() == result.summary["violation_rows"]
    with pytest.raises(KeyError):
        jobs.run_job(spark, {"check": "null", "source": {"kind": "parquet", "path": path}})


def test_run_job_two_tables(spark, tables_dir, scratch):
    a = {"kind": "parquet", "path": os.path.join(tables_dir, "area_master.parquet")}
    b = {"kind": "parquet", "path": os.path.join(tables_dir, "area_replica.parquet")}
    cfg = {"check": "key_difference", "source": a, "other_source": b, "column": "id", "other_column": "id", "join_mode": "left", "save_path": f"{scratch}/kd"}
    res = jobs.run_job(spark, cfg)
    am, ar = spark.read.parquet(a["path"]), spark.read.parquet(b["path"])
    counts = compare.key_difference_counts(am, ar, "id", "id").first()
    assert res.summary["violation_rows"] == counts["only_left_rows"] + counts["only_right_rows"]
    cfg = {**cfg, "check": "compare", "column_pairs": [["name", "name"], ["code", "code"]], "save_path": f"{scratch}/cmp"}
    res = jobs.run_job(spark, cfg)
    assert res.summary["total_rows"] == compare.compare_cells(am, ar, "id", "id", [("name", "name")], "left").count()


def test_rule_catalog(spark, tables_dir):
    report = {r["rule_id"]: r.asDict() for r in jobs.rule_catalog_job(spark, tables_dir).collect()}
    rules = {r["rule_id"]: r for r in spark.read.parquet(os.path.join(tables_dir, "check_rules.parquet")).collect()}
    assert set(report) == {i for i, r in rules.items() if r["enabled"]}
    valid = {r["rule_id"]: r["valid"] for r in jobs.rule_validation(spark, tables_dir).collect()}
    assert set(valid) == set(rules)
    for i, row in report.items():
        assert (row["status"] == "ok") == valid[i]
        if row["status"] == "invalid":
            assert row["total_rows"] is None and row["violation_rows"] is None
    sites = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    for i, r in rules.items():
        if r["enabled"] and valid[i] and r["check_kind"] == "null" and r["table_name"] == "site_master":
            assert report[i]["violation_rows"] == sites.where(F.col(r["column_name"]).isNull()).count()
            assert report[i]["total_rows"] == sites.count()


def test_five_configured_scenarios_in_one_session(spark, tables_dir, scratch):
    sites = {"kind": "parquet", "path": os.path.join(tables_dir, "site_master.parquet")}
    replica = {"kind": "parquet", "path": os.path.join(tables_dir, "site_replica.parquet")}
    areas = {"kind": "parquet", "path": os.path.join(tables_dir, "area_master.parquet")}
    areas2 = {"kind": "parquet", "path": os.path.join(tables_dir, "area_replica.parquet")}
    configs = [
        {"check": "null", "source": sites, "column": "address_id"},
        {"check": "numeric", "source": sites, "column": "address_id"},
        {"check": "length", "source": sites, "column": "property_type_id", "length": 5},
        {"check": "key_difference", "source": sites, "other_source": replica, "column": "id", "other_column": "id", "join_mode": "left"},
        {"check": "compare", "source": areas, "other_source": areas2, "column": "id", "other_column": "id", "join_mode": "left",
         "column_pairs": [[c, c] for c in ["id", "code", "name", "parent_id", "area_level_id", "ppm_code", "spec_id", "is_valid"]]},
    ]
    seen = []
    for i, cfg in enumerate(configs):
        res = jobs.run_job(spark, {**cfg, "save_path": f"{scratch}/job{i}"})
        assert res.rows.count() == res.summary["violation_rows"]
        seen.append(res.summary["violation_rows"])
    df = spark.read.parquet(sites["path"])
    assert seen[0] == df.where(F.col("address_id").isNull()).count()
    assert seen[2] == df.where(R.wrong_length(F.col("property_type_id"), 5)).count()


def test_table_rules_share_passes(spark, tables_dir, scratch):
    df = spark.read.parquet(os.path.join(tables_dir, "site_master.parquet"))
    rules = [
        {"rule_id": 1, "check_kind": "null", "column_name": "address_id"},
        {"rule_id": 2, "check_kind": "numeric", "column_name": "address_id"},
        {"rule_id": 3, "check_kind": "length", "column_name": "property_type_id", "length": 5},
    ]
    got = jobs.run_table_rules(spark, df, rules, f"{scratch}/t")
    c = F.col("address_id")
    assert got[1]["violation_rows"] == df.where(c.isNull()).count()
    assert got[2] == {"total_rows": df.count(), "violation_rows": df.where(R.not_numeric(c)).count(), "null_rows": df.where(c.isNull()).count()}
    for i in (1, 2, 3):
        saved = spark.read.options(header="true", multiLine="true").csv(f"{scratch}/t/rule_id={i}")
        assert saved.count() == got[i]["violation_rows"]


def test_original_job_file_translation():
    cfg = {"data_source": "excel", "data_export_path": "/in.xlsx", "data_save_path": "/out", "need_structType": True,
           "col_name": ["id", "code"], "need_check_col_name": "code", "len": "5", "appname": "x", "master_set": "local[*]"}
    out = jobs.translate_legacy_config(cfg, "length")
    assert out == {"check": "length", "save_path": "/out", "source": {"kind": "workbook", "path": "/in.xlsx", "columns": ["id", "code"]},
                   "column": "code", "length": 5}
    with pytest.raises(ValueError):
        jobs.translate_legacy_config(cfg, "spelling")
    with pytest.raises(ValueError):
        jobs.translate_legacy_config({**cfg, "data_source": "hive"}, "null")
    with pytest.raises(KeyError):
        jobs.translate_legacy_config({k: v for k, v in cfg.items() if k != "need_check_col_name"}, "null")


def test_validation_of_a_rule_table_agrees_with_single_rules(spark, tables_dir):
    schemas = {t: spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")).columns for t in jobs.DATA_TABLES}
    rules = spark.read.parquet(os.path.join(tables_dir, "check_rules.parquet"))
    # Every rule again with one field missing at a time.
    fields = [c for c in rules.columns if c not in ("rule_id", "enabled")]
    for field in [None, *fields]:
        table = rules if field is None else rules.withColumn(field, F.lit(None).cast(rules.schema[field].dataType))
        for r in table.withColumn("found", jobs.rule_problems(schemas)).collect():
            assert bool(r["found"]) == bool(jobs.validate_rule(r.asDict(recursive=True), schemas)), (field, r)


def test_every_enabled_rule_has_exactly_its_rows_saved(spark, tables_dir):
    jobs.rule_catalog_job(spark, tables_dir)
    base = jobs.work_path(spark, "rule_catalog_job")
    stale = os.path.join(base, "table=site_master", "rule_id=999")
    os.makedirs(stale)
    report = jobs.rule_catalog_job(spark, tables_dir).where("status = 'ok'").collect()
    assert not os.path.exists(stale)
    tables = {r["rule_id"]: r["table_name"] for r in spark.read.parquet(os.path.join(tables_dir, "check_rules.parquet")).collect()}
    assert report
    for r in report:
        folder = os.path.join(base, f"table={tables[r['rule_id']]}", f"rule_id={r['rule_id']}")
        assert spark.read.options(**CSV_READ_OPTIONS).csv(folder).count() == r["violation_rows"]


def test_original_job_files_keep_format_rows_and_header_names(spark, scratch):
    # Made-up tables with a dot in a column name.
    spark.createDataFrame([("1", "a"), ("2", "b"), (None, "c")], "id string, `addr.id` string").write.option("header", True).csv(f"{scratch}/left")
    spark.createDataFrame([("1", "a"), ("2", "x")], "id string, `addr.id` string").write.option("header", True).csv(f"{scratch}/right")
    cfg = {"data_source": "csv", "data_export_path": f"{scratch}/left", "data_export_path2": f"{scratch}/right",
           "data_save_path": f"{scratch}/out", "data_save_style": "json", "join_col_name1": "id", "join_col_name2": "id",
           "join_mode": "left", "need_check_col": [["addr.id", "addr.id"]], "need_check_col_name": "id"}
    result = jobs.run_legacy_job(spark, cfg, "compare")
    assert (result.summary["total_rows"], result.summary["violation_rows"]) == (3, 2)
    assert spark.read.json(f"{scratch}/out").count() == result.rows.count() == 3
    cfg["data_save_path"] = f"{scratch}/missing"
    assert [tuple(r) for r in jobs.run_legacy_job(spark, cfg, "null").rows.collect()] == [(None, "c")]
