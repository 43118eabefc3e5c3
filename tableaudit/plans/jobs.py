"""Configured jobs: read, check, save the evidence, count.

A job computes all of its numbers in one aggregate that reads only the
checked columns and writes the evidence in one more pass, where a naive job
would re-run the whole plan once per number. Evidence that people open is
one file; the rows a job returns come from a copy written in parallel, so
that later work on them is not bound to one task.

``run_check`` runs one check described by plain values (the same shape as
one row of the rule catalog, or a YAML job file loaded with ``load_config``).
``rule_catalog_job`` runs every enabled rule of the catalog, isolating
invalid rules so that they never stop the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import rules as R
from tableaudit.operators import compare
from tableaudit.operators.duplicates import latest_rows
from tableaudit.operators.repair import repair_values
from tableaudit.plans.tables import (
    AREA_COLUMNS,
    DATA_TABLES,
    SITE_COLUMNS,
    load,
    saved_table,
    site_master_text,
    site_rules,
    table_path,
)
from tableaudit.session import materialize, remove_stage, stage, work_path
from tableaudit.sources.sinks import data_files, read_saved, read_saved_csv, save_result, write_options

CHECK_KINDS = ("null", "numeric", "length", "key_difference", "compare")
ONE_TABLE_KINDS = CHECK_KINDS[:3]


@dataclass
class JobResult:
    """Saved evidence read back, the summary counts and where things were written."""

    rows: DataFrame
    summary: dict[str, Any]
    paths: list[str] = field(default_factory=list)


def _save_summary(spark: SparkSession, summary: Mapping[str, Any], path: str) -> None:
    fields = [T.StructField(k, T.LongType() if isinstance(v, int) else T.StringType()) for k, v in summary.items()]
    df = spark.createDataFrame([tuple(summary.values())], T.StructType(fields))
    df.write.mode("overwrite").json(path)


# --- one-table jobs ---------------------------------------------------------

def _one_table_job(spark: SparkSession, df: DataFrame, violation, counts, out: str) -> JobResult:
    summary = {k: int(v) for k, v in df.agg(*[c.alias(k) for k, c in counts.items()]).first().asDict().items()}
    rows = materialize(df.where(violation), "violations")
    save_result(rows, out)
    _save_summary(spark, summary, out + "_summary")
    return JobResult(rows, summary, [out])


def missing_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows with a missing address id, saved as one CSV, with total and violation counts."""
    df = site_master_text(spark, tables_dir)
    bad = R.missing(F.col("address_id"))
    counts = {"total_rows": F.count(F.lit(1)), "violation_rows": F.count_if(bad)}
    return _one_table_job(spark, df, bad, counts, work_path(spark, "missing_value_job")).rows


def numeric_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose address id is present but not numeric, saved, with total/NULL/violation counts."""
    df = site_master_text(spark, tables_dir)
    c = F.col("address_id")
    bad = R.not_numeric(c)
    counts = {"total_rows": F.count(F.lit(1)), "null_rows": F.count_if(c.isNull()), "violation_rows": F.count_if(bad)}
    return _one_table_job(spark, df, bad, counts, work_path(spark, "numeric_format_job")).rows


def length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose property type is not exactly 5 UTF-16 units (NULL included), saved and counted."""
    df = site_master_text(spark, tables_dir)
    bad = R.wrong_length(F.col("property_type_id"), 5)
    counts = {"violation_rows": F.count_if(bad)}
    return _one_table_job(spark, df, bad, counts, work_path(spark, "length_job")).rows


# --- two-table jobs ---------------------------------------------------------

def key_difference_job_result(
    spark: SparkSession, left: DataFrame, right: DataFrame, left_key: str, right_key: str, out: str, how: str = "left", fmt: str = "csv"
) -> JobResult:
    """Both directions of a key difference saved to ``<out>1`` and ``<out>2``, with row counts."""
    # Every row is unmatched, so the counts are the written rows and the joins run once.
    d1 = materialize(compare.key_difference(left, right, left_key, right_key, how), "only_left")
    d2 = materialize(
        compare.key_difference(right, left, right_key, left_key, how, left_prefix="DR2_", right_prefix="DR1_"), "only_right"
    )
    save_result(d1, out + "1", fmt)
    save_result(d2, out + "2", fmt)
    summary = {"only_left_rows": d1.count(), "only_right_rows": d2.count()}
    _save_summary(spark, summary, out + "_summary")
    names = [R.column(c) for c in d1.columns]
    both = d1.select(F.lit(1).alias("direction"), *names).unionByName(d2.select(F.lit(2).alias("direction"), *names))
    return JobResult(both, summary, [out + "1", out + "2"])


def key_difference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows without partner in the other system, both directions saved and counted."""
    m, r = load(spark, tables_dir, "site_master"), load(spark, tables_dir, "site_replica")
    return key_difference_job_result(spark, m, r, "id", "id", work_path(spark, "key_difference_job", "site_id")).rows


def save_key_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area key difference saved to sibling folders ``<path>1`` and ``<path>2``, read back."""
    a, b = load(spark, tables_dir, "area_master"), load(spark, tables_dir, "area_replica")
    return key_difference_job_result(spark, a, b, "id", "id", work_path(spark, "save_key_difference", "area_id")).rows


def cell_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area tables compared cell by cell (mode left, all eight columns), saved as one CSV."""
    a, b = load(spark, tables_dir, "area_master"), load(spark, tables_dir, "area_replica")
    compared = materialize(compare.compare_cells(a, b, "id", "id", [(c, c) for c in AREA_COLUMNS], "left"), "compared")
    save_result(compared, work_path(spark, "cell_comparison_job"))
    return compared


def run_reconcile(spark: SparkSession, left: DataFrame, right: DataFrame, pairs, name: str) -> DataFrame:
    """Report unmatched row counts first, then save and return matched rows whose values differ."""
    counts, differing = compare.reconcile(left, right, "id", "id", pairs)
    out = work_path(spark, name)
    summary = counts.first().asDict()
    _save_summary(spark, summary, out + "/key_difference_counts")
    save_result(differing, out + "/differing_rows", num_files=None)
    return read_saved_csv(spark, out + "/differing_rows", differing.schema)


# --- saving results ---------------------------------------------------------

def save_result_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-numeric address rows saved as exactly one CSV file with a header, read back."""
    df = site_master_text(spark, tables_dir)
    out = work_path(spark, "save_result")
    save_result(df.where(R.not_numeric(F.col("address_id"))), out)
    files = data_files(out)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {out}, found {files}")
    return read_saved_csv(spark, out, df.schema)


def save_result_many_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row address flags saved by many parallel tasks (a header in each file), read back."""
    df = site_master_text(spark, tables_dir)
    rules = site_rules()[:2]
    flags = df.select("id", "exported_at", *[r.violation.alias(r.name) for r in rules])
    out = work_path(spark, "save_result_many_files")
    save_result(flags, out, num_files=None)
    return read_saved_csv(spark, out, flags.schema)


def latest_site_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the site table (latest export per id) written as a table, read back."""
    df = load(spark, tables_dir, "site_master")
    current = latest_rows(df, "id", "exported_at", SITE_COLUMNS)
    out = work_path(spark, "latest_site_version")
    current.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- rule catalog -------------------------------------------------------------

def _pairs(rule: Mapping[str, Any]) -> list[tuple[str, str]]:
    return [(p["left"], p["right"]) for p in (rule.get("column_pairs") or [])]


def validate_rule(rule: Mapping[str, Any], schemas: Mapping[str, Sequence[str]]) -> list[str]:
    """Reasons a rule cannot run; empty when it is valid."""
    problems = []
    kind, table, column = rule.get("check_kind"), rule.get("table_name"), rule.get("column_name")
    if kind not in CHECK_KINDS:
        problems.append(f"unknown check kind {kind!r}")
    if table not in schemas:
        problems.append(f"unknown table {table!r}")
    elif column not in schemas[table]:
        problems.append(f"column {column!r} not in {table}")
    if kind == "length" and not (rule.get("length") is not None and rule["length"] > 0):
        problems.append("length must be above 0")
    if kind in ("key_difference", "compare"):
        other, other_col, mode = rule.get("other_table"), rule.get("other_column"), rule.get("join_mode")
        if other not in schemas:
            problems.append(f"unknown other table {other!r}")
        elif other_col not in schemas[other]:
            problems.append(f"column {other_col!r} not in {other}")
        if mode not in compare.JOIN_MODES:
            problems.append(f"join mode {mode!r} is not one of {', '.join(compare.JOIN_MODES)}")
    if kind == "compare":
        pairs = _pairs(rule)
        if not pairs:
            problems.append("no column pairs")
        lefts = [l for l, _ in pairs]
        if len(set(lefts)) != len(lefts):
            problems.append("two pairs share a left column")
        for l, r in pairs:
            if table in schemas and l not in schemas[table]:
                problems.append(f"pair column {l!r} not in {table}")
            other = rule.get("other_table")
            if other in schemas and r not in schemas[other]:
                problems.append(f"pair column {r!r} not in {other}")
    return problems


def rule_problems(schemas: Mapping[str, Sequence[str]]) -> Column:
    """``validate_rule`` for every row of a rule table at once: its problems, an array of texts."""
    c = F.col
    kind, table, other, pairs = c("check_kind"), c("table_name"), c("other_table"), c("column_pairs")
    columns = F.create_map(*[x for t, names in schemas.items() for x in (F.lit(t), F.array(*[F.lit(n) for n in names]))])

    def no(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    def text(*parts) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("NULL")) for p in parts])

    def unknown(name: Column) -> Column:
        return no(name.isin(*schemas))

    def lacks(name: Column, column: Column) -> Column:
        return ~unknown(name) & no(F.array_contains(columns[name], column))

    two_tables, compares = kind.isin("key_difference", "compare"), kind == "compare"
    lefts = F.transform(pairs, lambda p: p["left"])
    checks = [
        (no(kind.isin(*CHECK_KINDS)), text("unknown check kind ", kind)),
        (unknown(table), text("unknown table ", table)),
        (lacks(table, c("column_name")), text("column ", c("column_name"), " not in ", table)),
        ((kind == "length") & no(c("length") > 0), F.lit("length must be above 0")),
        (two_tables & unknown(other), text("unknown other table ", other)),
        (two_tables & lacks(other, c("other_column")), text("column ", c("other_column"), " not in ", other)),
        (two_tables & no(c("join_mode").isin(*compare.JOIN_MODES)), text("unknown join mode ", c("join_mode"))),
        (compares & no(F.size(pairs) > 0), F.lit("no column pairs")),
        (compares & (F.size(F.array_distinct(lefts)) < F.size(lefts)), F.lit("two pairs share a left column")),
        (compares & F.exists(pairs, lambda p: lacks(table, p["left"])), text("a pair names a column not in ", table)),
        (compares & F.exists(pairs, lambda p: lacks(other, p["right"])), text("a pair names a column not in ", other)),
    ]
    return F.array_compact(F.array(*[F.when(failed, problem) for failed, problem in checks]))


def rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog rule, enabled or not, with whether it can run and why not."""
    schemas = {t: load(spark, tables_dir, t).columns for t in DATA_TABLES}
    found = load(spark, tables_dir, "check_rules").select("rule_id", rule_problems(schemas).alias("found"))
    valid = F.size("found") == 0
    return found.select("rule_id", valid.alias("valid"), F.when(~valid, F.concat_ws("; ", "found")).alias("problem"))


def run_check(
    spark: SparkSession,
    rule: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
    out: str,
    fmt: str = "csv",
    num_files: int | None = 1,
    all_rows: bool = False,
) -> JobResult:
    """Run one valid rule: save its offending rows to ``out`` and count.

    ``all_rows`` saves every row of a comparison, agreeing ones included.
    """
    kind = rule["check_kind"]
    df = tables[rule["table_name"]]
    total = F.count(F.lit(1))
    staged = None
    if kind in ONE_TABLE_KINDS:
        rows, bad = df, _violation(rule)
    else:
        other = tables[rule["other_table"]]
        lk, rk, how = rule["column_name"], rule["other_column"], rule["join_mode"]
        if kind == "key_difference":
            d1 = compare.key_difference(df, other, lk, rk, how)
            d2 = compare.key_difference(other, df, rk, lk, how, left_prefix="DR2_", right_prefix="DR1_")
            names = [R.column(c).cast("string").alias(c) for c in d1.columns]
            rows = d1.select(F.lit(1).alias("direction"), *names).unionByName(d2.select(F.lit(2).alias("direction"), *names))
            bad = F.lit(True)
        else:
            pairs = _pairs(rule)
            rows = compare.compare_cells(df, other, lk, rk, pairs, how)
            bad = reduce(or_, [~R.column(l + "_diff") for l, _ in pairs])
        # The join runs once: its rows are written in parallel, then counted and saved from there.
        rows, staged = stage(rows, kind)
    counts = rows.agg(total.alias("total_rows"), F.count_if(bad).alias("violation_rows")).first().asDict()
    if kind == "key_difference":
        counts["total_rows"] = df.count()
    counts["null_rows"] = df.where(R.column(rule["column_name"]).isNull()).count() if kind == "numeric" else None
    save_result(rows if all_rows else rows.where(bad), out, fmt, num_files)
    if staged:
        remove_stage(spark, staged)
    return JobResult(read_saved(spark, out, rows.schema, fmt), counts, [out])


RULE_SUMMARY_SCHEMA = "rule_id BIGINT, check_kind STRING, status STRING, total_rows BIGINT, violation_rows BIGINT, null_rows BIGINT"


def _violation(rule: Mapping[str, Any]):
    col = R.column(rule["column_name"])
    if rule["check_kind"] == "null":
        return R.missing(col)
    if rule["check_kind"] == "numeric":
        return R.not_numeric(col)
    return R.wrong_length(col, int(rule["length"]))


def run_table_rules(spark: SparkSession, df: DataFrame, rules: Sequence[Mapping[str, Any]], out: str) -> dict[int, dict[str, Any]]:
    """Run several one-table rules over one table in two passes, whatever their number.

    One aggregate computes every rule's counts. One write emits each
    offending row once per rule it fails, partitioned by ``rule_id``, so
    every rule's evidence lands in its own folder ``<out>/rule_id=<id>``;
    the write replaces ``out`` as a whole.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for rule in rules:
        i = rule["rule_id"]
        aggs.append(F.count_if(_violation(rule)).alias(f"v{i}"))
        if rule["check_kind"] == "numeric":
            aggs.append(F.count_if(R.column(rule["column_name"]).isNull()).alias(f"n{i}"))
    totals = df.agg(*aggs).first().asDict()
    failed = F.filter(F.array(*[F.when(_violation(r), F.lit(r["rule_id"])) for r in rules]), lambda x: x.isNotNull())
    evidence = df.select("*", F.explode(failed).alias("rule_id"))
    (
        evidence.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("rule_id")
        .options(**write_options("csv", len(df.columns)))
        .csv(out)
    )
    # Rules that no row fails have an empty folder of their own.
    for r in rules:
        if not totals[f"v{r['rule_id']}"]:
            save_result(df.limit(0), f"{out}/rule_id={r['rule_id']}")
    return {
        r["rule_id"]: {
            "total_rows": totals["total_rows"],
            "violation_rows": totals[f"v{r['rule_id']}"],
            "null_rows": totals.get(f"n{r['rule_id']}"),
        }
        for r in rules
    }


def rule_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every enabled catalog rule; one summary row per rule, evidence in one folder per rule.

    Invalid rules are reported without running and never stop the others.
    One-table rules are batched per table (two passes over the table for
    all of its rules); each two-table rule is its own join. The list of this
    run's rules is written first and replaces the whole output of the
    previous run, rules that are no longer enabled included.
    """
    tables = {t: load(spark, tables_dir, t) for t in DATA_TABLES}
    catalog = load(spark, tables_dir, "check_rules").where("enabled")
    problems = rule_problems({t: df.columns for t, df in tables.items()})
    rules = [r.asDict(recursive=True) for r in catalog.withColumn("problems", problems).orderBy("rule_id").collect()]
    base = work_path(spark, "rule_catalog_job")
    listed = [(r["rule_id"], "; ".join(r["problems"]) or None) for r in rules]
    spark.createDataFrame(listed, "rule_id BIGINT, problem STRING").write.mode("overwrite").json(base)
    valid = [r for r in rules if not r["problems"]]
    results: dict[int, dict[str, Any]] = {}
    for table in sorted({r["table_name"] for r in valid if r["check_kind"] in ONE_TABLE_KINDS}):
        batch = [r for r in valid if r["table_name"] == table and r["check_kind"] in ONE_TABLE_KINDS]
        results.update(run_table_rules(spark, tables[table], batch, f"{base}/table={table}"))
    for rule in valid:
        if rule["check_kind"] not in ONE_TABLE_KINDS:
            out = f"{base}/table={rule['table_name']}/rule_id={rule['rule_id']}"
            results[rule["rule_id"]] = run_check(spark, rule, tables, out, num_files=None).summary
    rows = []
    for rule in rules:
        n = results.get(rule["rule_id"], {})
        numbers = [n.get(k) for k in ("total_rows", "violation_rows", "null_rows")]
        rows.append((rule["rule_id"], rule["check_kind"], "ok" if n else "invalid", *numbers))
    report = spark.createDataFrame(rows, RULE_SUMMARY_SCHEMA)
    report.write.mode("overwrite").json(f"{base}/_report")
    return report


def quality_gate(spark: SparkSession, df: DataFrame, rules: Sequence[Mapping[str, Any]], out: str) -> DataFrame:
    """Split ``df`` by one-table rules: ``out`` holds rows that pass all of them apart from those that fail.

    Every row is written once, with ``failed_rules`` (ascending ids), to the
    folder ``quarantined=false`` or ``quarantined=true``; the write replaces
    both. Returns the quarantined rows, read back.
    """
    failed = [F.when(_violation(r), F.lit(r["rule_id"])) for r in sorted(rules, key=lambda r: r["rule_id"])]
    judged = df.withColumn("failed_rules", F.array_compact(F.array(*failed)).cast("array<bigint>"))
    judged = judged.withColumn("quarantined", F.size("failed_rules") > 0)
    judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("quarantined").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).where("quarantined").drop("quarantined")


def _site_rules_listed(spark: SparkSession, tables_dir: str, out: str) -> list[dict[str, Any]]:
    """The catalog's enabled one-table rules for site_master that can run; the others are reported in ``<out>_problems``."""
    listed = load(spark, tables_dir, "check_rules").where(F.col("enabled") & (F.col("table_name") == "site_master") & F.col("check_kind").isin(*ONE_TABLE_KINDS))
    problems = F.concat_ws("; ", rule_problems({"site_master": SITE_COLUMNS}))
    rules = [r.asDict() for r in listed.select("rule_id", "check_kind", "column_name", "length", problems.alias("problem")).collect()]
    broken = [(r["rule_id"], r["problem"]) for r in rules if r["problem"]]
    spark.createDataFrame(broken, "rule_id BIGINT, problem STRING").write.mode("overwrite").json(out + "_problems")
    return [r for r in rules if not r["problem"]]


def quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows that break an enabled one-table rule of the catalog, with the rules; accepted rows are saved beside them.

    Rules that can't run, because their column is missing for instance, are
    reported and don't stop the others.
    """
    out = work_path(spark, "quality_gate_job")
    return quality_gate(spark, load(spark, tables_dir, "site_master"), _site_rules_listed(spark, tables_dir, out), out)


def site_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows with values that break the catalog's rules replaced by the downstream system's valid ones, saved as a table.

    A value is replaced only if that system has a single valid value for the
    site. Ids are never replaced, as sites are matched by them.
    """
    breaks: dict[str, Column] = {}
    for rule in _site_rules_listed(spark, tables_dir, work_path(spark, "site_repair_job")):
        if rule["column_name"] != "id":
            bad = _violation(rule)
            breaks[rule["column_name"]] = breaks.get(rule["column_name"], F.lit(False)) | bad
    sites = load(spark, tables_dir, "site_master")
    return saved_table(repair_values(sites, load(spark, tables_dir, "site_replica"), "id", "id", breaks), "site_repair_job")


# --- jobs described by configuration -------------------------------------------

def load_config(text: str) -> dict[str, Any]:
    """Parse a YAML job description (requires PyYAML)."""
    import yaml

    cfg = yaml.safe_load(text)
    if not isinstance(cfg, dict):
        raise ValueError("a job description is a mapping")
    return cfg


def run_job(spark: SparkSession, config: Mapping[str, Any]) -> JobResult:
    """Run one configured check.

    Keys: ``check`` (one of ``CHECK_KINDS``), ``source`` (a source
    description, see ``sources.read_table``), ``column``; ``length`` for
    length checks; ``other_source``, ``other_column`` and ``join_mode`` for
    two-table checks; ``column_pairs`` (list of ``[left, right]``) for
    comparisons; ``save_path``, and optionally ``save_format`` (csv) and
    ``save_rows`` (``violations``, or ``all`` for every row compared). Any
    other missing key is an error.
    """
    from tableaudit.sources.dispatch import read_table

    kind = config["check"]
    left = read_table(spark, config["source"])
    tables = {"left": left}
    rule = {"check_kind": kind, "table_name": "left", "column_name": config["column"], "length": config.get("length")}
    if kind in ("key_difference", "compare"):
        tables["right"] = read_table(spark, config["other_source"])
        rule.update(other_table="right", other_column=config["other_column"], join_mode=config["join_mode"])
        rule["column_pairs"] = [{"left": l, "right": r} for l, r in config.get("column_pairs", [])]
    problems = validate_rule(rule, {k: v.columns for k, v in tables.items()})
    if problems:
        raise ValueError("; ".join(problems))
    every = kind == "compare" and config.get("save_rows") == "all"
    return run_check(spark, rule, tables, config["save_path"], config.get("save_format", "csv"), all_rows=every)


__all__ = [
    "CHECK_KINDS",
    "JobResult",
    "cell_comparison_job",
    "key_difference_job",
    "latest_site_version",
    "length_job",
    "missing_value_job",
    "numeric_format_job",
    "rule_catalog_job",
    "rule_validation",
    "run_check",
    "run_job",
    "save_key_difference",
    "save_result_many_files",
    "save_result_query",
    "table_path",
    "validate_rule",
]


# --- reference statements for the saved results --------------------------------

_NUMERIC_OK = r"regexp_full_match(address_id, '[0-9]{2,}|[0-9]+\.[0-9]+')"
_NOT_NUMERIC = f"(address_id IS NOT NULL AND NOT {_NUMERIC_OK})"
_SITE_KEY = "TRY_CAST(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN trim({c}, ' ') END AS BIGINT)"

MISSING_VALUE_JOB_SQL = "SELECT * FROM site_master WHERE address_id IS NULL"
NUMERIC_FORMAT_JOB_SQL = f"SELECT * FROM site_master WHERE {_NOT_NUMERIC}"
LENGTH_JOB_SQL = (
    r"SELECT * FROM site_master WHERE length(regexp_replace(property_type_id, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) "
    "IS DISTINCT FROM 5"
)
SAVE_RESULT_SQL = NUMERIC_FORMAT_JOB_SQL
SAVE_RESULT_MANY_FILES_SQL = (
    f"SELECT id, exported_at, address_id IS NULL AS address_missing, {_NOT_NUMERIC} AS address_not_numeric FROM site_master"
)
KEY_DIFFERENCE_JOB_SQL = f"""
SELECT 1 AS direction, m.id AS DR1_id, CAST(NULL AS BIGINT) AS DR2_id FROM site_master m
WHERE NOT EXISTS (SELECT 1 FROM site_replica r WHERE r.id = {_SITE_KEY.format(c='m.id')})
UNION ALL
SELECT 2, CAST(NULL AS VARCHAR), r.id FROM site_replica r
WHERE NOT EXISTS (SELECT 1 FROM site_master m WHERE r.id = {_SITE_KEY.format(c='m.id')})
"""
SAVE_KEY_DIFFERENCE_SQL = """
SELECT 1 AS direction, a.id AS DR1_id, CAST(NULL AS VARCHAR) AS DR2_id FROM area_master a
WHERE NOT EXISTS (SELECT 1 FROM area_replica b WHERE a.id = b.id)
UNION ALL
SELECT 2, CAST(NULL AS VARCHAR), b.id FROM area_replica b
WHERE NOT EXISTS (SELECT 1 FROM area_master a WHERE a.id = b.id)
"""
CELL_COMPARISON_JOB_SQL = (
    "SELECT m.id, "
    + ", ".join(f"(m.{c} IS NOT DISTINCT FROM r.{c}) AS {c}_diff" for c in AREA_COLUMNS)
    + " FROM area_master m LEFT JOIN area_replica r ON m.id = r.id"
)
LATEST_SITE_VERSION_SQL = f"""
SELECT {', '.join(SITE_COLUMNS)}, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC,
      {', '.join(f'{c} ASC NULLS FIRST' for c in SITE_COLUMNS)}) AS rn
  FROM site_master WHERE id IS NOT NULL) WHERE rn = 1
"""

_BREAKS_SQL = r"""(r.check_kind = 'null' AND v IS NULL OR r.check_kind = 'numeric' AND v IS NOT NULL AND NOT regexp_full_match(v, '[0-9]{2,}|[0-9]+\.[0-9]+')
  OR r.check_kind = 'length' AND length(regexp_replace(v, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) IS DISTINCT FROM r.length)"""
QUALITY_GATE_JOB_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS n FROM site_master),
cells AS ({" UNION ALL ".join(f"SELECT n, '{c}' AS c, {c} AS v FROM s" for c in SITE_COLUMNS)}),
failed AS (SELECT n, list(r.rule_id ORDER BY r.rule_id) AS failed_rules FROM cells JOIN check_rules r ON r.column_name = c
  WHERE r.enabled AND r.table_name = 'site_master' AND (r.check_kind <> 'length' OR r.length > 0) AND {_BREAKS_SQL} GROUP BY n)
SELECT {', '.join(SITE_COLUMNS)}, exported_at, failed_rules FROM s JOIN failed USING (n)
"""

SITE_REPAIR_JOB_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS n, {_SITE_KEY.format(c='id')} AS site FROM site_master),
rules AS (SELECT * FROM check_rules r WHERE enabled AND table_name = 'site_master' AND column_name <> 'id' AND (check_kind <> 'length' OR length > 0)),
cells AS ({" UNION ALL ".join(f"SELECT n, site, {i} AS i, '{c}' AS c, {c} AS v FROM s" for i, c in enumerate(SITE_COLUMNS[1:]))}),
there AS ({" UNION ".join(f"SELECT id, '{c}' AS c, {c} AS v FROM site_replica WHERE {c} <> ''" for c in SITE_COLUMNS[1:])}),
offers AS (SELECT id, c, any_value(v) AS new FROM there t WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.column_name = c AND {_BREAKS_SQL}) GROUP BY id, c HAVING count(*) = 1),
broken AS (SELECT n, i, x.c, new FROM cells x LEFT JOIN offers o ON o.id = x.site AND o.c = x.c WHERE EXISTS (SELECT 1 FROM rules r WHERE r.column_name = x.c AND {_BREAKS_SQL})),
fixes AS (SELECT n, {", ".join(f"any_value(new) FILTER (c = '{c}') AS new_{c}" for c in SITE_COLUMNS[1:])},
  list(c ORDER BY i) FILTER (new IS NOT NULL) AS repaired, list(c ORDER BY i) FILTER (new IS NULL) AS still FROM broken GROUP BY n)
SELECT id, {", ".join(f"coalesce(new_{c}, {c}) AS {c}" for c in SITE_COLUMNS[1:])}, exported_at, coalesce(repaired, []) AS repaired_columns, coalesce(still, []) AS open_columns
FROM s LEFT JOIN fixes USING (n)
"""


# Source kinds named by ``data_source`` in the original job files.
_LEGACY_SOURCES = {"excel": "workbook", "csv": "csv", "json": "json", "text": "text", "parquet": "parquet"}


def translate_legacy_config(cfg: Mapping[str, Any], check: str) -> dict[str, Any]:
    """Turn a job file in the original key format into a ``run_job`` description.

    Keys used: ``data_source``, ``data_export_path`` (and ``data_export_path2``),
    ``need_structType`` with ``col_name`` (or ``col_name1``/``col_name2``),
    ``need_check_col_name``, ``len``, ``join_col_name1``/``join_col_name2``,
    ``join_mode``, ``need_check_col``, ``data_save_path`` and
    ``data_save_style``. A comparison saves every row it compares. Session keys
    (``appname``, ``master_set``, ``loglevel``) are ignored: the caller owns
    the session. The check kind is not in these files, so it is passed in.
    """
    if check not in CHECK_KINDS:
        raise ValueError(f"check must be one of {CHECK_KINDS}, not {check!r}")
    kind = _LEGACY_SOURCES.get(cfg["data_source"])
    if kind is None:
        raise ValueError(f"unsupported data_source {cfg['data_source']!r}")
    declared = bool(cfg.get("need_structType"))

    def source(path_key: str, names_key: str) -> dict[str, Any]:
        spec: dict[str, Any] = {"kind": kind, "path": cfg[path_key]}
        if declared:
            spec["columns"] = list(cfg[names_key])
        return spec

    out: dict[str, Any] = {"check": check, "save_path": cfg["data_save_path"]}
    if cfg.get("data_save_style"):
        out["save_format"] = cfg["data_save_style"]
    if check in ("null", "numeric", "length"):
        out.update(source=source("data_export_path", "col_name"), column=cfg["need_check_col_name"])
        if check == "length":
            out["length"] = int(cfg["len"])
        return out
    out.update(
        source=source("data_export_path", "col_name1"),
        other_source=source("data_export_path2", "col_name2"),
        column=cfg["join_col_name1"],
        other_column=cfg["join_col_name2"],
        join_mode=cfg["join_mode"],
    )
    if check == "compare":
        out["column_pairs"] = [list(p) for p in cfg["need_check_col"]]
        out["save_rows"] = "all"
    return out


def run_legacy_job(spark: SparkSession, cfg: Mapping[str, Any] | str, check: str) -> JobResult:
    """Run a job file in the original key format (a mapping, or YAML text).

    A key difference saves its two directions to ``<data_save_path>1`` and
    ``<data_save_path>2``, as those jobs did; the other checks save to
    ``data_save_path``.
    """
    from tableaudit.sources.dispatch import read_table

    config = translate_legacy_config(load_config(cfg) if isinstance(cfg, str) else cfg, check)
    if check != "key_difference":
        return run_job(spark, config)
    left, right = read_table(spark, config["source"]), read_table(spark, config["other_source"])
    return key_difference_job_result(
        spark,
        left,
        right,
        config["column"],
        config["other_column"],
        config["save_path"],
        config["join_mode"],
        config.get("save_format", "csv"),
    )
