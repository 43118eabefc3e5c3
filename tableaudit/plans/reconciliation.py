"""Key differences, alignment and cell comparison between the two systems.

Area ids match as exact text. Site ids are text in the system of record and
integers downstream: a text id matches when, less surrounding spaces, it is
a decimal integer of equal value (``operators.compare.match_keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import compare, references
from tableaudit.plans.tables import AREA_COLUMNS, AREA_VALUE_COLUMNS, DATA_TABLES, SITE_COLUMNS, SITE_VALUE_COLUMNS, load, saved_table

AREA_PAIRS = [(c, c) for c in AREA_VALUE_COLUMNS]
SITE_PAIRS = [(c, c) for c in SITE_VALUE_COLUMNS]


def _areas(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "area_master"), load(spark, tables_dir, "area_replica")


def _sites(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "site_master"), load(spark, tables_dir, "site_replica")


# DuckDB form of the site id rule, for the reference statements.
_SITE_KEY_SQL = "TRY_CAST(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN trim({c}, ' ') END AS BIGINT)"
_M_KEY = _SITE_KEY_SQL.format(c="m.id")


def _eq(a: str, b: str) -> str:
    return f"({a} IS NOT DISTINCT FROM {b})"


PREFIX_COLUMNS_SQL = "SELECT " + ", ".join(f"{c} AS DR1_{c}" for c in ["id", *AREA_VALUE_COLUMNS]) + " FROM area_master"


def prefix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """area_master with every column tagged as the first table of a pair."""
    return compare.prefix_columns(load(spark, tables_dir, "area_master"), "DR1_")


KEYS_ONLY_IN_LEFT_SQL = """
SELECT a.id AS DR1_id, CAST(NULL AS VARCHAR) AS DR2_id FROM area_master a
WHERE NOT EXISTS (SELECT 1 FROM area_replica b WHERE a.id = b.id)
"""


def keys_only_in_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area rows of the system of record whose id the downstream system lacks."""
    a, b = _areas(spark, tables_dir)
    return compare.key_difference(a, b, "id", "id", "left")


KEYS_ONLY_IN_RIGHT_SQL = """
SELECT b.id AS DR2_id, CAST(NULL AS VARCHAR) AS DR1_id FROM area_replica b
WHERE NOT EXISTS (SELECT 1 FROM area_master a WHERE a.id = b.id)
"""


def keys_only_in_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area rows of the downstream system whose id the system of record lacks."""
    a, b = _areas(spark, tables_dir)
    return compare.key_difference(b, a, "id", "id", "left", left_prefix="DR2_", right_prefix="DR1_")


KEY_DIFFERENCE_MODES_SQL = f"""
SELECT 'left' AS mode, DR1_id, DR2_id FROM ({KEYS_ONLY_IN_LEFT_SQL})
UNION ALL
SELECT 'right', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM area_replica WHERE id IS NULL
UNION ALL
SELECT 'full', DR1_id, DR2_id FROM ({KEYS_ONLY_IN_LEFT_SQL})
UNION ALL
SELECT 'full', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM area_replica WHERE id IS NULL
"""


def key_difference_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area key difference under each join mode, tagged by mode."""
    a, b = _areas(spark, tables_dir)
    parts = [
        compare.key_difference(a, b, "id", "id", mode).select(F.lit(mode).alias("mode"), "*")
        for mode in compare.JOIN_MODES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_DIFFERENCE_ONE_WAY_SQL = f"""
SELECT m.id AS DR1_id, CAST(NULL AS BIGINT) AS DR2_id FROM site_master m
WHERE NOT EXISTS (SELECT 1 FROM site_replica r WHERE r.id = {_M_KEY})
"""


def key_difference_one_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites of the system of record the downstream system lacks; the other direction is not computed."""
    m, r = _sites(spark, tables_dir)
    return compare.key_difference(m, r, "id", "id", "left")


KEY_DIFFERENCE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM area_master a WHERE NOT EXISTS (SELECT 1 FROM area_replica b WHERE a.id = b.id)) AS only_left_rows,
       (SELECT count(*) FROM area_replica b WHERE NOT EXISTS (SELECT 1 FROM area_master a WHERE a.id = b.id)) AS only_right_rows
"""


def key_difference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area rows without partner in each direction, as rows, in one aggregation."""
    a, b = _areas(spark, tables_dir)
    return compare.key_difference_counts(a, b, "id", "id")


ALIGN_COMMON_KEYS_SQL = """
SELECT 1 AS side, a.* FROM area_master a WHERE EXISTS (SELECT 1 FROM area_replica b WHERE a.id = b.id)
UNION ALL
SELECT 2 AS side, b.* FROM area_replica b WHERE EXISTS (SELECT 1 FROM area_master a WHERE a.id = b.id)
"""


def align_common_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both area tables cut down to rows whose id occurs in the other, tagged by side."""
    a, b = _areas(spark, tables_dir)
    left, right = compare.align_common_keys(a, b, "id", "id")
    return left.select(F.lit(1).alias("side"), "*").unionByName(right.select(F.lit(2).alias("side"), "*"))


def _flags_sql(pairs, l="m", r="r") -> str:
    return ", ".join(f"{_eq(f'{l}.{a}', f'{r}.{b}')} AS {a}_diff" for a, b in pairs)


COMPARE_CELLS_SQL = f"""
SELECT m.id, {_flags_sql(SITE_PAIRS)}
FROM site_master m LEFT JOIN site_replica r ON r.id = {_M_KEY}
"""


def compare_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site tables compared cell by cell by site id, keeping unmatched record-system rows."""
    m, r = _sites(spark, tables_dir)
    return compare.compare_cells(m, r, "id", "id", SITE_PAIRS, "left")


COMPARE_CELLS_FULL_SQL = f"""
SELECT CASE WHEN m.__p THEN m.id ELSE r.id END AS id, {_flags_sql(AREA_PAIRS)}
FROM (SELECT *, true AS __p FROM area_master) m FULL JOIN area_replica r ON m.id = r.id
"""


def compare_cells_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area tables compared cell by cell, keeping rows of either side without partner."""
    a, b = _areas(spark, tables_dir)
    return compare.compare_cells(a, b, "id", "id", AREA_PAIRS, "full")


NULL_SAFE_EQUAL_SQL = f"""
SELECT m.id, {_eq('m.name', 'r.name')} AS name_equal FROM area_master m JOIN area_replica r ON m.id = r.id
"""


def null_safe_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of area rows with the same id: are the names equal, NULL equalling NULL."""
    a, b = _areas(spark, tables_dir)
    return compare.compare_cells(a, b, "id", "id", [("name", "name")], "inner", suffix="_equal")


MISMATCH_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT m.id, '{c}' AS column_name, m.{c} AS master_value, r.{c} AS replica_value "
    f"FROM site_master m JOIN site_replica r ON r.id = {_M_KEY} WHERE NOT {_eq(f'm.{c}', f'r.{c}')}"
    for c in SITE_VALUE_COLUMNS
)


def mismatch_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every differing cell between matched sites, one row each."""
    m, r = _sites(spark, tables_dir)
    return compare.mismatch_cells(m, r, "id", "id", SITE_PAIRS)


MISMATCH_RATE_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS compared_pairs, count(*) FILTER (WHERE NOT {_eq(f'm.{c}', f'r.{c}')}) AS unequal_pairs "
    f"FROM site_master m JOIN site_replica r ON r.id = {_M_KEY}"
    for c in SITE_VALUE_COLUMNS
)


def mismatch_rate_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per compared site column: matched pairs and how many differ, from one join."""
    m, r = _sites(spark, tables_dir)
    return compare.mismatch_counts(m, r, "id", "id", SITE_PAIRS)


def replica_drift_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: site rows, rows the downstream system lacks, and matched rows whose values differ.

    Identical record-system rows behave identically, so they are first
    collapsed to one row with its multiplicity. Each distinct row is joined
    with its partners, reduced to "has a partner" and "some partner
    differs", and counted back with its multiplicity; a row with several
    partners is therefore counted once. Everything is a deterministic
    function of the data, so a recomputed task gives the same answer.
    """
    m, r = _sites(spark, tables_dir)
    row_cols = m.columns
    lk, rk = compare.match_keys(m, r, "id", "id")
    distinct_rows = m.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("__n")).withColumn("__k", lk)
    partners = r.select(
        rk.alias("__k"), F.lit(True).alias("__rp"), *[F.col(c).alias(f"__r_{c}") for c in SITE_VALUE_COLUMNS]
    ).where(F.col("__k").isNotNull())
    joined = distinct_rows.where(F.col("__k").isNotNull()).join(partners, "__k", "left")
    differs = F.lit(False)
    for c in SITE_VALUE_COLUMNS:
        differs = differs | ~R.null_safe_equal(F.col(c), F.col(f"__r_{c}"))
    matched = F.col("__rp").isNotNull()
    per_row = joined.groupBy(*row_cols, "__n").agg(
        F.max(matched).alias("__matched"), F.max(matched & differs).alias("__differs")
    )
    unkeyed = distinct_rows.where(F.col("__k").isNull()).select(
        *row_cols, "__n", F.lit(False).alias("__matched"), F.lit(False).alias("__differs")
    )
    n = F.col("__n")
    return per_row.unionByName(unkeyed).groupBy("region_id").agg(
        F.sum(n).cast("bigint").alias("master_rows"),
        F.coalesce(F.sum(F.when(~F.col("__matched"), n)), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.when(F.col("__differs"), n)), F.lit(0)).cast("bigint").alias("differing_rows"),
    )


REPLICA_DRIFT_BY_REGION_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS rn, * FROM site_master),
p AS (SELECT m.rn, m.region_id, r.id AS rid,
             ({' OR '.join(f'NOT {_eq(f"m.{c}", f"r.{c}")}' for c in SITE_VALUE_COLUMNS)}) AS d
      FROM m LEFT JOIN site_replica r ON r.id = {_M_KEY}),
per AS (SELECT rn, any_value(region_id) AS region_id, bool_or(rid IS NOT NULL) AS matched,
               bool_or(rid IS NOT NULL AND d) AS differs FROM p GROUP BY rn)
SELECT region_id, count(*) AS master_rows, count(*) FILTER (WHERE NOT matched) AS missing_rows,
       count(*) FILTER (WHERE differs) AS differing_rows FROM per GROUP BY region_id
"""


RECONCILE_SQL = f"""
SELECT m.id, {_flags_sql(AREA_PAIRS)} FROM area_master m JOIN area_replica r ON m.id = r.id
WHERE NOT ({' AND '.join(_eq(f'm.{c}', f'r.{c}') for c, _ in AREA_PAIRS)})
"""


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the area tables: unmatched counts, then the matched rows whose values differ."""
    from tableaudit.plans.jobs import run_reconcile

    a, b = _areas(spark, tables_dir)
    return run_reconcile(spark, a, b, AREA_PAIRS, "reconcile")


RECONCILE_SITES_SQL = f"""
SELECT m.id, {_flags_sql(SITE_PAIRS)} FROM site_master m JOIN site_replica r ON r.id = {_M_KEY}
WHERE NOT ({' AND '.join(_eq(f'm.{c}', f'r.{c}') for c, _ in SITE_PAIRS)})
"""


def reconcile_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the site tables: unmatched counts, then the matched rows whose values differ."""
    from tableaudit.plans.jobs import run_reconcile

    m, r = _sites(spark, tables_dir)
    return run_reconcile(spark, m, r, SITE_PAIRS, "reconcile_sites")


def approx_key_difference_counts(spark: SparkSession, tables_dir: str, lg_entries: int = 16) -> DataFrame:
    """Estimated distinct site ids held by one system only, from theta sketches.

    Each side is summarised by one mergeable sketch built with partial
    aggregation; the set differences are taken on the two sketches. With
    2^16 nominal entries the error is well under 1% of the distinct ids of
    both tables together (and exact while they fit the sketch).
    """
    m, r = _sites(spark, tables_dir)
    lk, rk = compare.match_keys(m, r, "id", "id")
    keys = m.select(lk.alias("k"), F.lit(1).alias("side")).unionByName(r.select(rk.alias("k"), F.lit(2).alias("side")))
    sketches = keys.where(F.col("k").isNotNull()).agg(
        F.theta_sketch_agg(F.when(F.col("side") == 1, F.col("k")), lg_entries).alias("a"),
        F.theta_sketch_agg(F.when(F.col("side") == 2, F.col("k")), lg_entries).alias("b"),
    )
    return sketches.select(
        F.theta_sketch_estimate(F.theta_difference("a", "b")).cast("bigint").alias("only_left_ids"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).cast("bigint").alias("only_right_ids"),
    )


_MODE_JOIN_SQL = {"left": "LEFT JOIN", "inner": "JOIN", "right": "RIGHT JOIN", "full": "FULL JOIN"}

COMPARE_CELLS_MODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{mode}' AS mode, CASE WHEN m.__p THEN m.id ELSE r.id END AS id, {_flags_sql(AREA_PAIRS)} "
    f"FROM (SELECT *, true AS __p FROM area_master) m {join} area_replica r ON m.id = r.id"
    for mode, join in _MODE_JOIN_SQL.items()
)


def compare_cells_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area cell comparison under each join mode, tagged by mode."""
    a, b = _areas(spark, tables_dir)
    parts = [
        compare.compare_cells(a, b, "id", "id", AREA_PAIRS, mode).select(F.lit(mode).alias("mode"), "*")
        for mode in compare.JOIN_MODES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_CODE_KEY_SQL = "nullif(translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
MISSING_ID_RECOVERY_SQL = f"""
WITH s AS (
  SELECT 'site_master' AS table_name, code, name, {_CODE_KEY_SQL} AS k, id IS NULL AS lacks, {_SITE_KEY_SQL.format(c='id')} AS n FROM site_master
  UNION ALL
  SELECT 'site_replica', code, name, {_CODE_KEY_SQL}, id IS NULL, id FROM site_replica),
c AS (SELECT k, count(DISTINCT n) AS ids, min(n) AS one FROM s WHERE k IS NOT NULL AND n IS NOT NULL GROUP BY k)
SELECT table_name, code, name, coalesce(ids, 0) AS candidate_ids, CASE WHEN ids = 1 THEN one END AS proposed_id
FROM s LEFT JOIN c USING (k) WHERE lacks
"""


def missing_id_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows of either system without an id, and the id that other rows with their site code agree on.

    Codes match without surrounding spaces and ASCII letter case. Each code is
    reduced to its number of ids and the smallest one before the join.
    """
    master, replica = _sites(spark, tables_dir)
    code = F.translate(F.trim("code"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = F.when(code != "", code).alias("code_key")
    parts = [
        df.select(F.lit(name).alias("table_name"), "code", "name", key, F.col("id").isNull().alias("lacks_id"), number.alias("number"))
        for name, df, number in (("site_master", master, R.integer_key("id")), ("site_replica", replica, F.col("id")))
    ]
    rows = parts[0].unionByName(parts[1])
    known = rows.where(F.col("code_key").isNotNull() & F.col("number").isNotNull()).select("code_key", "number").distinct()
    per_code = known.groupBy("code_key").agg(F.count(F.lit(1)).alias("ids"), F.min("number").alias("one"))
    return rows.where("lacks_id").join(per_code, "code_key", "left").select(
        "table_name", "code", "name", F.coalesce("ids", F.lit(0)).cast("bigint").alias("candidate_ids"), F.when(F.col("ids") == 1, F.col("one")).alias("proposed_id")
    )


# --- keys and changes -------------------------------------------------------------

_COMPARED_COLUMNS = {t: SITE_COLUMNS if t.startswith("site") else AREA_COLUMNS for t in DATA_TABLES}

COLUMN_REFERENCES_SQL = f"""
WITH held AS ({" UNION ".join(f"SELECT '{t}' AS t, '{c}' AS c, CAST({c} AS VARCHAR) AS v FROM {t} WHERE {c} IS NOT NULL" for t, columns in _COMPARED_COLUMNS.items() for c in columns)}),
sizes AS (SELECT t, c, count(*) AS n FROM held GROUP BY t, c)
SELECT a.t AS table_name, a.c AS column_name, b.t AS other_table, b.c AS other_column, any_value(s.n) AS distinct_values, count(*) AS shared_values
FROM held a JOIN held b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) JOIN sizes s ON s.t = a.t AND s.c = a.c GROUP BY ALL
"""


def column_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text columns of the site and area tables hold values of which others."""
    return references.column_references({t: load(spark, tables_dir, t) for t in DATA_TABLES}, _COMPARED_COLUMNS)


_DIFFERS_SQL = ", ".join(f"CASE WHEN bool_or(r.{c} IS DISTINCT FROM m.{c}) THEN '{c}' END" for c in SITE_VALUE_COLUMNS)

SITE_SYNC_CHANGES_SQL = f"""
WITH m AS (SELECT *, {_SITE_KEY_SQL.format(c="id")} AS site FROM site_master WHERE site IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY exported_at DESC, {", ".join(f"{c} NULLS FIRST" for c in SITE_COLUMNS)}) = 1),
r AS (SELECT * FROM site_replica WHERE id IS NOT NULL),
updates AS (SELECT m.site, list_filter([{_DIFFERS_SQL}], lambda x: x IS NOT NULL) AS changed FROM m JOIN r ON r.id = m.site GROUP BY m.site)
SELECT site AS id, 'update' AS action, changed AS changed_columns, {", ".join(SITE_VALUE_COLUMNS)} FROM m JOIN updates USING (site) WHERE len(changed) > 0
UNION ALL SELECT site, 'insert', NULL, {", ".join(SITE_VALUE_COLUMNS)} FROM m WHERE site NOT IN (SELECT id FROM r)
UNION ALL SELECT DISTINCT id, 'delete', NULL::VARCHAR[], {", ".join("NULL" for _ in SITE_VALUE_COLUMNS)} FROM r WHERE id NOT IN (SELECT site FROM m)
"""


def site_sync_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes that bring the downstream site table in line, saved as a change set."""
    m, r = _sites(spark, tables_dir)
    return saved_table(compare.sync_changes(m, r, "id", "id", "exported_at", SITE_VALUE_COLUMNS, SITE_COLUMNS), "site_sync_changes")
