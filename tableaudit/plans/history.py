"""Repeated site rows and ids, conflicting versions, and histories of sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import duplicates as D
from tableaudit.operators import history as H
from tableaudit.plans.tables import SITE_COLUMNS, SITE_VALUE_COLUMNS, load, saved_table, site_rules

_ALL = ", ".join(SITE_COLUMNS + ["exported_at"])

DUPLICATE_KEYS_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS n FROM site_master WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows FROM d GROUP BY id HAVING sum(n) >= 2
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site ids on two or more rows, with their row and distinct-row counts."""
    return D.duplicate_keys(load(spark, tables_dir, "site_master"), "id")


EXACT_DUPLICATE_ROWS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM site_master GROUP BY ALL HAVING count(*) >= 2"


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows occurring more than once in full, with their number of copies."""
    return D.exact_duplicate_rows(load(spark, tables_dir, "site_master"))


_CONTENT = SITE_COLUMNS[1:]
CONFLICTING_DUPLICATES_SQL = f"""
WITH v AS (SELECT DISTINCT {', '.join(SITE_COLUMNS)} FROM site_master WHERE id IS NOT NULL)
SELECT id, count(*) AS versions,
       list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END" for c in _CONTENT)}], lambda x: x IS NOT NULL) AS differing_columns
FROM v GROUP BY id HAVING count(*) >= 2
"""


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site ids whose rows disagree in content, and the columns that disagree."""
    return D.conflicting_versions(load(spark, tables_dir, "site_master"), "id", SITE_COLUMNS)


# --- histories ------------------------------------------------------------------

_CONTENT_COLUMNS = ", ".join(SITE_VALUE_COLUMNS)


def _versions_sql(key: str) -> str:
    """Versions per key (DuckDB): one row of each time, kept where its content differs from the one before."""
    return f"""
sites AS (SELECT {key} AS key, exported_at AS seen_at, row({_CONTENT_COLUMNS}) AS content, {_CONTENT_COLUMNS} FROM site_master WHERE {key} IS NOT NULL),
states AS (SELECT * FROM sites
  QUALIFY row_number() OVER (PARTITION BY key, seen_at ORDER BY {", ".join(f"{c} NULLS FIRST" for c in SITE_VALUE_COLUMNS)}) = 1),
versions AS (SELECT * FROM states WINDOW w AS (PARTITION BY key ORDER BY seen_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w)
"""


SITE_HISTORY_SQL = f"""
WITH {_versions_sql("id")}
SELECT key AS id, {_CONTENT_COLUMNS}, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY key ORDER BY seen_at) AS valid_to FROM versions
"""


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every site with the time it began and ended, saved as a table."""
    return saved_table(H.history(load(spark, tables_dir, "site_master"), "id", "exported_at", SITE_VALUE_COLUMNS), "site_history")


_SITE_KEY_SQL = "TRY_CAST(CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN trim(id, ' ') END AS BIGINT)"

SYNC_BACKLOG_JOB_SQL = f"""
WITH {_versions_sql(_SITE_KEY_SQL)},
synced AS (SELECT id, max(synced_at) AS last_synced_at FROM site_replica WHERE id IS NOT NULL GROUP BY id)
SELECT key AS id, last_synced_at, count(*) AS missed_versions, min(seen_at) AS behind_since
FROM versions LEFT JOIN synced ON synced.id = key WHERE last_synced_at IS NULL OR seen_at > last_synced_at GROUP BY key, last_synced_at
"""


def sync_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose record changed after the downstream system last synced them: how often and since when; saved."""
    sites = load(spark, tables_dir, "site_master").withColumn("id", R.integer_key("id"))
    found = H.versions(sites, "id", "exported_at", SITE_VALUE_COLUMNS).select("id", "valid_from")
    synced = load(spark, tables_dir, "site_replica").where("id IS NOT NULL").groupBy("id").agg(F.max("synced_at").alias("last_synced_at"))
    missed = found.join(synced, "id", "left").where("last_synced_at IS NULL OR valid_from > last_synced_at")
    backlog = missed.groupBy("id").agg(F.max("last_synced_at").alias("last_synced_at"), F.count(F.lit(1)).alias("missed_versions"), F.min("valid_from").alias("behind_since"))
    return saved_table(backlog, "sync_backlog_job")


_FAILS_SQL = {
    "address_missing": "address_id IS NULL",
    "address_not_numeric": r"address_id IS NOT NULL AND NOT regexp_full_match(address_id, '[0-9]{2,}|[0-9]+\.[0-9]+')",
    "property_wrong_length": r"length(regexp_replace(property_type_id, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) IS DISTINCT FROM 5",
}

VIOLATION_HISTORY_JOB_SQL = f"""
WITH states AS ({" UNION ALL ".join(f"SELECT '{rule}' AS rule, id, exported_at AS seen_at, bool_or({fails}) AS failed FROM site_master WHERE id IS NOT NULL GROUP BY id, exported_at" for rule, fails in _FAILS_SQL.items())}),
changes AS (SELECT * FROM states QUALIFY failed <> coalesce(lag(failed) OVER (PARTITION BY rule, id ORDER BY seen_at), false)),
periods AS (SELECT *, lead(seen_at) OVER (PARTITION BY rule, id ORDER BY seen_at) AS closed_at FROM changes)
SELECT rule, id, seen_at AS opened_at, closed_at FROM periods WHERE failed
"""


def violation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each site check began to fail for a site and when it was fixed, saved as a log."""
    rules = {r.name: r.violation for r in site_rules()}
    return saved_table(H.failure_periods(load(spark, tables_dir, "site_master"), "id", "exported_at", rules), "violation_history_job")
