"""The area hierarchy: roots, depths, cycles, orphans and sites per top area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import compare
from tableaudit.operators import hierarchy as H
from tableaudit.operators.checks import rule_counts
from tableaudit.plans.site_checks import VIOLATIONS_BY_REGION_SQL
from tableaudit.plans.tables import load, site_rules
from tableaudit.session import materialize


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.parent_links(load(spark, tables_dir, "area_master"))


def area_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area with its root, its depth, and whether its chain of parents never ends."""
    return H.resolve_roots(_links(spark, tables_dir))


def area_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas lying on a cycle of parent references, with the cycle's length and smallest id."""
    return H.cycles(_links(spark, tables_dir))


def sites_per_top_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows per top-level area, following each site's region up the hierarchy.

    Site rows are first counted per region (partial aggregation absorbs the
    hot region), so only one row per region meets the area paths.
    """
    paths = area_hierarchy_paths(spark, tables_dir).select(F.col("id").alias("region_id"), "root_id")
    per_region = load(spark, tables_dir, "site_master").groupBy("region_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_region.join(paths, "region_id", "left")
        .groupBy("root_id")
        .agg(F.sum("n").cast("bigint").alias("site_rows"))
    )


REGION_ORPHANS_SQL = """
SELECT s.region_id AS DR1_region_id, CAST(NULL AS VARCHAR) AS DR2_id FROM site_master s
WHERE NOT EXISTS (SELECT 1 FROM area_master a WHERE a.id = s.region_id)
"""


def region_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose region reference matches no area id (NULL included)."""
    return compare.key_difference(
        load(spark, tables_dir, "site_master"), load(spark, tables_dir, "area_master"), "region_id", "id", "left"
    )


AREA_PARENT_ORPHANS_SQL = """
SELECT a.id, a.parent_id, a.area_level_id FROM area_master a
WHERE a.parent_id IS NOT NULL AND a.parent_id <> ''
  AND NOT EXISTS (SELECT 1 FROM area_master p WHERE p.id = a.parent_id)
"""


def area_parent_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area rows whose parent reference is set but names no area."""
    areas = load(spark, tables_dir, "area_master")
    return H.set_reference_orphans(areas, "parent_id", areas, "id").select("id", "parent_id", "area_level_id")


SITE_PARENT_ORPHANS_SQL = """
SELECT s.id, s.parent_id FROM site_master s
WHERE s.parent_id IS NOT NULL AND s.parent_id <> ''
  AND NOT EXISTS (SELECT 1 FROM site_master p WHERE p.id = s.parent_id)
"""


def site_parent_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose hosting-site reference is set but names no site."""
    sites = load(spark, tables_dir, "site_master")
    return H.set_reference_orphans(sites, "parent_id", sites, "id").select("id", "parent_id")


# Reference statements: a step-by-step walk of the parent chains, bounded by
# the number of areas, so a chain that is still going after that many steps
# never ends.
_WALK_SQL = """
WITH RECURSIVE per AS (
  SELECT id, min(parent_id) AS ref FROM area_master WHERE id IS NOT NULL GROUP BY id),
links AS (
  SELECT p.id, CASE WHEN p.ref <> '' AND EXISTS (SELECT 1 FROM per q WHERE q.id = p.ref) THEN p.ref END AS parent
  FROM per p),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.cur
  WHERE l.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM links)),
ends AS (SELECT id, arg_max(cur, depth) AS last, max(depth) AS d FROM walk GROUP BY id),
paths AS (
  SELECT e.id, CASE WHEN l.parent IS NULL THEN e.last END AS root_id,
         CASE WHEN l.parent IS NULL THEN e.d END::INTEGER AS depth, l.parent IS NOT NULL AS cyclic
  FROM ends e JOIN links l ON l.id = e.last)
"""

AREA_HIERARCHY_PATHS_SQL = _WALK_SQL + "SELECT id, root_id, depth, cyclic FROM paths"

AREA_CYCLES_SQL = _WALK_SQL + """,
cyc AS (SELECT id, min(depth) AS len FROM walk WHERE depth > 0 AND cur = id GROUP BY id)
SELECT c.id, c.len::INTEGER AS cycle_length,
       (SELECT min(w.cur) FROM walk w WHERE w.id = c.id AND w.depth < c.len) AS cycle_id
FROM cyc c
"""

SITES_PER_TOP_AREA_SQL = _WALK_SQL + """
SELECT p.root_id, count(*) AS site_rows FROM site_master s LEFT JOIN paths p ON p.id = s.region_id GROUP BY p.root_id
"""


def violations_by_area_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows and failures of the three site checks per area, each area including all areas below it.

    Sites are counted per region first, so the hierarchy carries one row per
    area. Areas on a cycle are below each other; areas without sites are left out.
    """
    counts = rule_counts(load(spark, tables_dir, "site_master"), site_rules(), [F.col("region_id").alias("id")])
    return H.subtree_sums(_links(spark, tables_dir), counts.where("id IS NOT NULL")).where("total_rows > 0")


VIOLATIONS_BY_AREA_TREE_SQL = f"""
WITH RECURSIVE per AS (SELECT id, min(parent_id) AS ref FROM area_master WHERE id IS NOT NULL GROUP BY id),
below(id, area) AS (
  SELECT id, id FROM per
  UNION
  SELECT p.ref, b.area FROM below b JOIN per p ON p.id = b.id WHERE p.ref <> '' AND p.ref IN (SELECT id FROM per)),
counts AS ({VIOLATIONS_BY_REGION_SQL})
SELECT b.id, sum(total_rows)::BIGINT AS total_rows, sum(address_missing_rows)::BIGINT AS address_missing_rows,
       sum(address_not_numeric_rows)::BIGINT AS address_not_numeric_rows, sum(property_wrong_length_rows)::BIGINT AS property_wrong_length_rows
FROM below b JOIN counts c ON c.region_id = b.area GROUP BY b.id
"""


def area_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sites per area and system, each following its own area hierarchy, and those that both have there.

    Most sites lie in one region on each side, so sites are first counted by
    the regions that hold them. Only these few combinations climb the
    hierarchies, and a site with several regions below an area counts once.
    """
    key = {"master": R.integer_key("id"), "replica": F.col("id")}
    sites = [
        load(spark, tables_dir, f"site_{side}").select(k.alias("site"), F.lit(side).alias("side"), "region_id").where("site IS NOT NULL AND region_id IS NOT NULL")
        for side, k in key.items()
    ]
    regions = F.array_sort(F.collect_set(F.struct("side", "region_id"))).alias("regions")
    alike = sites[0].unionByName(sites[1]).groupBy("site").agg(regions).groupBy("regions").agg(F.count(F.lit(1)).alias("n"))
    held = materialize(alike.select("regions", "n", F.inline("regions")), "site-regions")
    covered = [
        held.where(F.col("side") == side).join(H.coverage(H.parent_links(load(spark, tables_dir, f"area_{side}"))), F.col("region_id") == F.col("area"))
        for side in key
    ]
    both = covered[0].unionByName(covered[1]).groupBy("id", "regions").agg(F.max("n").alias("n"), *[F.max(F.col("side") == side).alias(side) for side in key])
    return both.groupBy("id").agg(
        F.sum(F.when(F.col("master"), F.col("n")).otherwise(0)).alias("master_sites"),
        F.sum(F.when(F.col("replica"), F.col("n")).otherwise(0)).alias("replica_sites"),
        F.sum(F.when(F.col("master") & F.col("replica"), F.col("n")).otherwise(0)).alias("shared_sites"),
    )


def _covered_sites_sql(side: str, key: str) -> str:
    """``below_<side>`` and ``sites_<side>`` (DuckDB): pairs of an area and a distinct site that it covers."""
    return f"""
per_{side} AS (SELECT id, min(parent_id) AS ref FROM area_{side} WHERE id IS NOT NULL GROUP BY id),
below_{side}(id, area) AS (
  SELECT id, id FROM per_{side}
  UNION
  SELECT p.ref, b.area FROM below_{side} b JOIN per_{side} p ON p.id = b.id WHERE p.ref <> '' AND p.ref IN (SELECT id FROM per_{side})),
sites_{side} AS (SELECT DISTINCT b.id, {key} AS site FROM site_{side} s JOIN below_{side} b ON b.area = s.region_id WHERE {key} IS NOT NULL)"""


_SITE_KEY_SQL = "TRY_CAST(CASE WHEN regexp_full_match(trim(s.id, ' '), '[+-]?[0-9]+') THEN trim(s.id, ' ') END AS BIGINT)"

AREA_TOTALS_RECONCILIATION_SQL = f"""
WITH RECURSIVE {_covered_sites_sql("master", _SITE_KEY_SQL)}, {_covered_sites_sql("replica", "s.id")}
SELECT id, count(m.site) AS master_sites, count(r.site) AS replica_sites, count(m.site + r.site) AS shared_sites
FROM sites_master m FULL JOIN sites_replica r USING (id, site) GROUP BY id
"""


# --- level structure ----------------------------------------------------------

DISTRICT_LEVEL = "3"


def site_region_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose region reference names an area, but no district-level area.

    Sites hang off districts. A site row is reported when some area row has
    its region id and none of those rows is at district level; references
    to nothing are left to ``region_orphans``. The area side is reduced to
    distinct ids and written once, so that its size is known: while it is
    small, the site rows (one region may hold a tenth of them) are filtered
    where they are read.
    """
    areas = load(spark, tables_dir, "area_master").where(F.col("id").isNotNull())
    levels = areas.groupBy(F.col("id").alias("region_id")).agg(
        F.max(F.col("area_level_id").eqNullSafe(F.lit(DISTRICT_LEVEL))).alias("is_district"),
        F.min("area_level_id").alias("area_level_id"),
    )
    wrong = materialize(levels.where(~F.col("is_district")).drop("is_district"))
    sites = load(spark, tables_dir, "site_master")
    return sites.join(wrong, "region_id").select("id", "region_id", "area_level_id")


SITE_REGION_LEVEL_SQL = f"""
WITH lv AS (SELECT id, bool_or(area_level_id IS NOT DISTINCT FROM '{DISTRICT_LEVEL}') AS is_district,
                   min(area_level_id) AS area_level_id
            FROM area_master WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, s.region_id, lv.area_level_id FROM site_master s JOIN lv ON lv.id = s.region_id
WHERE NOT lv.is_district
"""


def area_level_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with a parent whose level is not exactly one above their own.

    Per distinct id, the level is the smallest level text among its rows and
    the parent is resolved as in ``area_hierarchy_paths``. Levels are compared
    as integers; a level that is not an integer makes the pair inconsistent.
    """
    areas = load(spark, tables_dir, "area_master")
    links = H.parent_links(areas)
    level = areas.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("area_level_id").alias("area_level_id"))
    parent_level = level.select(F.col("id").alias("parent"), F.col("area_level_id").alias("parent_level_id"))
    pairs = links.where(F.col("parent").isNotNull()).join(level, "id").join(parent_level, "parent")
    child_n = F.col("area_level_id").try_cast("int")
    parent_n = F.col("parent_level_id").try_cast("int")
    consistent = F.coalesce(child_n == parent_n + F.lit(1), F.lit(False))
    return pairs.where(~consistent).select("id", F.col("parent").alias("parent_id"), "area_level_id", "parent_level_id")


AREA_LEVEL_CONSISTENCY_SQL = """
WITH per AS (SELECT id, min(parent_id) AS ref, min(area_level_id) AS lvl FROM area_master WHERE id IS NOT NULL GROUP BY id),
links AS (SELECT c.id, c.lvl, p.id AS parent, p.lvl AS plvl FROM per c JOIN per p ON p.id = c.ref WHERE c.ref <> '')
SELECT id, parent AS parent_id, lvl AS area_level_id, plvl AS parent_level_id FROM links
WHERE NOT coalesce(TRY_CAST(lvl AS INTEGER) = TRY_CAST(plvl AS INTEGER) + 1, false)
"""
