"""One-table checks, summaries and profiles over the site and area tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import checks, positions, profile
from tableaudit.plans.tables import (
    SITE_COLUMNS,
    load,
    site_rules,
)

# Reusable SQL fragments (DuckDB dialect) for the reference statements below.
_NUMERIC_OK = r"regexp_full_match({c}, '[0-9]{{2,}}|[0-9]+\.[0-9]+')"
_UTF16_LEN = r"length(regexp_replace({c}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))"


def _not_numeric_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {_NUMERIC_OK.format(c=c)})"


def _wrong_length_sql(c: str, n: int) -> str:
    return f"({_UTF16_LEN.format(c=c)} IS DISTINCT FROM {n})"


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "site_master")


# --- row checks -----------------------------------------------------------

NULL_ROWS_SQL = "SELECT * FROM site_master WHERE region_id IS NULL"


def null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose region reference is missing ('' and blanks are values)."""
    return checks.null_rows(_sites(spark, tables_dir), "region_id")


NON_NULL_ROWS_SQL = "SELECT * FROM site_master WHERE address_id IS NOT NULL"


def non_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows that have an address id at all."""
    return checks.non_null_rows(_sites(spark, tables_dir), "address_id")


NON_NUMERIC_ROWS_SQL = f"SELECT * FROM site_master WHERE {_not_numeric_sql('coordinate_y')}"


def non_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose latitude text is present but not in the numeric format."""
    return checks.non_numeric_rows(_sites(spark, tables_dir), "coordinate_y")


WRONG_LENGTH_ROWS_SQL = f"SELECT * FROM site_master WHERE {_wrong_length_sql('code', 11)}"


def wrong_length_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose code is not exactly 11 UTF-16 units long (NULL included)."""
    return checks.wrong_length_rows(_sites(spark, tables_dir), "code", 11)


WRONG_LENGTH_ROWS_CODEPOINTS_SQL = "SELECT * FROM site_master WHERE length(property_type_id) IS DISTINCT FROM 5"


def wrong_length_rows_codepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose property type is not 5 code points long (NULL included)."""
    return checks.wrong_length_rows(_sites(spark, tables_dir), "property_type_id", 5, unit="codepoint")


WRONG_LENGTH_ROWS_SKIP_NULLS_SQL = (
    f"SELECT * FROM site_master WHERE property_type_id IS NOT NULL AND {_wrong_length_sql('property_type_id', 5)}"
)


def wrong_length_rows_skip_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose property type is present and not 5 UTF-16 units long."""
    return checks.wrong_length_rows(_sites(spark, tables_dir), "property_type_id", 5, nulls="skip")


NUMERIC_TEXT_FLAGS_SQL = f"SELECT id, address_id, {_NUMERIC_OK.format(c='address_id')} AS is_numeric FROM site_master"


def numeric_text_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site row's id and address id, flagged by the numeric format (NULL stays NULL)."""
    df = _sites(spark, tables_dir)
    return df.select("id", "address_id", R.is_numeric_text("address_id").alias("is_numeric"))


LENGTH_FLAGS_SQL = f"SELECT id, ppm_code, coalesce({_UTF16_LEN.format(c='ppm_code')} = 9, false) AS has_length FROM area_master"


def length_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area row flagged by whether its planning code is exactly 9 UTF-16 units."""
    df = load(spark, tables_dir, "area_master")
    return df.select("id", "ppm_code", R.has_length("ppm_code", 9).alias("has_length"))


def violation_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 site rows failing the numeric address check, in a repeatable order."""
    bad = checks.non_numeric_rows(_sites(spark, tables_dir), "address_id")
    order = [F.col(c).asc_nulls_last() for c in ("id", "exported_at", "address_id")]
    return checks.preview(bad, 20, order)


# --- summaries ------------------------------------------------------------

NULL_SUMMARY_SQL = (
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE address_id IS NULL) AS violation_rows FROM site_master"
)


def null_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total site rows and rows with a missing address id, in one pass."""
    return checks.null_summary(_sites(spark, tables_dir), "address_id")


NUMERIC_SUMMARY_SQL = (
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE address_id IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {_not_numeric_sql('address_id')}) AS violation_rows FROM site_master"
)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total site rows, missing address ids and non-numeric address ids, in one pass."""
    return checks.numeric_summary(_sites(spark, tables_dir), "address_id")


LENGTH_SUMMARY_SQL = (
    f"SELECT count(*) FILTER (WHERE {_wrong_length_sql('property_type_id', 5)}) AS violation_rows FROM site_master"
)


def length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose property type is NULL or not 5 UTF-16 units long."""
    return checks.length_summary(_sites(spark, tables_dir), "property_type_id", 5)


_SHAPE_TABLES = ("site_master", "site_replica", "area_master", "area_replica", "site_workbooks", "check_rules")

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS column_count"
    for t in _SHAPE_TABLES
)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and top-level columns of every site, area, workbook and rule table."""
    return checks.table_shape({t: load(spark, tables_dir, t) for t in _SHAPE_TABLES})


# --- profiles -------------------------------------------------------------

_SITE_ALL = SITE_COLUMNS + ["exported_at"]

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    + (f"count(*) FILTER (WHERE {c} = '') AS empty_rows" if c != "exported_at" else "0::BIGINT AS empty_rows")
    + " FROM site_master"
    for c in _SITE_ALL
)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every site column: rows, NULL values and empty texts."""
    return profile.column_null_profile(_sites(spark, tables_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {_not_numeric_sql(c)}) AS non_numeric_rows, "
    f"count(DISTINCT {c}) AS distinct_values, min({_UTF16_LEN.format(c=c)})::INTEGER AS min_length, "
    f"max({_UTF16_LEN.format(c=c)})::INTEGER AS max_length FROM site_master"
    for c in SITE_COLUMNS
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every site text column: NULLs, numeric failures, distinct values, length range."""
    return profile.column_profile(_sites(spark, tables_dir), SITE_COLUMNS)


VALUE_LENGTH_HISTOGRAM_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_UTF16_LEN.format(c=c)}::INTEGER AS length, count(*) AS value_rows "
    f"FROM site_master GROUP BY 2"
    for c in SITE_COLUMNS
)


def value_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every site text column: rows per UTF-16 length (NULL for NULL values)."""
    return profile.value_length_histogram(_sites(spark, tables_dir), SITE_COLUMNS)


_SHAPE_SQL = (
    "regexp_replace(regexp_replace({c}, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g')"
)

VALUE_SHAPE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_SHAPE_SQL.format(c=c)} AS shape, count(*) AS value_rows, "
    f"min({c}) AS example FROM site_master GROUP BY 2"
    for c in SITE_COLUMNS
)


def value_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every site text column: rows per value shape and the smallest example."""
    return profile.value_shape_profile(_sites(spark, tables_dir), SITE_COLUMNS)


RARE_SHAPE_ROWS_SQL = f"""
WITH s AS (SELECT id, address_id, {_SHAPE_SQL.format(c='address_id')} AS shape
           FROM site_master WHERE address_id IS NOT NULL),
     c AS (SELECT shape, count(*) AS n FROM s GROUP BY shape)
SELECT s.id, s.address_id, s.shape FROM s JOIN c USING (shape)
WHERE c.n < 0.01 * (SELECT count(*) FROM s)
"""


def rare_shape_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose address id has a shape shared by under 1% of present values."""
    return profile.rare_shape_rows(_sites(spark, tables_dir), "address_id", 0.01, keep=["id"])


# --- the three site checks at once -----------------------------------------

ROW_QUALITY_FLAGS_SQL = f"""
SELECT id, exported_at, address_id IS NULL AS address_missing,
       {_not_numeric_sql('address_id')} AS address_not_numeric,
       {_wrong_length_sql('property_type_id', 5)} AS property_wrong_length
FROM site_master
"""


def row_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site row with one flag per site check, in a single projection."""
    return checks.row_flags(_sites(spark, tables_dir), site_rules(), ["id", "exported_at"])


MULTI_RULE_VIOLATIONS_SQL = f"""
SELECT 'address_missing' AS rule, id, exported_at, address_id AS value FROM site_master WHERE address_id IS NULL
UNION ALL
SELECT 'address_not_numeric', id, exported_at, address_id FROM site_master WHERE {_not_numeric_sql('address_id')}
UNION ALL
SELECT 'property_wrong_length', id, exported_at, property_type_id FROM site_master
WHERE {_wrong_length_sql('property_type_id', 5)}
"""


def multi_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per site row and site check it fails, from one pass."""
    return checks.rule_failures(_sites(spark, tables_dir), site_rules(), ["id", "exported_at"])


def _rule_count_sql(group: str, alias: str) -> str:
    return f"""
SELECT {group} AS {alias}, count(*) AS total_rows,
       count(*) FILTER (WHERE address_id IS NULL) AS address_missing_rows,
       count(*) FILTER (WHERE {_not_numeric_sql('address_id')}) AS address_not_numeric_rows,
       count(*) FILTER (WHERE {_wrong_length_sql('property_type_id', 5)}) AS property_wrong_length_rows
FROM site_master GROUP BY 1
"""


VIOLATIONS_BY_REGION_SQL = _rule_count_sql("region_id", "region_id")


def violations_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and site-check failures per region (NULL region as one group)."""
    return checks.rule_counts(_sites(spark, tables_dir), site_rules(), [F.col("region_id")])


VIOLATIONS_BY_EXPORT_DAY_SQL = _rule_count_sql("CAST(timezone('UTC', exported_at) AS DATE)", "export_day")


def violations_by_export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and site-check failures per UTC day of export; late rows count on their own day."""
    return checks.rule_counts(_sites(spark, tables_dir), site_rules(), [R.utc_day("exported_at").alias("export_day")])


# --- reading a typed table as text ------------------------------------------

STRING_SCHEMA_SCAN_SQL = (
    "SELECT CAST(id AS VARCHAR) AS id, " + ", ".join(SITE_COLUMNS[1:]) + " FROM site_replica"
)


def string_schema_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """site_replica read under the declared site column names, every column as text."""
    from tableaudit.sources.files import as_text

    return as_text(load(spark, tables_dir, "site_replica"), SITE_COLUMNS)


# --- positions ------------------------------------------------------------------

_BOX_SQL = ", ".join(f"{side}(o.{c}) AS {side}_{c}" for c in "xy" for side in ("min", "max"))

SITE_COORDINATES_OUTSIDE_REGION_SQL = f"""
WITH s AS (SELECT id, region_id, coordinate_x, coordinate_y, coordinate_x::DOUBLE AS x, coordinate_y::DOUBLE AS y, row_number() OVER () AS n FROM site_master
  WHERE region_id IS NOT NULL AND regexp_full_match(coordinate_x, '-?[0-9]+([.][0-9]+)?') AND regexp_full_match(coordinate_y, '-?[0-9]+([.][0-9]+)?')),
boxes AS (SELECT s.n, {_BOX_SQL} FROM s JOIN s o ON o.region_id = s.region_id AND o.n <> s.n AND (s.id IS NULL OR o.id IS DISTINCT FROM s.id) GROUP BY s.n)
SELECT id, region_id, coordinate_x, coordinate_y, min_x, max_x, min_y, max_y FROM s JOIN boxes USING (n)
WHERE x < min_x OR x > max_x OR y < min_y OR y > max_y
"""


def site_coordinates_outside_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose coordinates fall outside the bounding box of the other sites in their district."""
    sites = _sites(spark, tables_dir).select("id", "region_id", "coordinate_x", "coordinate_y")
    return positions.outside_box_of_others(sites, "region_id", "id", "coordinate_x", "coordinate_y")


def nearest_other_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other site of every site row with a position, to reveal doubles and misplaced sites."""
    sites = _sites(spark, tables_dir).select("id", "coordinate_x", "coordinate_y")
    return positions.nearest_other_site(sites, "id", "coordinate_x", "coordinate_y").withColumnRenamed("distance", "distance_km")
