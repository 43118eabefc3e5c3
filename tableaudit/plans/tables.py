"""The site and area tables, their columns and the three standard site checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableaudit.operators.checks import Rule
from tableaudit.session import work_path

# Spreadsheet columns of a site, in export order.
SITE_COLUMNS = [
    "id", "code", "name", "region_id", "coordinate_x", "coordinate_y", "property_type_id",
    "area_type_id", "address_id", "address_name", "parent_id", "spec_id", "is_valid",
]
SITE_VALUE_COLUMNS = SITE_COLUMNS[1:]

# Columns of an administrative area, in export order.
AREA_COLUMNS = ["id", "code", "name", "parent_id", "area_level_id", "ppm_code", "spec_id", "is_valid"]
AREA_VALUE_COLUMNS = AREA_COLUMNS[1:]

DATA_TABLES = ("site_master", "site_replica", "area_master", "area_replica")

# Declared schema of the site export: every spreadsheet column as text.
SITE_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SITE_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType(), True)]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def site_master_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """site_master read under the declared all-text schema (no inference)."""
    return spark.read.schema(SITE_TEXT_SCHEMA).parquet(table_path(tables_dir, "site_master"))


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the table ``name`` in the work folder, written in parallel, and read it back."""
    out = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(out)
    return df.sparkSession.read.parquet(out)


def site_rules() -> list[Rule]:
    """The three configured site checks: missing, non-numeric and wrong-length values."""
    return [
        Rule.missing("address_missing", "address_id"),
        Rule.not_numeric("address_not_numeric", "address_id"),
        Rule.wrong_length("property_wrong_length", "property_type_id", 5),
    ]
