"""Estimates from sketches and samples, and learned location and format models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators import profile
from tableaudit.plans.tables import DATA_TABLES, SITE_COLUMNS, load


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL ids per site and area table, from HLL sketches."""
    parts = [
        profile.approx_distinct(load(spark, tables_dir, t), ["id"]).select(
            F.lit(t).alias("table_name"), F.col("approx_distinct").alias("approx_distinct_ids")
        )
        for t in DATA_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL texts of every site text column, in one pass."""
    return profile.approx_distinct(load(spark, tables_dir, "site_master"), SITE_COLUMNS)


def coordinate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated deciles of the site longitudes that pass the numeric format."""
    x = F.col("coordinate_x")
    values = load(spark, tables_dir, "site_master").where(R.is_numeric_text(x)).select(x.cast("double").alias("longitude"))
    return profile.approx_quantiles(values, "longitude", [i / 10 for i in range(1, 10)])


def sampled_violation_share(spark: SparkSession, tables_dir: str, share: float = 0.01, minimum: int = 1_850) -> DataFrame:
    """Share of site rows with a non-numeric address id, estimated from a uniform sample.

    1,850 rows put the estimate within 0.03 of any share with 99% probability.
    The sample is about ``share`` of the rows and at least ``minimum`` rows
    (all rows when the table is smaller). A Bernoulli sample's size varies,
    so at the minimum the sampling rate aims 15% above it, which keeps the
    size above ``minimum`` with overwhelming probability.
    """
    df = load(spark, tables_dir, "site_master")
    n = df.count()
    fraction = 1.0 if n <= minimum else max(share, 1.15 * minimum / n)
    return profile.sample_share(df, R.not_numeric(F.col("address_id")), fraction)


def coordinate_outliers(
    spark: SparkSession, tables_dir: str, threshold: float = 3.0, min_sites: int = 5
) -> DataFrame:
    """Sites whose coordinates lie far from the other sites of their region.

    Each region's location is learned as a robust centre and spread
    (``operators.profile.location_outliers``). Everything that reads as a
    number is scored, a lone ``0`` included; other texts are left to the format checks.
    """
    df = load(spark, tables_dir, "site_master")
    x, y = F.col("coordinate_x"), F.col("coordinate_y")
    pos = df.select("id", "region_id", x.try_cast("double").alias("longitude"), y.try_cast("double").alias("latitude"))
    pos = pos.where((F.abs("longitude") < float("inf")) & (F.abs("latitude") < float("inf")))
    return profile.location_outliers(pos, "region_id", "longitude", "latitude", threshold, min_sites)


def format_rule_suggestion(spark: SparkSession, tables_dir: str, support: float = 0.95) -> DataFrame:
    """Proposed catalog rules learned from the value formats of every site text column."""
    sites = load(spark, tables_dir, "site_master")
    return profile.suggest_format_rules(sites, SITE_COLUMNS, "site_master", support)
