"""Jobs over the raw spreadsheet exports of further sites.

The workbooks are decoded once per job on the executors; the decoded rows
are written once to the work folder, so the records, the quarantine list and the counts are all
derived from one decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions import rules as R
from tableaudit.operators.checks import rule_counts
from tableaudit.plans.jobs import _save_summary
from tableaudit.plans.tables import SITE_COLUMNS, load, site_rules
from tableaudit.session import materialize, work_path
from tableaudit.sources import excel
from tableaudit.sources.sinks import save_result, save_with_counts


def decoded_site_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and record rows of every site export workbook, decoded once and staged."""
    return materialize(excel.decode_workbooks(load(spark, tables_dir, "site_workbooks"), SITE_COLUMNS))


def _quarantine(decoded: DataFrame, name: str) -> None:
    save_result(excel.quarantine(decoded), work_path(decoded.sparkSession, name, "quarantine"))


def excel_scan_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All workbook records as text columns bound to the site names by position."""
    decoded = decoded_site_workbooks(spark, tables_dir)
    _quarantine(decoded, "excel_scan_declared")
    return excel.records(decoded, SITE_COLUMNS)


def excel_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All workbook records with column types inferred once over every readable workbook."""
    decoded = decoded_site_workbooks(spark, tables_dir)
    _quarantine(decoded, "excel_scan_inferred")
    types = excel.infer_types(decoded, SITE_COLUMNS)
    return excel.typed_records(decoded, SITE_COLUMNS, types)


def workbook_numeric_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded workbook records whose address id fails the numeric format, saved and counted."""
    decoded = decoded_site_workbooks(spark, tables_dir)
    _quarantine(decoded, "workbook_numeric_format_job")
    recs = excel.records(decoded, SITE_COLUMNS)
    c = F.col("address_id")
    bad = R.not_numeric(c)
    out = work_path(spark, "workbook_numeric_format_job", "violations")
    counts = {"total_rows": F.count(F.lit(1)), "null_rows": F.count_if(c.isNull()), "violation_rows": F.count_if(bad)}
    summary = save_with_counts(recs, bad, out, counts, num_files=None)
    _save_summary(spark, summary, out + "_summary")
    return recs.where(bad)


def workbook_missing_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook records without an address id, saved as JSON and counted; column names come from each header row."""
    decoded = materialize(excel.decode_named_workbooks(load(spark, tables_dir, "site_workbooks")), "workbooks")
    _quarantine(decoded, "workbook_missing_value_job")
    recs = excel.named_records(decoded).select("file_name", "row_number", *SITE_COLUMNS)
    bad = R.missing("address_id")
    out = work_path(spark, "workbook_missing_value_job", "violations")
    counts = {"total_rows": F.count(F.lit(1)), "violation_rows": F.count_if(bad)}
    _save_summary(spark, save_with_counts(recs, bad, out, counts, fmt="json", num_files=None), out + "_summary")
    return recs.where(bad)


def violations_by_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: readable or not, decoded records and failures of the three site checks."""
    decoded = decoded_site_workbooks(spark, tables_dir)
    status = excel.file_status(decoded)
    counts = rule_counts(excel.records(decoded, SITE_COLUMNS), site_rules(), [F.col("file_name")])
    counts = counts.withColumnRenamed("total_rows", "record_rows")
    joined = status.join(counts, "file_name", "left")
    cols = ["record_rows", "address_missing_rows", "address_not_numeric_rows", "property_wrong_length_rows"]
    return joined.select(
        "file_name",
        "readable",
        *[F.when(F.col("readable"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in cols],
    )


def workbook_cell_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site export workbook and column: how many cells are numbers, text or missing."""
    return excel.cell_kind_profile(decoded_site_workbooks(spark, tables_dir), SITE_COLUMNS)
