"""Single-table checks and profiles against their SQL statements."""

from __future__ import annotations

import pytest

from tableaudit.plans import site_checks as S
from tests.oracle import assert_same

CASES = [
    (S.null_rows, S.NULL_ROWS_SQL),
    (S.non_null_rows, S.NON_NULL_ROWS_SQL),
    (S.non_numeric_rows, S.NON_NUMERIC_ROWS_SQL),
    (S.wrong_length_rows, S.WRONG_LENGTH_ROWS_SQL),
    (S.wrong_length_rows_codepoints, S.WRONG_LENGTH_ROWS_CODEPOINTS_SQL),
    (S.wrong_length_rows_skip_nulls, S.WRONG_LENGTH_ROWS_SKIP_NULLS_SQL),
    (S.numeric_text_flags, S.NUMERIC_TEXT_FLAGS_SQL),
    (S.length_flags, S.LENGTH_FLAGS_SQL),
    (S.null_summary, S.NULL_SUMMARY_SQL),
    (S.numeric_summary, S.NUMERIC_SUMMARY_SQL),
    (S.length_summary, S.LENGTH_SUMMARY_SQL),
    (S.table_shape, S.TABLE_SHAPE_SQL),
    (S.column_null_profile, S.COLUMN_NULL_PROFILE_SQL),
    (S.column_profile, S.COLUMN_PROFILE_SQL),
    (S.value_length_histogram, S.VALUE_LENGTH_HISTOGRAM_SQL),
    (S.value_shape_profile, S.VALUE_SHAPE_PROFILE_SQL),
    (S.rare_shape_rows, S.RARE_SHAPE_ROWS_SQL),
    (S.row_quality_flags, S.ROW_QUALITY_FLAGS_SQL),
    (S.multi_rule_violations, S.MULTI_RULE_VIOLATIONS_SQL),
    (S.violations_by_region, S.VIOLATIONS_BY_REGION_SQL),
    (S.violations_by_export_day, S.VIOLATIONS_BY_EXPORT_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tables_dir, query, sql):
    assert_same(query(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("query,sql", CASES[:8], ids=[q.__name__ for q, _ in CASES[:8]])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), sql, odd)


def test_violation_preview_is_first_twenty(spark, tables_dir):
    rows = S.violation_preview(spark, tables_dir).collect()
    assert len(rows) == 20
    keys = [(r["id"] is None, r["id"]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_violation_preview_keys_match_sql(spark, data_root, folder):
    from tests.oracle import duckdb_rows, spark_rows

    tables = f"{data_root}/{folder}"
    sql = (
        f"SELECT id, exported_at, address_id FROM ({S.NON_NUMERIC_ROWS_SQL.replace('coordinate_y', 'address_id')}) "
        "ORDER BY id ASC NULLS LAST, exported_at ASC NULLS LAST, address_id ASC NULLS LAST LIMIT 20"
    )
    _, expected = duckdb_rows(sql, tables)
    _, got = spark_rows(S.violation_preview(spark, tables).select("id", "exported_at", "address_id"))
    assert got == expected
