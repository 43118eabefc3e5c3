"""Files that order or name their columns differently are bound by their own headers (all values made up)."""

from __future__ import annotations

import os

import pytest

from tableaudit.plans import workbooks
from tableaudit.sources.files import read_csv, text_schema
from tests.test_excel import workbook


@pytest.fixture()
def csv_folder(scratch):
    folder = os.path.join(scratch, "made up exports")
    os.makedirs(folder)
    files = {
        "a.csv": 'id,name\n1,"x,\ny"\n2,\n',
        "b.csv": '﻿name,id\n"",3\n z ,4\n',
        "c.csv": 'name,id,"more, of it"\n' + "w,5,6\n" * 3,
        "empty.csv": "",
        "header_only.csv": "other\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_csv_files_by_header(spark, csv_folder):
    merged = read_csv(spark, csv_folder)
    assert sorted(merged.columns) == ["id", "more, of it", "name", "other"]
    rows = sorted(tuple(r) for r in merged.select("id", "name", "`more, of it`").na.fill("NULL").collect())
    assert rows == [("1", "x,\ny", "NULL"), ("2", "NULL", "NULL"), ("3", "", "NULL"), ("4", " z ", "NULL"), *[("5", "w", "6")] * 3]


def test_declared_columns_must_be_in_every_header(spark, csv_folder):
    with pytest.raises(ValueError, match="header_only"):
        read_csv(spark, csv_folder, text_schema(["name", "id"]))
    some = read_csv(spark, f"{csv_folder}/[ab].csv", text_schema(["name", "id"]))
    assert sorted(map(tuple, some.na.fill("NULL").collect())) == [("", "3"), (" z ", "4"), ("NULL", "2"), ("x,\ny", "1")]


SITES = ["id", "code", "name", "region_id", "coordinate_x", "coordinate_y", "property_type_id", "area_type_id", "address_id", "address_name", "parent_id", "spec_id", "is_valid"]


def site_books() -> list[tuple[str, bytes]]:
    def row(**cells):
        return [cells.get(c) for c in SITES]

    first = workbook([SITES, row(id=1, address_id="N/A"), row(id=2, property_type_id="ABCDE"), row(id="3", address_id=12), row()])
    # Reversed columns, one of them missing.
    second = workbook([SITES[:0:-1], row(code="c4", address_id="77", property_type_id="ABCDE")[:0:-1], row(code="c5")[:0:-1]])
    return [("first.xlsx", first), ("second.xlsx", second), ("torn.xlsx", first[:700])]


@pytest.fixture()
def books_dir(spark, scratch):
    spark.createDataFrame(site_books(), "file_name string, content binary").write.parquet(f"{scratch}/site_workbooks.parquet")
    return scratch


def test_workbook_missing_values(spark, books_dir):
    found = workbooks.workbook_missing_value_job(spark, books_dir)
    assert found.columns == ["file_name", "row_number", *SITES]
    assert sorted((r.file_name, r.row_number, r.id, r.code) for r in found.collect()) == [("first.xlsx", 3, "2", None), ("first.xlsx", 5, None, None), ("second.xlsx", 3, None, "c5")]
    out = workbooks.work_path(spark, "workbook_missing_value_job", "violations")
    assert spark.read.json(out).count() == 3
    assert tuple(spark.read.json(out + "_summary").select("total_rows", "violation_rows").first()) == (6, 3)
