"""Workbook decoding on executors, with workbooks built here (all values made up for the test)."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import types as T

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    return chr(65 + i)


def _sheet(rows: list[list[object]]) -> str:
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, tuple) and v[0] == "s":
                cells.append(f'<c r="{ref}" t="s"><v>{v[1]}</v></c>')
            elif isinstance(v, tuple) and v[0] == "b":
                cells.append(f'<c r="{ref}" t="b"><v>{v[1]}</v></c>')
            elif isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook(rows, shared=(), data_sheet_file="sheet2.xml") -> bytes:
    """A two-sheet workbook whose first sheet (in workbook order) is stored as ``data_sheet_file``."""
    notes_file = "sheet1.xml" if data_sheet_file != "sheet1.xml" else "sheet9.xml"
    sst = "".join(
        f"<si><r><t>{s[:2]}</t></r><r><t xml:space=\"preserve\">{s[2:]}</t></r></si>" if len(s) > 2 else f"<si><t>{s}</t></si>"
        for s in shared
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            f'<sheet name="data" sheetId="1" r:id="rId7"/><sheet name="notes" sheetId="2" r:id="rId3"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}">'
            f'<Relationship Id="rId3" Type="worksheet" Target="worksheets/{notes_file}"/>'
            f'<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/{data_sheet_file}"/></Relationships>',
        )
        z.writestr(f"xl/worksheets/{notes_file}", _sheet([["notes only"]]))
        z.writestr(f"xl/worksheets/{data_sheet_file}", _sheet(rows))
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()


NAMES = ["id", "code", "x", "flag"]
HEADER = ["id", "code", "x", "flag"]


def _files(spark):
    good = workbook(
        [HEADER, [3200000000123, ("s", 0), 113.264512, ("b", 1)], [7, " 12 ", None, "N"], [None, ("s", 1), 5, None]],
        shared=["ZD000000001", "一二三\U00020000"],
    )
    plain = workbook([HEADER, [8, "AB", 1.5, "Y"]], data_sheet_file="sheet1.xml")
    broken = good[: len(good) // 2]
    rows = [("a.xlsx", good), ("b.xlsx", plain), ("c.xlsx", broken)]
    return spark.createDataFrame(rows, "file_name string, content binary")


def test_original_job_files_run(spark, scratch):
    import os

    from tableaudit.plans import jobs

    # A made-up export: the two workbooks of this module written to disk.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    for name, content in [("a.xlsx", _files(spark).where("file_name = 'a.xlsx'").first()["content"])]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    path = os.path.join(folder, "a.xlsx")
    text = f"""
appname: "ignored"
master_set: "local[*]"
data_export_path: "{path}"
data_save_path: "{scratch}/len"
data_save_style: "csv"
len: 5
need_structType: true
data_source: "excel"
need_check_col_name: "code"
col_name: [id, code, x, flag]
"""
    res = jobs.run_legacy_job(spark, text, "length")
    assert res.summary["violation_rows"] == 2
    two = {
        "data_source": "excel", "data_export_path": path, "data_export_path2": path, "data_save_path": f"{scratch}/kd",
        "join_col_name1": "id", "join_col_name2": "id", "join_mode": "left", "need_structType": True,
        "col_name1": NAMES, "col_name2": NAMES, "need_check_col": [["code", "code"], ["x", "x"]],
    }
    kd = jobs.run_legacy_job(spark, two, "key_difference")
    assert kd.summary == {"only_left_rows": 1, "only_right_rows": 1}
    assert os.path.isdir(f"{scratch}/kd1") and os.path.isdir(f"{scratch}/kd2")
    cmp = jobs.run_legacy_job(spark, two, "compare")
    assert cmp.summary["total_rows"] == 3 and cmp.summary["violation_rows"] == 1
