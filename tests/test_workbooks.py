"""Workbooks made up for the tests, as spreadsheet programs store them."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from walletscope.sources import schemas, workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(rows: str, shared: list[str] = (), first: str = "sheet2.xml") -> bytes:
    """A workbook whose first sheet in order is stored under another name than usual."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELS}"><sheets><sheet name="a" r:id="r9"/>'
                                      '<sheet name="b" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="r1" Target="worksheets/other.xml"/><Relationship Id="r9" Target="/xl/worksheets/{first}"/></Relationships>')
        z.writestr(f"xl/worksheets/{first}", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        z.writestr("xl/worksheets/other.xml", f"<worksheet {MAIN}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(f"<si>{s}</si>" for s in shared) + "</sst>")
    return out.getvalue()


def inline(values) -> str:
    return "<row>" + "".join("<c/>" if v is None else f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values) + "</row>"


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>b</t></is></c><c r="C1" t="s"><v>1</v></c></row>'
FILES = {
    "cells": book(HEADER + '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><f>1+1</f><v>2</v></c></row>'   # B is absent
                  '<row r="3"/><row r="4"><c r="B4"><f>A1</f></c></row>'                                      # no value at all
                  '<row r="5"><c r="A5"><v>7</v></c></row>'
                  '<row r="6"><c r="A6"><v>1</v></c><c r="B6"><v>2</v></c><c r="C6"><v>3</v></c><c r="D6"><v>4</v></c></row>',
                  ["<t> a </t>", "<r><t>lo</t></r><r><t>ng</t></r>", "<t> kept as is</t>"]),
    "only_header": book(HEADER, ["<t>a</t>", "<t>c</t>"]),
    "empty": book(""),
    "torn": book(HEADER)[:200],
}


def test_rows_of_the_first_sheet(spark):
    frame = spark.createDataFrame([(k, bytearray(v)) for k, v in FILES.items()], "file_path string, content binary")
    got = {}
    for r in workbooks.read_workbooks(frame).orderBy("file_path", "row").collect():
        got.setdefault(r["file_path"], []).append((r["row"], r["header"], r["cells"], bool(r["error"])))
    head = ["a", "b", "long"]
    assert got["cells"] == [(1, head, None, False), (2, head, [" kept as is", None, "2"], False),
                            (5, head, ["7", None, None], False), (6, head, ["1", "2", "3"], False)]
    assert got["only_header"] == [(1, ["a", "b", "c"], None, False)]
    assert got["empty"] == [(0, None, None, True)] and got["torn"] == [(0, None, None, True)]


@pytest.fixture
def delivery(spark, tmp_path):
    columns = schemas.columns("payments")
    good = {c: None for c in columns} | {"doc_id": "1****", "period_raw": "2025-01-09", "n_payments": "2", "amount": "10.5"}
    rows = [good, good, good | {"n_payments": "2.5", "amount": "n/a"}, good | {"amount": "-1"}, good | {"doc_id": None},
            good | {"period_raw": "enero"}, good | {"month_count": "3.0", "avg_payments": "1e3"}]
    sheet = lambda names, rows: book(inline(names) + "".join(inline([r.get(n) for n in names]) for r in rows))
    turned = columns[::-1] + ["remarks", ""]
    files = [("a", sheet(columns, rows)), ("b", sheet(turned, [good | {"remarks": "x"}])),
             ("c", sheet(columns[1:], [good])), ("d", b"no workbook"), ("e", sheet(columns, []))]
    spark.createDataFrame([(k, bytearray(v)) for k, v in files], "file_path string, content binary").write.parquet(
        str(tmp_path / "workbooks.parquet"))
    return str(tmp_path)


def test_bad_rows_and_files_are_set_aside(spark, delivery):
    out = os.path.join(delivery, "out")
    got = workbooks.curate_workbooks(spark, delivery, out).select("n_payments", "amount", "month_count", "avg_payments", "period")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (2, 10.5, None, None, "2025-01"), (None, None, None, None, "2025-01"), (2, 10.5, 3, 1000, "2025-01")], key=str)
    files = {r["file_path"]: (r["rows_read"], r["set_aside"], r["kept"], r["reason"])
             for r in spark.read.parquet(os.path.join(out, "files")).collect()}
    assert files["a"] == (7, 3, 4, None) and files["b"] == (1, 0, 1, None) and files["e"] == (0, 0, 0, None)
    assert files["c"][3] == "missing column(s): name" and files["d"][3].startswith("BadZipFile")
    aside = spark.read.parquet(os.path.join(out, "set_aside"))
    assert sorted(r["rules"] for r in aside.collect()) == ["amount non-negative", "doc_id not null", "period_raw pattern"]


def test_every_delivered_file_is_accounted_for(spark, sf0001):
    rows = workbooks.ingest_workbooks(spark, sf0001)
    assert rows.where("error is not null or size(header) <> size(cells)").isEmpty()
    assert rows.where(F.exists("cells", lambda c: c.isNotNull())).count() == rows.count() > 0
