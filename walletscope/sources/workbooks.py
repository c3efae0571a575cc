"""Reading delivered spreadsheet workbooks and curating the payments in them.

A workbook is a zip file of XML parts. Tasks read the first sheet as a stream, row by row, so a long sheet needs no
more memory than its shared texts. Nothing about one file can stop the others: a file that can't be read, or lacks a
column, is reported with the reason, and rows that break a content rule are set aside with the rule.
"""

from __future__ import annotations

import io
import os
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.session import cut_lineage
from walletscope.sources import curate, outputs, schemas
from walletscope.sources.tables import read_table

ROWS_A_BATCH = 4096
PARTS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

ROW_SCHEMA = "file_path string, row int, header array<string>, cells array<string>, error string"
_ARROW = pa.schema([("file_path", pa.string()), ("row", pa.int32()), ("header", pa.list_(pa.string())),
                    ("cells", pa.list_(pa.string())), ("error", pa.string())])


# ---------------------------------------------------------------------------
# One workbook
# ---------------------------------------------------------------------------

def _first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the first sheet in workbook order, whatever its name."""
    first = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{SHEET}sheets/{SHEET}sheet")
    if first is None:
        raise ValueError("the workbook has no sheet")
    for part in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(f"{PARTS}Relationship"):
        if part.get("Id") == first.get(LINK):
            return posixpath.normpath(posixpath.join("/xl", part.get("Target"))).lstrip("/")
    raise ValueError("the first sheet has no part")


def _text(node: ElementTree.Element) -> str:
    """Text of a shared or inline string: its own, or that of its formatted runs, without reading aids."""
    own = [node.findtext(f"{SHEET}t") or ""]
    return "".join(own + [run.findtext(f"{SHEET}t") or "" for run in node.findall(f"{SHEET}r")])


def _shared(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as part:
        out = []
        for _, node in ElementTree.iterparse(part):
            if node.tag == f"{SHEET}si":
                out.append(_text(node))
                node.clear()
        return out


def _column(reference: str | None, following: int) -> int:
    """Place of a cell from a reference such as ``AB12``; a cell without one follows the cell before it."""
    letters = (reference or "").rstrip("0123456789")
    if not letters:
        return following
    place = 0
    for letter in letters:
        place = 26 * place + ord(letter) - ord("A") + 1
    return place - 1


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as the texts of their values; a formula gives its cached value, an empty cell None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        texts = _shared(book)
        with book.open(_first_sheet(book)) as part:
            events = ElementTree.iterparse(part, events=("start", "end"))
            _, root = next(events)
            for event, node in events:
                if event != "end" or node.tag != f"{SHEET}row":
                    continue
                row: list[str | None] = []
                for cell in node.iter(f"{SHEET}c"):
                    kind, value = cell.get("t"), cell.findtext(f"{SHEET}v")
                    if kind == "s" and value is not None:
                        value = texts[int(value)]
                    elif kind == "inlineStr":
                        inline = cell.find(f"{SHEET}is")
                        value = None if inline is None else _text(inline)
                    place = _column(cell.get("r"), len(row))
                    row += [None] * (place + 1 - len(row))
                    row[place] = value or None
                yield row
                node.clear()
                for held in root:   # finished rows would otherwise stay in the sheet's list
                    if held.tag == f"{SHEET}sheetData":
                        held.clear()


# ---------------------------------------------------------------------------
# All workbooks
# ---------------------------------------------------------------------------

def read_workbooks(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of every file of ``files`` (file_path, content).

    Returns ``file_path``, ``row`` (counted from 1, the header), the trimmed ``header``, and ``cells`` of the same
    length: short rows are filled with nulls, longer ones cut, rows without a value left out. Each file also has its
    header as row 1 without cells. A file that can't be read has a single row 0 with the ``error``.
    """

    def records(path: str, content: bytes | None) -> Iterator[tuple]:
        header = None
        try:
            for number, row in enumerate(sheet_rows(content or b""), 1):
                if header is None:
                    header = [(name or "").strip() for name in row]
                    yield path, number, header, None, None
                elif any(v is not None for v in row[:len(header)]) or any(v is not None for v in row):
                    yield path, number, header, (row + [None] * len(header))[:len(header)], None
            if header is None:
                yield path, 0, None, None, "the first sheet is empty"
        except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, ValueError, IndexError) as error:
            yield path, 0, None, None, f"{type(error).__name__}: {error}"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                waiting = []
                for record in records(path.as_py(), content.as_py()):
                    waiting.append(record)
                    if len(waiting) == ROWS_A_BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), _ARROW.types)], schema=_ARROW)
                        waiting = []
                if waiting:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), _ARROW.types)], schema=_ARROW)

    return files.select("file_path", "content").mapInArrow(work, ROW_SCHEMA)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of all delivered workbooks as text, and one row with the ``error`` for each file that can't be read."""
    return read_workbooks(read_table(spark, data_dir, "workbooks")).where("cells is not null or error is not null")


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _typed(value: Column, kind: str) -> Column:
    """A cell's text as the column's type; null if it is no number, or no whole one where that is asked for."""
    if kind == schemas.S:
        return value
    number = F.when(value.rlike(NUMBER), value)
    if kind == schemas.D:
        return number.try_cast("double")
    exact = number.try_cast("double")
    plain = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), plain.try_cast("long"))


def payment_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed payment rows of what ``read_workbooks`` gave, and the files refused, with the reason.

    Columns are found by name, the first of repeated ones. A file that lacks one is refused whole.
    """
    wanted = F.array(*[F.lit(c) for c in schemas.columns("payments")])
    missing = F.array_except(wanted, F.coalesce("header", F.array().cast("array<string>")))
    refused = rows.where("cells is null").select("file_path", F.when(F.col("error").isNotNull(), F.col("error")).when(
        F.size(missing) > 0, F.concat(F.lit("missing column(s): "), F.array_join(missing, ", "))).alias("reason")).where(
        "reason is not null")
    cell = lambda name: F.get("cells", F.array_position("header", name).cast("int") - 1)
    typed = rows.where(F.col("cells").isNotNull() & (F.size(missing) == 0)).select(
        "file_path", "row", *[_typed(cell(c), kind).alias(c) for c, kind, _ in schemas.SOURCES["payments"]])
    return typed, refused


def curate_workbooks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Payments of all delivered workbooks in one typed table, equal rows once over all files.

    Beside it are written ``set_aside``, the rows that break a content rule with their file and the rules, and
    ``files``, which has for each file the rows read, set aside and kept, or the reason why it was refused.
    """
    root = output or os.path.join(outputs.output_root(spark), "workbooks")
    rows = cut_lineage(read_workbooks(read_table(spark, data_dir, "workbooks")))
    typed, refused = payment_rows(rows)
    tagged = cut_lineage(typed.withColumn("rules", curate.broken_rules("payments")))
    bad = F.size("rules") > 0
    tagged.where(bad).withColumn("rules", F.array_join("rules", "; ")).write.mode("overwrite").parquet(
        os.path.join(root, "set_aside"))
    counts = tagged.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(bad).alias("set_aside"),
                                             F.count_if(~bad).alias("kept"))
    files = rows.select("file_path").distinct().join(counts, "file_path", "left").na.fill(0).join(refused, "file_path", "left")
    files.write.mode("overwrite").parquet(os.path.join(root, "files"))
    kept = tagged.where(~bad).select(*schemas.columns("payments")).dropDuplicates()
    kept.withColumn("period", F.substring("period_raw", 1, 7)).write.mode("overwrite").parquet(os.path.join(root, "payments"))
    return spark.read.parquet(os.path.join(root, "payments"))
