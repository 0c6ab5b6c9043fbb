"""Spreadsheet exports (.xlsx) landed as rows of ``(file_name, modified_at, content)``.

Spark has no workbook reader, so each file is opened inside a task with the
standard library (``zipfile`` and a streaming XML parser) and turned into one
row per non-empty cell. Files are spread over tasks by name; a single file is
never split, and its cells are streamed out in Arrow batches, so a task holds
one file's bytes and one batch of cells at a time. Everything after the cell
table (headers, pivots to submissions) is ordinary DataFrame work.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + [45, 46, 47])
# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = datetime(1899, 12, 30)
BATCH_ROWS = 10_000
FILES_PER_TASK = 16

CELL_SCHEMA = ("file_name string, sheet_row int, col_pos int, header string, value string, "
               "problem string")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", code))


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    """Per cell style index: does its number format show a date or time?"""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(NS + "numFmt")}
    xfs = root.find(NS + "cellXfs")
    out = []
    for xf in (xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        out.append(fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        data = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(NS + "t")) for si in ET.fromstring(data).iter(NS + "si")]


def _first_sheet(z: zipfile.ZipFile) -> str:
    """Path of the workbook's first sheet, following the workbook relationships."""
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rid = next(wb.iter(NS + "sheet")).get(REL_NS + "id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    except (KeyError, StopIteration):
        pass
    return "xl/worksheets/sheet1.xml"


def serial_to_text(serial: float) -> str:
    """A spreadsheet serial date as ``yyyy-MM-dd HH:mm:ss``, rounded to the nearest second."""
    return (SERIAL_EPOCH + timedelta(seconds=round(serial * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def number_text(v: str) -> str:
    """Shortest decimal form of a numeric cell, without a trailing ``.0``."""
    x = float(v)
    if x.is_integer() and abs(x) < 1e16:
        return str(int(x))
    return repr(x)


def _cell_value(c, shared, date_styles) -> str | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(NS + "is")
        return None if is_ is None else "".join(x.text or "" for x in is_.iter(NS + "t"))
    v = c.find(NS + "v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    style = int(c.get("s", "0"))
    if style < len(date_styles) and date_styles[style]:
        return serial_to_text(float(v.text))
    return number_text(v.text)


def sheet_rows(content: bytes):
    """Row number and ``(column, value)`` of the non-empty cells of each row of the first sheet.

    Row numbers are optional in the format; a row without one follows the row before it.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared, date_styles = _shared_strings(z), _date_styles(z)
    row_no = 0
    for _, el in ET.iterparse(z.open(_first_sheet(z)), events=("end",)):
        if el.tag != NS + "row":
            continue
        row_no = int(el.get("r") or row_no + 1)
        cells = []
        for pos, c in enumerate(el.iter(NS + "c"), 1):
            ref = c.get("r")
            value = _cell_value(c, shared, date_styles)
            if value is not None and value != "":
                cells.append((_col_number(re.match(r"[A-Z]+", ref).group(0)) if ref else pos, value))
        yield row_no, cells
        el.clear()


def workbook_cells(file_name: str, content: bytes) -> list[tuple]:
    """``(file_name, sheet_row, col_pos, header, value, problem)`` of every non-empty data cell of the
    first sheet; a file that cannot be read to its end gives only one row with its ``problem``."""
    headers: dict[int, str] = {}
    cells = []
    try:
        for row_no, row in sheet_rows(content):
            if row_no == 1:
                headers.update(row)
            else:
                cells += [(file_name, row_no, col, headers.get(col), value, None) for col, value in row]
    except Exception as exc:   # whatever a damaged file raises concerns that file only
        return [(file_name, None, None, None, None, f"{type(exc).__name__}: {exc}")]
    return cells


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            for row in workbook_cells(name, content):
                out.append(row)
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=["file_name", "sheet_row", "col_pos", "header", "value",
                                                     "problem"]).astype({"sheet_row": "Int32", "col_pos": "Int32"})
                    out = []
        if out:
            yield pd.DataFrame(out, columns=["file_name", "sheet_row", "col_pos", "header", "value",
                                             "problem"]).astype({"sheet_row": "Int32", "col_pos": "Int32"})


def _ship_by_value() -> None:
    """Send this module's parsing functions to Python workers by value, so executors need
    no copy of the package on their path."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _spread(workbooks: DataFrame, tasks: int | None = None) -> DataFrame:
    """Names and contents over ``tasks`` tasks by name; by default the number of tasks grows with that of files."""
    n = tasks or max(workbooks.sparkSession.sparkContext.defaultParallelism, workbooks.count() // FILES_PER_TASK)
    return workbooks.select("file_name", "content").repartition(n, "file_name")


def parse_workbooks(workbooks: DataFrame, tasks: int | None = None) -> DataFrame:
    """Cells and problems of every workbook; files are spread over ``tasks`` tasks by name.

    An explicit partition count keeps adaptive execution from packing many
    small files (whose cells are far larger than their zipped bytes) into one task.
    """
    _ship_by_value()
    return _spread(workbooks, tasks).mapInPandas(_parse_batches, CELL_SCHEMA)


def ingest_workbooks(workbooks: DataFrame, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(cells, bad_files): one row per non-empty data cell, and unreadable files with the reason."""
    parsed = parse_workbooks(workbooks, tasks)
    cells = parsed.where(F.col("problem").isNull()).drop("problem")
    bad = parsed.where(F.col("problem").isNotNull()).select("file_name", F.col("problem").alias("reason"))
    return cells, bad


def header_cells(workbooks: DataFrame) -> DataFrame:
    """Row-1 cells of each workbook: ``file_name``, ``col_pos``, ``header`` (as written)."""
    def headers_only(batches):
        for pdf in batches:
            out = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                out.extend(_header_row(name, content))
            yield pd.DataFrame(out, columns=["file_name", "col_pos", "header"]).astype({"col_pos": "Int32"})

    _ship_by_value()
    return _spread(workbooks).mapInPandas(headers_only, "file_name string, col_pos int, header string")


def _header_row(file_name: str, content: bytes) -> list[tuple[str, int, str]]:
    """Headers of a workbook; none if it cannot be read as far as its first row."""
    try:
        row_no, cells = next(sheet_rows(content), (1, []))
    except Exception:   # listed with its reason when the cells are parsed
        return []
    return [(file_name, col, value) for col, value in cells] if row_no == 1 else []


def submissions(cells: DataFrame, id_header: str = "ID",
                student_header_pattern: str = r"(?i)nomor induk(?! kependudukan)|\bnim\b") -> DataFrame:
    """One row per workbook submission ``(file_name, sheet_row)`` with its id and student number.

    ``response_id`` is the ``ID`` column read as an integer (null when the file
    has none); ``student_id`` is the cell under the student-number question.
    A grouped aggregate over the cells of each row, so no pivot of all columns.
    """
    name = F.regexp_replace(F.col("header"), r"(?U)^\s+|\s+$", "")
    is_id = name == id_header
    is_student = F.col("header").rlike(student_header_pattern)
    rows = cells.groupBy("file_name", "sheet_row").agg(
        F.max(F.when(is_id, F.col("value"))).alias("_id"),
        F.min_by(F.when(is_student, F.col("value")), F.when(is_student, F.col("col_pos"))).alias("student_id"),
    )
    rid = F.when(F.col("_id").rlike(r"^[+-]?\d+(\.0+)?$"), F.regexp_extract("_id", r"^([+-]?\d+)", 1).try_cast("bigint"))
    return rows.select("file_name", F.col("sheet_row").cast("int").alias("sheet_row"), rid.alias("response_id"),
                       "student_id")


def question_columns(headers: DataFrame) -> DataFrame:
    """The response column that each workbook column answers: ``file_name``, ``col_pos``, ``question``.

    Headers are compared with single spaces, without outer ones and without the
    number that tells the two competency batteries apart; which battery a column
    belongs to follows from its order in the file. Unknown headers are left out.
    """
    spaced = F.trim(F.regexp_replace("header", r"(?U)\s+", " "))
    asked = F.regexp_replace(spaced, " [12]$", "")
    turn = Window.partitionBy("file_name", "asked").orderBy("col_pos")
    columns = F.create_map(*[x for name, found in cb.WORKBOOK_QUESTIONS.items()
                             for x in (F.lit(name), F.array(*map(F.lit, found)))])
    return (headers.withColumn("asked", asked).withColumn("turn", F.row_number().over(turn))
            .select("file_name", "col_pos", F.get(columns[F.col("asked")], F.col("turn") - 1).alias("question"))
            .where("question is not null"))


def workbook_responses(cells: DataFrame, headers: DataFrame, id_header: str = "ID") -> DataFrame:
    """Workbook submissions with the columns of the responses export, one row per sheet row.

    ``cells`` comes from ``ingest_workbooks`` and ``headers`` from ``header_cells``.
    Questions that a workbook does not ask are null. ``response_id`` is the ``ID``
    column; a submission without a whole number there gets a hash of its file name and row.
    """
    names = [c for found in cb.WORKBOOK_QUESTIONS.values() for c in found]
    answers = cells.join(question_columns(headers), ["file_name", "col_pos"], "left")
    rows = (answers.withColumn("question", F.when(F.trim("header") == id_header, "_id").otherwise(F.col("question")))
            .groupBy("file_name", "sheet_row").pivot("question", ["_id", *names]).agg(F.first("value")))
    given = F.when(F.col("_id").rlike(r"^\d+$"), F.col("_id").try_cast("bigint"))
    return rows.select(F.coalesce(given, F.xxhash64("file_name", "sheet_row")).alias("response_id"), *names)
