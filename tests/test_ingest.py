"""Workbook parsing on workbooks built by the test, and atomic versioned writes."""

import io
import os
import re
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tracerlens import codebook as cb
from tracerlens.operators.clean import clean_responses
from tracerlens.operators.project import normalize_headers, select_by_pattern
from tracerlens.plans.cleaning import write_tables
from tracerlens.sources import versioned
from tracerlens.sources.tables import source_fallback
from tracerlens.sources.workbooks import header_cells, ingest_workbooks, serial_to_text, submissions, workbook_responses

from helpers import rows_of

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def xlsx(rows, shared=None):
    """A minimal one-sheet workbook; cell style 1 is a date format. Contents are made up."""
    cells = []
    for r, row in enumerate(rows, 1):
        xs = []
        for ref, kind, value in row:
            if kind == "inline":
                xs.append(f'<c r="{ref}{r}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
            elif kind == "shared":
                xs.append(f'<c r="{ref}{r}" t="s"><v>{value}</v></c>')
            elif kind == "date":
                xs.append(f'<c r="{ref}{r}" s="1"><v>{value}</v></c>')
            else:
                xs.append(f'<c r="{ref}{r}"><v>{value}</v></c>')
        cells.append(f'<row r="{r}">{"".join(xs)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="worksheet"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="22"/></cellXfs></styleSheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
                f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(cells)}'
                   "</sheetData></worksheet>")
    return buf.getvalue()


@pytest.fixture(scope="module")
def books(spark):
    revised = xlsx([
        [("A", "inline", "ID"), ("B", "inline", "Timestamp"), ("C", "inline", "NIM"),
         ("D", "inline", "Etika 1"), ("E", "inline", "Etika  2"), ("F", "inline", "Etika 1 ")],
        [("A", "num", "17"), ("B", "date", "44621.369085648"), ("C", "shared", "0"), ("D", "num", "4.5")],
        [("A", "num", "18"), ("C", "inline", "61"), ("E", "inline", "Baik")],
    ], shared=["3200000000"])
    form = xlsx([[("A", "inline", "Nomor Induk Mahasiswa (NIM)"), ("B", "inline", "Bahasa Inggris.1")],
                 [("A", "inline", "62"), ("B", "num", "3")]])
    data = [("rev.xlsx", revised), ("form.xlsx", form), ("broken.xlsx", b"not a zip")]
    return spark.createDataFrame(data, "file_name string, content binary")


def test_serial_dates_round_to_the_second():
    assert serial_to_text(44621.369085648) == "2022-03-01 08:51:29"
    assert serial_to_text(1.0) == "1899-12-31 00:00:00"


def test_cells_headers_and_bad_files(spark, books):
    cells, bad = ingest_workbooks(books, tasks=3)
    got = rows_of(cells)
    assert ("rev.xlsx", 2, 2, "Timestamp", "2022-03-01 08:51:29") in got
    assert ("rev.xlsx", 2, 3, "NIM", "3200000000") in got
    assert ("rev.xlsx", 2, 4, "Etika 1", "4.5") in got
    assert ("rev.xlsx", 2, 1, "ID", "17") in got
    assert ("form.xlsx", 2, 2, "Bahasa Inggris.1", "3") in got
    assert len(got) == 9                                   # empty cells give no rows
    assert [r.file_name for r in bad.collect()] == ["broken.xlsx"]


def test_header_binding_and_patterns(spark, books):
    heads = header_cells(books)
    bound = {(r.file_name, r.col_pos): (r.name, r.kept) for r in normalize_headers(heads).collect()}
    assert bound[("rev.xlsx", 4)] == ("Etika 1", True)
    assert bound[("rev.xlsx", 6)] == ("Etika 1", False)   # collides once stripped: leftmost kept
    assert bound[("rev.xlsx", 5)] == ("Etika  2", True)
    pats = {(r.file_name, r.col_pos): (r.keyword, r.set) for r in select_by_pattern(heads).collect()}
    assert pats[("rev.xlsx", 4)] == ("etika", 1) and pats[("rev.xlsx", 5)] == ("etika", 2)
    assert pats[("form.xlsx", 2)] == ("inggris", 2)


def test_submissions_per_row(spark, books):
    cells, _ = ingest_workbooks(books)
    subs = rows_of(submissions(cells))
    assert subs == [("form.xlsx", 2, None, "62"), ("rev.xlsx", 2, 17, "3200000000"), ("rev.xlsx", 3, 18, "61")]


def test_versioned_write_is_atomic_and_tables_are_replaced(spark, tmp_path, sf001):
    root = str(tmp_path / "t")
    df = spark.range(5)
    v1 = versioned.write_version(df, root, {"n": 5})
    assert versioned.read_current(spark, root).count() == 5
    os.makedirs(versioned.version_path(root, v1 + 1))       # a write that died before committing
    assert versioned.read_current(spark, root).count() == 5
    v3 = versioned.write_version(spark.range(3), root)
    assert v3 == v1 + 2 and versioned.read_current(spark, root).count() == 3

    responses = spark.read.parquet(os.path.join(sf001, "responses.parquet"))
    out = str(tmp_path / "tables")
    first = {r.table_name: r.rows for r in write_tables(spark, responses, out).collect()}
    again = {r.table_name: r.rows for r in write_tables(spark, responses, out).collect()}
    assert first == again and set(first) == {"cleaned", "group_counts", "status_counts"}
    cleaned = versioned.read_current(spark, f"{out}/cleaned")
    assert cleaned.count() == first["cleaned"]
    assert not {"name", "email", "student_id", "phone", "national_id"} & set(cleaned.columns)
    assert cleaned.where(F.col("grad_year_key").isNotNull()).count() > 0


def sheet_of(book, change, level=zipfile.ZIP_STORED):
    """The workbook with its sheet's text changed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w", level) as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, change(data) if "sheet1" in name else data)
    return out.getvalue()


def test_damaged_workbooks_give_no_cells_and_are_listed(spark):
    """Workbooks corrupted on purpose: each damage concerns its own file only."""
    good = xlsx([[("A", "inline", "ID")], [("A", "num", "1")], [("A", "date", "44621")]] + [[("A", "num", "7")]] * 500)
    packed = bytearray(sheet_of(good, lambda d: d, zipfile.ZIP_DEFLATED))
    at = packed.rindex(b"sheet1.xml", 0, packed.index(b"PK\x01\x02")) + 40
    packed[at:at + 40] = b"\xff" * 40
    books = {
        "good": good, "unnumbered": sheet_of(good, lambda d: re.sub(rb'<row r="\d+"', b"<row", d)),
        "cut off": sheet_of(good, lambda d: d[:len(d) // 2]), "squashed": bytes(packed),
        "no such day": sheet_of(good, lambda d: d.replace(b"44621", b"99999999999")), "empty": b""}
    table = spark.createDataFrame(list(books.items()), "file_name string, content binary")
    cells, bad = ingest_workbooks(table, tasks=2)
    assert {r.file_name for r in bad.collect()} == {"cut off", "squashed", "no such day", "empty"}
    assert {r.file_name: r["count"] for r in cells.groupBy("file_name").count().collect()} == {"good": 502, "unnumbered": 502}
    assert {"good", "unnumbered"} <= {r.file_name for r in header_cells(table).collect()}


def test_unreadable_cleaned_table_falls_back_to_the_export(spark, tmp_path):
    (tmp_path / "cleaned.parquet").write_text("not a table")
    raw = spark.createDataFrame([(1,), (1,), (2,)], "response_id long")
    got = source_fallback(spark, str(tmp_path / "cleaned.parquet"), raw)
    assert sorted((r.response_id, r.source) for r in got.collect()) == [(1, "raw"), (2, "raw")]


def test_workbook_answers_become_response_rows(spark):
    """Both header layouts, with made-up answers; the second file's first programme column is empty."""
    revised = ["ID", "Timestamp", "Nama Lengkap Alumni", "Nomor Induk Mahasiswa (NIM)", "Program Studi", "Program Studi ",
               "Etika 1", "Bahasa Inggris 1", "Etika 2", "Bahasa Inggris  2", "Provinsi ", "Provinsi rev", "Catatan"]
    form = ["Timestamp", "Nama Lengkap Alumni", "Program Studi", "Program Studi ", "Bahasa Inggris", "Etika", "Bahasa Inggris ", "Etika  2"]
    sheet = lambda *rows: xlsx([[(chr(65 + i), "inline", v) for i, v in enumerate(row) if v is not None] for row in rows])
    files = spark.createDataFrame([
        ("a.xlsx", sheet(revised, ["7", "3/1/2022 8:51:29", "Ana", "61", "D3 - Akuntansi", "S1 Ekonomi", "1", "2", "3", "4", "x", "Bali", "?"])),
        ("b.xlsx", sheet(form, ["3/2/2022 8:00:00", "Budi", None, "S1 Hukum", "5", "4", "3", "2"])),
        ("c.xlsx", b"not a workbook")], "file_name string, content binary")
    got = {r["name"]: r for r in workbook_responses(ingest_workbooks(files)[0], header_cells(files)).collect()}
    assert set(got) == {"Ana", "Budi"}
    pick = lambda who, *names: [got[who][c] for c in names]
    battery = ("program_raw", "further_program", "acq_ethics", "acq_english", "req_ethics", "req_english")
    assert pick("Ana", "response_id", "student_id", *battery) == [7, "61", "D3 - Akuntansi", "S1 Ekonomi", "1", "2", "3", "4"]
    assert pick("Ana", "province_raw", "province", "status") == ["x", "Bali", None]
    assert pick("Budi", "student_id", *battery) == [None, None, "S1 Hukum", "4", "5", "2", "3"]
    assert got["Budi"]["response_id"] is not None


def test_a_workbook_and_the_same_export_rows_give_the_same_cleaned_table(spark, sf001):
    """Export rows are written into a workbook and cleaned from there."""
    rows = (spark.read.parquet(f"{sf001}/responses.parquet").distinct().orderBy("response_id").limit(60))
    questions = [(h, i, c) for h, found in cb.WORKBOOK_QUESTIONS.items() for i, c in enumerate(found)]
    questions.sort(key=lambda q: q[1])
    letters = [a + b for a in ("", "A", "B") for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    table = [["ID", *[h for h, _, _ in questions]]]
    table += [[r["response_id"], *[r[c] for _, _, c in questions]] for r in rows.collect()]
    book = xlsx([[(letters[i], "inline", escape(str(v))) for i, v in enumerate(row) if v is not None] for row in table])
    files = spark.createDataFrame([("export.xlsx", book)], "file_name string, content binary")
    answers = workbook_responses(ingest_workbooks(files)[0], header_cells(files)).select(*rows.columns)
    emptied = rows.select("response_id", *[F.nullif(c, F.lit("")).alias(c) for c in rows.columns if c != "response_id"])
    assert rows_of(clean_responses(answers)[0]) == rows_of(clean_responses(emptied.select(*rows.columns))[0])
