"""Live chat, answers and searches held against marked passages, folders of uploads and
models trained from them, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile

import pytest
from pyspark.sql import functions as F
from tabwash.plans import chat, uploads

T0 = dt.datetime(2024, 1, 1)
ASKED = "question_id long, session_id long, turn int, asked_at timestamp_ntz, text string, embedding array<float>"
PASSAGES = "passage_id long, file_id long, chunk_no int, text string, embedding array<float>"
FILES = "file_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long, content binary"
SPELLINGS = [("Income", "annual_income", "float"), ("Amount", "loan_amount", "float"), ("Term", "term_months", "int"),
             ("Score", "credit_score", "int"), ("Defaulted", "defaulted", "int"), ("Note", "notes", "str")]


def _save(spark, folder, name, rows, schema, mode="errorifexists"):
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def _echo():
    """Repeats the question and tells how many replies the model was shown."""
    return lambda prompts: [f"{p.count('Assistant: ')} {p.rsplit('Question: ', 1)[1]}" for p in prompts]


def test_chat_uses_the_latest_upload_and_survives_restarts(spark, tmp_path):
    day = dt.timedelta(days=1)
    # Upload 4 has no passages; 2 and 3 came at the same time, days before most questions.
    _save(spark, tmp_path, "upload_files", [(f, "x", T0 + d * day, 0, b"") for f, d in ((1, 1), (2, 2), (3, 2), (4, 3), (5, 9))], FILES)
    vectors = {10: (1, [1.0, 0.0]), 30: (3, [0.0, 1.0]), 31: (3, [1.0, 0.0]), 32: (3, [1.0, 0.0]), 33: (3, [0.6, 0.8]), 34: (3, [-1.0, 0.0]), 20: (2, [1.0, 0.0]), 50: (5, [1.0, 0.0])}
    _save(spark, tmp_path, "passage_vectors", [(p, f, 0, f"text {p}", v) for p, (f, v) in vectors.items()], PASSAGES)
    ask = [(1, 7, 1, T0, "a", [1.0, 0.0]), (2, 7, 2, T0 + day, "b", [1.0, 0.0]), (3, 8, 1, T0 + 5 * day, "c", [1.0, 0.0]),
           (4, 7, 3, T0 + 5 * day, "d", None), (5, 7, 4, T0 + 9 * day, "e", [0.0, 1.0])]
    for arrival in ([ask[0], ask[1], ask[1]], [ask[0], ask[2], ask[3], ask[4]], [ask[2]]):
        _save(spark, tmp_path, "questions", arrival, ASKED, "append")
        for _ in range(2):  # the second run finds nothing new
            got = chat.stream_chat_latest_upload(spark, str(tmp_path), f"{tmp_path}/out", _echo).orderBy("question_id").collect()
    assert [(r.question_id, r.file_id, r.context, r.answer) for r in got] == [
        (1, None, [], "0 a"), (2, 1, [10], "1 b"), (3, 3, [31, 32, 33, 30], "0 c"), (4, 3, [], "2 d"), (5, 5, [50], "3 e")]
    told = [(r.question, r.answer) for r in got]
    assert [tuple(t) for t in got[4].history] == [told[0], told[1], told[3]] and got[2].history == []


def _workbook(cells: str) -> bytes:
    """The smallest workbook with one sheet of the given rows."""
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="A" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_every_file_of_a_folder_is_loaded_or_reported(spark, tmp_path):
    folder = tmp_path / "in" / "deep er"
    folder.mkdir(parents=True)
    sheet = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Amount</t></is></c></row><row r="2"><c r="A2"><v>7</v></c></row>')
    files = {"a.csv": b"Income,Note\n1.5,\"two\nlines\"\n", "b.CSV": b"Note,Income\nx,2\n", "c.csv": b"Income,Note\n1,x,\n",
             "d.csv": b"Wages\n1\n", "e.csv": b"", "f.xlsx": _workbook(sheet), "g.xlsx": b"no zip", "h.txt": b"x"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    known = spark.createDataFrame(SPELLINGS, "source_name string, target_name string, target_type string")
    got = uploads.load_upload_folder(spark, f"{tmp_path}/in", known, out=f"{tmp_path}/out")
    assert sorted((r.source, r.row_no, r.annual_income, r.notes, r.loan_amount) for r in got.collect()) == [
        ("csv", 1, 1.5, "two\nlines", None), ("csv", 1, 2.0, "x", None), ("xlsx", 1, None, None, 7.0)]
    refused = {r.path.rsplit("/", 1)[1]: r.reason for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()}
    assert sorted(refused) == ["c.csv", "d.csv", "e.csv", "g.xlsx", "h.txt"] and all(refused.values())
