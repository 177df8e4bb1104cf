"""CSV and workbook uploads: parsing rules, quarantine, headers, quality lines."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwash.functions.parsing import MISSING_TOKENS
from tabwash.plans import uploads as J
from tabwash.sources import uploads as U
from tabwash.sources import workbooks as W
from tests.conftest import tables


def files_frame(spark, contents: list[bytes]):
    rows = [(i + 1, f"f{i}.csv", dt.datetime(2024, 1, 1 + i), len(c), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, uploaded_at timestamp_ntz, size_bytes bigint, content binary")


# A made-up upload: every missing token, a zero-padded number, doubled quotes,
# a quoted line break, a blank line, a short row, a byte-order mark, CRLF.
MESSY = ("\ufeffa,a,,b,c\r\n"
         + "\r\n".join(f"{t},007,\"x \"\"q\"\" y\",\"line\nbreak\",z" for t in MISSING_TOKENS)
         + "\r\n\r\nshort,row\r\n").encode("utf-8")


def test_messy_csv(spark):
    parsed = U.parse_uploads(files_frame(spark, [MESSY]))
    cells = U.cells(parsed).orderBy("row_no", "column_no").collect()
    names = [c.column_name for c in cells[:5]]
    assert names == ["a", "a.1", "Unnamed: 2", "b", "c"]
    n = len(MISSING_TOKENS)
    assert len(cells) == (n + 1) * 5
    assert all(c.value is None for c in cells if c.column_no == 1 and c.row_no <= n)
    assert {c.value for c in cells if c.column_no == 2 and c.row_no <= n} == {"007"}
    assert {c.value for c in cells if c.column_no == 3 and c.row_no <= n} == {'x "q" y'}
    assert {c.value for c in cells if c.column_no == 4 and c.row_no <= n} == {"line\nbreak"}
    last = [c.value for c in cells if c.row_no == n + 1]
    assert last == ["short", "row", None, None, None]
    card = J.quality_scorecard(parsed, files_frame(spark, [MESSY])).first()
    assert (card.status, card.data_rows, card.columns, card.short_rows) == ("ok", n + 1, 5, 1)
    assert card.duplicate_rows == n - 1


def test_unreadable_files_are_quarantined(spark):
    bad = [b"", "a,b\n1,2,3\n".encode(), "a,b\n\xe9,1\n".encode("latin-1")]
    parsed = U.parse_uploads(files_frame(spark, bad + [b"a,b\n1,2\n"]))
    q = {r.file_id: r.reason for r in U.quarantine(parsed).collect()}
    assert set(q) == {1, 2, 3}
    assert "empty" in q[1] and "fields" in q[2] and "UTF-8" in q[3]
    assert U.cells(parsed).count() == 2


def test_cells_match_pandas_reader(spark):
    """Every upload parses like pandas' own CSV reader (raw text, no NA handling)."""
    root = tables("sf0.01")
    files = pd.read_parquet(f"{root}/upload_files.parquet")
    got = U.cells(U.parse_uploads(spark.read.parquet(f"{root}/upload_files.parquet"))).toPandas()
    quarantined = {r.file_id for r in U.quarantine(U.parse_uploads(
        spark.read.parquet(f"{root}/upload_files.parquet"))).collect()}
    for fid, content in zip(files.file_id, files.content):
        try:
            ref = pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False, na_filter=False,
                              encoding="utf-8")
        except Exception:
            assert fid in quarantined
            continue
        assert fid not in quarantined
        mine = got[got.file_id == fid]
        assert list(mine.drop_duplicates("column_no").sort_values("column_no").column_name) == list(ref.columns)
        expected = {(i + 1, j + 1): (None if v in MISSING_TOKENS else v)
                    for i, row in enumerate(ref.itertuples(index=False)) for j, v in enumerate(row)}
        actual = {(r.row_no, r.column_no): r.value for r in mine.itertuples()}
        assert actual == expected


def _xlsx(sheet_rows: str, shared: list[str]) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="Applications" sheetId="1" '
                   'r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   "<is><t>ignored</t></is></c></row></sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_cells(spark):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Name</t></is></c>'
            '<c r="C1" t="s"><v>0</v></c><c r="D1" t="s"><v>1</v></c></row>'
            '<row r="2"><c r="A2"><v>5</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" s="1"><v>45336</v></c></row>'
            '<row r="3"><c r="B3" t="s"><v>2</v></c></row>')
    good = _xlsx(rows, ["id", "when", " Ana "])
    frame = files_frame(spark, [good, good[: len(good) // 2]])
    decoded = W.decode_workbooks(frame)
    cells = {(r.row_no, r.column_name): r for r in W.workbook_cells(decoded).collect()}
    assert set(cells) == {(1, "id"), (1, "id.1"), (1, "when"), (2, "Name")}
    assert cells[(1, "id")].kind == "number" and cells[(1, "id")].number_value == 5.0
    assert cells[(1, "id.1")].bool_value is True
    assert cells[(1, "when")].date_value == dt.datetime(2024, 2, 14)
    assert cells[(2, "Name")].text_value == " Ana "
    assert [r.file_id for r in W.workbook_quarantine(decoded).collect()] == [2]


def test_header_validation_and_canonical_load(spark):
    spell = spark.createDataFrame(
        [("ID", "application_id", "int"), ("app", "application_id", "int"),
         ("Income", "annual_income", "float"), ("Born", "birth_date", "datetime")],
        "source_name string, target_name string, target_type string")
    ok = b"ID,Income,Born\n 007 ,1e3,2024-02-30\n8,x,2024-02-29\n"
    clash = b"ID,app\n1,2\n"
    unknown = b"ID,Mystery\n1,2\n"
    parsed = U.parse_uploads(files_frame(spark, [ok, clash, unknown]))
    report = {(r.file_id, r.column_no): r.valid for r in J.header_report(U.headers(parsed), spell).collect()}
    assert report == {(1, 1): True, (1, 2): True, (1, 3): True, (2, 1): False, (2, 2): False,
                      (3, 1): True, (3, 2): False}
    records, rejected = J.canonical_records(U.headers(parsed), U.cells(parsed), spell)
    assert sorted(r.file_id for r in rejected.collect()) == [2, 3]
    got = sorted(records.collect())
    assert [(r.application_id, r.annual_income, r.birth_date) for r in got] == [
        (7, 1000.0, None), (8, None, dt.datetime(2024, 2, 29))]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_reuploads_point_to_first(spark, folder):
    rows = J.dedupe_reuploads(spark, tables(folder)).collect()
    firsts = {r.file_id: r.first_file_id for r in rows}
    assert all(firsts[f] == f for f in set(firsts.values()))
    assert all(r.repeat == (r.file_id != r.first_file_id) for r in rows)


def test_read_csv_files_and_workbooks_from_paths(spark, scratch):
    import os
    import tempfile

    from tabwash.sources.csv_files import read_csv
    from tabwash.sources.workbooks import read_workbook_files

    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,amount,flag,name\n007,1.5,true,x\n8,NA,False,\n")
    df = read_csv(spark, os.path.join(folder, "a.csv"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "boolean", "string"]
    assert sorted(df.collect(), key=lambda r: r.id) == [(7, 1.5, True, "x"), (8, None, False, None)]
    rows = '<row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c></row><row r="2"><c r="A2"><v>3</v></c></row>'
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(_xlsx(rows, []))
    cells = read_workbook_files(spark, folder).where("kind = 'number'").collect()
    assert [(c.column_name, c.number_value) for c in cells] == [("id", 3.0)]


def test_missing_share_by_upload_matches_records(spark):
    root = tables("sf0.01")
    got = {(r.file_id, r.column_name): (r.rows, r.missing_share)
           for r in J.missing_share_by_upload(spark, root).collect()}
    parsed = U.parse_uploads(spark.read.parquet(f"{root}/upload_files.parquet"))
    records, _ = J.canonical_records(U.headers(parsed), U.cells(parsed), spark.read.parquet(f"{root}/column_map.parquet"))
    frame = records.toPandas()
    for fid, part in frame.groupby("file_id"):
        for col in [c for c in frame.columns if c not in ("file_id", "row_no")]:
            rows, share = got[(fid, col)]
            assert rows == len(part) and abs(share - part[col].isna().mean()) < 1e-12


def test_files_stored_in_one_part_are_parsed_by_several_tasks(spark):
    files = files_frame(spark, [b"a,b\n1,%d\n" % i for i in range(25)]).coalesce(1)
    for read in (U.parse_uploads, W.decode_workbooks):
        assert read(files).select("file_id", F.spark_partition_id().alias("task")).agg(F.count_distinct("task")).first()[0] > 1
