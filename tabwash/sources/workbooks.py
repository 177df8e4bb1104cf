"""Uploaded Excel workbooks (.xlsx) held as bytes in a table, decoded on the executors.

A workbook is a zip of XML parts. Only the first sheet (in workbook order)
is read; its first row is the header. Shared and inline strings are text,
``t="b"`` cells are booleans (true for 1), numbers whose cell style has a date
format are dates (midnight of 1899-12-30 plus that many days), other numbers
are numbers. Absent cells give no row. A workbook that cannot be opened is
quarantined with the reason.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.functions.parsing import missing_token
from tabwash.session import materialize
from tabwash.sources.uploads import arrow_ready, dealt_files, header_names

CELL_SCHEMA = (
    "file_id bigint, kind string, row_no int, column_no int, column_name string, text_value string, "
    "number_value double, bool_value boolean, date_value timestamp_ntz, reason string"
)
_COLUMNS = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates or times (ECMA-376 numFmtId values).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)


class CorruptWorkbook(ValueError):
    """A workbook that cannot be opened; the message is the quarantine reason."""


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in plain for ch in "dmyhs")


def _text(el) -> str:
    """Concatenated text runs of a string item, without phonetic hints."""
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t")
                   if t not in set(el.iterfind(".//m:rPh//m:t", _NS)))


def read_first_sheet(data: bytes) -> list[tuple[int, int, str, object]]:
    """``(sheet row number, column index, kind, value)`` of every present cell.

    Whatever goes wrong while decoding means that the workbook is corrupt.
    """
    try:
        return _first_sheet(data)
    except CorruptWorkbook:
        raise
    except Exception as exc:
        raise CorruptWorkbook(f"cannot open workbook: {type(exc).__name__}: {exc}") from None


def _first_sheet(data: bytes) -> list[tuple[int, int, str, object]]:
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    if first is None:
        raise CorruptWorkbook("workbook has no sheet")
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("p:Relationship", _NS) if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    names = set(z.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
    date_styles: set[int] = set()
    if "xl/styles.xml" in names:
        st = ET.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in st.iterfind("m:numFmts/m:numFmt", _NS)}
        for i, xf in enumerate(st.iterfind("m:cellXfs/m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                date_styles.add(i)
    sheet = ET.fromstring(z.read(sheet_path))

    out = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        rnum = int(row.get("r"))
        for c in row.iterfind("m:c", _NS):
            col = _col_index(c.get("r"))
            t = c.get("t", "n")
            v = c.find("m:v", _NS)
            if t == "inlineStr":
                isel = c.find("m:is", _NS)
                if isel is None:
                    continue
                out.append((rnum, col, "string", _text(isel)))
            elif v is None or v.text is None:
                continue
            elif t == "s":
                out.append((rnum, col, "string", shared[int(v.text)]))
            elif t in ("str", "e"):
                out.append((rnum, col, "string", v.text))
            elif t == "b":
                out.append((rnum, col, "boolean", v.text.strip() == "1"))
            elif t == "d":
                out.append((rnum, col, "date", dt.datetime.fromisoformat(v.text)))
            else:
                num = float(v.text)
                if int(c.get("s", "0")) in date_styles:
                    out.append((rnum, col, "date", _EPOCH + dt.timedelta(days=num)))
                else:
                    out.append((rnum, col, "number", num))
    return out


def _decode_file(file_id: int, data: bytes) -> pd.DataFrame:
    try:
        found = read_first_sheet(data)
    except CorruptWorkbook as exc:
        return pd.DataFrame({"file_id": [file_id], "kind": ["error"], "reason": [str(exc)]})
    if not found:
        return pd.DataFrame({"file_id": [file_id], "kind": ["error"], "reason": ["first sheet is empty"]})
    header_row = min(r for r, _, _, _ in found)
    header_cells = {c: v for r, c, _, v in found if r == header_row}
    width = max(c for _, c, _, _ in found) + 1
    raw = [("" if header_cells.get(i) is None else str(header_cells[i])) for i in range(width)]
    names = header_names(raw)
    rows = [(r, c, k, v) for r, c, k, v in found if r != header_row]
    frame = pd.DataFrame({
        "file_id": file_id, "kind": [k for _, _, k, _ in rows],
        "row_no": [r - 1 for r, _, _, _ in rows],
        "column_no": [c + 1 for _, c, _, _ in rows],
        "column_name": [names[c] for _, c, _, _ in rows],
        "text_value": [v if k == "string" else None for _, _, k, v in rows],
        "number_value": [v if k == "number" else None for _, _, k, v in rows],
        "bool_value": [v if k == "boolean" else None for _, _, k, v in rows],
        "date_value": [v if k == "date" else None for _, _, k, v in rows],
    })
    header = pd.DataFrame({"file_id": file_id, "kind": "header", "column_no": range(1, width + 1),
                           "column_name": names, "text_value": raw})
    return pd.concat([header.astype(object), frame.astype(object)], ignore_index=True)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, data in zip(batch["file_id"], batch["content"]):
            out = _decode_file(int(file_id), bytes(data) if data is not None else b"")
            yield arrow_ready(out.reindex(columns=_COLUMNS))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode ``(file_id, content)`` workbooks into headers, cells and quarantine lines.

    ``kind`` is ``header`` (the raw header text of a position), ``error`` (a
    workbook that cannot be opened) or the type of a cell.
    """
    return dealt_files(files).mapInPandas(_decode_batches, CELL_SCHEMA)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    return (decoded.where(~F.col("kind").isin("error", "header"))
            .select("file_id", "row_no", "column_name", "kind", "text_value", "number_value",
                    "bool_value", "date_value"))


def number_text(v: F.Column) -> F.Column:
    """A number as a person would type it: whole numbers without a fraction."""
    whole = F.when(F.abs(v) < 1e18, v.cast("bigint").cast("string")).when(F.abs(v) < 1e38, v.cast("decimal(38,0)").cast("string"))
    return F.coalesce(F.when(v == F.rint(v), whole), v.cast("string"))


def workbook_headers(decoded: DataFrame) -> DataFrame:
    """``(file_id, column_no, column_name, source_name)`` for every workbook that could be opened."""
    return (decoded.where(F.col("kind") == "header")
            .select("file_id", "column_no", "column_name", F.col("text_value").alias("source_name")))


def text_cells(decoded: DataFrame) -> DataFrame:
    """``(file_id, row_no, column_no, value)``: cells as a CSV export would hold them.

    Missing-value tokens are NULL, whole numbers are digits, dates are
    ``yyyy-MM-dd`` (their day; a time of day is left out).
    """
    return (decoded.where(~F.col("kind").isin("error", "header"))
            .select("file_id", "row_no", "column_no", F.coalesce(
                missing_token(F.col("text_value")), number_text(F.col("number_value")),
                F.col("bool_value").cast("string"), F.date_format("date_value", "yyyy-MM-dd")).alias("value")))


def workbook_quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("kind") == "error").select("file_id", "reason")


def _workbook_files(spark, paths) -> DataFrame:
    """``file_id`` (a hash of the path), ``file_name`` (the path) and ``content`` of every ``.xlsx`` file under ``paths``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
            .select(F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"), "content"))


def read_workbook_files(spark, paths) -> DataFrame:
    """Decode every ``.xlsx`` file under ``paths`` into cells, one task per batch of files."""
    files = _workbook_files(spark, paths)
    decoded = decode_workbooks(files).where("kind <> 'header'")
    return decoded.join(files.select("file_id", "file_name"), "file_id")


def read_excel(spark, paths) -> DataFrame:
    """The first sheets of all ``.xlsx`` files under ``paths`` as one typed table.

    Columns are matched by their header and stand in the order of the first
    file by path; columns that only later files have follow. Each gets the narrowest of
    long, boolean, double or string that fits all its present values; dates are text,
    ``yyyy-MM-dd``. A cell that a file lacks is NULL. A workbook that cannot be
    opened is an error that names it.
    """
    from tabwash.operators.convert import apply_inferred_types, infer_types

    files = _workbook_files(spark, paths)
    decoded = materialize(decode_workbooks(files))
    damaged = workbook_quarantine(decoded).join(files.select("file_id", "file_name"), "file_id").first()
    if damaged:
        raise ValueError(f"{damaged['file_name']} cannot be read: {damaged['reason']}")
    headers = workbook_headers(decoded).join(files.select("file_id", "file_name"), "file_id")
    names = [r["column_name"] for r in headers.groupBy("column_name").agg(F.min(F.struct("file_name", "column_no")).alias("at")).orderBy("at").collect()]
    cells = text_cells(decoded).join(headers.select("file_id", "column_no", "column_name"), ["file_id", "column_no"])
    rows = cells.groupBy("file_id", "row_no").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("cells"))
    text = materialize(rows.select(*[F.col("cells")[n].alias(n) for n in names]))
    return apply_inferred_types(text, {r.column_name: r.inferred_type for r in infer_types(text).collect()})
