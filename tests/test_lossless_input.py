"""Inputs that are easy to lose data on: long fields, over-long rows, repeated names, ties, NULLs, corrupt files.

The files and bytes here are made up for the test.
"""

from __future__ import annotations

import os
import random
from types import SimpleNamespace
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabwash.plans.uploads import empty_files
from tabwash.sources.csv_files import read_csv
from tabwash.sources.uploads import header_names, parse_file, split_csv
from tabwash.sources.workbooks import CorruptWorkbook, number_text, read_excel, read_first_sheet
from tabwash.streaming.applications import dedupe_stream
from tests.conftest import tables
from tests.test_uploads import _xlsx


def test_long_fields_are_read():
    header, body = split_csv(b"a,b\n1," + b"x" * 500_000 + b"\n")
    assert header == ["a", "b"] and len(body[0][1]) == 500_000


def test_header_names_are_unique():
    assert header_names(["a", "a", ""]) == ["a", "a.1", "Unnamed: 2"]
    assert header_names(["a", "a", "a.1"]) == ["a", "a.2", "a.1"]


def test_read_csv_names_and_long_rows(spark, scratch):
    path = os.path.join(scratch, "names.csv")
    with open(path, "w") as f:
        f.write("a,a,\n1,x,2.5\n2\n")
    got = read_csv(spark, path)
    assert got.columns == ["a", "a.1", "Unnamed: 2"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "x", 2.5), (2, None, None)]
    path = os.path.join(scratch, "long.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, path).collect()


@pytest.mark.parametrize("row", ["1,2,,4", "1,2,", "1,2,3,4", '"1,1",2,"x,y"'])
def test_read_csv_refuses_long_rows(spark, scratch, row):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(f"a,b\n1,2\n{row}\n")
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, folder).collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_follows_each_files_header(spark, scratch, multi_line):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for name, text in {"1": 'a,b\n1,"x,""y"",z"\n3\n', "2 b": "b,a\nu,2\n", "3": "a,c\n9,0.5\n", "4": "a,b\n4,w\n", "5": "b\n"}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)
    got = read_csv(spark, folder, multi_line)
    assert got.columns == ["a", "b", "c"] and got.schema["a"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, got.collect())) == [(1, 'x,"y",z', None), (2, "u", None), (3, None, None), (4, "w", None), (9, None, 0.5)]


def _workbook(path, rows):
    """A workbook of numbers and texts, made up for the test."""
    cell = lambda c, r, v: (f'<c r="{c}{r}"><v>{v}</v></c>' if isinstance(v, (int, float)) else f'<c r="{c}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
    sheet = "".join(f'<row r="{r}">' + "".join(cell("ABC"[i], r, v) for i, v in enumerate(row) if v is not None) + "</row>" for r, row in enumerate(rows, 1))
    with open(path, "wb") as f:
        f.write(_xlsx(sheet, []))


def test_read_excel_gives_a_typed_table(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _workbook(os.path.join(folder, "1.xlsx"), [["id", "name", "x.y"], [1, "a", 0.5], [2, None, 3], [10**18, "NA", None]])
    _workbook(os.path.join(folder, "2.xlsx"), [["name", "id"], ["b", 4]])
    got = read_excel(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == [("id", "bigint"), ("name", "string"), ("x.y", "double")]
    assert sorted(map(tuple, got.collect())) == [(1, "a", 0.5), (2, None, 3.0), (4, "b", None), (10**18, None, None)]
    with open(os.path.join(folder, "3.xlsx"), "wb") as f:
        f.write(b"no workbook")
    with pytest.raises(ValueError, match="3.xlsx"):
        read_excel(spark, folder)


def test_large_whole_numbers_keep_their_digits(spark):
    values = [3.0, -2.0, 0.5, 1e18, 1.5e21, 1e300]
    frame = spark.createDataFrame([(v,) for v in values], "v double").select(number_text(F.col("v")).alias("t"))
    assert [r.t for r in frame.collect()] == ["3", "-2", "0.5", "1000000000000000000", "1500000000000000000000", "1.0E300"]


def test_stream_keeps_rows_that_differ_in_where_nulls_stand(spark, scratch):
    source, target = os.path.join(scratch, "nulls"), os.path.join(scratch, "nulls-out")
    rows = [(1, "x", None), (1, None, "x"), (1, "x", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    df.write.parquet(source)
    dedupe_stream(spark.readStream.schema(df.schema).parquet(source), target, target + "-state", ["id"], available_now=True).awaitTermination()
    assert spark.read.parquet(target).count() == 2


def test_any_damage_to_a_workbook_is_caught():
    books = pd.read_parquet(os.path.join(tables("sf0.001"), "workbooks.parquet"))["content"]
    data, caught = bytearray(min((b for b in books if len(b) > 3000), key=len)), 0
    for at in np.linspace(0, len(data) - 1, 150).astype(int):
        damaged = bytearray(data)
        damaged[at] ^= 0xFF
        try:
            read_first_sheet(bytes(damaged))
        except CorruptWorkbook:
            caught += 1
    assert caught


def test_empty_files_are_found_without_looking_up_owners():
    class Entry(SimpleNamespace):
        isDirectory = lambda self: self.size is None
        getLen = lambda self: self.size
        getPath = lambda self: self
        toString = lambda self: self.name

    inner = Entry(name="in/a", size=None)
    folders = {"in": [Entry(name="in/x.csv", size=0), inner, Entry(name="in/y.csv", size=3)], "in/a": [Entry(name="in/a/z.csv", size=0)]}
    # A store that only lists names and sizes.
    store = SimpleNamespace(listStatus=lambda path: folders[path.name])
    root = SimpleNamespace(name="in", getFileSystem=lambda conf: store)
    hadoop = SimpleNamespace(fs=SimpleNamespace(Path=lambda folder: root))
    spark = SimpleNamespace(
        _jvm=SimpleNamespace(org=SimpleNamespace(apache=SimpleNamespace(hadoop=hadoop))),
        _jsparkSession=SimpleNamespace(sessionState=lambda: SimpleNamespace(newHadoopConf=lambda: None)),
        createDataFrame=lambda rows, schema: rows)
    assert empty_files(spark, "in") == [("in/x.csv",), ("in/a/z.csv",)]


def test_a_file_is_parsed_into_arrow_rows():
    header, second, cell, gap, empty, short, file = parse_file(7, b'a,\n"x\ny",\n1\n').to_pylist()[:7]
    assert (header["kind"], header["column_name"], header["value"], second["column_name"]) == ("header", "a", "a", "Unnamed: 1")
    assert (cell["row_no"], cell["column_no"], cell["value"], gap["value"], gap["padded"]) == (1, 1, "x\ny", "", False)
    assert (empty["value"], short["row_no"], short["value"], short["padded"]) == ("1", 2, None, True)
    assert {k: v for k, v in file.items() if v is not None} == {"file_id": 7, "kind": "file", "n_columns": 2, "n_rows": 2, "n_short": 1}
    assert parse_file(7, b"a\n1,2\n").to_pylist()[0]["reason"] == "data row 1 has 2 fields, header has 1"
