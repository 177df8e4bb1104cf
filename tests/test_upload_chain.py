"""From uploads to answers and cleaned files, on small uploads made up for these tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from tabwash.plans import streams, uploads
from tabwash.streaming.applications import current_version, merge_latest

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def desk(spark, tmp_path):
    """Two uploads of the same name, a damaged one and a damaged workbook; one session of three questions."""
    files = [(1, "a.csv", T0, b"City,Note\nOslo,\nBergen,north\n"), (2, "a.csv", T0, b"City\nLima\n"), (3, "b.csv", T0, b"")]
    spark.createDataFrame(files, "file_id long, file_name string, uploaded_at timestamp_ntz, content binary").write.parquet(f"{tmp_path}/upload_files.parquet")
    spark.createDataFrame([(9, "c.xlsx", T0, b"no zip")], "file_id long, file_name string, uploaded_at timestamp_ntz, content binary").write.parquet(f"{tmp_path}/workbooks.parquet")
    asked = [(1, 5, 1, T0, "Oslo", None), (2, 5, 2, T0, "Lima", None), (3, 5, 3, T0, "Bergen", None), (3, 5, 3, T0, "Bergen", None)]
    spark.createDataFrame(asked, "question_id long, session_id long, turn int, asked_at timestamp_ntz, text string, embedding array<float>").write.parquet(f"{tmp_path}/questions.parquet")
    return str(tmp_path)


def test_each_upload_is_cleaned_alone(spark):
    rows = [("csv", f, i, v, "x") for f, values in {1: [1.0, 2.0, 2.0, None, 3.0, 900.0], 2: [None, None], 3: [5.0]}.items()
            for i, v in enumerate(values, 1)]
    df = spark.createDataFrame(rows, "source string, file_id long, row_no int, income double, note string")
    got = {(r.file_id, r.row_no): r.income for r in uploads.clean_records(df, ["source", "file_id"], ["income"]).collect()}
    expected = {}
    for f, part in pd.DataFrame(rows, columns=df.columns).groupby("file_id"):
        part = part.drop_duplicates(["income", "note"])
        filled = part["income"].astype(float).fillna(part["income"].astype(float).median())
        q1, q3 = filled.quantile(0.25), filled.quantile(0.75)
        for n, v in zip(part["row_no"], filled.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))):
            expected[f, n] = None if pd.isna(v) else pytest.approx(v)
    assert got == expected


def test_merging_a_grown_table_keeps_the_latest_version(spark, tmp_path):
    target = f"{tmp_path}/latest"

    def merge(rows):
        merge_latest(spark.createDataFrame(rows, "id long, loaded long, v string"), target, "id", "loaded")
        path = current_version(spark, target)
        return path, sorted(map(tuple, spark.read.parquet(path).collect()))

    first = merge([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")])
    assert first[1] == [(1, 2, "b"), (2, 1, "c")]
    assert merge([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]) == first
    assert merge([(1, 1, "a"), (2, 5, "d"), (3, 1, "e")])[1] == [(1, 2, "b"), (2, 5, "d"), (3, 1, "e")]


def test_index_grows_with_new_contents_only(spark, tmp_path):
    arrivals = [[(2, 2, b"City\nOslo\n"), (1, 1, b"City\nOslo\n")], [(3, 3, b"City\nOslo\n"), (4, 4, b"City\nLima\n")], [(5, 5, b"")]]
    seen = []
    for i, files in enumerate(arrivals):
        rows = [(f, "x.csv", T0 + dt.timedelta(days=d), len(c), c) for f, d, c in files]
        frame = spark.createDataFrame(rows, "file_id long, file_name string, uploaded_at timestamp_ntz, size_bytes long, content binary")
        frame.write.mode("append").parquet(f"{tmp_path}/upload_files.parquet")
        for _ in range(2):  # the second run finds nothing new
            index = streams.stream_index_uploads(spark, str(tmp_path), f"{tmp_path}/out").orderBy("passage_id").collect()
        seen.append([(r.passage_id, r.file_id, r.chunk_no, r.text.split()) for r in index])
    first, second = (0, 1, 0, ["City", "Oslo"]), (1, 4, 0, ["City", "Lima"])
    assert seen == [[first], [first, second], [first, second]]
