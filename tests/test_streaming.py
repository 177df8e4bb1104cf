"""Streams fed in several arrivals, stopped and restarted between them, end
with the same tables as the batch jobs, each row once."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabwash.operators import cleaning as C
from tabwash.streaming import applications as A
from tabwash.streaming import uploads as S
from tabwash.sources import uploads as U
from tests.conftest import assert_same_rows, tables


def _arrivals(name: str, order: str, parts: int, reverse: bool = False) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files by ``order``; returns the landing folder and the files."""
    table = pq.read_table(os.path.join(tables("odd"), f"{name}.parquet")).to_pandas()
    table = table.sort_values(order, ascending=not reverse, kind="stable").reset_index(drop=True)
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    size = -(-len(table) // parts)
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        table.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        files.append(path)
    return staging, files


def _run_each_arrival(spark, name, order, start, reverse=False, parts=3):
    staging, files = _arrivals(name, order, parts, reverse)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.read.parquet(files[0]).schema
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
        query = start(spark.readStream.schema(schema).parquet(landing))
        query.awaitTermination()
        assert query.exception() is None
    return landing


def test_dedupe_survives_restarts(spark, scratch):
    out = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _run_each_arrival(spark, "applications", "loaded_at", lambda s: A.dedupe_stream(
        s, f"{out}/t", f"{out}/ck", ["application_id", "loaded_at"], available_now=True))
    got = spark.read.parquet(f"{out}/t")
    expected = C.drop_duplicates(spark.read.parquet(os.path.join(tables("odd"), "applications.parquet")))
    assert_same_rows(got.collect(), expected.collect())


def test_upsert_keeps_newest_even_when_older_arrives_late(spark, scratch):
    out = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _run_each_arrival(spark, "applications", "loaded_at", lambda s: A.upsert_stream(
        s, f"{out}/t", f"{out}/ck", "application_id", "loaded_at", available_now=True), reverse=True)
    got = spark.read.parquet(A.current_version(spark, f"{out}/t"))
    src = spark.read.parquet(os.path.join(tables("odd"), "applications.parquet"))
    expected = C.latest_per_key(src, "application_id", "loaded_at")
    assert got.count() == src.select("application_id").distinct().count()
    assert_same_rows(got.select("application_id", "loaded_at").collect(),
                     expected.select("application_id", "loaded_at").collect())


def test_daily_counts_ignore_arrival_order(spark, scratch):
    out = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _run_each_arrival(spark, "applications", "application_id", lambda s: A.daily_missing_stream(
        s, f"{out}/t", f"{out}/ck", available_now=True), parts=4)
    again = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _run_each_arrival(spark, "applications", "loaded_at", lambda s: A.daily_missing_stream(
        s, f"{again}/t", f"{again}/ck", available_now=True), parts=2)
    assert_same_rows(spark.read.parquet(f"{out}/t").collect(), spark.read.parquet(f"{again}/t").collect())


def test_ingest_stream_matches_batch(spark, scratch):
    out = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _run_each_arrival(spark, "upload_files", "uploaded_at", lambda s: S.ingest_stream(
        s, out, f"{out}/ck", available_now=True))
    got = spark.read.parquet(f"{out}/cells").drop("batch")
    files = spark.read.parquet(os.path.join(tables("odd"), "upload_files.parquet"))
    parsed = U.parse_uploads(files)
    assert_same_rows(got.collect(), U.cells(parsed).collect())
    q = spark.read.parquet(f"{out}/quarantine").select("file_id")
    assert sorted(r.file_id for r in q.collect()) == sorted(r.file_id for r in U.quarantine(parsed).collect())
    assert got.groupBy("file_id", "row_no", "column_no").count().where(F.col("count") > 1).count() == 0
