"""Streaming jobs run over a table folder: each reads its table as a file
stream, processes everything available, stops, and returns the output table.

Run again with the same ``out`` folder, a job resumes from its checkpoint and
finds nothing new, leaving the output unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwash.functions.columns import nan_to_null
from tabwash.plans import indexing
from tabwash.plans.cleaning import DROP_DUPLICATES_SQL
from tabwash.plans.questions import CHAT_HISTORY_QUESTIONS_SQL
from tabwash.session import materialize, read_table, run_dir, table_path
from tabwash.sources import uploads as U
from tabwash.streaming import applications as A
from tabwash.streaming import questions as Q
from tabwash.streaming import uploads as S


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream over the Parquet table ``name`` in ``root``.

    File streams watch a folder pattern, so the table's file is named by a
    pattern that matches only it.
    """
    path = table_path(root, name)
    pattern = path[:-9] + f"[{path[-9]}]" + ".parquet"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)


def run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_applications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each distinct application load kept once from the load stream."""
    out = out or run_dir(spark, "stream_dedupe_applications")
    run_stream(A.dedupe_stream(table_stream(spark, root, "applications"), f"{out}/distinct", f"{out}/_checkpoint",
                         ["application_id", "loaded_at"], available_now=True))
    return nan_to_null(spark.read.parquet(f"{out}/distinct"))


STREAM_DEDUPE_APPLICATIONS_SQL = DROP_DUPLICATES_SQL


def stream_upsert_applications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest version of every application, kept current from the load stream."""
    out = out or run_dir(spark, "stream_upsert_applications")
    target = f"{out}/latest"
    run_stream(A.upsert_stream(table_stream(spark, root, "applications"), target, f"{out}/_checkpoint",
                         "application_id", "loaded_at", available_now=True))
    return spark.read.parquet(A.current_version(spark, target))


STREAM_UPSERT_APPLICATIONS_SQL = """
SELECT DISTINCT ON (application_id) * FROM applications ORDER BY application_id, loaded_at DESC
"""


def upsert_applications_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all loads into a table keyed by application id holding each latest version.

    Run again with the same ``out`` after the loads have grown, it merges what
    is new; merging the same input again changes nothing.
    """
    target = f"{out or run_dir(spark, 'upsert_applications_latest')}/latest"
    A.merge_latest(read_table(spark, root, "applications"), target, "application_id", "loaded_at")
    return spark.read.parquet(A.current_version(spark, target))


UPSERT_APPLICATIONS_LATEST_SQL = STREAM_UPSERT_APPLICATIONS_SQL


def stream_missing_counts_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and missing values per application day, rows over 30 days late left out."""
    out = out or run_dir(spark, "stream_missing_counts_daily")
    run_stream(A.daily_missing_stream(table_stream(spark, root, "applications"), f"{out}/daily",
                                f"{out}/_checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/daily")


STREAM_MISSING_COUNTS_DAILY_SQL = """
SELECT CAST(applied_at AS DATE) AS applied_date, count(*) AS rows,
       count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS missing_income,
       count(*) FILTER (WHERE credit_score IS NULL OR trim(credit_score, chr(32) || chr(9) || chr(10)
                        || chr(13) || chr(12) || chr(11)) = '') AS missing_score,
       count(*) FILTER (WHERE defaulted IS NULL) AS missing_label
FROM applications
WHERE applied_at IS NOT NULL AND loaded_at <= applied_at + INTERVAL 30 DAYS
GROUP BY 1
"""


def stream_chat_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each question's session history, maintained from the question stream."""
    out = out or run_dir(spark, "stream_chat_history")
    run_stream(Q.history_stream(table_stream(spark, root, "questions"), f"{out}/history", f"{out}/_checkpoint",
                          available_now=True))
    return spark.read.parquet(f"{out}/history")


STREAM_CHAT_HISTORY_SQL = CHAT_HISTORY_QUESTIONS_SQL


def stream_ingest_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cells of every readable upload, ingested from the upload stream exactly once."""
    out = out or run_dir(spark, "stream_ingest_uploads")
    run_stream(S.ingest_stream(table_stream(spark, root, "upload_files"), out, f"{out}/_checkpoint",
                         available_now=True))
    return spark.read.parquet(f"{out}/cells").drop("batch")


def stream_index_uploads(spark: SparkSession, root: str, out: str | None = None, load_embedder=None) -> DataFrame:
    """The retrieval index of all uploads, kept current from the upload stream.

    Content that was uploaded before is not embedded again.
    """
    out = out or run_dir(spark, "stream_index_uploads")

    def passages(files: DataFrame) -> DataFrame:
        parsed = materialize(U.parse_uploads(files))
        return indexing.upload_passages(U.headers(parsed), U.cells(parsed), load_embedder)

    run_stream(S.index_stream(table_stream(spark, root, "upload_files"), passages, out, f"{out}/_checkpoint",
                        available_now=True))
    return spark.read.parquet(f"{out}/index").drop("batch")
