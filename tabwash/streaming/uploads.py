"""Streaming ingest of CSV uploads into the same cells as the batch ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwash.session import materialize
from tabwash.sources import uploads as U


def ingest_stream(stream: DataFrame, target: str, checkpoint: str,
                  available_now: bool = False) -> StreamingQuery:
    """Parse each micro-batch of uploads and write its cells and quarantine lines.

    Batch ``n`` writes ``cells/batch=n`` and ``quarantine/batch=n`` with
    overwrite, so a batch replayed after a failure replaces its own output:
    every readable file's cells land exactly once and no file is lost.
    """
    base = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = U.parse_uploads(batch).persist()
        U.cells(parsed).write.mode("overwrite").parquet(f"{base}/cells/batch={batch_id}")
        U.quarantine(parsed).write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")
        parsed.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def index_stream(stream: DataFrame, passages: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Append the ``passages`` of every new content to ``target/index``.

    ``passages`` turns upload rows into ``(passage_id, file_id, ...)``. Of
    uploads with the same bytes only the earliest is indexed; ``target/seen``
    holds a hash of each content indexed so far. Both tables keep each
    micro-batch in a folder of its own, which a replay of the batch rewrites.
    """
    def index(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        content = ["size_bytes", "hash"]
        new = (batch.withColumn("hash", F.sha2("content", 256)).groupBy(*content)
               .agg(F.min_by(F.struct("file_id", "content"), F.struct("uploaded_at", "file_id")).alias("first"))
               .select(*content, "first.*"))
        start = 0
        if batch_id:
            before = F.col("batch") < batch_id
            new = new.join(spark.read.parquet(f"{target}/seen").where(before), content, "left_anti")
            start = spark.read.parquet(f"{target}/index").where(before).agg(F.max("passage_id")).first()[0]
            start = 0 if start is None else start + 1
        new = materialize(new)
        (passages(new).withColumn("passage_id", F.col("passage_id") + start)
         .write.mode("overwrite").parquet(f"{target}/index/batch={batch_id}"))
        new.select(*content).write.mode("overwrite").parquet(f"{target}/seen/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(index).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
