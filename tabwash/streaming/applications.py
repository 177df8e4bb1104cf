"""Streaming jobs over the application load stream.

Each function takes a streaming DataFrame and the folders for its output and
checkpoint, and returns the started query. Output folders are written so that
replaying a micro-batch after a failure rewrites the same files: restarts
resume from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwash.functions.columns import missing, nan_to_null, qcol
from tabwash.functions.parsing import trimmed
from tabwash.operators.cleaning import latest_per_key

LATE_AFTER = "INTERVAL 30 DAYS"


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedupe_stream(stream: DataFrame, target: str, checkpoint: str, keys: list[str],
                  available_now: bool = False) -> StreamingQuery:
    """Append each distinct row once to the Parquet folder ``target``.

    Rows compare on all columns with NaN as NULL. The state keeps, per row
    seen, only ``keys`` and two 64-bit hashes of the whole row, so a row
    whose keys repeat but whose other values differ is still kept, and the
    state stays a few numbers per distinct row however wide rows are. Copies
    arriving any time later are dropped (the state has no expiry).
    """
    clean = nan_to_null(stream)
    # Hashes skip NULLs, so a flag beside each column tells where they stand.
    every = [x for c in clean.columns for x in (qcol(c), qcol(c).isNull())]
    keyed = (clean.withColumn("_h1", F.xxhash64(F.lit(17), *every))
             .withColumn("_h2", F.xxhash64(F.lit(7919), *every)))
    distinct = keyed.dropDuplicates([*keys, "_h1", "_h2"]).drop("_h1", "_h2")
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete snapshot under ``target`` (``version=<n>`` with ``_SUCCESS``)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                n = int(name.split("=", 1)[1])
                best = n if best is None or n > best else best
    return None if best is None else f"{target.rstrip('/')}/version={best}"


def merge_latest(incoming: DataFrame, target: str, key: str, order: str) -> None:
    """Merge rows into the table ``target``, which holds the row with the greatest ``order`` per ``key``.

    The merged table becomes a new snapshot, ``version=<n>``, so readers never
    see half a merge: the price of plain Parquet, without a table format that
    supports MERGE, is that the whole table is written. Rows that bring
    nothing newer leave the table as it is.
    """
    spark = incoming.sparkSession
    previous = current_version(spark, target)
    latest = latest_per_key(incoming, key, order)
    number = 0
    if previous is not None:
        number = int(previous.rsplit("=", 1)[1]) + 1
        known = spark.read.parquet(previous).select(*incoming.columns)
        held = known.select(F.col(key).alias("_key"), F.col(order).alias("_order"))
        newer = latest.join(held, (F.col(key) == F.col("_key")) & (F.col("_order") >= F.col(order)), "left_anti")
        if newer.isEmpty():
            return
        latest = latest_per_key(known.unionByName(latest), key, order)
    latest.write.mode("overwrite").parquet(f"{target.rstrip('/')}/version={number}")


def upsert_stream(stream: DataFrame, target: str, checkpoint: str, key: str, order: str,
                  available_now: bool = False) -> StreamingQuery:
    """Keep ``target`` holding the row with the greatest ``order`` per ``key``.

    Every micro-batch is merged with :func:`merge_latest`. A replayed batch
    brings nothing newer, and a late older version never replaces a newer one.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, key, order)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def daily_missing_stream(stream: DataFrame, target: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Rows and missing income, score and label per application day, late rows left out.

    A row counts when ``applied_at`` is present and it was loaded at most 30
    days after it; the test is per row, so the result does not depend on
    arrival order. State is one row per day; each micro-batch rewrites the
    small daily table.
    """
    on_time = stream.where(F.col("applied_at").isNotNull()
                           & (F.col("loaded_at") <= F.col("applied_at") + F.expr(LATE_AFTER)))
    daily = on_time.groupBy(F.to_date("applied_at").alias("applied_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing(stream, "annual_income")).alias("missing_income"),
        F.count_if(F.col("credit_score").isNull() | (trimmed(F.col("credit_score")) == "")).alias("missing_score"),
        F.count_if(F.col("defaulted").isNull()).alias("missing_label"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (daily.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)
