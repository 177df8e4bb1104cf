"""Session helpers: where jobs write tables and checkpoints.

Jobs that persist output (cells, reports, indexes, stream state) write under
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh private folder, which is then also
registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not value:
        try:
            value = spark.conf.get(_CONF_KEY, None)
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a new private folder (also set as the checkpoint directory); a
    cluster session without it is an error, since a machine-local folder is
    not visible to executors on other hosts.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tabwash-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """An unused path under the shared folder for one run of ``job``; its writer creates it."""
    return f"{shared_dir(spark)}/tabwash/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def materialize(df):
    """Write ``df`` as Parquet in the shared folder and read it back.

    Used between steps of a job that reuse one intermediate result several
    times: it is computed once, survives the loss of an executor, and later
    steps still read only the columns they need.
    """
    spark = df.sparkSession
    path = run_dir(spark, "steps")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def first_by_hash(df, key: str, n: int, total: int):
    """The ``n`` rows of ``df`` with the smallest hashes of ``key``, for a table of about ``total`` rows.

    A sort with a limit sends up to ``n`` rows of every partition to the driver. Rows whose hash is
    surely too large are left out before, so that about ``n`` arrive in all.
    """
    share = (1.2 * n + 100) / max(total, 1)
    if share < 1:
        few = df.where(F.xxhash64(key) <= int((share * 2 - 1) * 2**63))
        # Keys that repeat share a hash, so there may be fewer than expected.
        df = few if few.count() >= n else df
    return df.orderBy(F.xxhash64(key), key).limit(n)
