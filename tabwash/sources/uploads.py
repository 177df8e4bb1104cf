"""Uploaded CSV files held as bytes in a table, parsed on the executors.

A file is the unit of parallelism: files are dealt out to all tasks, however
few parts their table is stored in. ``mapInArrow`` hands each task a batch of files and emits, per file, its header, its cells and one summary line, or
one quarantine line saying why the file is unreadable. Everything after the
split into fields (missing-value tokens, header mapping, types, quality
counts) is ordinary Spark SQL over the long-form cells.

Rules: UTF-8 text, comma separated, header first; a leading byte-order mark is
dropped; LF or CRLF line ends; double quotes enclose fields holding commas,
line breaks or doubled quotes. Blank lines are skipped; short rows are padded
with missing values. An empty file, invalid UTF-8, no header, or a row longer
than the header makes the file unreadable. A blank header becomes
``Unnamed: i`` (zero-based position) and a repeated one gets ``.1``, ``.2``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.functions.parsing import missing_token

PARSED_SCHEMA = (
    "file_id bigint, kind string, row_no int, column_no int, column_name string, "
    "value string, padded boolean, n_columns int, n_rows bigint, n_short bigint, reason string"
)
_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, PARSED_SCHEMA.split(", "))])


class Unreadable(ValueError):
    """A file that cannot be parsed; the message is the quarantine reason."""


def header_names(raw: list[str]) -> list[str]:
    """Column names from raw header texts: blanks named by position, repeats numbered."""
    named = [h if h != "" else f"Unnamed: {i}" for i, h in enumerate(raw)]
    taken, seen, out = set(named), set(), []
    for h in named:
        name, n = h, 0
        while name in seen or (n and name in taken):
            n += 1
            name = f"{h}.{n}"
        seen.add(name)
        out.append(name)
    return out


def split_csv(data: bytes) -> tuple[list[str], list[list[str]]]:
    """Header fields and data rows of one CSV file, or :class:`Unreadable`."""
    if not data:
        raise Unreadable("empty file")
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise Unreadable(f"not UTF-8 at byte {exc.start}") from None
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))  # one field may fill the file
    try:
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    except csv.Error as exc:
        raise Unreadable(f"malformed CSV: {exc}") from None
    if not rows:
        raise Unreadable("no header row")
    header, body = rows[0], rows[1:]
    for i, r in enumerate(body, start=1):
        if len(r) > len(header):
            raise Unreadable(f"data row {i} has {len(r)} fields, header has {len(header)}")
    return header, body


def parse_file(file_id: int, data: bytes) -> pa.RecordBatch:
    """The rows of one file: its header, its cells row by row, and its summary; or the reason why it is unreadable."""
    try:
        raw, body = split_csv(data)
    except Unreadable as exc:
        return _batch(1, file_id=[file_id], kind=["error"], reason=[str(exc)])
    names, width = header_names(raw), len(raw)
    whole = [r + [None] * (width - len(r)) for r in body]
    sizes = np.array([len(r) for r in body], np.int64)
    column, n = np.arange(width), len(body) * width
    # The header comes before the cells and the summary after them.
    place = np.concatenate([column, np.tile(column, len(body)), [0]])
    cell = np.repeat([False, True, False], [width, n, 1])
    last = np.arange(width + n + 1) == width + n
    kinds = pa.array(["header", "cell", "file"]).take(pa.array(np.repeat([0, 1, 2], [width, n, 1])))
    return _batch(
        width + n + 1, file_id=np.full(width + n + 1, file_id), kind=kinds,
        row_no=pa.array(np.concatenate([np.zeros(width), np.repeat(np.arange(1, len(body) + 1), width), [0]]).astype(np.int32), mask=~cell),
        column_no=pa.array((place + 1).astype(np.int32), mask=last),
        column_name=pa.array(names).take(pa.array(place, mask=last)),
        value=[*raw, *chain.from_iterable(whole), None],
        padded=pa.array(np.concatenate([np.zeros(width, bool), (column >= sizes[:, None]).ravel(), [False]]), mask=~cell),
        n_columns=pa.array(np.full(width + n + 1, width, np.int32), mask=~last),
        n_rows=pa.array(np.full(width + n + 1, len(body)), mask=~last),
        n_short=pa.array(np.full(width + n + 1, (sizes < width).sum()), mask=~last))


def _batch(rows: int, **columns) -> pa.RecordBatch:
    """Rows of the parse table; columns that are not given are missing."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), (list, np.ndarray)) else
                            columns.get(f.name, pa.nulls(rows, f.type)) for f in _ARROW], schema=_ARROW)


def arrow_ready(frame: pd.DataFrame) -> pd.DataFrame:
    """Columns as Python objects with None for gaps, so Arrow applies the declared types."""
    return frame.astype(object).where(frame.notna(), None)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, data in zip(batch["file_id"], batch["content"]):
            yield parse_file(file_id.as_py(), data.as_py() or b"")


def dealt_files(files: DataFrame) -> DataFrame:
    """``(file_id, content)``, spread over all tasks: small files take long to read."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file_id", "content").repartition(tasks, "file_id")


def parse_uploads(files: DataFrame) -> DataFrame:
    """Parse ``(file_id, content)`` rows into the long parse table (see ``PARSED_SCHEMA``).

    ``kind`` is ``header`` (raw header text per position), ``cell`` (one data
    cell; ``value`` is the raw field text), ``file`` (a readable file's column,
    row and short-row counts) or ``error`` (an unreadable file and its reason).
    """
    return dealt_files(files).mapInArrow(_parse_batches, PARSED_SCHEMA)


def cells(parsed: DataFrame) -> DataFrame:
    """``(file_id, row_no, column_no, column_name, value)`` with missing-value tokens as NULL."""
    return (parsed.where(F.col("kind") == "cell")
            .select("file_id", "row_no", "column_no", "column_name",
                    missing_token(F.col("value")).alias("value")))


def quarantine(parsed: DataFrame) -> DataFrame:
    """``(file_id, reason)`` for every unreadable file."""
    return parsed.where(F.col("kind") == "error").select("file_id", "reason")


def headers(parsed: DataFrame) -> DataFrame:
    """``(file_id, column_no, column_name, source_name)`` for every readable file."""
    return (parsed.where(F.col("kind") == "header")
            .select("file_id", "column_no", "column_name", F.col("value").alias("source_name")))


def file_summaries(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("kind") == "file")
            .select("file_id", F.col("n_columns").alias("columns"), F.col("n_rows").alias("data_rows"),
                    F.col("n_short").alias("short_rows")))
