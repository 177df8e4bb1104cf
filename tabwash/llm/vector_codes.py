"""Short codes for vectors, by product quantisation in whole numbers.

A vector is cut into parts, and each part is stored as the number of the
nearest entry in that part's codebook. Few entries can be nearest within one
cell of a coarse grid: an entry is out if its least distance to the cell is
above the greatest distance of another. Each task remembers the entries left
for every cell it has met and measures only those, so the codes equal a search
through the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.llm.graph import bounded
from tabwash.session import materialize, read_table

SCALE = 256  # steps in one unit of a component
LARGEST = 65_536  # components beyond this would leave 64 bits when squared and summed
CELL = 16  # steps along one side of a grid cell
REMEMBERED = 20_000  # cells of each part that a task keeps


class Nearest:
    """Nearest entry of one codebook, with the entries worth measuring kept by grid cell."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.slots: dict[bytes, int] = {}
        self.open = np.zeros((REMEMBERED, len(entries)), bool)
        self.measured = 0
        # Rows at once: their cells fit the memory, and so do their distances to all entries.
        self.rows = max(1, min(REMEMBERED, 4_000_000 // max(entries.size, 1)))

    def _cells(self, cells: np.ndarray) -> np.ndarray:
        """Slots of distinct cells, whose open entries are worked out if they are new."""
        keys = [cell.tobytes() for cell in cells]
        new = [k for k, key in enumerate(keys) if key not in self.slots]
        if len(self.slots) + len(new) > REMEMBERED:
            self.slots.clear()
            new = range(len(keys))
        if new:
            low = cells[new][:, None, :] * CELL
            below, above = low - self.entries, self.entries - low - (CELL - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
            greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
            at = len(self.slots)
            self.open[at : at + len(new)] = least <= greatest.min(1, keepdims=True)
            self.slots.update((keys[k], at + i) for i, k in enumerate(new))
        return np.array([self.slots[key] for key in keys])

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry (the first of equals) and the squared distance, for each row."""
        found = [self._search(parts[k : k + self.rows]) for k in range(0, len(parts), self.rows)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def _search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = np.ascontiguousarray(parts // CELL)
        _, first, of = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        row, entry = np.nonzero(self.open[self._cells(cells[first])[of]])
        self.measured += len(row)
        apart = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(apart, starts)
        return np.minimum.reduceat(np.where(apart == least[row], entry, len(self.entries)), starts), least


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are the whole-number components of a codebook entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def searches(self) -> list[Nearest]:
        return [Nearest(entries) for entries in self.entries]


def _steps(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of an Arrow column as whole numbers, by row, part and position."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int64)
    return values.reshape(len(column), parts, -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be coded: not null or empty, every component finite and within range."""
    as_doubles = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    return as_doubles.where(f"size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST})")


def learn(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks of the ``usable`` vectors in ``embedding``.

    They start as the vectors with the smallest ``vec_id`` (nulls last, ties by
    components). Each round moves every entry to the mean of the parts nearest
    to it over the whole table, rounded down; an entry that is nearest to none
    stays. Vectors of another length than the first take no part. An empty
    table gives empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    smallest = lambda rows: rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    first = smallest(vectors)
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    dims = len(first[0])
    if dims % parts:
        raise ValueError(f"vectors of length {dims} cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("embedding") == dims)
    if any(len(v) != dims for v in first):
        first = smallest(vectors)
    books = Codebooks(_steps(first, parts).transpose(1, 0, 2))

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            k, width = books.entries.shape[1:]
            sums = np.zeros((parts, k, width + 1), np.int64)  # the last number counts
            searches = books.searches()
            for batch in batches:
                steps = _steps(batch["embedding"], parts)
                for part, search in enumerate(searches):
                    own = np.hstack([steps[:, part], np.ones((len(steps), 1), np.int64)])
                    np.add.at(sums[part], search(steps[:, part])[0], own)
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"at": at, "value": sums.ravel()[at]})

        added = vectors.select("embedding").mapInArrow(add_up, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        old = books.entries
        sums = np.zeros((*old.shape[:2], old.shape[2] + 1), np.int64)
        sums.ravel()[added["at"]] = added["value"]
        counts = sums[:, :, -1:]
        books = Codebooks(np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), old))
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code`` (one byte for each part) and ``error`` (squared distance) in place of ``embedding``.

    Takes ``usable`` vectors; those of another length than the codebooks' are
    left out. Columns named ``code`` or ``error`` are replaced.
    """
    parts, _, width = books.entries.shape
    kept = [f"`{c}`" for c in vectors.columns if c not in ("embedding", "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = books.searches()
        for batch in batches:
            steps = _steps(batch["embedding"], parts)
            found = [search(steps[:, part]) for part, search in enumerate(searches)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"kept": batch["kept"], "code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": sum(e for _, e in found)})

    rows = vectors.where(F.size("embedding") == parts * width).select(F.struct(*kept).alias("kept"), "embedding")
    schema = rows.select("kept", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.mapInArrow(run, schema).select("kept.*", "code", "error")


def decode(codes: DataFrame, books: Codebooks) -> DataFrame:
    """``codes`` with the vectors that they stand for, as ``embedding``; a null code gives null."""

    @F.pandas_udf("array<double>")
    def vector(code):
        part = np.arange(len(books.entries))
        return code.map(lambda c: None if c is None else (books.entries[part, np.frombuffer(c, np.uint8)].ravel() + 0.5) / SCALE)

    return codes.withColumn("embedding", vector("code"))


def coded_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of the embedding table in 16 bytes each, with the errors they make by vector and by label."""
    vectors = usable(read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label"))
    books = learn(vectors)
    codes = materialize(encode(vectors, books))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
