"""Exact similarity join of texts by the Jaccard index of their word shingles.

The distance 1 - J is a metric. The join groups documents into regions and
compares only within them:

1. Candidate regions. A document's shingles are cut into segments by hash, more
   than the number of shingles by which two linked sets can differ, so linked
   sets agree on whole segments. Documents that agree on one belong to one
   region.
2. A region too large for one task is divided among pivots drawn from it.
   Every document goes to the Voronoi cell of its nearest pivot, and also to
   each cell whose pivot is at most twice the join radius further away: by the
   triangle inequality every linked pair then meets in a cell. Documents that
   are far from all pivots share a cell of their own, which those within
   twice the radius of it join too. Cells are divided again until they fit. A cell that pivots no longer divide is
   compared block against block.
3. Within a region all sets are compared exactly.

Documents with equal sets are compared once, as one. Links become edges to the
smallest linked document, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabwash.llm.graph import bounded, components
from tabwash.llm.words import Hashes, mix, shingles, slices, words
from tabwash.session import materialize, read_table

# A region is compared in one task up to this many documents and shingles.
REGION_DOCS, REGION_SHINGLES = 2048, 8_000_000
PIVOTS = 16
# Shingles that one in so many documents has are common; a task counts so many shingles at a time.
RARE, COUNTED = 2500, 3_000_000
# Length of a segment's key. Keys that agree by chance only cost a comparison.
KEY_BYTES = 6


def size_classes(percent: int, most: int) -> np.ndarray:
    """First size of each class; linked sets are in one class or in neighbours."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def segment_keys(found: np.ndarray, percent: int, classes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes of the segments of a sorted shingle set, for its size class and the one below.

    Sets of a class and the next differ in at most ``differ`` shingles, so more
    than ``spare`` of the segments agree. Segments without a shingle outside
    ``common`` would join texts that share no more than a heading. They are
    left out unless there are over ``spare`` of them: so one of the agreeing
    segments is always there, whatever ``common`` holds.
    """
    at = int(np.searchsorted(classes, len(found), "right")) - 1
    rare = np.ones(len(found), np.int64)
    if len(common):
        rare -= common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
    keys = []
    for c in {at, max(at - 1, 0)}:
        differ = int(classes[c + 1] - 1) * (100 - percent) // percent
        if not differ:
            continue  # only equal sets link
        spare = 2 + differ // 10
        n = differ + 1 + spare
        edges = (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
        within = lambda values: np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])[cuts])
        key = mix(within(mix(found)) + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(c << 40))
        telling = within(rare) > 0
        keys.append(key if n - telling.sum() > spare else key[telling])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted shingles that at least three documents and one in ``RARE`` share, counted over all documents.

    They only speed the join up; its result does not depend on them. Each task counts so many
    documents at a time and passes on what two of them share, so a shingle at the very limit may be missed.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, size = Hashes(), [], 0

        def shared() -> pd.DataFrame:
            shingle, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pd.DataFrame({"shingle": shingle[n > 1].view(np.int64), "n": n[n > 1]})

        for batch in batches:
            for text in batch["text"]:
                held.append(shingles(hashes.of(words(text)), width))
                size += len(held[-1])
                if size > COUNTED:
                    yield shared()
                    held, size = [], 0
        yield shared()

    least = max(3, docs.count() // RARE)
    seen = docs.select("text").mapInPandas(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(seen.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _short(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, digest of the set and segment keys of every text."""
    common = common_shingles(docs, width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, classes = Hashes(), size_classes(percent, 1 << 40)
        for batch in slices(batches):
            out = []
            for i, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(hashes.of(words(text)), width)
                out.append((i, len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                            _short(segment_keys(found, percent, classes, common)) if len(found) else b""))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "keys"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, keys binary")


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by key, then id: whether a row is the first of its key, the row's order, the first's id."""
    order = np.lexsort((ids, keys))
    key, rows = keys[order], ids[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    return first, order, rows[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest bytes first: the high ones are mostly equal and compress to nothing."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: Iterable[bytes]) -> np.ndarray:
    """The numbers of several ``_planes``."""
    parts = [np.frombuffer(part, np.uint8).reshape(8, -1).T for part in planes]
    return np.concatenate([np.zeros((0, 8), np.uint8), *parts]).view(np.int64).ravel()


def _candidates(described: DataFrame) -> DataFrame:
    """Edges (a, b) from documents to the smallest one with an equal segment.

    Each batch of documents first does so for itself and ships each of its keys
    once, so a key that many documents share stays small. The keys of a bucket
    travel in one row, cut to 32 bits besides those that the bucket tells.
    """
    spark = described.sparkSession
    total = described.agg(F.sum(F.octet_length("keys")) / KEY_BYTES).first()[0] or 0
    buckets = int(total // 600_000) + 2 * spark.sparkContext.defaultParallelism

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 2000):
            sizes = batch["keys"].str.len().to_numpy() // KEY_BYTES
            keys = np.zeros((sizes.sum(), 8), np.uint8)
            keys[:, :KEY_BYTES] = np.frombuffer(b"".join(batch["keys"]), np.uint8).reshape(-1, KEY_BYTES)
            keys = keys.view(np.uint64).ravel()
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), sizes)
            first, order, least = _stars(keys, ids)
            found = pd.DataFrame({"a": ids[order][~first], "b": least[~first]}).drop_duplicates()
            rows = [(int(found["a"].iloc[0]) % buckets, None, _planes(found["a"].to_numpy()), _planes(found["b"].to_numpy()))] if len(found) else []
            key, least = keys[order][first], least[first]
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            key, least, bucket = (key // np.uint64(buckets)).astype(np.uint32)[order], least[order], bucket[order]
            held, starts = np.unique(bucket, return_index=True)
            for k, at, end in zip(held.tolist(), starts, [*starts[1:], len(key)]):
                rows.append((k, key[at:end].tobytes(), _planes(least[at:end]), None))
            yield pd.DataFrame(rows, columns=["bucket", "keys", "a", "b"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["b"].notna()
        keys = np.frombuffer(b"".join(rows["keys"][~known]), np.uint32)
        ids = _numbers(rows["a"][~known])
        first, order, least = _stars(keys, ids)
        met = pd.DataFrame({"a": ids[order][~first], "b": least[~first]})
        return pd.concat([pd.DataFrame({"a": _numbers(rows["a"][known]), "b": _numbers(rows["b"][known])}), met[met["a"] != met["b"]]]).drop_duplicates()

    return (described.where("n_shingles > 0").select("doc_id", "keys")
            .mapInPandas(local, "bucket long, keys binary, a binary, b binary")
            .groupBy("bucket").applyInPandas(meet, "a long, b long").distinct())


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the first set that each set is connected to by links."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    seen, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(seen)) > 1  # the rest is in no intersection
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(n), sizes)[shared[column]]
    column = place[column[shared[column]]]
    common, step = np.zeros((n, n), np.float32), max(1, 16_000_000 // n)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((n, min(step, int(shared.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    links = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(links, True)
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before, label = label, np.where(links, label, n).min(1)
    return label


def _with_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Adds the shingle set of each member, from its text."""
    ids = members.select("doc_id").distinct()
    texts = docs.join(bounded(ids), "doc_id", "left_semi")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Hashes()
        for batch in slices(batches):
            sets = [shingles(hashes.of(words(t)), width).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    return texts.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles binary").join(members, "doc_id")


def _divide(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Regions that fit a task, and the Voronoi cells or blocks of those that don't.

    ``members(doc_id, region, shingles, was)``; ``was`` is the number of
    documents in the region that a cell came from.
    """
    sizes = members.groupBy("region").agg(F.count("*").alias("docs"), F.sum(F.octet_length("shingles") / 8).alias("total"))
    held = members.join(sizes, "region")
    small = f"docs <= {REGION_DOCS} and (total <= {REGION_SHINGLES} or docs < 3)"
    fits, rest = held.where(small).drop("docs", "total"), held.where(f"not ({small})")

    # Cells that kept over three quarters of their region: every pair of blocks becomes a region.
    blocks = F.greatest(F.ceil(F.col("docs") / (REGION_DOCS // 2)), F.ceil(2 * F.col("total") / REGION_SHINGLES)).cast("int")
    tight = (rest.where("docs > 0.75 * was").withColumn("blocks", blocks)
             .withColumn("mine", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("region", F.xxhash64("region", F.least("mine", "other"), F.greatest("mine", "other"))))
    fits = fits.unionByName(tight.select(*fits.columns))

    # Members meet their region's pivots in chunks, so that each chunk holds the pivots' sets once.
    chunks = F.ceil(F.col("docs") / 1000).cast("int")
    loose = rest.where("docs <= 0.75 * was").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), chunks).cast("int"))
    draw = Window.partitionBy("region").orderBy(F.xxhash64("doc_id", "region"), "doc_id")
    pivots = (loose.select("region", "docs", "doc_id", "shingles").withColumn("k", F.row_number().over(draw)).where(F.col("k") <= PIVOTS)
              .select(F.col("region").alias("of"), "k", F.col("shingles").alias("pivot"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("part")))
    radius = 1 - percent / 100

    def cells(rows: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        near, drawn = [], [(k, np.frombuffer(x, np.uint64)) for k, x in zip(drawn["k"], drawn["pivot"])]
        for own in rows["shingles"]:
            own, away = np.frombuffer(own, np.uint64), {}
            for k, other in drawn:
                both = len(np.intersect1d(own, other, assume_unique=True))
                away[k] = 1 - both / (len(own) + len(other) - both)
            least = min(away.values())
            near.append([k for k, d in away.items() if d < 1 and d <= least + 2 * radius + 1e-9] + [0] * (least >= 1 - 2 * radius - 1e-9))
        return rows.assign(near=near, was=rows["docs"])[["doc_id", "region", "shingles", "was", "near"]]

    parts = (loose.select("doc_id", "region", "shingles", "docs", "chunk").groupBy("region", "chunk").cogroup(pivots.groupBy("of", "part"))
             .applyInPandas(cells, "doc_id long, region long, shingles binary, was long, near array<int>")
             .withColumn("cell", F.explode("near"))
             .select("doc_id", F.xxhash64("region", "cell").alias("region"), "shingles", "was"))
    return fits, parts


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) to the first document linked within each region."""
    total = members.agg(F.sum(F.octet_length("shingles")) / 8).first()[0] or 0
    packs = int(total // (REGION_SHINGLES // 4)) + 2 * members.sparkSession.sparkContext.defaultParallelism

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, region in rows.sort_values("doc_id").groupby("region"):
            ids = region["doc_id"].to_numpy()
            if len(ids) > 1:
                label = linked([np.frombuffer(s, np.uint64) for s in region["shingles"]], percent)
                out.append(pd.DataFrame({"a": ids, "b": ids[label]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return (members.withColumn("pack", F.pmod(F.xxhash64("region"), F.lit(packs)))
            .groupBy("pack").applyInPandas(run, "a long, b long").where("a <> b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of Jaccard index >= percent / 100.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row for each row with an id: ``doc_id``, ``n_shingles`` (size
    of its set of ``width``-word shingles; a shorter text is one shingle),
    ``component_id`` (smallest id reachable by links, itself included).
    Texts that are null or without words link with nothing. Rows that repeat
    an id count as one document whose links are those of all its rows. Rows
    without an id are left out. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialize(_describe(docs, width, percent))
    same = materialize(described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")))
    # Each document and the first one with an equal set, which stands for it.
    stands = materialize(described.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
                         .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    one = stands.select(F.col("doc_id").alias("id"), "first").where("id <> first").distinct()
    # An id whose rows have different sets has to be compared itself.
    single = (stands.groupBy(F.col("doc_id").alias("id")).agg(F.min("first").alias("first"), F.max("first").alias("other"))
              .where("first = other and id <> first").drop("other"))
    near = _candidates(described)
    for end in ("a", "b"):
        near = near.join(single.withColumnRenamed("id", end), end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
    regions = components(near.where("a <> b")).select(F.col("id").alias("doc_id"), F.col("component").alias("region"))
    members = materialize(_with_sets(docs, regions, width).distinct().withColumn("was", F.lit(1 << 60)))
    edges = one.select(F.col("id").alias("a"), F.col("first").alias("b"))
    while not members.isEmpty():
        fits, parts = _divide(members, percent)
        edges = edges.union(materialize(_links(fits, percent)))
        members = materialize(parts)
    found = components(edges).withColumnRenamed("id", "doc_id")
    return stands.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets with a Jaccard index of 0.9 or more."""
    return similar_groups(read_table(spark, tables, "documents"), width=3, percent=90)
