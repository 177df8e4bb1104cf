"""Removal of passages that an earlier document already holds.

A passage is a run of words, wherever it starts or ends in a line. Every
document is paired with the first document that holds one of its word windows.
Most windows occur once, so only those around a hash that several documents
share are compared; that hash is chosen by the window's content alone, so no
common window is missed. A patience diff aligns the places of each pair's common
windows, and the common blocks are deleted from the later document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.llm.graph import bounded
from tabwash.llm.words import SPACE, joined_hashes, mix, slices, word_hashes
from tabwash.session import materialize, read_table

# Words in the shortest passage that is deleted.
LEAST_WORDS = 50

_WORD = re.compile(f"[^{SPACE}]+")


def _fold(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every run of ``width`` values, by runs of doubling length; the last two overlap."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values, size = join(values[:-size], values[size:]), 2 * size
    rest = width - size
    return join(values[:-rest], values[rest:]) if rest else values


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on."""
    return _fold(mix(hashes), width, lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b))


def marks(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words, the smallest hash of the windows half as long in it.

    Neighbouring windows mostly have the same mark, and equal windows always do.
    """
    half = (width + 1) // 2
    return _fold(windows(hashes, half), width - half + 1, np.minimum)


def in_order(starts: np.ndarray) -> np.ndarray:
    """Which blocks stand in the same order in both texts: the longest increasing choice of ``starts``, by patience sorting."""
    if (starts[1:] > starts[:-1]).all():
        return np.ones(len(starts), bool)
    ends, tops, back = [], [], []
    for k, start in enumerate(starts.tolist()):
        pile = bisect_left(ends, start)
        back.append(tops[pile - 1] if pile else -1)
        ends[pile : pile + 1], tops[pile : pile + 1] = [start], [k]
    kept, k = np.zeros(len(starts), bool), tops[-1]
    while k >= 0:
        kept[k], k = True, back[k]
    return kept


def align(places: np.ndarray, width: int) -> list[dict]:
    """Common blocks of two texts, from the places of their common windows of ``width`` words.

    ``places`` are sorted numbers: the place in the later text, times 2**32, plus
    that in the earlier one. Windows that follow each other in both texts
    make a block. The longest run of blocks in the same order is the diff's
    alignment; the others are marked as moved.
    """
    later, earlier = places >> 32, places & 0xFFFFFFFF
    new = np.flatnonzero(np.concatenate([[True], np.diff(places) != 2**32 + 1]))
    last = np.append(new[1:], len(places)) - 1
    columns = later[new], later[last] + width, earlier[new], ~in_order(earlier[new])
    return [dict(zip(("start", "stop", "earlier_start", "moved"), row)) for row in zip(*(c.tolist() for c in columns))]


def cut(text: str, deleted: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words in the spans ``deleted``, and how many lines lost words.

    Lines of which nothing is left go too; all others keep their white space.
    """
    gone = np.zeros(len(_WORD.findall(text)) + 1, bool)
    for start, stop in deleted:
        gone[start : min(stop, len(gone) - 1)] = True
    left, lines, at = [], 0, 0
    for line in text.split("\n"):
        found = list(_WORD.finditer(line))
        out = gone[at : at + len(found)]
        if not found:
            if not (at and gone[at - 1] and gone[at]):  # not an empty line within a passage
                left.append(line)
        elif not out.any():
            left.append(line)
        else:
            lines += 1
            if not out.all():
                ends = [m.start() for m in found[1:]] + [len(line)]
                rest = line[: found[0].start()] + "".join(line[m.start() : end] for m, end, x in zip(found, ends, out) if not x)
                left.append(rest.rstrip(" \t\r\v\f") if out[-1] else rest)
        at += len(found)
    return "\n".join(left), lines


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that a document with a smaller id holds too.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``version`` (hash of the text, as ids may
    repeat), ``earlier`` (the first document that holds the passage), ``start`` and ``stop`` (the
    first word, from 0, and the one after the last), ``earlier_start``, and ``moved``: whether the
    passage stands out of the order of the two texts' other common passages.
    Of a text equal to an earlier one, the passage is everything: it stops at 2**31 - 1. Spans may
    overlap. Rows whose text or id is null take no part, and rows of one id are not compared.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"), "text")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            hashes, breaks = joined_hashes(batch["text"])
            found = marks(hashes, least_words).view(np.int64)
            # Windows start after the break before a text, and end before its own.
            starts = np.concatenate([[0], breaks[:-1] + 1])
            own = [np.unique(found[a : max(a, b - least_words + 1)]) for a, b in zip(starts.tolist(), breaks.tolist())]
            yield batch[["id", "version"]].assign(marks=own)[[len(x) > 0 for x in own]]

    marked = materialize(texts.mapInPandas(mark, "id long, version long, marks array<long>"))
    # Of equal texts only the first is compared with others; the rest go whole.
    firsts = materialize(marked.groupBy("version").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.first("marks").alias("marks")))
    copied = firsts.where("id < last").select("version", F.col("id").alias("earlier"))
    copies = marked.select("id", "version").join(copied, "version").where("id > earlier").distinct()

    each = firsts.select("id", "version", F.explode("marks").alias("mark"))
    several = each.groupBy("mark").agg(F.min("id").alias("id0"), F.max("id").alias("last")).where("id0 < last").select("mark")
    common = materialize(each.join(several, "mark").groupBy("id", "version").agg(F.collect_list("mark").alias("marks")))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 200):
            rows = []
            for id, version, text, own in batch.itertuples(index=False, name=None):
                hashes = word_hashes(text.encode())
                at = np.flatnonzero(np.isin(marks(hashes, least_words), np.asarray(own, np.int64).view(np.uint64)))
                rows.append(pd.DataFrame({"id": id, "version": version, "window": windows(hashes, least_words)[at].view(np.int64), "at": at}))
            yield pd.concat(rows)

    looked = materialize(texts.join(bounded(common, "size(marks) + 2"), ["id", "version"]).select("id", "version", "text", "marks")
                         .mapInPandas(look, "id long, version long, window long, at long"))
    held = (looked.groupBy("window").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last")).where("first.id < last")
            .select("window", F.col("first.id").alias("earlier"), F.col("first.at").alias("at0")))
    # Only places and hashes are shuffled to meet, never texts. A stored side lets Spark split the rows of a passage that many hold.
    met = looked.join(materialize(held), "window").where("earlier < id").groupBy("id", "version", "earlier").agg(
        F.array_sort(F.collect_list(F.expr("shiftleft(at, 32) + at0"))).alias("places"))

    @F.pandas_udf("array<struct<start:int,stop:int,earlier_start:int,moved:boolean>>")
    def blocks(places: pd.Series) -> pd.Series:
        return places.map(lambda p: align(np.asarray(p), least_words))

    found = met.select("id", "version", "earlier", F.inline(blocks("places")))
    whole = copies.select("id", "version", "earlier", F.lit(0), F.lit(2**31 - 1), F.lit(0), F.lit(False))
    return found.union(whole).withColumnRenamed("id", "doc_id")


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id holds too.

    A passage is a run of at least ``least_words`` words, equal but for the
    case of A-Z, white space and line breaks; it may start and end within a
    line. Returns every row and column of ``docs`` with the passages deleted
    from ``text``, and adds ``lines_deleted``, the count of lines deleted
    wholly or in part. A document that repeats others entirely keeps an empty
    text. Rows whose text or id is null stay as they are; rows that repeat an
    id count as one document's versions and are not compared with each other.
    Texts may be of any length.
    """
    gone = materialize(repeated_passages(docs, least_words).groupBy(F.col("doc_id").alias("id"), "version").agg(F.collect_set(F.struct("start", "stop")).alias("gone")))

    @F.pandas_udf("text string, lines int")
    def rest(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if t is None else cut(t, [(x["start"], x["stop"]) for x in g]) for t, g in zip(text, gone)]
        return pd.DataFrame(found, columns=["text", "lines"])

    g = bounded(gone, "2 * size(gone) + 2").alias("g")
    joined = docs.alias("d").join(g, (F.col("d.doc_id") == F.col("g.id")) & (F.xxhash64("d.text") == F.col("g.version")), "left")
    changed = F.col("g.gone").isNotNull()
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c != "lines_deleted"]
    out = joined.select(*kept, changed.alias("_changed"), rest(F.when(changed, F.col("d.text")), F.col("g.gone")).alias("_rest"))
    text = F.when(F.col("_changed"), F.col("_rest.text")).otherwise(F.col("text")).alias("text")
    return out.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines_deleted"],
                      F.when(F.col("_changed"), F.col("_rest.lines")).otherwise(0).alias("lines_deleted"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the passages of 50 words or more that an earlier one holds."""
    return drop_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
