"""SentencePiece encoding and decoding with a given pair-merging (BPE) model.

Words are encoded by a lattice: their substrings are joined to the piece
table, which gives every piece that a word could hold, and a fold over these
edges picks the path. A pair-merging model's encoding is not the path of the
highest summed score but the one that merging the best-scored neighbours again
and again leaves, so the fold keeps the boundaries between pieces and removes
one at each step.

The lattice encodes the frequent words once for the whole corpus. There is a
bound to their number, so every task gets their table; the words that are left
are encoded where they stand, by the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.session import materialize, read_table

SPACE = "▁"  # stands for a space in the model's pieces
# No piece holds a space behind another character, or a line feed: these units are encoded by themselves.
UNIT = re.compile(" *[^ \n]+| +|\n")
# A word is frequent if it makes up at least one in so many; so there are at most as many.
FREQUENT = 300_000
LONGEST = 32  # characters of a word in the lattice
RARE = 80_000  # other words whose ids a task keeps
COUNTED = 100_000  # words that a task counts before it passes them on
ROWS = 500  # texts turned into words at once


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, which share their memory."""
    return (batch.slice(k, ROWS) for batch in batches for k in range(0, len(batch), ROWS))


def units(text: str) -> list[str]:
    """Words with the spaces before them, line feeds, and perhaps empty strings."""
    if not text:
        return []
    text = " " + text.replace(SPACE, " ")
    if "  " in text or "\0" in text:
        return UNIT.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")  # the same, faster


@dataclass
class Pieces:
    """A model and its pieces: ids and ranks (the lowest merges first) by text, bytes by id."""

    model: sentencepiece.SentencePieceProcessor
    ids: dict[str, int] = field(default_factory=dict)
    ranks: dict[str, float] = field(default_factory=dict)
    texts: list[bytes] = field(default_factory=list)

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        own = cls(model)
        for i in range(model.vocab_size()):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                own.texts.append(bytes([int(text[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                own.texts.append(b"")
            else:
                text = text.replace(SPACE, " ")
                own.ids[text], own.ranks[text] = i, -model.get_score(i)
                own.texts.append(text.encode())
        if any(re.search("[^ ] |\n", text) for text in own.ids):
            raise ValueError("the model has pieces that reach over words")
        return own

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each unit; the line feed in front keeps the library from adding a space."""
        return [ids[2:] for ids in self.model.encode(["\n" + w for w in words], num_threads=1)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the units of all texts that are short enough for the lattice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for part in chain(parts(batches), [None]):
            for text in part["text"].to_pylist() if part else []:
                seen.update(units(text))
            if part is None or len(seen) > COUNTED:
                yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})
                seen.clear()

    counted = docs.where("text <> ''").select("text").mapInArrow(run, "word string, n long")
    return counted.where(f"length(word) between 1 and {LONGEST}").groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and ``ids`` of distinct words, by lattice; words with a character that is no piece are left out."""
    table = words.sparkSession.createDataFrame([(p, i, pieces.ranks[p]) for p, i in pieces.ids.items()], "piece string, id int, rank double")
    most = max(map(len, pieces.ids), default=1)
    # Few bytes but much work; dealing by word also brings a word's edges together without a further shuffle.
    words = words.repartition(4 * words.sparkSession.sparkContext.defaultParallelism, "word")
    edges = (words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
             .select("word", "start", F.explode(F.expr(f"sequence(start + 1, least(start + {most}, length(word)))")).alias("end"))
             .withColumn("piece", F.expr("substring(word, start + 1, end - start)")).join(F.broadcast(table), "piece"))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("rank", "start", "end", "id"))).alias("edges"))
    lattice = lattice.withColumn("joins", F.expr("filter(edges, e -> e.end - e.start > 1)"))
    # Boundaries between pieces; an edge over two of the present pieces removes the one between them.
    merges = "transform(filter(joins, e -> array_position(at, e.start) > 0 and get(at, cast(array_position(at, e.start) as int) + 1) <=> e.end), e -> get(at, cast(array_position(at, e.start) as int)))"
    folded = lattice.withColumn("at", F.expr(f"aggregate(slice(joins, 1, length(word) - 1), sequence(0, length(word)), (at, step) -> array_except(at, slice({merges}, 1, 1)))"))
    ids = F.expr("transform(slice(at, 1, size(at) - 1), (a, k) -> get(filter(edges, e -> e.start = a and e.end = at[k + 1]), 0).id)")
    return folded.select("word", ids.alias("ids")).where("forall(ids, i -> i is not null)")


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with the piece ids of ``text``, in place of the text.

    ``model`` is the path of a SentencePiece BPE model, read on the driver.
    Adds ``ids`` (as the SentencePiece library encodes the text; empty for a null or
    empty text) and ``decodes`` (whether decoding gives the text back; U+2581
    comes back as a space). Columns of these names are replaced.
    """
    pieces = Pieces.load(model)
    counted = materialize(count_words(docs))
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = encode_words(counted.where(F.col("n") * FREQUENT >= total).select("word"), pieces)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, {r["word"]: tuple(r["ids"]) for r in frequent.collect()}))
    kept = [f"`{c}`" for c in docs.columns if c not in ("text", "ids", "decodes")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = shared.value
        words = dict(known)
        for part in parts(batches):
            texts = part["text"].to_pylist()
            found = [units(text) for text in texts]
            if len(words) > len(known) + RARE:
                words = dict(known)
            rare = list(set(chain.from_iterable(found)).difference(words))
            words.update(zip(rare, pieces.encode(rare)))
            ids = [np.fromiter(chain.from_iterable(map(words.__getitem__, own)), np.int32) for own in found]
            same = [pieces.decode(own) == (text or "").replace(SPACE, " ") for text, own in zip(texts, ids)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"kept": part["kept"], "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids)), "decodes": same})

    rows = docs.select(F.struct(*kept).alias("kept"), "text")
    schema = rows.select("kept", F.lit(None).cast("array<int>").alias("ids"), F.lit(True).alias("decodes")).schema
    return rows.mapInArrow(run, schema).select("kept.*", "ids", "decodes")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` in ``text``; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces.load(model))

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else shared.value.decode(np.asarray(x)))

    return encoded.withColumn("text", text("ids"))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document."""
    return encode(read_table(spark, tables, "documents").select("doc_id", "text"), default_model())
