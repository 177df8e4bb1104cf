"""Scores of texts by a word-pair model with deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and an add-one estimate that leaves
room for unknown words. How far a pair count can be trusted depends on how
often its first word was seen, so the weights are learned for each class of
that frequency: by expectation-maximisation on texts whose own counts are
taken out of the estimates (deleted) before.

Counts never form one row a word. Texts are dealt into blocks. A block sends
its distinct words and pairs, with their counts, to the key ranges that add up
all blocks, and gets the totals back in the same order. So a frequent word
costs one entry a block, and no table of the whole vocabulary is ever held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.llm.words import Hashes, mix, words
from tabwash.session import materialize, read_table

# Bytes of text in a block.
BLOCK = 5_000_000
# One in so many training texts is deleted to learn the weights.
DELETED = 10
END = b""  # stands after the last word of a text, and before its first
ONE = np.uint64(1)


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, those of equal rank together, so that small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


class Block:
    """The distinct words and pairs of a block of texts, and where each token's are.

    Keys of words are odd, those of pairs even.
    """

    def __init__(self, texts: pd.Series):
        hashes = Hashes()
        tokens = [hashes.of([*words(t), END]) for t in texts]
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        own = np.concatenate(tokens)
        before = np.roll(own, 1)
        before[self.starts] = hashes[END]
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + own)
        self.keys, at = np.unique(np.concatenate([own | ONE, pairs & ~ONE]), return_inverse=True)
        self.word, self.pair = at[: len(own)], at[len(own) :]
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = self.word[self.starts + self.sizes - 1]

    def count(self, texts: np.ndarray) -> np.ndarray:
        """Occurrences of each key in the texts that are marked."""
        on = np.repeat(texts, self.sizes)
        return np.bincount(np.concatenate([self.word[on], self.pair[on]]), minlength=len(self.keys)).astype(np.uint32)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def estimates(block: Block, counts: np.ndarray, total: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token the pair, word and add-one estimates, and the class of its context's frequency."""
    word, pair, before = (counts[i].astype(np.float64) for i in (block.word, block.pair, block.before))
    each = np.stack([pair / np.maximum(before, 1), word / max(total, 1), (word + 1) / (total + kinds + 1)])
    return each, np.log2(before + 1).astype(np.int64)


def learn_weights(seen: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """Mixture weights (three for each context class) that fit held-out tokens best.

    ``seen`` has tokens with like estimates together: ``context``, ``n``, and
    the pair and word estimates as multiples of the add-one estimate. A class
    without held-out tokens takes the weights of the next lower one.
    """
    weights = np.full((64, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing follows an unknown word
    context, n = seen["context"].to_numpy(np.int64), seen["n"].to_numpy(np.float64)
    ratio = np.column_stack([seen["pair"], seen["word"], np.ones(len(seen))]).astype(np.float64)
    total = np.bincount(context, n, 64)
    for _ in range(rounds if len(seen) else 0):
        share = weights[context] * ratio
        share *= (n / share.sum(1))[:, None]
        for k in range(3):
            weights[:, k] = np.where(total > 0, np.bincount(context, share[:, k], 64) / np.maximum(total, 1), weights[:, k])
    for c in range(2, 64):
        if not total[c] and total[:c].any():
            weights[c] = weights[c - 1]
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of those that are not held out.

    Takes ``doc_id`` and ``text``; a null text counts as empty. Returns for
    every row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (by the add-one estimate alone) and ``score``. If every text is held
    out, all tokens are unknown. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK) + spark.sparkContext.defaultParallelism
    out = F.coalesce(held_out, F.lit(False))
    deal = F.xxhash64("doc_id", "text")
    deleted = ~out & (F.pmod(F.xxhash64(F.lit("deleted"), "doc_id"), F.lit(DELETED)) == 0)
    # Deleted texts have blocks of their own, so that learning reads no others.
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.when(out, 0).when(deleted, 2).otherwise(1).alias("role"),
                        F.when(deleted, blocks + F.pmod(deal, F.lit(blocks // DELETED + 1))).otherwise(F.pmod(deal, F.lit(blocks))).alias("block"))
    edges = np.array([(k << 64) // blocks for k in range(1, blocks)], np.uint64)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        block, role = Block(rows["text"]), rows["role"].to_numpy()
        parts = [np.split(x, np.searchsorted(block.keys, edges)) for x in (block.keys, block.count(role > 0), block.count(role == 2))]
        asked = [(rows["block"].iloc[0], k, pack(np.diff(keys, prepend=np.uint64(0))), pack(n), pack(d)) for k, (keys, n, d) in enumerate(zip(*parts)) if len(keys)]
        return pd.DataFrame(asked, columns=["block", "part", "keys", "n", "d"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = [np.bincount(at, np.concatenate([unpack(v, np.uint32) for v in rows[c]])).astype(np.uint64) for c in ("n", "d")]
        word = (every & ONE).astype(bool)
        sums = [int(totals[0][word].sum()), int(totals[1][word].sum()), int((totals[0][word] > 0).sum())]
        back = [[pack(v) for v in np.split(t[at], cuts)] for t in totals]
        once = [[s] + [0] * (len(rows) - 1) for s in sums]
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "n": back[0], "d": back[1], "total": once[0], "deleted": once[1], "kinds": once[2]})

    asked = dealt.groupBy("block").applyInPandas(ask, "block long, part int, keys binary, n binary, d binary")
    answers = materialize(asked.groupBy("part").applyInPandas(add_up, "block long, part int, n binary, d binary, total long, deleted long, kinds long"))
    total, less, kinds = (x or 0 for x in answers.agg(F.sum("total"), F.sum("deleted"), F.sum("kinds")).first())

    def counts(answer: pd.DataFrame, column: str) -> np.ndarray:
        return np.concatenate([unpack(x, np.uint64) for x in answer.sort_values("part")[column]])

    def learn(rows: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"])
        each, context = estimates(block, counts(answer, "n") - counts(answer, "d"), total - less, kinds)
        seen = pd.DataFrame({"context": context, "pair": each[0] / each[2], "word": each[1] / each[2], "n": 1})
        for c in ("pair", "word"):  # estimates within a tenth of each other stand together
            seen[f"{c}_bin"] = np.where(seen[c] > 0, np.floor(np.log(np.maximum(seen[c], 1e-30)) * 10), -1000).astype(np.int64)
        return seen.groupby(["context", "pair_bin", "word_bin"], as_index=False).sum()

    held = dealt.where("role = 2").select("block", "text").groupBy("block").cogroup(answers.where(f"block >= {blocks}").select("block", "part", "n", "d").groupBy("block"))
    seen = (held.applyInPandas(learn, "context long, pair_bin long, word_bin long, pair double, word double, n long")
            .groupBy("context", "pair_bin", "word_bin").agg(*[F.sum(c).alias(c) for c in ("pair", "word", "n")]))
    weights = learn_weights(seen.selectExpr("context", "pair / n as pair", "word / n as word", "n").toPandas())

    def score(rows: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        block, n = Block(rows["text"]), counts(answer, "n")
        each, context = estimates(block, n, total, kinds)
        mixed = (weights[context].T * each).sum(0) if total else each[2]
        return pd.DataFrame({"doc_id": rows["doc_id"], "held_out": rows["role"] == 0, "n_tokens": block.sizes, "n_known": block.sums((n[block.word] > 0).astype(np.int64)),
                             "train_tokens": total, "base_score": block.sums(np.log10(each[2])), "score": block.sums(np.log10(mixed))})

    return (dealt.groupBy("block").cogroup(answers.select("block", "part", "n").groupBy("block"))
            .applyInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, tables, "documents"), held_out)
