"""Mixing sources to target weights with a splitting tree.

Every source's documents are permuted by hash and cut into blocks. A source
gives whole passes over its blocks and, for the rest of its target, blocks
drawn without replacement. The counts of drawn blocks are divided among output
shards by a tree of multivariate hypergeometric draws: at each node the blocks
of all sources are split between the two halves as if they were dealt from one
shuffled deck. So every shard holds a fair sample of the mix while the number
of blocks taken from each source stays exact. Shards then order their
documents on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabwash.llm.graph import bounded
from tabwash.llm.words import SPACE
from tabwash.session import materialize, read_table

# Weights of the sources in order of their names, repeated.
WEIGHTS = (5, 2, 1)
# A source is used at most this many times.
MOST_PASSES = 3
BLOCK_DOCS = 500
SHARD_WORDS = 50_000_000


def share_out(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> list[float]:
    """Targets that share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        each = left / sum(weight[i] for i in free)
        full = {i for i in free if weight[i] * each > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weight[i] * each
            left -= targets[i]
        free -= full or free
    return targets


def split(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), dealt down a binary tree."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.vstack([split(part, left, rng), split(blocks - part, shards - left, rng)])


def plan_mix(docs: DataFrame, seed: int = 7, keep_text: bool = True) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Takes ``doc_id``, ``source`` and ``text``. Returns for every row of
    ``docs``: ``row`` (its columns, on request without the text), ``size`` (words of the text, 0 for null), ``source_size``, ``target``
    (words that its source should give), ``shards`` (one entry for each time
    the document is taken) and ``place`` (its position in the permutation).
    Sources count in code-point order with null last; their table, one row a
    source, is held on the driver. Equal rows are taken equally often. The
    result depends on the rows and ``seed`` only, not on their order.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"])
    docs = materialize(docs.select("source", rest.alias("row"), size.alias("size"), place.alias("place")))
    sources = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_out([r["size"] for r in sources])
    passes = [min(MOST_PASSES, int(t // r["size"])) if r["size"] else 0 for r, t in zip(sources, targets)]
    table = [(i, r["source"], r["size"], t, p, t - p * r["size"], -(-r["docs"] // BLOCK_DOCS))
             for i, (r, t, p) in enumerate(zip(sources, targets, passes))]
    named = docs.sparkSession.createDataFrame(table, "k int, name string, source_size long, target double, passes int, rest double, blocks int")
    named = F.broadcast(named) if len(table) < 100_000 else named
    held = docs.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("place", "blocks"))

    # Blocks in order until the rest of the target is reached; the last one gives single documents.
    blocks = held.groupBy("k", "block", "passes", "rest").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("k").orderBy("block"))
    blocks = materialize(blocks.withColumn("end", so_far).withColumn("drawn", F.expr("case when end <= rest then 2 when end - words < rest then 1 else 0 end")))
    last = blocks.where("drawn = 1").select("k", "block", (F.col("rest") - F.col("end") + F.col("words")).alias("room"))
    single = held.join(F.broadcast(last), ["k", "block"]).groupBy("k", "block", "place", "room").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("k", "block").orderBy("place"))
    single = single.withColumn("end", upto).where("end - words / 2 <= room and words > 0").select("k", "block", "place", F.lit(True).alias("picked"))

    # Each block once for each pass, numbered within its source, and dealt to the shards.
    taken = blocks.withColumn("times", F.expr("passes + if(drawn > 0, 1, 0)")).where("times > 0")
    count = {r["k"]: r["n"] for r in taken.groupBy("k").agg(F.sum("times").alias("n")).collect()}
    shards = max(1, round(sum(targets) / SHARD_WORDS))
    dealt = split(np.array([count.get(i, 0) for i in range(len(table))], np.int64), shards, np.random.default_rng(seed)).cumsum(0)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            to = [[int(np.searchsorted(dealt[:, k], end - n + j, "right")) for j in range(n)]
                  for k, end, n in zip(batch["k"], batch["upto"], batch["times"])]
            yield batch[["k", "block", "passes", "drawn"]].assign(to=to)

    order = Window.partitionBy("k").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    spots = materialize(taken.withColumn("upto", F.sum("times").over(order)).select("k", "block", "times", "passes", "drawn", "upto")
                        .mapInPandas(place, "k int, block long, passes int, drawn int, to array<int>"))
    take = F.expr("case when to is null then array() when drawn = 1 and picked is null then slice(to, 1, p) else to end")
    return (held.drop("passes").join(bounded(spots.withColumnRenamed("passes", "p"), "4 + size(to)"), ["k", "block"], "left")
            .join(bounded(single), ["k", "block", "place"], "left")
            .withColumn("shards", F.when(F.col("size") > 0, take).otherwise(F.expr("cast(array() as array<int>)")))
            .select("row", "size", "source_size", "target", "shards", "place"))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the plan takes it.

    Rows of a shard stand together, in random order. Texts without words are
    in no mix. An empty table gives an empty mix.
    """
    plan = plan_mix(docs, seed).select("row", "place", F.posexplode("shards").alias("time", "shard"))
    return plan.repartition("shard", F.pmod("place", F.lit(16))).sortWithinPartitions("shard", F.xxhash64("place", "time")).select("row.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix of all documents takes from each of them."""
    plan = plan_mix(read_table(spark, tables, "documents").select("doc_id", "source", "text"), keep_text=False)
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
