"""Grades for texts by ordinal regression on hashed words.

Ratings have an order but no even steps, so the model is a cumulative link:
one set of word weights gives a text's score, and ordered thresholds cut the
scores into grades. It yields the expected grade and the probability of the
best one, by which texts are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.session import materialize, read_table

# The model is fitted to at most this many rated texts.
SAMPLE = 12_000
SLOTS = 1 << 18
# Words in fewer rated texts than this have no weight.
LEAST_TEXTS = 10


class Tokens(dict):
    """Slot of a word, ignoring case, and its outline: letters as a or A, digits as 0."""

    def __missing__(self, token: str) -> tuple[int, str]:
        if len(self) >= 500_000:
            self.clear()
        outline = re.sub(r"(.)\1+", r"\1", "".join("0" if c.isdigit() else c if not c.isalpha() else "A" if c.isupper() else "a" for c in token[:40]))
        value = self[token] = xxhash.xxh32_intdigest(token.strip(".,;:!?\"'()").lower()) % SLOTS, outline
        return value


def features(text: str | None, tokens: Tokens) -> np.ndarray:
    """Distinct slots of a text's words, of how common each outline is, and of how often words repeat."""
    found = [tokens[t] for t in (text or "").split()]
    outlines: dict[str, int] = {}
    for _, outline in found:
        outlines[outline] = outlines.get(outline, 0) + 1
    words = {slot for slot, _ in found}
    signs = {f"\n{o}{8 * n // len(found)}" for o, n in outlines.items() if 8 * n >= len(found)}
    signs |= {f"\nrepeat{8 * len(words) // len(found)}" if found else "\nempty", f"\nlength{len(found).bit_length()}"}
    return np.array(sorted(words | {xxhash.xxh32_intdigest(s) % SLOTS for s in signs}), np.int32)


def fit(rows: list[np.ndarray], grades: np.ndarray, top: int, seed: int = 5, epochs: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and ``top`` ordered thresholds for grades 0 to ``top``, by stochastic gradient."""
    texts = np.bincount(np.concatenate(rows), minlength=SLOTS)
    rows = [r[texts[r] >= LEAST_TEXTS] for r in rows]
    weights, seen = np.zeros(SLOTS), np.full(SLOTS, 1e-3)
    share = np.clip([(grades <= k).mean() for k in range(top)], 0.01, 0.99)
    cuts = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            sizes = [len(rows[i]) for i in batch]
            slots, y = np.concatenate([rows[i] for i in batch]), grades[batch]
            score = np.bincount(np.repeat(np.arange(len(batch)), sizes), weights[slots], len(batch))
            below = 1 / (1 + np.exp(np.clip(score[:, None] - np.concatenate([[-1e9], cuts, [1e9]]), -50, 50)))
            low, high = below[np.arange(len(y)), y], below[np.arange(len(y)), y + 1]
            slope = low + high - 1  # of the log-likelihood by the score
            grad = np.bincount(slots, np.repeat(slope, sizes), SLOTS) - 0.2 * weights * (np.bincount(slots, minlength=SLOTS) > 0)
            seen += grad * grad
            weights += 0.3 * grad / np.sqrt(seen)
            chance = np.maximum(high - low, 1e-6)
            for k in range(top):
                cuts[k] += 0.1 / len(y) / (1 + epoch) * ((y == k) * high * (1 - high) / chance - (y == k + 1) * low * (1 - low) / chance).sum()
            cuts = np.maximum.accumulate(cuts + 1e-6 * np.arange(top))
    return weights, cuts


def grade(docs: DataFrame, rated: DataFrame, least_best: float = 0.5) -> DataFrame:
    """Expected grade of every text, learned from rated ones.

    ``docs`` has ``doc_id`` and ``text``; ``rated`` has ``doc_id`` and
    ``grade``, whole numbers from 0 (worst). At most ``SAMPLE`` rated texts
    are used, chosen by a hash of their ids. Returns for every row ``doc_id``,
    ``expected_grade``, ``best_probability`` (of the highest grade) and
    ``kept`` (that is at least ``least_best``). A null text counts as empty.
    Ratings that are null or negative, or have no text, are ignored; without any rating
    the grades are null and everything is kept.
    """
    spark = docs.sparkSession
    chosen = materialize(rated.where("grade >= 0 and doc_id is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(SAMPLE))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens()
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "slots": [features(t, tokens).tobytes() for t in batch["text"]]})

    sample = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
              .mapInPandas(read, "grade int, slots binary").limit(2 * SAMPLE).toPandas())
    if not len(sample):
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("best_probability"), F.lit(True).alias("kept"))
    sample = sample.sort_values(["grade", "slots"])  # the order of arrival must not matter
    top = max(1, int(sample["grade"].max()))
    weights, cuts = fit([np.frombuffer(s, np.int32) for s in sample["slots"]], sample["grade"].to_numpy(), top)
    model = spark.sparkContext.broadcast((weights.astype(np.float32), cuts))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, (weights, cuts) = Tokens(), model.value
        for batch in batches:
            scores = np.array([weights[features(t, tokens)].sum(dtype=np.float64) for t in batch["text"]]).reshape(-1, 1)
            above = 1 / (1 + np.exp(np.clip(cuts - scores, -50, 50)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": above.sum(1), "best_probability": above[:, -1], "kept": above[:, -1] >= least_best})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, expected_grade double, best_probability double, kept boolean")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic texts, 1 for poor and 2 for good ones."""
    return labels.select("doc_id", F.expr("case when toxic = 1 then 0 when quality is not null then 1 + quality end").alias("grade"))


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document, learned from the labelled ones."""
    return grade(read_table(spark, tables, "documents"), ratings(read_table(spark, tables, "labels")))
