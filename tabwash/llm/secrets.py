"""Secret scan: candidates by pattern, false positives removed by a random forest.

A candidate is a run of 16 or more letters, digits and ``+/_=-`` with a digit
in it. Whether it is a secret is decided by a forest that is trained on
labelled findings, from the candidate's length and character transitions, how
much of it dictionary words cover, its path and the neighbouring words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.session import materialize

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Characters kept on either side of a candidate.
NEAR = 48
# The forest is fitted to at most this many labelled findings.
SAMPLE = 20_000

# Words that introduce secrets, and words that introduce harmless strings.
SECRET_WORDS = re.compile(r"(?i)token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer")
HARMLESS_WORDS = re.compile(r"(?i)commit|checksum|digest|sha-?\d|md5|hash|uuid|version|revision|example|sample|dummy|test")
HARMLESS_PATHS = re.compile(r"(?i)test|example|sample|fixture|mock|doc")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``text``: ``doc_id``, ``path``, ``start``, ``finding``, ``before``, ``after``.

    Takes ``doc_id``, ``text`` and ``path`` of ``docs``. Null and empty texts have none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, path, text in zip(batch["doc_id"], batch["path"], batch["text"]):
                for m in CANDIDATE.finditer(text or ""):
                    if any(c.isdigit() for c in m[0]):
                        out.append((i, path, m.start(), m[0], text[max(0, m.start() - NEAR) : m.start()], text[m.end() : m.end() + NEAR]))
            yield pd.DataFrame(out, columns=["doc_id", "path", "start", "finding", "before", "after"])

    return docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("path").cast("string"), "text").mapInPandas(
        run, "doc_id long, path string, start int, finding string, before string, after string")


def describe(finding: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    """The forest's features of a candidate."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in finding]
    text, covered, at = finding.lower(), 0, 0
    while at < len(text):  # dictionary words from left to right, the longest first
        n = next((n for n in range(12, 3, -1) if text[at : at + n] in words), 0)
        covered, at = covered + n, at + max(n, 1)
    last = " ".join(before.split()[-3:])
    return [
        float(len(finding)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds), kinds.count("d") / len(kinds),
        len(set(text)) / len(text), covered / len(text),
        float(bool(SECRET_WORDS.search(last))), float(bool(HARMLESS_WORDS.search(last))), float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before[-1:] in ("'", '"') and after[:1] == before[-1:]), float(bool(HARMLESS_PATHS.search(path or ""))),
    ]


def _featured(found: DataFrame, words: frozenset[str], columns: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [describe(f, b or "", a or "", p, words) for f, b, a, p in zip(batch["finding"], batch["before"], batch["after"], batch["path"])]
            yield batch[names].assign(features=features)

    return found.mapInPandas(run, f"{columns}, features array<double>").withColumn("features", array_to_vector("features"))


def find_secrets(docs: DataFrame, labelled: DataFrame, least: float = 0.5) -> DataFrame:
    """Candidates of ``docs`` with the forest's verdict.

    ``labelled`` has ``finding``, ``before``, ``after``, ``path`` and
    ``is_secret``, with findings of both kinds; at most ``SAMPLE`` of them,
    chosen by hash, train the forest. The dictionary is the words next to them.
    Returns one row for each candidate: ``doc_id``, ``start``, ``n_chars``,
    ``probability`` and ``is_secret`` (at least ``least``); the strings
    themselves are not repeated. Documents without candidates give no row.
    """
    usable = labelled.where("finding <> '' and is_secret is not null").select("finding", "before", "after", "path", F.col("is_secret").cast("double").alias("label"))
    sample = materialize(usable.orderBy(F.xxhash64("finding", "before", "after"), "label").limit(SAMPLE))
    near = sample.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")).alias("word")).where("length(word) between 4 and 12")
    counted = near.groupBy("word").count().where("count > 2").orderBy(F.desc("count"), "word").limit(20_000)
    words = frozenset(r["word"] for r in counted.collect())
    train = materialize(_featured(sample, words, "label double"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=11).fit(train)
    found = _featured(candidates(docs).withColumn("n_chars", F.length("finding")), words, "doc_id long, start int, n_chars int")
    scored = forest.transform(found).withColumn("probability", F.get(vector_to_array("probability"), 1))
    return scored.select("doc_id", "start", "n_chars", "probability", (F.col("probability") >= least).alias("is_secret"))
