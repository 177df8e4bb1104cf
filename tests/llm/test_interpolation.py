"""Scores against a direct computation, and better than the base on unseen texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tabwash.llm import interpolation as I
from tests.conftest import tables


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(I, "BLOCK", 100_000)
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "É  é\n\x0b unseenword")], "doc_id long, text string"))
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    total, kinds = sum(count.values()), len(count)
    got = I.score_texts(docs, I.F.crc32(I.F.col("doc_id").cast("string")) % 7 == 2).collect()
    assert len(got) == len(tokens)
    for r in got:
        ts = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ts), sum(t in count for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + kinds + 1)) for t in ts))
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.99 * sum(r.base_score for r in unseen)  # scores are negative
    assert sum(r.score for r in got) > 0.9 * sum(r.base_score for r in got)


def test_probabilities_add_up_to_one():
    block = I.Block(np.array(["a b a c", "b a", "a a"], object))
    n = block.count(np.array([True, True, True])).astype(np.uint64)
    each, context = I.estimates(block, n, 11, 4)
    after_a = {k: each[:, i] for i, k in enumerate(block.word) if block.before[i] == block.word[0]}
    assert sum(p[0] for p in after_a.values()) == pytest.approx(1)
    words = {k: each[:, i] for i, k in enumerate(block.word)}
    assert sum(p[1] for p in words.values()) == pytest.approx(1)
    assert sum(p[2] for p in words.values()) + 1 / 16 == pytest.approx(1)  # and one unknown word


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    assert I.score_texts(docs.limit(0), I.F.lit(False)).count() == 0
    assert {(r.n_tokens, r.n_known, r.score) for r in I.score_texts(docs, I.F.lit(True)).collect()} == {(3, 0, 0.0), (2, 0, 0.0)}
    assert all(r.score < 0 for r in I.score_texts(docs, I.F.lit(None).cast("boolean")).collect())
