"""Targets, splitting tree and what the mix takes."""

from __future__ import annotations

import numpy as np
import pytest

from tabwash.llm import mixing as M


def test_share_out():
    assert M.share_out([100, 100, 100]) == pytest.approx([187.5, 75, 37.5])
    # The first stops at 3 times its size; the excess goes to the others by 2 to 1.
    assert M.share_out([10, 100, 190]) == pytest.approx([30, 180, 90])
    assert M.share_out([]) == [] and M.share_out([0, 6]) == pytest.approx([0, 6])


def test_split_is_exact():
    blocks = np.array([50, 7, 0, 900])
    parts = M.split(blocks, 13, np.random.default_rng(0))
    assert parts.shape == (13, 4) and (parts.sum(0) == blocks).all() and np.ptp(parts.sum(1)) <= 2


def test_taken_words_come_near_the_targets(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_DOCS", 20)
    monkeypatch.setattr(M, "SHARD_WORDS", 5000)
    rng = np.random.default_rng(3)
    source = [*["a"] * 100, *["b"] * 2500, *["é"] * 300, *[None] * 200]
    rows = [(i, s, "w " * int(rng.integers(0, 40)), i, "x") for i, s in enumerate(source)]
    rows += [(None, "a", None, 1, "x"), (5, "a", rows[5][2], 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, k string")
    got = M.plan_mix(docs, keep_text=False).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert r["size"] == len((next(t for i, _, t, *_ in rows if i == r["row"]["doc_id"]) or "").split())
        assert len(r["shards"]) <= 3
        total = by.setdefault(r["row"]["source"], [r["source_size"], r["target"], 0, 0])
        total[2] += r["size"]
        total[3] += r["size"] * len(r["shards"])
    names = ["a", "b", "é", None]
    assert [by[s][1] for s in names] == pytest.approx(M.share_out([by[s][0] for s in names]))
    assert all(size == seen and abs(taken - target) <= 40 for size, target, seen, taken in by.values())
    again = {(r["row"]["doc_id"], tuple(r["shards"])) for r in M.plan_mix(docs.repartition(5)).collect()}
    assert again == {(r["row"]["doc_id"], tuple(r["shards"])) for r in got}
    mixed = M.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in got)


def test_empty_table(spark):
    assert M.mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
