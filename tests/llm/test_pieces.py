"""Ids equal the SentencePiece library's, by lattice and in place, and decode to the text."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from tabwash.llm import pieces as P
from tests.conftest import tables


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=P.default_model())


def texts():
    r = random.Random(6)
    odd = [None, "", " ", "  ", "\n", "a  b\nfoo", " Hello", "ä日本 z\t\x00", "x" * 5000, "  " * 40 + "y", "😀ab", "é", "=" * 70]
    return odd + ["".join(r.choice(["the", " ", " ", "ing", "é", "\n", "q", "Zu", ".", "  ", "tion", "1"]) for _ in range(r.randrange(60))) for _ in range(300)]


@pytest.mark.parametrize("frequent", [1, 1_000_000])  # nearly all words in place, or all by lattice
def test_ids_equal_the_library(spark, monkeypatch, library, frequent):
    monkeypatch.setattr(P, "FREQUENT", frequent)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1.5, "x") for i, t in rows], "doc_id long, text string, ids double, k string")
    out = P.encode(docs, P.default_model())
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == ["doc_id", "k", "ids", "decodes"]
    for i, text in rows:
        assert got[i].ids == library.encode(text or ""), repr(text)
        assert got[i].decodes
    back = {r.doc_id: r.text for r in P.decode(out, P.default_model()).collect()}
    assert back == {i: t or "" for i, t in rows}


def test_documents(spark, library):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    text = {r.doc_id: r.text for r in docs.collect()}
    got = P.encoded_documents(spark, tables("sf0.001")).collect()
    assert len(got) == len(text)
    assert all(r.decodes and r.ids == library.encode(text[r.doc_id]) for r in got)
    assert P.encode(docs.limit(0), P.default_model()).count() == 0
