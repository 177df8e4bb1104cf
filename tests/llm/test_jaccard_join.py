"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabwash.llm import jaccard_join as J


def expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        k = min(width, len(w))
        sets.setdefault(i, []).append({tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if any(s and t and 100 * len(s & t) >= percent * len(s | t) for s in sets[a] for t in sets[b]):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {i: find(i) for i in ids}


def made_up_texts(seed):
    """Random texts for the test: families of edited copies, shared headers, short and empty rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 4)))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "ONE  two"), (7, "Été a b"), (8, "été a b")]
    header = " ".join(word() for _ in range(9))
    for _ in range(40):
        base = header.split() * r.randint(0, 1) + [word() for _ in range(r.choice([4, 9, 12, 30, 80, 300]))]
        for _ in range(r.randint(1, 5)):
            copy = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 40)):
                copy[r.randrange(len(copy))] = word()
            rows.append((len(rows), r.choice([" ", "\n"]).join(copy)))
    return rows + [(20, rows[30][1]), (12, rows[12][1])]


@pytest.mark.parametrize("width, percent, small", [(3, 90, False), (5, 80, False), (3, 90, True)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, small):
    if small:  # regions of over four documents are divided among pivots or into blocks
        monkeypatch.setattr(J, "REGION_DOCS", 4)
        monkeypatch.setattr(J, "PIVOTS", 2)
    rows = made_up_texts(width)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(None, "a b c", "x", 1)], "doc_id long, text string, component string, region int")
    got = J.similar_groups(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == expected(rows, width, percent)
    assert {r.n_shingles for r in got if r.doc_id in (0, 1, 2)} == {0}


def test_empty_table(spark):
    assert J.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_shingles_are_counted_in_every_document(spark):
    # Made up for the test: a heading that three texts share, two of them at the end of a long text.
    filler = [" ".join(f"w{i}x{j}" for j in range(12_000)) for i in range(2)]
    texts = ["same five words as heading", *(f"{text} same five words as heading" for text in filler)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert len(J.common_shingles(docs, 5)) == 1


def test_numbers_survive_packing():
    values = np.array([0, -1, 1 << 62, 300, -(1 << 63)])
    assert (J._numbers([J._planes(values[:2]), J._planes(values[2:])]) == values).all()
