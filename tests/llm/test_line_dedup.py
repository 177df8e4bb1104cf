"""Passages repeated across documents are deleted; everything else stays."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from tabwash.llm.line_dedup import drop_repeated_passages, in_order, repeated_passages


def line(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))


def test_longest_order_is_kept():
    r = random.Random(2)
    for _ in range(300):
        starts = [r.randrange(12) for _ in range(r.randrange(1, 9))]
        kept = in_order(np.array(starts))
        chosen = [x for x, k in zip(starts, kept) if k]
        rising = [c for n in range(len(starts) + 1) for c in combinations(starts, n) if all(a < b for a, b in zip(c, c[1:]))]
        assert tuple(chosen) in rising and len(chosen) == max(map(len, rising))


def test_where_passages_stand(spark):
    p, q, own = line(1, 60), line(2, 55), [line(k, 30) for k in range(10, 20)]
    docs = spark.createDataFrame([(1, f"{own[0]} {p} {own[1]} {q}"), (2, f"{q} {own[2]} {p}"), (3, f"{q} {own[2]} {p}")], "doc_id long, text string")
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in repeated_passages(docs).collect())
    assert [f[:-1] for f in found] == [(2, 1, 0, 55, 120), (2, 1, 85, 145, 30), (3, 2, 0, 2**31 - 1, 0)]
    assert sorted(f[-1] for f in found) == [False, False, True]


def test_blocks_go_from_the_later_document(spark):
    p, q, short = line(1, 60), line(2, 55), line(3, 13)
    three = "\n".join(line(k, 20) for k in (4, 5, 6))  # 60 words in three lines
    own = [line(k, 30) for k in range(10, 20)]
    rows = {
        1: f"{own[0]}\n{p}\n{short}\n{q}\n{own[1]}",
        2: f"{short}\n{own[2]}\n{p.upper()}\n{own[3]}",
        3: f"{q}\n{own[4]}\n{p}",  # in another order
        4: f"{own[5]}\n{three}",
        5: f"{three}\n\n{own[6]}\n{three}",  # twice
        6: f"{own[5]}\n{three}",  # a copy
        7: f"{short}\n{own[7]}",
        8: None, 9: "", 10: "\n\n",
    }
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows.items()] + [(None, p, 1, "x"), (2, rows[2], 1, "x")],
                                 "doc_id long, text string, gone int, lines_deleted string")
    out = drop_repeated_passages(docs).collect()
    got = {r.doc_id: r.text for r in out if r.doc_id}
    assert len(out) == len(rows) + 2 and [r.text for r in out if r.doc_id is None] == [p]
    assert {i: got[i] for i in (1, 4, 7, 8, 9, 10)} == {i: rows[i] for i in (1, 4, 7, 8, 9, 10)}
    assert got[2] == f"{short}\n{own[2]}\n{own[3]}" and got[3] == own[4]
    assert got[5] == f"\n{own[6]}" and got[6] == ""


def test_passages_within_lines(spark):
    p, q = line(1, 50), line(2, 70)
    own = [line(k, 30) for k in range(10, 20)]
    rows = {
        1: f"{own[0]} {p} {own[1]}\n{q}",
        2: f"{own[2]}\n  {own[3]} {p} {own[4]}\n{own[5]}",
        3: f"{own[6]} {q[:203]}\n\n{q[204:]} {own[7]}",  # broken elsewhere
        4: f"{own[8]} {p.split(' ', 1)[1]} {own[9]}",  # one word short
    }
    out = drop_repeated_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    got = {r.doc_id: (r.text, r.lines_deleted) for r in out}
    assert got[1] == (rows[1], 0) and got[4] == (rows[4], 0)
    assert got[2] == (f"{own[2]}\n  {own[3]} {own[4]}\n{own[5]}", 1)
    assert got[3] == (f"{own[6]}\n{own[7]}", 2)


def test_no_common_window_is_missed(spark):
    r = random.Random(3)
    source = [line(k, 1) for k in range(400)]
    texts = []
    for k in range(60):
        start, n = r.randrange(340), r.randrange(8, 30)
        texts.append([*line(1000 + k, 5).split(), *source[start : start + n], *line(2000 + k, 5).split()])
    held, expected = set(), {}
    for k, text in enumerate(texts):
        runs = [tuple(text[i : i + 12]) for i in range(len(text) - 11)]
        gone = {i + j for i, run in enumerate(runs) if run in held for j in range(12)}
        expected[k] = " ".join(w for i, w in enumerate(text) if i not in gone)
        held |= set(runs)
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    assert {x.doc_id: x.text for x in drop_repeated_passages(docs, 12).collect()} == expected


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
