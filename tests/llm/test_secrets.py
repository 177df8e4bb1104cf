"""Secrets are told from harmless strings that the forest has not seen.

All tokens, card numbers and checksums here are made up for the test.
"""

from __future__ import annotations

import random

from tabwash.llm.secrets import candidates, describe, find_secrets


def made_up(seed, n):
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdehinorst", k=r.randint(2, 9)))
    text = lambda: " ".join(word() for _ in range(12))
    out = []
    for i in range(n):
        value = "".join(r.choices("0123456789abcdef", k=40))
        kind = i % 4
        middle = [f'token = "{value}"', f"commit {value}", "".join(r.choices("0123456789", k=16)), f"sha256: {value}"][kind]
        out.append((i, f"{text()} {middle} {text()}", "src/main", kind == 0))
    return out


def test_unseen_findings(spark):
    schema = "doc_id long, text string, path string, truth boolean"
    known = spark.createDataFrame(made_up(1, 400), schema)
    labelled = candidates(known).join(known.selectExpr("doc_id", "truth as is_secret"), "doc_id")
    rows = made_up(2, 200) + [(900, None, None, False), (901, "", "x", False), (902, "a" * 50000, None, False)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], schema + ", probability double")
    got = {r.doc_id: r for r in find_secrets(docs, labelled).collect()}
    assert set(got) == {i for i, *_ in rows if i < 900}
    assert sum(got[i].is_secret == truth for i, _, _, truth in rows if i < 900) >= 198
    assert got[0].n_chars == 40 and rows[0][1][got[0].start - 1] == '"'
    assert find_secrets(docs.limit(0), labelled).count() == 0


def test_long_findings_are_described_whole():
    around = "x" * 600
    words, digits = (describe(around + c * 600 + around, "", "", "", frozenset({"yyyy"})) for c in "y7")
    assert words[4] == 1 / 3 and words[2] == 0
    assert digits[4] == 0 and digits[2] == 1 / 3 and digits[1] == 2 / 1800
