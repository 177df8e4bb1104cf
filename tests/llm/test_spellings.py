"""Spelling groups against a comparison of all pairs."""

from __future__ import annotations

import random

from tabwash.llm.spellings import count_words, group_spellings, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    form, found = {}, {}
    around = {w: [v for v in counts if near(v, w)] for w in counts}
    for w, own in around.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if own and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(around[w]), counts.get(form[w]))
    return found


def test_groups_equal_all_pairs(spark):
    r = random.Random(1)
    counts = {"": 3, "a": 900, "é": 40, "aaaa": 7, "aaaaa": 70, "b" * 3000: 2, "b" * 2999: 20}
    for _ in range(1500):
        counts["".join(r.choices("aabé", k=r.randrange(1, 9)))] = r.choice([1, 2, 2, 3, 20, 31, 30, 300, 3000])
    words = spark.createDataFrame([*counts.items(), (None, 5), ("lost", None)], "word string, n long").repartition(7)
    got = {x[0]: tuple(x[1:]) for x in group_spellings(words, 10).collect()}
    assert got == plain(counts, 10)


def test_nodes_agree_across_tasks(spark):
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        r = random.Random(2)
        counts = {"same" + "".join(r.choices("xyz", k=6)): r.randrange(1, 99) for _ in range(500)}
        got = {x[0]: tuple(x[1:]) for x in group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"), 3).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    assert got == plain(counts, 3)


def test_words_of_texts(spark):
    texts = ["Éclairs ÉCLAIRS éclairs x1letters_LETTERS short", None, "", "letters " * 40_000, "leters letterz letterz-letterz"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    counts = {r.word: r.n for r in count_words(docs).collect()}
    assert counts == {"Éclairs": 2, "éclairs": 1, "letters": 40_002, "letterz": 3}
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert sorted(got) == ["letters", "letterz", "Éclairs"]
    assert (got["letterz"].form, got["letterz"].root, got["letterz"].form_n) == ("letters", "letters", 40_002)
    assert spelling_variants(docs.limit(0)).count() == 0
