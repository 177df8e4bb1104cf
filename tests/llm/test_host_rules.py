"""Document counts against plain Python, and verdicts by host."""

from __future__ import annotations

import random
import re

from tabwash.llm.host_rules import describe, judge


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(inside))


def test_counts(spark):
    r = random.Random(4)
    texts = [None, "", " ", "\n\n", "a", "a a a a", "a b c a b c", "é ß x #\n#|\r\n x\x0bx\n x\x0bx", "x\n" * 300, "😀 b c d 😀 b c"]
    texts += ["".join(r.choice("ab \n#") for _ in range(r.randrange(200))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, docs int")
    for row in describe(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words) == counts(texts[row.doc_id]), texts[row.doc_id]


def test_verdicts(spark):
    good, junk = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}###" for i in range(60))
    rows = [(f"good{i}", good) for i in range(6) for _ in range(30)] + [("bad", junk)] * 40 + [("bad", good)] * 3
    rows += [("good1", "short"), (None, good), (None, "short"), ("tiny", junk)]
    docs = spark.createDataFrame([(i, s, t, "x") for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, kept string")
    got = {r.doc_id: r for r in judge(describe(docs)).collect()}
    kept = {i for i, r in got.items() if r.kept}
    assert len(got) == len(rows)
    assert kept >= {i for i, (s, t) in enumerate(rows) if t == good and s != "bad"}
    assert not kept & {i for i, (s, t) in enumerate(rows) if s == "bad" or t == "short"}


def test_empty_table(spark):
    assert judge(describe(spark.createDataFrame([], "doc_id long, source string, text string"))).count() == 0
