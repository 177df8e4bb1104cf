"""Vector codes against a search through whole codebooks."""

from __future__ import annotations

import numpy as np
import pytest

from tabwash.llm import vector_codes
from tabwash.llm.vector_codes import Nearest, decode, encode, learn, usable

SCHEMA = "vec_id long, embedding array<float>, code string, `a.b` int"


def plain(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors of float32 rows, which stand in the order of their ids."""
    steps = np.floor(x.astype(np.float64) * 256).astype(np.int64).reshape(len(x), parts, -1)
    books = steps[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((steps[:, :, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    own = steps[codes[:, p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return books, codes, apart.min(2).sum(1)


def test_codes_equal_a_full_search(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(scale=0.2, size=(900, 32)).astype(np.float32)
    x[100:140] = x[:40]  # repeated vectors
    x[5] = x[6]  # equal entries: the first counts
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(x)]
    odd = [None, [], [None] + [0.5] * 31, [float("nan")] * 32, [float("-inf")] * 32, [1e30] * 32, [0.5] * 16]
    rows += [(2000 + i, v, "x", 0) for i, v in enumerate(odd)]
    vectors = usable(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
    books, codes, errors = plain(x, 16, 20, 2)
    got = learn(vectors, 16, 20, 2)
    assert (got.entries == books).all()
    found = {r.vec_id: r for r in decode(encode(vectors, got), got).collect()}
    assert sorted(found) == list(range(900)) and found[7]["a.b"] == 7
    assert all(list(found[i].code) == codes[i].tolist() and found[i].error == errors[i] for i in range(900))
    apart = np.array([found[i].embedding for i in range(900)]) - x
    assert (np.abs((apart**2).sum(1) * 256**2 - errors) < 32 * 2 * 256).all()


def test_few_entries_are_measured_and_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(vector_codes, "REMEMBERED", 50)
    rng = np.random.default_rng(5)
    entries, rows = rng.integers(-200, 200, (64, 4)), rng.integers(-200, 200, (3000, 4))
    search = Nearest(entries)
    apart = ((rows[:, None] - entries) ** 2).sum(2)
    index, least = search(rows)
    assert (index == apart.argmin(1)).all() and (least == apart.min(1)).all()
    assert len(search.slots) <= 50 and search.measured < 0.3 * apart.size


def test_nothing_to_code(spark):
    empty = usable(spark.createDataFrame([], SCHEMA))
    assert encode(empty, learn(empty)).count() == 0
    one = usable(spark.createDataFrame([(None, [0.25] * 16, None, None)], SCHEMA))
    assert [r.error for r in encode(one, learn(one)).collect()] == [0]
    with pytest.raises(ValueError):
        learn(usable(spark.createDataFrame([(1, [0.25] * 15, None, None)], SCHEMA)))
