"""Word hashes agree with the words themselves."""

from __future__ import annotations

import numpy as np

from tabwash.llm import words as W


def test_equal_words_have_equal_hashes_wherever_they_stand():
    rng = np.random.default_rng(5)
    known = ["a", "A", "aa", "ab", "ba", "\u00e9t\u00e9", "\u00c9t\u00e9", "x" * 300_000, "X" * 300_000, "\u2003", "1"] + [f"w{i}" for i in range(5000)]
    picked = [known[i] for i in np.r_[np.arange(len(known)), rng.integers(9, len(known), 60_000)]]
    text = "".join(w + s for w, s in zip(picked, rng.choice([" ", "\n", "\t \r", "\v\f"], len(picked))))
    tokens, hashes = W.words(text), W.word_hashes(text.encode())
    assert len(tokens) == len(hashes)
    assert len(set(zip(tokens, hashes.tolist()))) == len(set(tokens)) == len(set(hashes.tolist()))
    assert len(W.word_hashes(b"")) == len(W.word_hashes(b" \n")) == 0
