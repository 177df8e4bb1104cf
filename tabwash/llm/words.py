"""Words of a text and stable 64-bit hashes of them, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

# The characters between words, for regular expressions in SQL.
SPACE = r"\x20\x09-\x0D"

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in smaller frames, so that results stay small in memory."""
    return (batch.iloc[k : k + rows] for batch in batches for k in range(0, len(batch), rows))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8 bytes; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class Hashes(dict):
    """64-bit hash of each word met, kept while there are fewer than 150,000."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 150_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


# No text holds this byte, so it can stand between texts.
_BREAK = b"\xff"


def joined_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in one row, with a break after each text, and the places of the breaks."""
    whole = "".join(f"{text or ''}\n\udcff\n" for text in texts).encode("utf-8", "surrogateescape")
    hashes = word_hashes(whole)
    return hashes, np.flatnonzero(hashes == word_hashes(_BREAK))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word runs; a shorter text is one run."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(width, n)
    run = np.full(n - size + 1, np.uint64(size), np.uint64)
    for k in range(size):
        run = mix(run * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n - size + 1 + k])
    return np.unique(run)


_CHUNK = 1 << 17
_BASE = 6364136223846793005  # odd, so that it has an inverse modulo 2**64
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[65:91] = _VALUE[97:123]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, 2 * _CHUNK), _powers(pow(_BASE, -1, 2**64), 2 * _CHUNK)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word of ``text`` in order, whatever the case of A-Z.

    The bytes of a word are the digits of a number modulo 2**64. Differences of
    running sums give those of all words at once, without a Python object for each.
    """
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(text):
        stop = start + _CHUNK
        if stop < len(text):  # go on to the end of the word
            space = re.compile(rb"[ \t-\r]").search(text, stop)
            stop = space.start() if space else len(text)
        part = np.frombuffer(text, np.uint8, min(stop, len(text)) - start, start)
        long = len(part) >= len(_UP)
        up, down = (_powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part))) if long else (_UP, _DOWN)
        space = np.concatenate([[True], _IS_SPACE[part], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * up[: len(part)], out=sums[1:])
        found.append(mix((sums[last] - sums[first]) * down[first]))
        start = stop
    return np.concatenate(found)
