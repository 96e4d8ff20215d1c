"""Polynomial hashes of any stretch of bytes, and the word shingles built on them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from codesift.llm.common import distinct

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2^64, from 0 to ``size``."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mix(value: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


class PrefixHashes:
    """Hashes of all prefixes of ``data``, from which the hash of any stretch follows in constant time.

    ``data`` holds bytes, or the hashes of longer units such as words.
    """

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(len(data) - 1, 1 << 19).bit_length()
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_BYTE[data] if data.dtype == np.uint8 else data) * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:stop]`` for each pair; equal stretches have equal hashes."""
        return mix((self._sums[stop] - self._sums[start]) * self._down[start])


def word_hashes(texts: Sequence[str]) -> list[np.ndarray]:
    """One hash for each word of each text, upper and lower case apart. Equal words have equal hashes."""
    data = np.frombuffer(b"".join(text.encode() + b" " for text in texts), np.uint8)
    blank = np.concatenate([[True], _BLANK[data]])
    begins = np.flatnonzero(blank[:-1] & ~blank[1:])
    words = PrefixHashes(data).of(begins, np.flatnonzero(~blank[:-1] & blank[1:]))
    ends = np.cumsum([len(text.encode()) + 1 for text in texts])
    return np.split(words, np.searchsorted(begins, ends)[:-1])


def shingles(texts: Sequence[str], size: int = 5, group: int = 1 << 19) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the ``size``-word shingles of each text.

    Words are runs of anything but spaces, tabs and line breaks, with A to Z in lower case. A text with fewer
    words gives one hash of all its words, a text without words gives none.
    """
    held: list[bytes] = []
    length = 0
    for text in texts:
        data = text.encode()
        if held and length + len(data) > group:
            yield from _shingles(held, size)
            held, length = [], 0
        held.append(data)
        length += len(data) + 1
    if held:
        yield from _shingles(held, size)


def _shingles(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    blank = np.concatenate([[True], _BLANK[data]])
    begins = np.flatnonzero(blank[:-1] & ~blank[1:])
    stops = np.flatnonzero(~blank[:-1] & blank[1:])
    words = PrefixHashes(data).of(begins, stops)
    ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate([[0], np.searchsorted(begins, ends)])
    hashes = _joined(words, size)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= size:
            yield distinct(hashes[first : last - size + 1])
        else:
            yield _joined(words[first:last], last - first) if last > first else words[:0]


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    count = max(len(words) - size + 1, 0)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return mix(out)
