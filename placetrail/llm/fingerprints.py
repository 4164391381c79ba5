"""Vectorised 64-bit fingerprints of byte ranges and words, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class RangeHasher:
    """Fingerprints of any byte range of one buffer; equal bytes give equal values."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=self._sums[1:])
        self._undo = _powers_of(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._undo[starts])

    def windows(self, width: int) -> np.ndarray:
        """Fingerprint of every range of ``width`` bytes, by start."""
        return mixed((self._sums[width:] - self._sums[:-width]) * self._undo[: len(self._sums) - width])


def in_groups(texts: list[bytes], limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts) in runs of about ``limit`` bytes; bounds working memory."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def word_fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts in order, and where each text's words begin (n + 1 bounds)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return RangeHasher(data)(starts, ends), np.searchsorted(starts, begins)


def word_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    words, bounds = word_fingerprints(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mixed(rolled * np.uint64(3) + words[k:k + len(rolled)])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for k in range(a, b):
                whole = mixed(whole * np.uint64(3) + words[k:k + 1])
            out.append(whole)
    return out
