"""Hashed word shingles of texts, computed with numpy over whole byte strings."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _power(direction: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers[direction]
    if len(have) < n:
        steps = np.full(max(n, 2 * len(have)), base, np.uint64)
        steps[0] = 1
        have = _powers[direction] = np.multiply.accumulate(steps)
    return have[:n]


def word_hashes(text: bytes, separators: np.ndarray = _IS_SPACE, first: int | None = None) -> np.ndarray:
    """One 64-bit hash per word, or per word's ``first`` bytes, ignoring the case of A-Z.

    ``separators`` says for each of the 256 byte values whether it ends a word.
    """
    raw = np.frombuffer(text, np.uint8)
    word = np.concatenate(([False], ~separators[raw], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    if first is not None:
        end = np.minimum(end, start + first)
    # A word's polynomial hash is a difference of prefix sums, shifted to power 0.
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _power("up", _BASE, len(raw)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", _BASE_INVERSE, len(raw))[start])


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    rolled = np.full(count, width, np.uint64)
    for i in range(width):
        rolled = mix(rolled * _BASE + words[i:i + count])
    return np.unique(rolled)


def byte_ngrams(text: bytes, size: int) -> np.ndarray:
    """One hash per run of ``size`` bytes, ignoring the case of A-Z."""
    values = _VALUES[np.frombuffer(text, np.uint8)]
    count = max(len(values) - size + 1, 0)
    rolled = np.full(count, size, np.uint64)
    for i in range(size):
        rolled = mix(rolled * _BASE + values[i:i + count])
    return rolled
