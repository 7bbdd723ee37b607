"""Sets of word shingles as 64-bit hashes, for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
All texts of a batch are hashed together with array operations: the hash of a
word is the difference of two running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = x + np.uint64(salt * _BASE % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2 to the 64."""
    row = np.full(n + 1, base % 2**64, np.uint64)
    row[0] = 1
    return np.cumprod(row)


_UP, _DOWN = powers(_BASE, 1 << 20), powers(pow(_BASE, -1, 2**64), 1 << 20)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n < len(_UP):
        return _UP[:n], _DOWN
    return powers(_BASE, n)[:n], powers(pow(_BASE, -1, 2**64), n)


def blocks(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Groups of whole texts in UTF-8 of about ``most`` bytes: first row, texts.

    Bounds the memory that a batch needs; a longer text is a group of its own.
    """
    own, size, first = [], 0, 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        data = text.as_py() or b""
        if own and size + len(data) > most:
            yield first, own
            own, size, first = [], 0, i
        own.append(data)
        size += len(data)
    if own:
        yield first, own


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words end."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.diff(np.concatenate([[True], _SPACE[data]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = _tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up, out=sums[1:])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A text with fewer than ``width`` words has its whole sequence as the only
    shingle, and a text without words none.
    """
    words, ends = word_hashes(texts)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_BASE) + words[k : k + len(runs)]
    runs, sets, start = mix(runs), [], 0
    for end in ends.tolist():
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        else:
            short = np.zeros(min(end - start, 1), np.uint64)
            for word in words[start:end]:
                short = mix(short * np.uint64(_BASE) + word, 1)
            sets.append(short)
        start = end
    return sets
