"""Word-shingle sets of whole texts as arrays of 56-bit hashes, computed for many texts at once.

Words are runs of characters other than space and the control characters tab to carriage return; A-Z are
lower-cased, nothing else changes. A shingle is `width` consecutive words; a text with fewer words has one shingle,
its whole word sequence; a text without words has none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
HASH_BITS = 56
_CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@functools.cache
def _byte_values() -> np.ndarray:
    """One random odd value per byte; white space counts 0 and a capital as its small letter."""
    values = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@functools.lru_cache(maxsize=1)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the chunk's texts, and where each text's words begin (one entry more than texts)."""
    data = np.frombuffer(b" ".join([b"", *chunk, b""]), np.uint8)
    values = _byte_values()[data]
    solid = values != 0
    starts = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    ends = np.cumsum([1, *(len(t) + 1 for t in chunk)])
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    up, down = _power_tables(1 << max(20, (len(data) - 1).bit_length()))
    sums = np.add.reduceat(values * up[: len(data)], starts)
    return mix(sums * down[starts]), bounds


def shingle_hashes(texts: list[bytes], width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) < _CHUNK_BYTES):
            size += len(texts[to]) + 1
            to += 1
        words, bounds = _word_hashes(texts[at:to])
        factors = _powers(np.uint64(0xD6E8FEB86659FD93), width + 1)[1:]
        rows = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rows += words[k : k + len(rows)] * factors[k]
        rows = mix(rows) >> np.uint64(64 - HASH_BITS)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(rows[a : b - width + 1])
            else:
                short = np.array([(words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64)
                yield mix(short)[: int(b > a)] >> np.uint64(64 - HASH_BITS)
        at = to
