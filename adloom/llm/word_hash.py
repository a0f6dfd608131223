"""64-bit hashes of whitespace-separated words and word sequences, a whole batch of texts at a time.

A word is a run of bytes other than space and 0x09-0x0D. Each word's hash is a
polynomial of random byte values modulo 2**64 with a final mix, computed with
prefix sums, so no Python object is made per word. The constants are fixed:
every task and every run gives equal words equal hashes.
"""

from __future__ import annotations

import functools

import numpy as np

SEGMENT = 1 << 20  # bytes hashed at once; longer only where one word is longer
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=1)
def _whitespace() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.lru_cache(maxsize=1)
def _segment_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, SEGMENT), _powers(_BASE_INVERSE, SEGMENT)


def _hash_segment(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    n = len(data)
    power, inverse = _segment_powers() if n <= SEGMENT else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * power[:n], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(texts: list[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts).

    ``lower`` folds A-Z to a-z. A null text has no words.
    """
    sizes = np.fromiter((len(t) if t else 0 for t in texts), dtype=np.int64, count=len(texts))
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", dtype=np.uint8)
    first_byte = np.concatenate([[0], np.cumsum(sizes + 1)])
    blank = _whitespace()[data]
    edge = np.diff(np.concatenate([[True], blank]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, side="right")))
        a, b = starts[at], ends[stop - 1]
        out[at:stop] = _hash_segment(data[a:b], starts[at:stop] - a, ends[at:stop] - a, lower)
        at = stop
    return out, np.searchsorted(starts, first_byte[: len(texts) + 1])


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, one per starting word that has a full run."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= _STEP
        out += words[k:k + n]
    return mix64(out)
