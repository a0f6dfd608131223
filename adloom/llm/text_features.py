"""Hashed counts of words and byte trigrams for linear text models, a whole batch at a time."""

from __future__ import annotations

import numpy as np

from adloom.llm.word_hash import hash_words


def word_buckets(texts: list[bytes | None], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word, case folded, one pair per word."""
    words, starts = hash_words(texts, lower=True)
    return np.repeat(np.arange(len(texts)), np.diff(starts)), (words >> np.uint64(64 - bits)).astype(np.int64)


def trigram_buckets(text: bytes, bits: int) -> np.ndarray:
    """Bucket of every three consecutive bytes of ``text``, A-Z folded."""
    b = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, dtype=np.uint32)
    return ((b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - bits)
