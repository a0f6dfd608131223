"""Removal of passages that also stand elsewhere, by factoring documents against an index of all text.

The collection is cut into reference blocks of documents. Each block is indexed
by the hash of every run of ``window`` words that starts in it. A document is
then parsed from left to right: where a word starts a run that the index of any
block (its own included, at another place) holds too, a factor starts, and it
grows greedily for as long as the next run is held as well. Every run is looked
up on its own, those across factor boundaries too, so two factors that touch
leave no repeated run undetected.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.word_hash import hash_runs, hash_words

WINDOW = 35
BLOCK_BYTES = 8 << 20


def _runs(texts: list[bytes | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each full run, and where each text's words begin."""
    words, starts = hash_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    hashes = hash_runs(words, window)
    inside = np.flatnonzero(text[: len(hashes)] == text[len(text) - len(hashes):])
    return hashes[inside], inside, starts


def _shelved(hashes: np.ndarray, shelves: int) -> tuple[np.ndarray, np.ndarray]:
    """Shelf (equal range of hash values) and end of each stretch of sorted ``hashes`` that lies on one shelf."""
    shelf = ((hashes >> np.uint64(32)) * np.uint64(shelves)) >> np.uint64(32)
    ends = np.append(np.flatnonzero(np.diff(shelf)) + 1, len(hashes)) if len(hashes) else np.empty(0, dtype=np.int64)
    return shelf[ends - 1].astype(np.int64), ends


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its id, ``n_words``, ``factors`` (start and length in words of each removed stretch) and ``kept_text``.

    A word goes if a run of ``window`` consecutive words that holds it starts at
    any other place of the collection too, in the same document or not; all
    occurrences go, judged on the input. Words are cut at space and
    U+0009 to U+000D and compared unchanged. Kept words are joined by single
    spaces. A null or shorter text has no runs and keeps its words; a repeated
    row is an occurrence of its own.

    Only hashes travel between blocks: each block sends every distinct run once,
    so a passage that a third of all documents share costs one entry a block. They
    meet on shelves, one for each range of hash values; a block writes to those
    shelves only for which it has hashes, so the index grows with the text.
    Runs are equal if their 64-bit hashes are.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    placed = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("long").alias("block"), "id", "text")

    def index(table: pa.Table) -> pa.Table:
        hashes = np.unique(_runs(table["text"].to_pylist(), window)[0])
        shelf, ends = _shelved(hashes, blocks)
        parts = [hashes[a:b].tobytes() for a, b in itertools.pairwise([0, *ends.tolist()])]
        return pa.table({"shelf": pa.array(shelf, pa.int64()), "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                         "hashes": pa.array(parts, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p, dtype=np.uint64) for p in table["hashes"].to_pylist()]
        merged = np.sort(np.concatenate(parts))
        repeated = np.unique(merged[1:][merged[1:] == merged[:-1]])
        found = [np.packbits(np.isin(p, repeated, assume_unique=True)).tobytes() for p in parts]
        return pa.table({"block": table["block"], "shelf": table["shelf"], "found": pa.array(found, pa.binary())})

    def parse(texts: pa.Table, elsewhere: pa.Table) -> pa.Table:
        raw = texts["text"].to_pylist()
        hashes, first, starts = _runs(raw, window)
        distinct, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        shelf, ends = _shelved(distinct, blocks)
        stretches = dict(zip(shelf.tolist(), itertools.pairwise([0, *ends.tolist()]), strict=True))
        repeated = times > 1
        for shelf, found in zip(elsewhere["shelf"].to_pylist(), elsewhere["found"].to_pylist(), strict=True):
            a, b = stretches[shelf]
            repeated[a:b] |= np.unpackbits(np.frombuffer(found, dtype=np.uint8), count=b - a).astype(bool)
        change = np.zeros(int(starts[-1]) + window + 1, dtype=np.int32)
        hits = first[repeated[which]]
        np.add.at(change, hits, 1)
        np.add.at(change, hits + window, -1)
        removed = np.cumsum(change)[: starts[-1]] > 0
        factors, kept = [], []
        for text, a, b in zip(raw, starts[:-1], starts[1:], strict=True):
            gone = removed[a:b]
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            factors.append([{"start": int(s), "length": int(e - s)} for s, e in zip(edge[::2], edge[1::2], strict=True)])
            words = (text or b"").split()
            kept.append(b" ".join(itertools.compress(words, ~gone) if len(edge) else words).decode("utf-8"))
        return pa.table({"id": texts["id"], "n_words": pa.array(np.diff(starts), pa.int64()),
                         "factors": pa.array(factors, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), "kept_text": pa.array(kept, pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    found = (placed.groupBy("block").applyInArrow(index, "shelf long, block long, hashes binary")
             .groupBy("shelf").applyInArrow(compare, "block long, shelf long, found binary"))
    parsed = placed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        parse, f"id {kind}, n_words long, factors array<struct<start:int,length:int>>, kept_text string")
    return parsed.withColumnRenamed("id", id_column)
