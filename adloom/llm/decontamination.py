"""Removal of benchmark passages from training documents, by searching an index of each shard of documents.

Each task indexes its documents a few megabytes at a time and looks up every
phrase of the benchmark in the index. Documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import small_batches
from adloom.llm.fm_index import PhraseIndex
from adloom.llm.plain_words import plain
from adloom.llm.word_hash import hash_words

WINDOW = 10
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 16 << 20  # benchmark text that one pass over the documents looks for


class Phrases:
    """The distinct windows of some benchmark items, by length, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int) -> None:
        hashes, starts = hash_words([plain(text) for _, text in items])
        self.words, symbols = np.unique(hashes, return_inverse=True)
        symbols = symbols + 1
        self.names = [name for name, _ in items]
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        sizes = np.diff(starts)
        for length in np.unique(np.minimum(sizes[sizes > 0], window)):
            chosen = np.flatnonzero(sizes >= window if length == window else sizes == length)
            item = np.repeat(chosen, sizes[chosen] - length + 1)
            first = np.concatenate([np.arange(starts[i], starts[i + 1] - length + 1) for i in chosen])
            distinct, which = np.unique(symbols[first[:, None] + np.arange(length)], axis=0, return_inverse=True)
            turn = np.argsort(which, kind="stable")
            self.by_length.append((distinct, np.searchsorted(which[turn], np.arange(len(distinct) + 1)), item[turn]))


def _search(texts: list[bytes | None], phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[int]]]:
    """Words of each text, the stretches of words that lie in occurrences, and the items found."""
    words, starts = hash_words([plain(t) for t in texts])
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[int]] = [set() for _ in texts]
    at = np.minimum(np.searchsorted(phrases.words, words), max(len(phrases.words) - 1, 0))
    known = phrases.words[at] == words if len(phrases.words) else np.zeros(len(words), dtype=bool)
    # The index holds the benchmark's words only; one 0 stands for whatever else comes between them, or a text's end.
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    place = np.flatnonzero(known)
    if not len(place):
        return np.diff(starts), spans, items
    breaks = np.append((np.diff(place) > 1) | (np.diff(text_of[place]) > 0), True)
    slot = np.arange(len(place)) + np.concatenate([[0], np.cumsum(breaks)[:-1]])
    symbols = np.zeros(slot[-1] + 2, dtype=np.int64)
    symbols[slot] = at[place] + 1
    word_at = np.zeros(len(symbols), dtype=np.int64)
    word_at[slot] = place
    index = PhraseIndex(symbols, len(phrases.words))
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for distinct, begins, holders in phrases.by_length:
        which, found = index.find(distinct)
        first = word_at[found]
        np.add.at(edge, first, 1)
        np.add.at(edge, first + distinct.shape[1], -1)
        for phrase, text in np.unique(np.stack([which, text_of[first]], axis=1), axis=0).tolist():
            items[text].update(holders[begins[phrase]:begins[phrase + 1]].tolist())
    hit = np.cumsum(edge[:-1]) > 0
    for text in np.unique(text_of[hit]).tolist():
        inside = np.flatnonzero(np.diff(hit[starts[text]:starts[text + 1]].astype(np.int8), prepend=0, append=0))
        spans[text] = list(zip(inside[::2].tolist(), inside[1::2].tolist(), strict=True))
    return np.diff(starts), spans, items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its id, ``n_words``, ``spans`` (start and end of each stretch of words to remove) and ``items`` (sorted ids, as text).

    A word goes if it lies in ``window`` consecutive words that an item has too.
    An item with fewer words counts as one window; one without words or null is
    never found. Words are runs of letters, digits and characters beyond ASCII,
    compared in lower case A-Z. A null or empty document has no words. Repeated
    rows keep a result each; items with equal ids count once, one without an id
    removes words but is not listed. Empty tables give no rows or no spans.

    The benchmark is searched in blocks of about ``block_bytes`` of text, each in
    a pass over the documents; only one block at a time reaches the driver.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, text binary, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).cast("string").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r.item, r.text and bytes(r.text)) for r in rows], window)
        found = found.mapInArrow(_searcher(phrases, again=block + 1 < blocks), schema)
    merged = F.aggregate(F.array_sort("spans"), F.expr("cast(array() as array<struct<start:long,end:long>>)"), _merge) if blocks > 1 else F.col("spans")
    return found.select(F.col("id").alias(id_column), "n_words", merged.alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def _merge(spans, span):
    """``spans`` with ``span``, which starts no earlier than the last of them, joined to it if they touch."""
    last = F.try_element_at(spans, F.lit(-1))
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    earlier = F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0)))
    return F.when(last["end"] >= span["start"], F.concat(earlier, F.array(joined))).otherwise(F.concat(spans, F.array(span)))


def _searcher(phrases: Phrases, again: bool):
    """Adds what it finds of ``phrases``; texts are passed on only if they are searched ``again``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches):
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= SHARD_BYTES:
                yield from shard(held)
                held, size = [], 0
        if held:
            yield from shard(held)

    def shard(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        n_words, spans, items = _search(table["text"].to_pylist(), phrases)
        spans = [[*(before or []), *({"start": a, "end": b} for a, b in new)] for before, new in zip(table["spans"].to_pylist(), spans, strict=True)]
        names = [[*before, *sorted({phrases.names[i] for i in new} - {None})] for before, new in zip(table["items"].to_pylist(), items, strict=True)]
        out = table if again else table.set_column(1, "text", pa.nulls(len(table), pa.binary()))
        out = out.set_column(2, "n_words", pa.array(n_words, pa.int64()))
        out = out.set_column(3, "spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
        yield from out.set_column(4, "items", pa.array(names, pa.list_(pa.string()))).to_batches()

    return search
