"""Exact token counts of every prefix of a text, for truncation and budget questions without encoding again.

Counts follow a byte-level BPE vocabulary (``tokenizer.json``). A document's
counts are stored as one signed byte per character: by how much the number of
tokens changes when that character is appended. Their running sum is the token
count of each prefix, and their total the count of the whole text.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from adloom.llm.common import small_batches
from adloom.llm.piece_lattice import PieceLattice, WordCache

# The vocabulary's own split of a text into chunks that merging does not cross.
CHUNK = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer stretches, cut only where appending text cannot change the chunks before the cut:
# white space stays with the chunk after it.
UNIT = (r"\s+ (?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+[^\S ](?:'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)"
        r"|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b if b in plain else next(moved)) for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes under one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lattice = PieceLattice([a + b for a, b in merges], lambda a, b: ranks.get((a, b)))
        self.symbols = byte_symbols()
        self.chunks, self.units = regex.compile(CHUNK), regex.compile(UNIT)
        self.special = [t["content"] for t in spec.get("added_tokens", []) if t["content"]]
        self.cuts = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self._steps = WordCache()
        self._unit_cache = WordCache()

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Counts after each character of a chunk."""
        raw = chunk.encode("utf-8", "replace")
        counts = self.lattice.prefix_counts("".join([self.symbols[b] for b in raw]))
        if len(raw) == len(chunk):
            return counts[1:]
        return [counts[end] for end in range(1, len(raw) + 1) if end == len(raw) or raw[end] & 0xC0 != 0x80]

    def _unit_steps(self, unit: str) -> bytes:
        at = LEADING_SPACE.match(unit).end()
        if not at and unit[0] != "'" or at == 1 < len(unit) and unit[0] == " ":
            counts = self._chunk_counts(unit)
        else:  # its chunks depend on where the prefix ends
            counts, done = [], 0
            for end in range(1, at + 1):  # white space alone is one chunk
                counts.append(self._chunk_counts(unit[:end])[-1])
            found = self.chunks.findall(unit)
            tail = found[-1] if at < len(unit) else ""
            start = len(unit) - len(tail)
            done = sum(self._chunk_counts(c)[-1] for c in found[:-1])
            for end in range(at + 1, len(unit) + 1):
                part = unit[start:end]
                if tail[0] == "'" and tail in CONTRACTIONS and part != tail:
                    counts.append(done + sum(self._chunk_counts(c)[-1] for c in self.chunks.findall(part)))
                else:
                    counts.extend(done + n for n in self._chunk_counts(tail)[end - 1 - start:])
                    break
        return _as_steps(counts)

    def _plain_steps(self, text: str) -> bytes:
        if UNEVEN_SPACE.search(text):
            return self._uncut_steps(text)
        known = self._steps  # a single space between words always starts a chunk
        words = text.split(" ")
        words[1:] = [" " + word for word in words[1:]]
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            out = []
        for word in words:
            steps = known.get(word)
            if steps is None:
                steps = self._uncut_steps(word)
                known.put(word, steps)
            out.append(steps)
        return b"".join(out)

    def _uncut_steps(self, text: str) -> bytes:
        known, out = self._unit_cache, []
        for unit in self.units.findall(text):
            steps = known.get(unit)
            if steps is None:
                steps = self._unit_steps(unit)
                known.put(unit, steps)
            out.append(steps)
        return b"".join(out)

    def _total(self, text: str) -> int:
        return int(np.frombuffer(self._plain_steps(text), dtype=np.int8).sum(dtype=np.int64))

    def steps(self, text: str) -> bytes:
        """Change of the token count with each character; an added token's own string counts as one token."""
        if not any(token in text for token in self.special):
            return self._plain_steps(text)
        out, at = [], 0
        for cut in self.cuts.finditer(text):
            before = text[at:cut.start()]
            out.append(self._plain_steps(before))
            tail = (self.units.findall(before) or [""])[-1]
            base = self._total(tail)
            counts = [self._total(tail + cut.group()[:k]) - base for k in range(1, len(cut.group()))] + [1]
            out.append(_as_steps(counts))
            at = cut.end()
        return b"".join([*out, self._plain_steps(text[at:])])


def _as_steps(counts: list[int]) -> bytes:
    return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts, strict=False)])


LEADING_SPACE = regex.compile(r"\s*")  # white space as CHUNK means it; str.isspace() takes in more characters
UNEVEN_SPACE = re.compile(r" \s|\s |^\s|\s$")
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts after each character, from stored steps."""
    return np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(prefix_counts(steps) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Per document: its id, bytes, tokens and ``token_steps``, the change of the token count with each character.

    A null text counts as empty (no bytes, no tokens). Repeated rows each get
    their row. The vocabulary file is read once here and sent to the tasks; it
    has a fixed size. Each task keeps a bounded table of words it has counted.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            sizes = [len(t.encode("utf-8")) if t else 0 for t in texts]
            steps = [counter.steps(t) if t else b"" for t in texts]
            totals = [int(np.frombuffer(s, dtype=np.int8).sum(dtype=np.int64)) for s in steps]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                names=["id", "n_bytes", "n_tokens", "token_steps"])

    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, token_steps binary")
    return counted.withColumnRenamed("id", id_column)
