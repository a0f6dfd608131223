"""Phrases that occur more often than their parts explain, counted by sorting suffix pointers.

Every word of a text starts a suffix of up to three words. Suffixes travel to the
task that their language and first two words name, where a three-way quicksort
over their words sets them apart: pointers equal to the pivot up to some depth
are the occurrences of one phrase, so their number is its count. Partitions with
too few pointers for a frequent phrase are left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import cut, small_batches
from adloom.llm.word_hash import hash_words, mix64
from adloom.operators.ordered import in_blocks, running_sum

LONGEST = 3  # words of a phrase
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"

CHUNK_BYTES = 16 << 20  # text from which a task derives words at once
CHUNK_WORDS = 1 << 20  # three word numbers of a chunk fit one 64-bit key
ROUTE_WORDS = 4 << 20  # words whose suffixes meet in one task
MOST_HOT_WORDS = 100_000
SMALL = 1 << 12  # partitions up to this size are sorted at once
ENDS = b".,;:!?\n\x0b\x0c\r"
# For each byte of a text, what stands for it: letters in lower case, a line feed where a phrase ends, a space between words.
FOLDED = bytes(10 if b in ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """All texts of one language among a few megabytes of (lang, text) rows, folded, a line feed between them."""
    held, size = [], 0
    for batch in small_batches(batches):
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield from _joined(held)
            held, size = [], 0
    yield from _joined(held)


def _joined(held: list[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    texts: dict[str, list[bytes]] = {}
    for batch in held:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text.translate(FOLDED))
    held.clear()
    while texts:
        lang, found = texts.popitem()
        yield lang, b"\n".join(found)


def _words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Words of a folded text, and the number of the piece that each is in."""
    data = np.frombuffer(text, dtype=np.uint8)
    blank = data == 10
    ends = np.flatnonzero(blank)
    blank |= data == 32
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))  # where a word starts and stops, by turns
    starts = edges[::2]
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(edges[1::2] - starts, dtype=np.int32, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~blank])])
    return words, np.searchsorted(ends, starts).astype(np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` per ``lang`` in (lang, text) rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _by_language(batches):
            found = _words(text)[0].value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field("values").cast(pa.string()), found.field("counts")],
                                             ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _suffixes(words: pa.Array, piece: np.ndarray, start: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a chunk, its distinct suffixes as three word numbers from 1 on (0: none), and how often each occurs."""
    stop = min(start + CHUNK_WORDS, len(words))
    coded = words[start:stop + LONGEST - 1].dictionary_encode()
    numbers = np.append(coded.indices.to_numpy().astype(np.int64) + 1, [0] * LONGEST)
    piece = np.append(piece[start:stop + LONGEST - 1], [-1] * LONGEST)
    size = stop - start
    key = numbers[:size]
    for ahead in range(1, LONGEST):
        key = key << 21 | np.where(piece[ahead:size + ahead] == piece[:size], numbers[ahead:size + ahead], 0)
    distinct, times = np.unique(key, return_counts=True)
    phrases = (distinct >> 21 & 0x1FFFFF) > 0
    distinct, times = distinct[phrases], times[phrases]
    suffixes = np.empty((len(distinct), LONGEST), dtype=np.int32)
    for i in range(LONGEST):
        suffixes[:, i] = distinct >> 21 * (LONGEST - 1 - i) & 0x1FFFFF
    return coded.dictionary, suffixes, times


def _frequent(suffixes: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """(a pointer to an occurrence, length, count) of each phrase of two or more words that occurs ``least`` times, in arrays."""
    open_ = [(np.arange(len(suffixes)), 0)]
    while open_:
        pointers, depth = open_.pop()
        if times[pointers].sum() < least:
            continue
        if len(pointers) <= SMALL:
            yield from _sorted_at_once(suffixes, times, pointers, depth, least)
            continue
        words = suffixes[pointers, depth]
        pivot = words[len(words) // 2]
        open_ += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        equal = pointers[words == pivot]
        count = times[equal].sum()
        if pivot and count >= least:
            if depth:
                yield equal[:1], depth + 1, np.array([count])
            if depth + 1 < LONGEST:
                open_.append((equal, depth + 1))


def _sorted_at_once(suffixes: np.ndarray, times: np.ndarray, pointers: np.ndarray, depth: int, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    words = suffixes[pointers, depth:]
    order = np.lexsort(words.T[::-1])
    pointers, words = pointers[order], words[order]
    new = np.zeros(len(pointers), dtype=bool)
    new[0] = True
    for length in range(depth + 1, LONGEST + 1):
        column = words[:, length - depth - 1]
        new[1:] |= column[1:] != column[:-1]
        firsts = np.flatnonzero(new)
        counts = np.add.reduceat(times[pointers], firsts, dtype=np.int64)
        kept = (counts >= least) & (column[firsts] > 0)
        if length > 1 and kept.any():
            yield pointers[firsts[kept]], length, counts[kept]


def _count_group(table: pa.Table, least: int) -> pa.Table:
    """Frequent phrases among the packed suffixes of one task, rows of (lang, route, words, width, suffixes).

    A group holds millions of suffixes, so they are unpacked once, into 32-bit numbers.
    """
    names = pc.split_pattern(table["words"].combine_chunks(), "\n")
    starts, coded = names.offsets.to_numpy(), names.flatten().dictionary_encode()
    widths, packed = table["width"].to_pylist(), [value.as_buffer() for value in table["suffixes"]]
    sizes = [part.size // width // (LONGEST + 1) for part, width in zip(packed, widths, strict=True)]
    rows, at = np.empty((LONGEST + 1, sum(sizes)), dtype=np.int32), 0
    numbers = coded.indices.to_numpy()
    for i, (part, width, size) in enumerate(zip(packed, widths, sizes, strict=True)):
        own = np.append(np.int32(0), numbers[starts[i]:starts[i + 1]] + np.int32(1))
        part = np.frombuffer(part, dtype=f"u{width}").reshape(LONGEST + 1, size)
        for k in range(LONGEST):
            rows[k, at:at + size] = own[part[k]]
        rows[LONGEST, at:at + size] = part[LONGEST]
        at += size
    words = coded.dictionary
    del names, coded, numbers, packed
    lang, third_word_only = table["lang"][0].as_py(), table["route"][0].as_py() < 0
    out = [(np.empty(0, dtype=object), 0, np.empty(0, dtype=np.int64))]
    for pointers, length, counts in _frequent(rows[:LONGEST].T, rows[LONGEST], least):
        if length == LONGEST or not third_word_only:
            columns = [words.take(pa.array(rows[i, pointers] - 1)) for i in range(length)]
            out.append((pc.binary_join_element_wise(*columns, b" ").cast(pa.string()).to_numpy(zero_copy_only=False), length, counts))
    phrases = np.concatenate([p for p, _, _ in out])
    return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()),
                     "size": pa.array(np.concatenate([np.full(len(p), length) for p, length, _ in out]), pa.int32()),
                     "a": pa.array(np.concatenate([c for _, _, c in out]), pa.int64())})


def count_phrases(texts: DataFrame, words: DataFrame, least: int, route_words: int = ROUTE_WORDS) -> DataFrame:
    """Phrases of two and three words with at least ``least`` occurrences: ``lang``, ``phrase``, ``size`` and count ``a``.

    ``words`` holds the counts of single words. Where both leading words are so
    frequent that their suffixes could fill a task, the third word also decides
    where a suffix goes, and the pair is counted on its own.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    routes = {r.lang: -(-r.n // route_words) for r in words.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") > route_words).collect()}
    hot_words = words.where(F.col("n") > max(route_words // 4, total // MOST_HOT_WORDS)).select("word").distinct().collect()
    hot = np.sort(hash_words([r.word.encode() for r in hot_words])[0])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _by_language(batches):
            found, piece = _words(text)
            for start in range(0, len(found), CHUNK_WORDS):
                yield from pack(lang, *_suffixes(found, piece, start))

    def pack(lang: str, names: pa.Array, suffixes: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes = np.append(np.uint64(0), hash_words(names.to_pylist())[0])
        both_hot = np.isin(hashes, hot)[suffixes[:, :2]].all(axis=1)
        if both_hot.any():
            pairs, which = np.unique(suffixes[both_hot, :2], axis=0, return_inverse=True)
            pairs = np.column_stack([pairs, np.zeros(len(pairs), dtype=np.int32)])
            times = np.concatenate([times, np.bincount(which, weights=times[both_hot]).astype(np.int64)])
            suffixes = np.concatenate([suffixes, pairs])
            both_hot = np.append(both_hot, np.zeros(len(pairs), dtype=bool))
        lead = mix64(hashes[suffixes[:, 0]] * np.uint64(3) + hashes[suffixes[:, 1]])
        lead = np.where(both_hot, mix64(lead + hashes[suffixes[:, 2]]), lead)
        route = (lead % np.uint64(routes.get(lang, 1))).astype(np.int64)
        route = np.where(both_hot, -1 - route, route)
        order = np.argsort(route, kind="stable")
        route, suffixes, times = route[order], suffixes[order], times[order]
        bounds = np.append(np.flatnonzero(np.diff(route, prepend=route[:1] - 1)), len(route))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            used, own = np.unique(suffixes[a:b], return_inverse=True)
            none = int(used[0] == 0)
            own = own.reshape(-1, LONGEST) + 1 - none
            packed = np.column_stack([own, times[a:b]])
            width = 2 if packed.max() < 1 << 16 else 4  # bytes of a number
            yield pa.RecordBatch.from_arrays([
                pa.array([lang], pa.string()), pa.array([int(route[a])], pa.int64()), pa.array([b"\n".join(names.take(pa.array(used[none:] - 1)).to_pylist())], pa.binary()),
                pa.array([width], pa.int32()), pa.array([packed.T.astype(f"u{width}").tobytes()], pa.binary())], ["lang", "route", "words", "width", "suffixes"])

    sent = texts.mapInArrow(send, "lang string, route long, words binary, width int, suffixes binary")
    return sent.groupBy("lang", "route").applyInArrow(lambda table: _count_group(table, least), "lang string, phrase string, size int, a long")


def mine_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP, route_words: int = ROUTE_WORDS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts where it is cut so that
    the score a * a / (l * r), in millionths, is lowest (ties: the earliest cut),
    ``n`` all words of the language. A phrase goes if a longer frequent one holds
    it and has ``covered_percent`` of its count. Equal scores rank by count, then
    by phrase in byte order. Words are cut at spaces and tabs, folded A-Z to a-z;
    no phrase spans ``.,;:!?`` or a line end. A null text has no words, a null
    language is ``und``, repeated rows count each time. Without frequent phrases,
    as in an empty table, there are no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).cast("string").cast("binary").alias("text"))
    texts = texts.where("text is not null")
    words = cut(count_words(texts))
    phrases = cut(count_phrases(texts, words, least, route_words))
    parts = (words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), "n")
             .union(phrases.where(F.col("size") < LONGEST).select("lang", "phrase", "a")))
    split = F.split("phrase", " ", -1)
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(split, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(split, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    counted = (cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
               .join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' ', -1), i, k), ' '))))")
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
    order = ["lower_score", "rarer", "phrase"]
    falling = kept.withColumns({"lower_score": -F.col("best.score"), "rarer": -F.col("a"), "one": F.lit(1)})
    ranked = running_sum(in_blocks(falling, ["lang"], order), ["lang"], order, "one", "rank").where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
