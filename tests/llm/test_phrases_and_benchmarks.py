"""Phrase mining, benchmark passages and resampling against brute force. All texts here are made up for the tests."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm import phrases
from adloom.llm.decontamination import find_benchmark_passages
from adloom.llm.fm_index import PhraseIndex, sorted_suffixes
from adloom.llm.importance import resample_towards, run_hashes
from adloom.llm.phrases import mine_phrases

PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})
# The last columns share names with columns that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, id string, item string, n long, size int, route int, word string, score int, fit int, rank int"


def plain_words(text):
    return PLAIN_WORDS.findall((text or "").translate(LOWER))


def make_rows():
    pick = random.Random(5)
    words = ["the", "the", "of", "Of", "a", *(f"w{i}" for i in range(30)), "naïve", "日本", "x\x85y", "semi;colon", "tab\tbed", "stop.", "line\nend", "cr\rlf", "under_score", "4"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.choice([0, 1, 3, 19, 20, 60, 200]))) for _ in range(70)]
    texts += [None, "", "  ,.", texts[5], texts[5], "the of " * 4000, " ".join(f"w{i % 7}" for i in range(9000))]
    rows = [(i, t, pick.choice(["en", "en", "fr", None]), "x", "y", 1, 2, 3, "z", 4, 5, 6) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, "no id " * 12, *[None] * 10), (None, None, *[None] * 10)]


ROWS = make_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def mined(top=2000, least=10):
    counts = defaultdict(Counter)
    for row in ROWS:
        for piece in re.split("[.,;:!?\n-\r]", (row[1] or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[row[2] or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * frequent[part]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, cut = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        n = sum(a for p, a in found.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("route_words", [4 << 20, 900])
def test_phrases_equal_a_full_count(docs, route_words):
    # With few words a task, the most frequent pairs are spread by their third word.
    found = mine_phrases(docs, least=3, route_words=route_words).collect()
    assert sorted(map(tuple, found)) == mined(least=3) and len(found) > 100


def test_only_the_best_phrases_are_kept(docs):
    assert sorted(map(tuple, mine_phrases(docs, top=7).collect())) == mined(top=7)


def test_no_phrases_without_texts(none):
    assert mine_phrases(none).collect() == []


def test_quicksort_counts_equal_partitions(monkeypatch):
    monkeypatch.setattr(phrases, "SMALL", 20)
    rng = np.random.default_rng(1)
    suffixes = np.minimum(rng.geometric(0.3, (3000, 3)), 9)
    suffixes[rng.random(3000) < 0.2, 2] = 0
    times = rng.integers(1, 4, 3000)
    expected = Counter()
    for row, n in zip(suffixes.tolist(), times.tolist()):
        for length in (2, 3):
            if row[length - 1]:
                expected[tuple(row[:length])] += n
    found = {tuple(suffixes[p, :length].tolist()): int(c) for at, length, counts in phrases._frequent(suffixes, times, 15) for p, c in zip(at, counts)}
    assert found == {p: n for p, n in expected.items() if n >= 15}


class Captured:
    """Takes the place of a table and keeps the function that counts one group."""

    def mapInArrow(self, function, schema):
        self.send = function
        return self

    def groupBy(self, *columns):
        return self

    def applyInArrow(self, function, schema):
        self.meet = function


def test_a_large_group_takes_little_memory(spark):
    # Made-up text; all its suffixes meet in one task.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 200_000) % 5000) for _ in range(8)]
    captured = Captured()
    phrases.count_phrases(captured, spark.createDataFrame([("en", "w1", 10)], "lang string, word string, n long"), 10)
    parts = [list(captured.send(iter([pa.record_batch([["en"], [t.encode()]], ["lang", "text"])]))) for t in texts]
    group = pa.Table.from_batches([b for part in parts for b in part])
    tracemalloc.start()
    found = captured.meet(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = Counter()
    for words in map(str.split, texts):
        expected.update(zip(words, words[1:]))
        expected.update(zip(words, words[1:], words[2:]))
    assert dict(zip(found["phrase"].to_pylist(), found["a"].to_pylist())) == {" ".join(p): n for p, n in expected.items() if n >= 10}
    suffixes = sum(len({*zip(w, w[1:], w[2:])}) for w in map(str.split, texts))
    assert peak < 60 * suffixes


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    for _ in range(60):
        largest = int(rng.integers(1, 6))
        text = np.append(rng.integers(0, largest + 1, int(rng.integers(1, 200))), 0)
        ends = np.flatnonzero(text == 0)
        suffix = lambda i: [(0, j) if text[j] == 0 else (1, text[j]) for j in range(i, ends[np.searchsorted(ends, i)] + 1)]
        assert sorted_suffixes(text).tolist() == sorted(range(len(text)), key=suffix)
        index = PhraseIndex(text, largest)
        for length in (1, 2, 3):
            wanted = np.array(np.meshgrid(*[range(1, largest + 1)] * length)).reshape(length, -1).T
            found = sorted(zip(*(x.tolist() for x in index.find(wanted))))
            assert found == sorted((k, i) for k, p in enumerate(wanted.tolist()) for i in range(len(text) - length + 1) if text[i:i + length].tolist() == p)


BENCHMARK = [(1, "The of the, OF the of the of the of the"), (20, " ".join(f"w{i % 7}" for i in range(12))), (3, "under score 4"), (3, "naïve"), (4, None),
             (5, "..."), (None, "no id no id no id no id no id no id"), (6, "never seen " * 9), (7, " ".join((ROWS[9][1] or "").split()[:25]))]


@pytest.mark.parametrize("block_bytes", [16 << 20, 40])
def test_benchmark_passages(spark, docs, block_bytes):
    # The small blocks search for the benchmark in several passes.
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in BENCHMARK:
        words = plain_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(item)
    expected = []
    for doc_id, text, *_ in ROWS:
        words, hit, items = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(words[i:i + size])]
        expected.append((doc_id, len(words), sorted(hit), sorted(str(i) for i in items - {None})))
    found = [(r[0], r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"])
             for r in find_benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_benchmark_passages_of_empty_tables(spark, docs, none):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(none, spark.createDataFrame(BENCHMARK, "item_id long, text string")).collect() == []
    assert all(not r.spans and not r["items"] for r in find_benchmark_passages(docs, benchmark).collect())


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, docs, longest):
    target = ["w1 w2 w3 the", "W1 of", None]
    runs = lambda text: [" ".join(w[i:i + k]) for w in [plain_words(text)] for k in range(1, longest + 1) for i in range(len(w) - k + 1)]
    buckets = lambda text: [crc32(run.encode()) % 500 for run in runs(text)]
    corpus, wanted = Counter(b for row in ROWS for b in buckets(row[1])), Counter(b for text in target for b in buckets(text))
    ratio = lambda b: (wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500))
    expected = []
    for doc_id, text, *_ in ROWS:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None, len(plain_words(text))])
    fit = sorted((row for row in expected if row[5] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(fit[:30 * len(fit) // 100], 1):
        row[4] = rank
    found = resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=500, longest=longest).collect()
    assert sorted(map(tuple, found), key=repr) == sorted((tuple(row[:5]) for row in expected), key=repr)


def test_resampling_of_empty_tables(docs, none):
    assert resample_towards(none, docs).collect() == []
    assert {r.weight for r in resample_towards(docs, none).where("n_features = 0").collect()} == {0}


def test_longer_runs_go_on_from_shorter_ones():
    assert run_hashes("One two, três".encode(), 2)[1] == [crc32(x.encode()) for x in ("one", "two", "três", "one two", "two três")]
