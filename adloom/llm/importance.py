"""Choice of documents that resemble a target collection, by importance resampling over hashed word runs.

Runs of consecutive words are hashed into a fixed number of buckets. A bucket
that the target uses more than the corpus has a gain. A document's weight is its
mean gain, and adding random noise of the right shape to it turns "take the
highest" into a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import cut, small_batches
from adloom.llm.plain_words import plain
from adloom.operators.ordered import in_blocks, running_sum

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024


def run_hashes(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of one to ``longest`` words joined by single spaces."""
    words = plain(text).split()
    runs = found = list(map(crc32, words))
    for length in range(2, longest + 1):
        # The hash of a longer run goes on from that of the run without its last word.
        runs = [crc32(word, crc32(b" ", start)) for word, start in zip(words[length - 1:], runs, strict=False)]
        found = found + runs
    return len(words), found


def count_buckets(texts: DataFrame, text_column: str, longest: int, buckets: int) -> dict[int, int]:
    """How many word runs of all texts fall into each bucket; at most ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0):
                found.update(run_hashes(text.as_py(), longest)[1])
            if len(found) > 1_000_000:
                yield from emit(found)
                found.clear()
        yield from emit(found)

    def emit(found: Counter[int]) -> Iterator[pa.RecordBatch]:
        reduced: Counter[int] = Counter()
        for run, n in found.items():
            reduced[run % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(reduced.keys(), pa.int32()), pa.array(reduced.values(), pa.int64())], ["bucket", "n"])

    counts = texts.select(F.col(text_column).cast("string").cast("binary")).mapInArrow(count, "bucket int, n long")
    return {r.bucket: r.n for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Thousand times the log of how much likelier each bucket is in the target than in the corpus, one added to every count."""
    of_corpus, of_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * of_corpus / ((corpus.get(b, 0) + 1) * of_target))) for b in range(buckets)]


def _noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, drawn by a hash of ``seed`` and ``key``."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def resample_towards(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_text: str = "text",
                     percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
                     seed: int = SEED) -> DataFrame:
    """Per document: its id, ``n_features`` (word runs), ``weight``, ``score`` and ``rank`` among the drawn, null if not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down: those with the highest scores, ties to the
    smaller id, a missing id last. Reruns draw the same. A null or empty text has
    no runs and weight 0. Repeated rows are documents of their own; those with
    equal ids draw the same noise. Without any target text, no run stands out.
    An empty table gives an empty result.
    """
    gains = bucket_gains(count_buckets(docs, text_column, longest, buckets), count_buckets(target, target_text, longest, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1):
                words, runs = run_hashes(text.as_py(), longest)
                rows.append((words, len(runs), sum([gains[run % buckets] for run in runs]) // len(runs) if runs else 0))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    weighed = rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    scored = cut(weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)).withColumn("fit", (F.col("n_words") >= least_words).cast("long")))
    wanted = (scored.agg(F.sum("fit")).first()[0] or 0) * percent // 100
    order = ["unfit", "below", "no_id", "id"]
    sorted_rows = in_blocks(scored.withColumns({"unfit": 1 - F.col("fit"), "below": -F.col("score"), "no_id": F.col("id").isNull()}), [], order)
    ranked = running_sum(sorted_rows, [], order, "fit", "place")
    rank = F.when((F.col("fit") == 1) & (F.col("place") <= wanted), F.col("place"))
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", rank.alias("rank"))
