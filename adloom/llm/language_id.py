"""Language identification that weighs the text against what is declared about it and where it was found.

Four kinds of evidence are combined by Bayes' rule: the likelihood of the text
under byte-trigram models, the language its markup or metadata declares, the
suffix of its address, and how often its host uses each language. Host
frequencies are smoothed by those of the address suffix, and these by the whole
collection's, so a host with few pages leans on its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adloom.llm.common import cut, small_batches
from adloom.llm.text_features import trigram_buckets

BITS = 15
LANGUAGE_ROWS = 1500
PLAIN_TRIGRAMS = 40.0  # a longer text repeats itself, so from here on its evidence grows with the square root of its length
SMOOTHING = 20.0  # pages of the wider group added to each narrower group
LEAST_CONFIDENCE = 0.5


def train_trigram_model(labelled: DataFrame, text_column: str, language_column: str,
                        language_rows: int = LANGUAGE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram bucket in each.

    Each language is learned from about ``language_rows`` of its rows, or all if
    it has fewer, so rare languages are known too.
    """
    known = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language"),
                            F.xxhash64(*[F.col(c) for c in labelled.columns]).alias("draw"))
    known = known.where("text <> '' and language <> ''")
    sizes = known.groupBy("language").agg(F.count("*").alias("rows"), F.min("draw").alias("first"))
    chosen = (F.pmod("draw", "rows") < language_rows) | (F.col("draw") == F.col("first"))
    sample = known.join(F.broadcast(sizes), "language").where(chosen).select("text", "language")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = np.bincount(trigram_buckets(text.encode("utf-8", "replace"), BITS), minlength=1 << BITS)
                counts[language] = counts.get(language, 0) + found
        for language, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(found[at])],
                                             names=["language", "bucket", "n"])

    rows = sample.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    counts = np.full((1 << BITS, max(len(languages), 1)), 0.5)
    counts[rows["bucket"].to_numpy(dtype=int), [languages.index(x) for x in rows["language"]]] += rows["n"].to_numpy(dtype=float)
    return languages or ["und"], np.log(counts / counts.sum(axis=0)).astype(np.float32)


def text_likelihoods(pages: DataFrame, text_column: str, table: np.ndarray) -> DataFrame:
    """``pages`` without the text, with ``fit``: the text's log-likelihood per language (null without three bytes of text)."""
    shared = pages.sparkSession.sparkContext.broadcast(table)
    rest = [c for c in pages.columns if c != text_column]
    rows = pages.select(*rest, F.col(text_column).cast("string").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in small_batches(batches):
            fits = []
            for text in batch.column(len(rest)).to_pylist():
                counts = np.bincount(trigram_buckets((text or "").encode("utf-8", "replace"), BITS), minlength=1 << BITS)
                at = np.flatnonzero(counts)
                total = counts[at].sum()
                weight = min(1.0, np.sqrt(PLAIN_TRIGRAMS / total)) if total else 0.0
                fits.append((counts[at] @ table[at] * weight).tolist() if total else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fits, pa.list_(pa.float64()))], names=[*rest, "fit"])

    return rows.mapInArrow(score, pages.select(*rest).schema.add("fit", T.ArrayType(T.DoubleType())))


def identify_languages(pages: DataFrame, languages: list[str], table: np.ndarray, id_column: str, text_column: str, host: Column,
                       suffix: Column, declared: Column, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(id, language, confidence, accepted) of every row.

    ``host``, ``suffix`` and ``declared`` are columns of ``pages``; nulls and
    unknown declarations are evidence values like any other. Pages are first
    labelled by text alone; grouped counts of these labels tell how each
    declaration, suffix and host goes with each language. A row without text is
    judged by the other evidence but not accepted; one whose best language has
    a probability below ``least_confidence`` is not accepted either.
    """
    rows = pages.select(F.col(id_column).alias("_id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"),
                        F.coalesce(F.lower(F.substring_index(declared, "-", 1)), F.lit("")).alias("declared"), F.col(text_column).alias("_text"))
    scored = cut(text_likelihoods(rows, "_text", table))
    n = len(languages)
    best = F.array_position("fit", F.array_max("fit")).cast("int") - 1
    seen = scored.where("fit is not null").groupBy("host", "suffix", "declared", best.alias("best")).agg(F.count("*").alias("n"))
    seen = cut(seen)

    def counts(*by: str) -> DataFrame:
        sums = [F.sum(F.when(F.col("best") == k, F.col("n")).otherwise(0)).cast("double") for k in range(n)]
        return seen.groupBy(*by).agg(F.array(*sums).alias("_".join(["n", *by])))

    every = seen.groupBy("best").agg(F.sum("n").alias("n")).collect()  # one row per language
    totals = np.ones(n)
    for row in every:
        totals[row["best"]] += row["n"]
    share = F.array(*[F.lit(float(x)) for x in totals / totals.sum()])
    total = F.array(*[F.lit(float(x)) for x in totals])
    none = F.array(*[F.lit(0.0)] * n)

    def smoothed(found: Column, wider: Column) -> Column:
        """Share of each language among ``found`` pages and SMOOTHING pages of the wider group."""
        size = F.aggregate(found, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
        return F.zip_with(found, wider, lambda x, w: (x + SMOOTHING * w) / size)

    joined = (scored.join(counts("declared"), "declared", "left").join(counts("suffix"), "suffix", "left")
              .join(counts("host", "suffix"), ["host", "suffix"], "left"))
    by_suffix = smoothed(F.coalesce("n_suffix", none), share)
    by_host = smoothed(F.coalesce("n_host_suffix", none), by_suffix)
    # How likely each language is to carry this declaration.
    declaring = F.zip_with(F.coalesce("n_declared", none), total, lambda x, t: (x + 1.0) / (t + 2.0))
    logs = F.zip_with(F.zip_with(by_host, declaring, lambda a, b: F.ln(a) + F.ln(b)), F.coalesce("fit", none), lambda a, b: a + b)
    judged = joined.select("_id", "fit", logs.alias("logs")).withColumn("top", F.array_max("logs"))
    confidence = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    names = F.array(*map(F.lit, languages))
    return judged.select(F.col("_id").alias(id_column), F.element_at(names, F.array_position("logs", F.col("top")).cast("int")).alias("language"),
                         confidence.alias("confidence"), (F.col("fit").isNotNull() & (confidence >= least_confidence)).alias("accepted"))
