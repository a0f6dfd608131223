"""Counting operators over text lines: lines, identical lines, tokens, words and postings.

All of them explode tokens and aggregate with ``groupBy``; Spark pre-aggregates
inside each task before the shuffle, so frequent tokens cost little network.
Where a result lists one entry per occurrence, occurrences are first counted
per (token, file), so the collected list per token is bounded by the number of
files, and is only expanded to occurrences at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.strings import base_name, is_blank, split_drop_trailing, words


def count_nonblank(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row ``line_count`` with the number of non-blank lines; no row when there are none."""
    return (lines.where(~is_blank(line)).agg(F.count(F.lit(1)).alias("line_count"))
            .where(F.col("line_count") > 0))


def count_tokens(lines: DataFrame, sep: str, line: str = "line") -> DataFrame:
    """Frequency of tokens split at ``sep`` (trailing empty tokens dropped, no trimming)."""
    tokens = lines.select(F.explode(split_drop_trailing(line, sep)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classic word count: runs of non-whitespace, punctuation attached, case kept."""
    return (lines.select(F.explode(words(line)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_file_postings(lines: DataFrame, line: str = "line", file: str = "file") -> DataFrame:
    """Occurrences of each word in each file (by base name)."""
    return (lines.select(F.explode(words(line)).alias("word"), base_name(file).alias("file"))
            .groupBy("word", "file").agg(F.count(F.lit(1)).alias("n")))


def inverted_index(lines: DataFrame, sep: str = ",", line: str = "line", file: str = "file") -> DataFrame:
    """Token to the base names of the files of each occurrence, sorted, one entry per occurrence."""
    postings = (lines.select(F.explode(split_drop_trailing(line, sep)).alias("token"), base_name(file).alias("file"))
                .groupBy("token", "file").agg(F.count(F.lit(1)).cast("int").alias("n")))
    per_token = postings.groupBy("token").agg(F.array_sort(F.collect_list(F.struct("file", "n"))).alias("postings"))
    return per_token.select("token", F.flatten(F.transform(
        "postings", lambda p: F.array_repeat(p["file"], p["n"]))).alias("files"))


def count_tokens_by_source(tagged: DataFrame, sep: str = ",", line: str = "line",
                           source: str = "source") -> DataFrame:
    """Per token, the (source, n) counts of the sources where it occurs, sorted by source."""
    per_source = (tagged.select(F.explode(split_drop_trailing(line, sep)).alias("token"), F.col(source).alias("source"))
                  .groupBy("token", "source").agg(F.count(F.lit(1)).alias("n")))
    return per_source.groupBy("token").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
