"""From raw documents to token ids: language filter, boilerplate lines, near-duplicates, source mix, SentencePiece.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and works
on all documents that the step before kept. All but the last return the columns
they were given. ``run`` stores each step's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.language_id import identify_languages, train_trigram_model
from adloom.llm.line_dedup import drop_site_lines
from adloom.llm.mixing import mix_sources
from adloom.llm.near_dups import near_duplicates
from adloom.llm.queries import tokenizer_file
from adloom.llm.sentence_pieces import encode_pieces
from adloom.session import work_dir

SIMILARITY_PERCENT = 80  # documents that share this much of their text are near-duplicates


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, a hash of the whole row, and ``_id``, which sorts by document id with missing ids last."""
    key = F.xxhash64(*[F.col(c) for c in docs.columns])
    last = F.lit((1 << 63) - 1)
    return docs.withColumn("_key", key).withColumn("_id", F.struct(F.coalesce(F.col("doc_id"), last).alias("doc"), "_key"))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised with confidence; those without text go."""
    keyed = _keyed(docs)
    languages, table = train_trigram_model(docs, "text", "lang")
    found = identify_languages(keyed, languages, table, "_key", "text", F.col("source"), F.lit(None).cast("string"), F.col("lang"))
    return keyed.join(found.where(~F.col("accepted")).select("_key"), "_key", "left_anti").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; their character counts follow."""
    cleaned = drop_site_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    keyed = _keyed(docs)
    kept = near_duplicates(keyed, "_id", percent=SIMILARITY_PERCENT).where("kept").select("_id._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them; a part of a document is the chance of one more whole copy."""
    keyed = _keyed(docs)
    draw = F.pmod(F.xxhash64("_key", F.lit("copy")), F.lit(1 << 30)) / (1 << 30)
    taken = mix_sources(keyed, "_id").where("size > 0").groupBy("_id._key").agg((F.sum("taken") / F.sum("size")).alias("_share"))
    taken = taken.select("_key", F.floor(F.col("_share") + draw).cast("int").alias("_times"))
    chosen = keyed.join(taken.where("_times > 0"), "_key")
    return chosen.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and the text they decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded=True)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("source_mix", mixed_sources),
    ("sentence_pieces", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; intermediate tables go below the shared checkpoint folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
