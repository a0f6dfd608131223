"""The corpus jobs over stored tables: each reads its table from a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.decontamination import find_benchmark_passages
from adloom.llm.importance import resample_towards
from adloom.llm.language_id import identify_languages, train_trigram_model
from adloom.llm.line_dedup import drop_site_lines, page_text
from adloom.llm.mixing import mix_sources
from adloom.llm.near_dups import near_duplicates
from adloom.llm.passage_dedup import remove_repeated_passages
from adloom.llm.phrases import mine_phrases
from adloom.llm.quality import grade_texts, train_grades
from adloom.llm.sentence_pieces import encode_pieces
from adloom.llm.token_counts import count_prefix_tokens
from adloom.llm.vector_dedup import near_duplicate_vectors
from adloom.llm.vector_search import nearest_vectors

TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weighted sources takes of each document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids and the text decoded from them."""
    return encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"), decoded=True)


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a grade: 0 toxic, 1 of low quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")).where("grade is not null"), "doc_id")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of each document and whether it is likely good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_grades(rated_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return grade_texts(docs, model)


def host_name(url: Column) -> Column:
    """The host of an address in lower case; empty where it has none."""
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def site_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and web pages without the lines that their site repeats on many of its pages.

    Documents have ``doc_id`` and their source as site; pages have ``page_id``,
    their host as site and the text of their html.
    """
    docs, pages = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/pages.parquet")
    site = F.struct(F.lit(None).cast("string").alias("source"), host_name(F.col("url")).alias("host"))
    both = (docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), F.struct("source", F.lit(None).cast("string").alias("host")).alias("site"), "text")
            .union(pages.select(F.lit(None).cast("long"), "page_id", site, page_text(F.col("html")))))
    return drop_site_lines(both, "site").select("doc_id", "page_id", F.coalesce("site.host", "site.source").alias("site"), "text", "lines_before", "lines_dropped")


def declared_markup_language(html: Column) -> Column:
    """The lang attribute of the html element, or null."""
    found = F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    return F.when(found != "", found)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and web page; trained on the documents' declared languages.

    Documents have ``doc_id`` and their source as host; pages have ``page_id``,
    the host and suffix of their address and the language their markup declares.
    """
    docs, pages = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/pages.parquet")
    languages, table = train_trigram_model(docs, "text", "lang")
    host = host_name(F.col("url"))
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    both = (docs.select(F.struct(F.col("doc_id"), F.lit(None).cast("long").alias("page_id")).alias("id"), "text", F.col("source").alias("host"),
                        F.lit(None).cast("string").alias("suffix"), F.col("lang").alias("declared"))
            .union(pages.select(F.struct(F.lit(None).cast("long").alias("doc_id"), "page_id"), body, host, F.substring_index(host, ".", -1),
                                declared_markup_language(F.col("html")))))
    found = identify_languages(both, languages, table, "id", "text", F.col("host"), F.col("suffix"), F.col("declared"))
    return found.select("id.doc_id", "id.page_id", "language", "confidence", "accepted")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the token limit."""
    counted = count_prefix_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to passages standing elsewhere too, and a digest of what it keeps."""
    parsed = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, factor: total + factor["length"])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, and the one kept of each group."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding, its group of near-duplicates and the one kept of each group."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark and its rank among the tenth drawn for it."""
    return resample_towards(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and a digest of the items they come from."""
    found = find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that its documents use more than their words explain."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
