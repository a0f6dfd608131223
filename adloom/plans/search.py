"""Ranked document search over a stored inverted index.

The index has one row per word and document with the word's weight in that
document, and one row per word with its number of documents and its largest
weight. A file of the index holds all words of its documents, sorted. A query
first scores the documents of its rarest words. The tenth best score so far
shows which of its frequent words cannot lift a document into the result on
their own; their long lists are read only for documents that can still get there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.functions.strings import words
from adloom.operators.key_filter import with_likely_partner
from adloom.session import cut_lineage, work_dir
from adloom.sources.tables import read_table

TOP = 10
SATURATION, LENGTH_SHARE = 1.2, 0.75  # of the BM25 weighting
FIRST_DOCUMENTS = 100  # list entries of rare words that a query reads first
MOST_TERMS_SENT = 500_000  # words of queries, about 50 MB
MARGIN = 1e-5  # above what rounding scores to six decimals can change


def write_index(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the inverted index of ``docs`` to ``folder``: tables ``postings`` and ``words``."""
    # A document's text is moved once, so that its words are counted, weighted and stored where it lies.
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = F.size(words(F.lower("text"))).alias("length")
    documents, mean = texts.select("doc_id", found).where("length > 0").distinct().agg(F.count("*"), F.avg("length")).first()
    split = texts.repartition("doc_id").select("doc_id", words(F.lower("text")).alias("words"))
    counts = (split.select("doc_id", F.size("words").alias("length"), F.explode("words").alias("word"))
              .groupBy("doc_id", "length", "word").agg(F.count("*").alias("f")))
    spread = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("length") / F.lit(mean)
    weight = (SATURATION + 1) * F.col("f") / (F.col("f") + spread)
    counts.select("word", "doc_id", weight.alias("weight")).sortWithinPartitions("word", "doc_id").write.parquet(f"{folder}/postings")
    rarity = F.log(1 + (F.lit(documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    (docs.sparkSession.read.parquet(f"{folder}/postings").groupBy("word").agg(F.count("*").alias("n"), F.max("weight").alias("largest"))
     .select("word", "n", rarity.alias("rarity"), (rarity * F.col("largest")).alias("most")).write.parquet(f"{folder}/words"))


def _sent(terms: DataFrame) -> DataFrame:
    """``terms`` marked to be sent to every executor whole, unless they are very many."""
    return F.broadcast(terms) if terms.count() <= MOST_TERMS_SENT else terms


def search(spark: SparkSession, folder: str, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query in (item_id, text) rows: item_id, rank, doc_id, score."""
    postings, known = spark.read.parquet(f"{folder}/postings"), spark.read.parquet(f"{folder}/words")
    asked = queries.select("item_id", F.explode(words(F.lower("text"))).alias("word")).distinct().join(known, "word")
    by_rarity = Window.partitionBy("item_id").orderBy(F.desc("most"), "word")
    by_weakness = Window.partitionBy("item_id").orderBy("most", "word")
    asked = cut_lineage(asked.withColumns({
        "before": F.sum("n").over(by_rarity.rowsBetween(Window.unboundedPreceding, -1)), "weaker": F.sum("most").over(by_weakness)}))

    def score(terms: DataFrame) -> DataFrame:
        # List entries are brought together by document before they meet the queries: each is moved once, however many ask for it.
        lists = postings.join(_sent(terms.select("word").distinct()), "word", "left_semi").repartition("doc_id")
        hits = lists.join(_sent(terms.select("item_id", "word", "rarity")), "word")
        return hits.groupBy("item_id", "doc_id").agg(F.sum(F.col("rarity") * F.col("weight")).alias("score"))

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    first = score(asked.where(F.coalesce("before", F.lit(0)) < FIRST_DOCUMENTS)).withColumn("place", place)
    reached = first.where(F.col("place") <= top).groupBy("item_id").agg(F.min(F.when(F.col("place") == top, F.col("score"))).alias("reached"))
    asked = cut_lineage(asked.join(reached, "item_id", "left").withColumn("reached", F.coalesce("reached", F.lit(0.0)) - MARGIN)
                        .withColumn("weak", F.col("weaker") < F.col("reached")))
    limits = asked.groupBy("item_id").agg(F.max("reached").alias("reached"), F.coalesce(F.sum(F.when(F.col("weak"), F.col("most"))), F.lit(0.0)).alias("rest"))
    possible = score(asked.where("not weak")).join(F.broadcast(limits), "item_id").where("score + rest >= reached").select("item_id", "doc_id", "score")
    possible = cut_lineage(possible)
    weak = asked.where("weak").select("item_id", "word", "rarity")
    lists = postings.join(_sent(weak.select("word").distinct()), "word", "left_semi")
    lists = with_likely_partner(lists, "doc_id", possible.select("doc_id").distinct())
    hits = possible.join(lists, "doc_id", "left").join(_sent(weak), ["item_id", "word"], "left")
    more = F.coalesce(F.sum(F.col("rarity") * F.col("weight")), F.lit(0.0))
    total = hits.groupBy("item_id", "doc_id").agg(F.round(F.max("score") + more, 6).alias("score"))
    return total.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_document_search(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The ten best documents for each benchmark text, from an index stored in ``folder``."""
    folder = folder or work_dir(spark, "document-index")
    write_index(read_table(spark, base_dir, "documents"), folder)
    return search(spark, folder, read_table(spark, base_dir, "benchmark"))
