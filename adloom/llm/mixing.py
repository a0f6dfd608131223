"""Mixing of sources to target weights by Sainte-Laguë apportionment of equal-sized word blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.common import cut

WEIGHTS = (5.0, 2.0, 1.0)  # given to sources in code-point order, again and again
SHARE = 1.5  # words of the mix for each word of the input
MOST_REPEATS = 2.0
BLOCK_WORDS = 512
FEW_BLOCKS = 100  # a source that wants fewer blocks is apportioned by the word, so that it comes near its target too
SHARD_WORDS = 1 << 20
MOST_SHARDS = 4096
STRIDE = (1 << 31) - 1  # a prime, so its multiples visit all blocks of a shard once


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words that the mix should hold of each source, from (source, source_size).

    The mix's words are shared out by weight. No source gives more than
    ``most_repeats`` times its size; what that leaves over is shared again by
    weight. Filling sources in order of size per weight gives the final level
    at once: the level is what is left, divided by the weights still open.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    place = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("weight"),
                            (F.lit(most_repeats) * F.col("source_size")).alias("most"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    full = F.col("most") <= F.col("weight") * F.col("level")
    final = level.withColumn("level", F.max(F.when(~full, F.col("level"))).over(every))
    return final.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most")))
                        .alias("target"))


def source_quotas(targets: DataFrame, block_words: int, few_blocks: int = FEW_BLOCKS) -> DataFrame:
    """Whole blocks of each source, from (source, source_size, target); adds ``block_words`` and ``blocks``.

    Blocks go one by one to the source with the highest quotient
    target / (2 * blocks given + 1). All blocks with quotients certainly above
    the last one's are given at once; only the few around it are ranked.
    Sources that want fewer than ``few_blocks`` blocks share out blocks of one
    word among themselves.
    """
    sized = targets.withColumn("block_words", F.when(F.col("target") < few_blocks * block_words, 1).otherwise(block_words))
    every = Window.partitionBy("block_words")  # a few rows per source
    seats = F.round(F.sum("target").over(every) / F.col("block_words"))
    counted = sized.withColumn("seats", seats).withColumn("sources", F.count("*").over(every)).withColumn("all", F.sum("target").over(every))
    sure = F.floor(F.greatest(F.lit(0.0), F.col("target") * (F.col("seats") - F.col("sources") / 2) / F.col("all") - 0.5) + 1e-9)
    most = F.ceil(F.col("target") * (F.col("seats") + F.col("sources") / 2 + 1) / F.col("all") + 0.5)
    known = counted.withColumn("sure", F.when(F.col("all") > 0, sure).otherwise(0).cast("long"))
    known = known.withColumn("open", F.col("seats") - F.sum("sure").over(every))
    tried = known.withColumn("more", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("all") > 0, most - F.col("sure")).otherwise(0).cast("long"))))
    # Row 0 keeps the source in the result; row i asks for block sure + i.
    quotient = F.when(F.col("more") > 0, F.col("target") / (2 * (F.col("sure") + F.col("more")) - 1)).otherwise(F.lit(-1.0))
    rank = F.row_number().over(Window.partitionBy("block_words").orderBy(quotient.desc(), F.col("source").isNull(), "source", "more"))
    won = tried.withColumn("rank", rank).withColumn("won", ((F.col("more") > 0) & (F.col("rank") <= F.col("open"))).cast("long"))
    return won.groupBy("source", "source_size", "target", "block_words").agg((F.first("sure") + F.sum("won")).alias("blocks"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 7) -> DataFrame:
    """How many words of each document a mix with the wanted source weights takes.

    Each source gets a whole number of blocks of ``block_words`` words of the
    whole mix (see :func:`source_quotas`). Its documents are dealt by a seeded
    hash into shards of about ``shard_words`` words, at most MOST_SHARDS for the
    largest source. In a shard they lie one after the other in seeded order and
    are cut into equal blocks. Each shard gets a whole number of the source's
    blocks by its size; what rounding leaves over carries on to the next shard.
    Which blocks it takes, and which it takes once more, is a seeded draw.

    Returns (id, source, size, source_size, target, taken) per row. Documents
    without words have size 0 and give nothing; a null source is a source of its
    own; repeated rows are documents of their own; an empty table gives no rows.
    """
    sized = cut(docs.select(F.col(id_column).alias("doc"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                            F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw")))
    sizes = cut(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    shards = F.ceil(F.col("source_size") * min(MOST_SHARDS, -(-total // shard_words)) / F.lit(max(total, 1)))
    # Fewer than MOST_SHARDS sources are large enough for a second shard.
    large = F.broadcast(sizes.where(shards > 1).select(F.col("source").alias("_large"), shards.alias("shards")))
    sharded = (sized.join(large, F.col("source").eqNullSafe(F.col("_large")), "left")
               .withColumn("shard", F.pmod("draw", F.coalesce("shards", F.lit(1)))).drop("_large", "shards"))
    cells = sharded.groupBy("source", "shard").agg(F.greatest(F.sum("size"), F.lit(1)).alias("cell_size"))

    quotas = source_quotas(source_targets(sizes, weights, share, most_repeats), block_words)
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(most_repeats), F.col("blocks") * F.col("block_words") / F.col("source_size"))).otherwise(0.0)
    quotas = cut(quotas.select(F.col("source").alias("_source"), "source_size", "target", "block_words", rate.alias("rate")))
    cut_up = (cells.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("n", F.greatest(F.lit(1), F.round(F.col("cell_size") / F.col("block_words"))).cast("long")))
    up_to = F.sum("n").over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    given = F.floor(F.col("rate") * F.col("up_to") + 0.5) - F.floor(F.col("rate") * (F.col("up_to") - F.col("n")) + 0.5)
    plan = cut_up.withColumn("up_to", up_to).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target", "cell_size", "n", given.alias("given"))

    line = Window.partitionBy("source", "shard").orderBy("draw", "doc", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sharded.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
              .join(plan, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source"))))
    n, start, end = F.col("n"), F.col("start"), F.col("start") + F.col("size")
    first = F.xxhash64(F.lit(seed), "source", "shard")

    def edge(block: Column) -> Column:
        """Words of the shard before a block."""
        return F.floor(block * F.col("cell_size") / n)

    def words(block: Column) -> Column:
        """Words that the document has in a block, if the draw takes that block once more than the others."""
        drawn = F.pmod(block * STRIDE + F.pmod(first, n), n) < F.pmod("given", n)
        return F.when(drawn, F.greatest(F.lit(0), F.least(end, edge(block + 1)) - F.greatest(start, edge(block)))).otherwise(0)

    # One block more on either side, as edges are rounded.
    near = F.sequence(F.greatest(F.lit(0), F.floor(start * n / F.col("cell_size")) - 1), F.least(n - 1, F.floor(end * n / F.col("cell_size")) + 1))
    taken = F.col("size") * F.floor(F.col("given") / n) + F.aggregate(near, F.lit(0).cast("long"), lambda sum_, block: sum_ + words(block))
    return placed.select(F.col("doc").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target", taken.alias("taken"))
