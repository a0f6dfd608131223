"""Removal of site boilerplate: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import cut

# Sentences that people write again come to a few pages in a hundred; what stands on more than one page in fifteen is part of the site.
BOILERPLATE_RATIO = 1 / 15
LARGE_SITES = 1000  # a site with more than one page in so many is large, so there are fewer large sites than this
BROADCAST_LINES = 1 << 20  # 64-bit hashes sent to every executor at most

_UNSEEN = r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->"
_BLOCK_TAG = (r"(?i)\s*</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|html|li|"
              r"main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>\s*")


def page_text(html: Column) -> Column:
    """The text of a web page, one line for each stretch between block tags; inline tags, scripts and comments go."""
    blocks = F.regexp_replace(F.regexp_replace(html, _UNSEEN, " "), _BLOCK_TAG, "\n")
    return F.btrim(F.regexp_replace(F.regexp_replace(blocks, r"<[^>]*>", ""), r"\n\s*", "\n"), F.lit(" \t\r\n"))


def drop_site_lines(pages: DataFrame, site_column: str = "source", text_column: str = "text", ratio: float = BOILERPLATE_RATIO,
                    large_sites: int = LARGE_SITES, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """``pages`` without the lines that more than ``ratio`` of their site's pages contain.

    For each site, the pages that contain a line (once or more) are counted and
    divided by the site's pages. A line on a single page repeats nothing and
    stays, however small the site. The same ratio holds for all sites.

    Blank lines stay. Adds ``lines_before`` and ``lines_dropped``, in place of
    columns of these names. A null site is a site of its own; a null text stays
    null and counts as a page without lines; a repeated row is one more page;
    texts of any length are read whole; an empty table stays empty; other
    columns pass, whatever their names.

    Texts stay where they are while the found lines are few enough to send to
    every executor. Beyond ``broadcast_lines``, texts meet their site's lines in
    a shuffle, in which large sites are cut into parts. A site has at most (its
    mean lines a page / ``ratio``) such lines, whatever the number of pages.
    """
    rows = pages.select(F.struct("*").alias("row"), F.col(site_column).alias("site"), F.col(text_column).cast("string").alias("text"))
    sites = cut(rows.groupBy("site").agg(F.count("*").alias("pages")))
    total = sites.agg(F.sum("pages")).first()[0] or 0
    parts = F.ceil(F.col("pages") * large_sites / F.lit(max(total, 1)))
    large = F.broadcast(sites.where(parts > 1).select(F.col("site").alias("large_site"), F.col("pages").alias("large_pages"), parts.alias("parts")))

    def with_size(df: DataFrame) -> DataFrame:
        return df.join(large, F.col("site").eqNullSafe(F.col("large_site")), "left")

    hashes = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    counts = rows.select("site", F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n")).where("n > 1")
    # Lines of large sites are judged before the join with all sites, so that no site brings many rows to it.
    likely = with_size(counts).where(F.col("n") > ratio * F.coalesce("large_pages", F.lit(0))).select("site", "line", "n", "parts")
    repeated = cut(likely.join(sites.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of"))).where(F.col("n") > ratio * F.col("pages"))
                   .groupBy(F.col("site").alias("of")).agg(F.collect_list("line").alias("repeated"), F.coalesce(F.first("parts"), F.lit(1)).alias("parts")))
    if (repeated.agg(F.sum(F.size("repeated"))).first()[0] or 0) <= broadcast_lines:
        joined = rows.join(F.broadcast(repeated), F.col("site").eqNullSafe(F.col("of")), "left")
    else:
        dealt = with_size(rows).withColumn("part", F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1)))).drop("parts")
        copies = repeated.select("of", "repeated", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("of_part"))
        joined = dealt.join(copies, F.col("site").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left")

    lines = F.split("text", "\n")
    kept = F.when(F.col("repeated").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains("repeated", F.xxhash64(x))))
    cleaned = joined.select("row", F.size(F.coalesce(lines, F.array())).alias("before"), kept.alias("kept"))
    others = [F.col("row").getField(c).alias(c) for c in pages.columns if c not in (text_column, "lines_before", "lines_dropped")]
    return cleaned.select(*others, F.array_join("kept", "\n").alias(text_column), F.col("before").cast("long").alias("lines_before"),
                          (F.col("before") - F.size(F.coalesce("kept", F.array()))).cast("long").alias("lines_dropped"))
