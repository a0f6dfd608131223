"""Message delivery reports: subscribers joined to deliveries by phone, codes looked up as text.

Each messaging line is ``left, right`` split at its first comma, both parts
trimmed; lines without a comma are left out. Codes compare as text, so ``3``
is not ``003``. For a status code listed twice the line with the larger offset
wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.strings import split_first
from adloom.operators.sinks import render_fields, write_text
from adloom.session import cut_lineage, work_dir
from adloom.sources.tables import read_lines


def pairs(lines: DataFrame, left: str, right: str) -> DataFrame:
    """Split each line at its first comma into two trimmed columns; lines without a comma are dropped."""
    a, b = split_first("line")
    return lines.select("file", "offset", a.alias(left), b.alias(right)).where(F.col(left).isNotNull())


def subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber rows (phone, name)."""
    return pairs(read_lines(spark, base_dir, "subscriber_lines"), "phone", "name")


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows (phone, code)."""
    return pairs(read_lines(spark, base_dir, "delivery_lines"), "phone", "code")


def status_lookup(codes_lines: DataFrame) -> DataFrame:
    """One status per code: the line with the greatest (offset, file) wins."""
    codes = pairs(codes_lines, "code", "status")
    return codes.groupBy("code").agg(F.max_by("status", F.struct("offset", "file")).alias("status"))


def status_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status text per delivery code."""
    return status_lookup(read_lines(spark, base_dir, "status_codes"))


def delivery_rows(subs: DataFrame, dels: DataFrame, codes: DataFrame) -> DataFrame:
    """Inner join subscribers and deliveries on phone, then look up each code's status (NULL if unknown).

    The lookup is a left join; adaptive execution broadcasts the code table when
    it is small and otherwise shuffles it like any other table.
    """
    joined = subs.select("phone", "name").join(dels.select("phone", "code"), "phone")
    return joined.join(codes, "code", "left").select("phone", "name", "code", "status")


def delivery_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each subscriber's delivery status in words, also written as ``name<TAB>status`` text lines."""
    rows = cut_lineage(delivery_rows(subscribers(spark, base_dir), deliveries(spark, base_dir), status_codes(spark, base_dir)))
    write_text(rows, render_fields("name", "status"), out_dir or work_dir(spark, "delivery-report"))
    return rows


def subscribers_without_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber rows whose phone has no delivery record."""
    delivered = deliveries(spark, base_dir).select("phone").distinct()
    return subscribers(spark, base_dir).join(delivered, "phone", "left_anti").select("phone", "name")


def delivery_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries and distinct phones per status; unknown codes grouped under NULL."""
    rows = deliveries(spark, base_dir).join(status_codes(spark, base_dir), "code", "left")
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("deliveries"), F.countDistinct("phone").alias("phones"))
