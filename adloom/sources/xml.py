"""Person records from XML files with one element per line and, mostly, no root element.

A record is the run of lines of one file from a ``<record>`` line to the next
``</record>`` line. Declarations and a surrounding root element are ignored,
so rooted and rootless files read alike. Lines are assigned to their record by
a distributed prefix scan over (file, offset); each record is then a small
group of about eight lines, pivoted into columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.strings import trim_ctl
from adloom.operators.scan import last_marker

RECORD_TAG = "record"
# The elements of a person record, in their usual order.
PERSON_FIELDS = ("id", "first_name", "last_name", "email", "gender", "ip_address")

ELEMENT = r"(?s)^\s*<([A-Za-z_][\w.-]*)>(.*)</\1>\s*\z"
EMPTY_ELEMENT = r"^\s*<([A-Za-z_][\w.-]*)\s*/>\s*\z"


def read_xml_elements(spark: SparkSession, path: str, schema: str, row_tag: str = RECORD_TAG) -> DataFrame:
    """Every ``row_tag`` element of the raw XML files below ``path``: its ``file`` and the columns of ``schema``.

    Child elements fill columns of their name, attributes columns named
    ``_<attribute>``; what is missing is null. Elements may stand several to a
    line or span lines, with or without a root element. Files are cut at the end
    tags, so one large file is read by many tasks. An element that its file cuts
    off ends there. Elements of one tag must not lie in each other.
    """
    pieces = spark.read.option("lineSep", f"</{row_tag}>").option("recursiveFileLookup", "true").text(path)
    tag = re.escape(row_tag)
    found = F.regexp_extract_all("value", F.lit(rf"(?s)<{tag}(?:\s[^<>]*)?/>|<{tag}(?:\s[^<>]*)?>.*"), 0)
    elements = pieces.select(F.col("_metadata.file_path").alias("file"), F.explode(found).alias("xml"))
    whole = F.when(F.col("xml").rlike(rf"^<{tag}[^<>]*/>\z"), F.col("xml")).otherwise(F.concat("xml", F.lit(f"</{row_tag}>")))
    return elements.select("file", F.from_xml(whole, schema, {"ignoreSurroundingSpaces": "false"}).alias("row")).select("file", "row.*")


def decode_entities(c: Column) -> Column:
    """Decode the five predefined XML entities (``&amp;`` last, so it is not decoded twice)."""
    out = c
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines inside records with ``record_offset`` (offset of their ``<record>`` line), ``tag`` and ``value``."""
    trimmed = trim_ctl("line")
    marked = last_marker(lines, {
        "record_offset": (trimmed == f"<{RECORD_TAG}>", True),
        "previous_end": (trimmed == f"</{RECORD_TAG}>", False),
    })
    inside = marked.where(F.col("record_offset").isNotNull()
                          & (F.col("previous_end").isNull() | (F.col("previous_end") < F.col("record_offset"))))
    full_tag = F.regexp_extract("line", ELEMENT, 1)
    empty_tag = F.regexp_extract("line", EMPTY_ELEMENT, 1)
    tag = F.when(full_tag != "", full_tag).when(empty_tag != "", empty_tag)
    value = F.when(full_tag != "", decode_entities(F.regexp_extract("line", ELEMENT, 2))).when(empty_tag != "", F.lit(""))
    return inside.select("file", "record_offset", "offset", tag.alias("tag"), value.alias("value"))


def person_records(lines: DataFrame, fields: tuple[str, ...] = PERSON_FIELDS) -> DataFrame:
    """One row per record: file, offset (of its ``<record>`` line), the fields, and ``present`` flags.

    A missing element gives NULL; an empty element gives the empty string.
    When an element repeats inside a record, its first occurrence counts.
    """
    aggs = []
    for name in fields:
        first_at = F.when(F.col("tag") == name, F.col("offset"))
        aggs.append(F.min_by("value", first_at).alias(name))
        aggs.append((F.count(first_at) > 0).alias(f"has_{name}"))
    # Every record keeps its own <record> line, so records without elements still form a group.
    per_record = record_lines(lines).groupBy("file", "record_offset").agg(*aggs)
    return per_record.select("file", F.col("record_offset").alias("offset"), *fields,
                             *[F.col(f"has_{n}") for n in fields])
