"""Jobs over the XML person files: typed records, field gaps and a delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators.combine import one_row_per_key
from adloom.operators.sinks import write_text
from adloom.session import cut_lineage, work_dir
from adloom.sources.tables import path_below, read_lines
from adloom.sources.xml import PERSON_FIELDS, person_records, read_xml_elements


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person records of the XML line table below ``base_dir``."""
    return person_records(read_lines(spark, base_dir, "person_xml"))


def scan_xml_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person record as one typed row (repeats kept), keyed by the offset of its ``<record>`` line."""
    return records(spark, base_dir).select("file", "offset", *PERSON_FIELDS)


def person_field_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records lacking one or more of the six elements, with the missing names in element order."""
    recs = records(spark, base_dir)
    missing = F.filter(F.array(*[F.when(~F.col(f"has_{n}"), F.lit(n)) for n in PERSON_FIELDS]),
                       lambda x: x.isNotNull())
    return recs.select("file", "offset", "id", missing.alias("missing")).where(F.size("missing") > 0)


def latest_per_id(recs: DataFrame) -> DataFrame:
    """One row per id: the record that starts last by (file path, offset); records without id are skipped."""
    with_id = recs.where(F.col("id").isNotNull()).select(*PERSON_FIELDS, "file", "offset")
    return one_row_per_key(with_id, "id", F.struct("file", "offset")).select(*PERSON_FIELDS)


def delimited_line() -> F.Column:
    """``id<TAB>first_name, last_name, email, gender, ip_address`` (missing fields as empty text)."""
    rest = F.concat_ws(", ", *[F.coalesce(F.col(n), F.lit("")) for n in PERSON_FIELDS[1:]])
    return F.concat(F.col("id"), F.lit("\t"), rest)


def xml_to_delimited(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest record per person id, sorted by id as text and written as delimited lines."""
    people = cut_lineage(latest_per_id(records(spark, base_dir)).orderBy("id"))
    write_text(people, delimited_line(), out_dir or work_dir(spark, "people-delimited"))
    return people


def xml_files_to_rows(spark: SparkSession, folder: str, row_tag: str = "person", attributes: tuple[str, ...] = ("id", "gender"),
                      columns: tuple[str, ...] = PERSON_FIELDS) -> DataFrame:
    """One row per ``row_tag`` element of the raw XML files below ``folder``: its file's path and ``columns``, as text.

    Columns named in ``attributes`` come from attributes, the others from child elements.
    """
    found = {name: f"_{name}" if name in attributes else name for name in columns}
    rows = read_xml_elements(spark, folder, ", ".join(f"`{name}` string" for name in found.values()), row_tag)
    return rows.select(path_below("file", folder).alias("file"), *[F.col(f"`{name}`").alias(column) for column, name in found.items()])
