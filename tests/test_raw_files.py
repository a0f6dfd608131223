"""Jobs give the same rows from raw files as from the stored line tables."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from adloom.plans import impressions, people
from adloom.sources.tables import read_line_table, read_lines, table_path
from adloom.sources.xml import PERSON_FIELDS, read_xml_elements
from tests.oracle import normalized


def _lay_out(lines, folder, ending=b"\n", packed=False):
    """Write a line table's files as they were, every other one as gzip if ``packed``."""
    files = {}
    for r in lines.orderBy("file", "offset").collect():
        files.setdefault(r.file, []).append(r.line.encode("utf-8") + ending)
    for number, (name, found) in enumerate(files.items()):
        path = f"{folder}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        zipped = packed and number % 2
        with (gzip.open(f"{path}.gz", "wb") if zipped else open(path, "wb")) as out:
            out.write(b"".join(found))


def _read_back(spark, folder):
    name = F.regexp_replace(F.regexp_replace("file", f"^file:/*{folder.strip('/')}/", ""), r"\.gz$", "")
    return read_line_table(spark, folder).withColumn("file", name)


@pytest.fixture
def small_splits(spark):
    """Input splits of 4 KB, so that most files span several."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize(("table", "query"), [
    ("impression_log", impressions.scan_impression_fields),
    ("person_xml", people.scan_xml_records),
])
def test_same_rows_from_raw_files(spark, sf_tiny, scratch_dir, small_splits, table, query):
    _lay_out(read_lines(spark, sf_tiny, table), f"{scratch_dir}/raw", packed=True)
    _read_back(spark, f"{scratch_dir}/raw").write.parquet(table_path(f"{scratch_dir}/tables", table))
    assert normalized(query(spark, f"{scratch_dir}/tables").collect()) == normalized(query(spark, sf_tiny).collect())


def test_offsets_with_two_byte_line_ends(spark, sf_tiny, scratch_dir, small_splits):
    lines = read_lines(spark, sf_tiny, "measure_lines")
    _lay_out(lines, scratch_dir, ending=b"\r\n")
    assert normalized(_read_back(spark, scratch_dir).select(lines.columns).collect()) == normalized(lines.collect())


def test_xml_elements_by_tag(spark, scratch_dir):
    # Made-up records: two on one line, one over several lines, one without content, in a file without root.
    with open(f"{scratch_dir}/a.xml", "w", encoding="utf-8") as out:
        out.write('<item code="7"><name>A &amp; B</name></item><item code="8"><name> C</name></item>\n<items/>\n'
                  '<item\n code="9">\n<name/>\n</item>\n<item code="10"/><item><name>D</name></item>\n')
    found = read_xml_elements(spark, scratch_dir, "_code string, name string", "item").collect()
    assert {(r._code, r.name or "") for r in found} == {("7", "A & B"), ("8", " C"), ("9", ""), ("10", ""), (None, "D")}
    assert len(found) == 5


def test_person_records_from_raw_xml(spark, sf_tiny, scratch_dir, small_splits):
    _lay_out(read_lines(spark, sf_tiny, "person_xml"), scratch_dir)
    raw = read_xml_elements(spark, scratch_dir, ", ".join(f"{name} string" for name in PERSON_FIELDS))
    stored = people.scan_xml_records(spark, sf_tiny)
    same = [F.coalesce(name, F.lit("")).alias(name) for name in PERSON_FIELDS]
    assert normalized(raw.select(same).collect()) == normalized(stored.select(same).collect())
