"""XML person records from line tables: rooted and rootless files, gaps, entities and block edges."""

from pyspark.sql import functions as F

from adloom.operators.scan import last_marker
from adloom.sources.xml import person_records


def _lines(spark, files):
    rows = []
    for name, text_lines in files.items():
        offset = 0
        for line in text_lines:
            rows.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


# Made-up person records for the test (names, addresses and IPs are invented).
ROOTLESS = [
    "<record>", "  <id>1</id>", "  <first_name>  Ann </first_name>", "  <last_name>Lee &amp; Co</last_name>",
    "  <email>a@example.org</email>", "  <gender></gender>", "  <ip_address>192.0.2.1</ip_address>", "</record>",
    "<record>", "  <id>2</id>", "  <first_name>Bo</first_name>", "  <last_name>Ng</last_name>",
    "  <gender>Male</gender>", "  <ip_address>192.0.2.2</ip_address>", "</record>",
]
ROOTED = [
    '<?xml version="1.0"?>', "<dataset>",
    "<record>", "  <id>1</id>", "  <first_name>Ann</first_name>", "  <last_name>Lee</last_name>",
    "  <email>new@example.org</email>", "  <gender>Female</gender>", "  <ip_address>192.0.2.9</ip_address>",
    "</record>", "</dataset>",
]


def test_records_rooted_and_rootless(spark):
    lines = _lines(spark, {"p/a.xml": ROOTLESS, "p/b.xml": ROOTED})
    rows = {(r.file, r.id): r for r in person_records(lines).collect()}
    assert len(rows) == 3
    first = rows[("p/a.xml", "1")]
    assert first.first_name == "  Ann "
    assert first.last_name == "Lee & Co"
    assert first.gender == "" and first.has_gender
    second = rows[("p/a.xml", "2")]
    assert second.email is None and not second.has_email
    assert rows[("p/b.xml", "1")].offset == len('<?xml version="1.0"?>') + 1 + len("<dataset>") + 1


def test_tiny_blocks_give_the_same_records(spark):
    lines = _lines(spark, {"p/a.xml": ROOTLESS * 3})
    big = last_marker(lines, {"start": (F.col("line") == "<record>", True)}).orderBy("offset").collect()
    tiny = last_marker(lines, {"start": (F.col("line") == "<record>", True)}, block_bytes=7).orderBy("offset").collect()
    assert [r.start for r in big] == [r.start for r in tiny]
    assert all(r.start is not None for r in tiny)
