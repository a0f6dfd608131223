"""Ingested lines keep their 1-based position in their file, also when a file spans many splits."""

import gzip
import os

from pyspark.sql import functions as F

from adloom.plans.ingest import ingest_text_logs


def _write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def test_line_numbers_across_splits_and_gzip(spark, scratch_dir):
    plain = [f"p{i:05d}," + "x" * (i % 37) for i in range(3000)]
    packed = [f"g{i:05d}" for i in range(500)]
    _write(f"{scratch_dir}/in/a/plain.log", plain)
    _write(f"{scratch_dir}/in/b/packed.log.gz", packed, compress=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits for the plain file
    try:
        table = ingest_text_logs(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", tasks=5)
        rows = table.select(F.substring_index("file", "/", -1).alias("name"), "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.name, {})[r.line_no] = r.line
    assert by_file["plain.log"] == {i + 1: line for i, line in enumerate(plain)}
    assert by_file["packed.log.gz"] == {i + 1: line for i, line in enumerate(packed)}
