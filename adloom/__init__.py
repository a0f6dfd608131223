"""adloom: batch analytics over raw ad-serving, messaging and text logs on Apache Spark.

The library turns raw log lines into tables and training data: it labels ad
impressions with their clicks, encodes sparse features and writes LIBSVM data
split by class; counts lines, words and tokens and builds inverted indexes;
computes grouped statistics, activity durations and lookup joins; and reads
delimited, quoted-CSV, rootless-XML and gzip inputs.

Every operator is a function from DataFrames to DataFrames built on Spark SQL
expressions, so Catalyst plans it and whole-stage code generation runs it.
"""

__all__ = ["session"]
