"""Log lines in plain Python, to check jobs against brute force: parsing, made-up lines and stored line tables."""

import re
from decimal import Decimal

CONTROL = "".join(map(chr, range(33)))


def fields(line):
    """The fields of a line, trimmed, cut at commas outside quotes."""
    return [x.strip(CONTROL) for x in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*\Z)', line)]


def whole(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def number(text):
    return Decimal(text) if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", text) else None


def impressions(rows):
    """(file, offset, fields) of the valid impression lines among (file, offset, line) rows."""
    found = [(file, offset, fields(line)) for file, offset, line in rows if "accountId" not in line]
    return [x for x in found if len(x[2]) >= 32]


def clicks(rows, least=19, headers=True):
    found = [(file, offset, fields(line)) for file, offset, line in rows if headers or "accountId" not in line]
    return [x for x in found if len(x[2]) >= least]


def impression(**values):
    """A made-up impression line; ``f<position>`` gives a field's text."""
    return ",".join(str(values.get(f"f{i}", "")) for i in range(36))


def click(**values):
    return ",".join(str(values.get(f"f{i}", "")) for i in range(22))


def rows_of(lines, file="logs/dt=2026-03-02/a.log"):
    out, offset = [], 0
    for line in lines:
        out.append((file, offset, line))
        offset += len(line.encode()) + 1
    return out


def store(spark, folder, **tables):
    """Write (file, offset, line) rows as line tables below ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, "file string, offset bigint, line string").write.parquet(f"{folder}/{name}.parquet")
    return folder


def stored(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select("file", "offset", "line").collect()]
