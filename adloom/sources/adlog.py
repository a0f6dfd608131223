"""Impression and click log lines parsed into positional fields.

Impression lines have 36 comma-separated text fields (tracker at position 18,
epoch-ms timestamp at 20); click lines repeat positions 0-17 and add tracker,
creative, click time and cost. A brand may be quoted with a comma inside, so
fields are split at commas outside double quotes, keeping the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.strings import field, split_drop_trailing, split_quote_aware, trim_ctl

# 0-based positions of the tracker and of an impression's time.
TRACKER = 18
EVENT_TIME = 20

HEADER_MARKER = "accountId"
MIN_IMPRESSION_FIELDS = 32
MIN_CLICK_FIELDS = 19


def with_fields(lines: DataFrame, quote_aware: bool = True) -> DataFrame:
    """Add ``fields`` (array<string>) and ``n_fields`` (int) to a line table.

    ``quote_aware`` splits at commas outside quotes and keeps trailing empty
    fields; otherwise a plain comma split drops trailing empty fields.
    """
    parts = split_quote_aware("line") if quote_aware else split_drop_trailing("line", ",")
    # A filter on the fields cannot pass the generator, so each line is split once.
    split = lines.drop("fields").select("*", F.inline(F.array(F.struct(parts.alias("fields")))))
    return split.withColumn("n_fields", F.size("fields").cast("int"))


def is_header(line: Column | str = "line") -> Column:
    """True for header lines (they name the ``accountId`` field)."""
    col = F.col(line) if isinstance(line, str) else line
    return col.contains(HEADER_MARKER)


def valid_impressions(impressions: DataFrame, min_fields: int = MIN_IMPRESSION_FIELDS,
                      quote_aware: bool = True) -> DataFrame:
    """Impression lines that are not headers and have at least ``min_fields`` fields."""
    return (with_fields(impressions.where(~is_header("line")), quote_aware)
            .where(F.col("n_fields") >= min_fields))


def click_lines(clicks: DataFrame, min_fields: int = MIN_CLICK_FIELDS, quote_aware: bool = True,
                drop_headers: bool = False) -> DataFrame:
    """Click lines with at least ``min_fields`` fields (headers optionally dropped)."""
    if drop_headers:
        clicks = clicks.where(~is_header("line"))
    return with_fields(clicks, quote_aware).where(F.col("n_fields") >= min_fields)


def f(i: int) -> Column:
    """Raw field ``i`` of the ``fields`` column (NULL when the row is shorter)."""
    return field("fields", i)


def ft(i: int) -> Column:
    """Field ``i`` trimmed of characters up to U+0020."""
    return trim_ctl(f(i))


def tracker(lower: bool = False) -> Column:
    """The tracker key: field 18 trimmed, optionally lower-cased."""
    key = ft(TRACKER)
    return F.lower(key) if lower else key
