"""String column functions shared by the log, text and messaging jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020 inclusive: what "trim" removes in these logs
# (Java's String.trim semantics), unlike Spark's trim, which removes spaces only.
CONTROL_OR_SPACE = r"[\x00-\x20]"

# A comma that is followed by an even number of double quotes up to the end of
# the line, i.e. a comma outside any quoted field. Possessive, so that a line of
# many quotes needs no stack to step back through.
QUOTE_AWARE_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# Word separators of the classic word count: space, tab, LF, CR and form feed.
WORD_RUN = r"[^ \t\n\r\f]+"


def col_of(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col_of(c), rf"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True when every character is at or below U+0020 (also for the empty string)."""
    return ~col_of(c).rlike(r"[^\x00-\x20]")


def split_keep_all(c: Column | str, sep_regex: str) -> Column:
    """Split at every match of ``sep_regex``, keeping leading, inner and trailing empty fields."""
    return F.split(col_of(c), sep_regex, -1)


def split_quote_aware(c: Column | str) -> Column:
    """Split a comma-separated line at commas outside double quotes.

    Quotes stay in the fields and trailing empty fields are kept, so joining the
    fields with commas gives back the line. Lines without a quote take the plain
    split, which avoids the look-ahead scan.
    """
    line = col_of(c)
    return F.when(line.contains('"'), F.split(line, QUOTE_AWARE_COMMA, -1)).otherwise(F.split(line, ",", -1))


def split_drop_trailing(c: Column | str, sep: str) -> Column:
    """Tokenize like Java's ``String.split(sep)``.

    Leading and inner empty tokens stay, trailing empty tokens are dropped, an
    empty line gives one empty token and a line made only of separators gives none.
    ``sep`` is a single literal character.
    """
    line = col_of(c)
    quoted = "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
    stripped = F.regexp_replace(line, rf"(?:{quoted})+\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def split_first(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep`` into two parts, both trimmed; NULLs when there is no separator."""
    line = col_of(c)
    pos = F.instr(line, sep)
    has = pos > 0
    left = F.when(has, trim_ctl(F.substring_index(line, sep, 1)))
    right = F.when(has, trim_ctl(line.substr(pos + len(sep), F.length(line))))
    return left, right


def base_name(c: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(col_of(c), "/", -1)


def folder_day(c: Column | str) -> Column:
    """The date in a ``dt=YYYY-MM-DD`` folder of a path, NULL if there is none."""
    text = F.regexp_extract(col_of(c), r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|\z)", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def words(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(col_of(c), F.lit(WORD_RUN), 0)


def field(fields: Column | str, i: int) -> Column:
    """0-based positional field of an array, NULL when the array is shorter."""
    return F.get(col_of(fields), i)
