"""Numeric parsing of text fields, with the exact rounding the training rows use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.strings import col_of

# A decimal numeral: optional sign, digits with an optional fraction (or a
# leading dot), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Special values a float parser accepts besides numerals.
NAN_TEXT = r"[+-]?NaN"
INFINITY_TEXT = r"[+-]?Infinity"
# Lenient numeral of the wide export: optional sign, zero or more digits,
# optionally a dot and digits. No exponent, no trailing dot.
LENIENT = r"[+-]?[0-9]*(?:\.[0-9]+)?"

INT_MIN = -2147483648
INT_MAX = 2147483647


def is_decimal(c: Column | str, allow_nan: bool = True, allow_infinity: bool = False) -> Column:
    """True when the text is a decimal numeral (optionally also NaN / Infinity)."""
    alternatives = [DECIMAL]
    if allow_nan:
        alternatives.append(NAN_TEXT)
    if allow_infinity:
        alternatives.append(INFINITY_TEXT)
    pattern = "^(?:" + "|".join(alternatives) + r")\z"
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def parse_double(c: Column | str, allow_nan: bool = True, allow_infinity: bool = False) -> Column:
    """The text as a double when it is a decimal numeral, else NULL."""
    text = col_of(c)
    return F.when(is_decimal(text, allow_nan, allow_infinity), F.regexp_replace(text, r"^\+", "").try_cast("double"))


def parse_float32(c: Column | str) -> Column:
    """The text as a 32-bit float (NaN and Infinity accepted), else NULL."""
    text = col_of(c)
    return F.when(is_decimal(text, True, True), F.regexp_replace(text, r"^\+", "").try_cast("float"))


def truncate_to_int(c: Column | str) -> Column:
    """Cut a float or double toward zero into a saturating 32-bit int; NaN gives 0.

    This is the Java ``(int)`` conversion the training rows use.
    """
    # Few references to the input keep the generated code small: NaN becomes 0,
    # then the value is clamped to the int range and cast (which truncates).
    # greatest/least skip NULLs, so NULL is kept explicitly.
    number = col_of(c).cast("double")
    value = F.nanvl(number, F.lit(0.0))
    clamped = F.least(F.greatest(value, F.lit(float(INT_MIN))), F.lit(float(INT_MAX))).cast("int")
    return F.when(number.isNotNull(), clamped)


def float32_truncated(c: Column | str) -> Column:
    """Parse as a 32-bit float, then truncate to a saturating int; NULL if unparsable."""
    return truncate_to_int(parse_float32(c))


def lenient_float32(c: Column | str) -> Column:
    """The wide export's numbers: a plain signed numeral as a float32, anything else 0.

    Empty text, a lone sign, exponents and trailing dots all give 0.
    """
    text = col_of(c)
    plain = F.coalesce(text.rlike("^" + LENIENT + r"\z"), F.lit(False)) & text.rlike("[0-9]")
    return F.when(plain, F.regexp_replace(text, r"^\+", "").try_cast("float")).otherwise(F.lit(0.0).cast("float"))


def parse_bigint(c: Column | str) -> Column:
    """An integer field as a bigint, NULL if not an integer or beyond a bigint."""
    text = col_of(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_epoch_ms(c: Column | str) -> Column:
    """A field of epoch milliseconds as a bigint, NULL if not an integer or beyond a bigint."""
    return parse_bigint(c)


# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the dates that can be shown.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def _epoch_days(epoch_ms: Column | str) -> Column:
    return F.floor(col_of(epoch_ms) / F.lit(86_400_000))


def utc_day(epoch_ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone; NULL outside the years 1 to 9999."""
    days = _epoch_days(epoch_ms)
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).try_cast("int"))


def utc_hour(epoch_ms: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(col_of(epoch_ms) / F.lit(3_600_000)), F.lit(24)).cast("int")


def utc_weekday(epoch_ms: Column | str) -> Column:
    """UTC day of week of epoch milliseconds, 1 for Sunday to 7 for Saturday."""
    return (F.pmod(_epoch_days(epoch_ms) + F.lit(4), F.lit(7)) + 1).cast("int")
