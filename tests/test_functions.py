"""Column functions on hand-picked edge values."""

from pyspark.sql import functions as F
from adloom.functions.numbers import (float32_truncated, is_decimal, lenient_float32, parse_epoch_ms, utc_day,
                                      utc_hour, utc_weekday)
from adloom.functions.strings import (base_name, folder_day, is_blank, split_drop_trailing, split_first,
                                      split_quote_aware, trim_ctl, words)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tokenizing(spark):
    lines = ["a,b,,", "", ",,", ",a", '1,"Orrin, Ltd",x', 'x,"a,b"c,"d']
    assert _one(spark, lines, split_quote_aware) == [
        ["a", "b", "", ""], [""], ["", "", ""], ["", "a"], ["1", '"Orrin, Ltd"', "x"], ['x,"a', 'b"c,"d']]
    assert _one(spark, lines, lambda c: split_drop_trailing(c, ",")) == [
        ["a", "b"], [""], [], ["", "a"], ["1", '"Orrin', ' Ltd"', "x"], ["x", '"a', 'b"c', '"d']]
    assert _one(spark, ["\t\ta", "a\tb\t\t", "\t\t"], lambda c: split_drop_trailing(c, "\t")) == [
        ["", "", "a"], ["a", "b"], []]
    assert _one(spark, ["The lamb, little\tLamb\r\n", "   "], words) == [["The", "lamb,", "little", "Lamb"], []]


def test_trimming_and_blanks(spark):
    assert _one(spark, ["\t x \r", "\x01y\x1f", " ", "a b"], trim_ctl) == ["x", "y", "", "a b"]
    assert _one(spark, ["", " \t\r", "\x00", ".", " "], is_blank) == [True, True, True, False, False]
    df = spark.createDataFrame([("700 1, Ann ",), ("nocomma",), ("a,b,c",)], "v string")
    left, right = split_first("v")
    assert [tuple(r) for r in df.select(left, right).collect()] == [("700 1", "Ann"), (None, None), ("a", "b,c")]


def test_paths(spark):
    assert _one(spark, ["impressions/dt=2026-03-05/imp-0.log", "x/y.txt"], base_name) == ["imp-0.log", "y.txt"]
    assert [str(d) if d else None for d in _one(spark, ["a/dt=2026-03-05/b", "a/b", "dt=2026-13-40/x"], folder_day)] \
        == ["2026-03-05", None, None]


def test_numbers(spark):
    texts = ["16777217", "1299.5", "NaN", "-Infinity", "1e3", "5.", ".5", "-", "", "abc", "-3.9", "99999999999"]
    assert _one(spark, texts, float32_truncated) == [16777216, 1299, 0, -2147483648, 1000, 5, 0, None, None, None,
                                                       -3, 2147483647]
    assert _one(spark, texts, lenient_float32) == [16777216.0, 1299.5, 0.0, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0, 0.0,
                                                    -3.9000000953674316, 99999997952.0]
    assert _one(spark, ["20", "NaN", "Infinity", "n/a"], lambda c: is_decimal(c, allow_nan=True)) == [
        True, True, False, False]
    assert _one(spark, ["1474983000000", " 1", "1.5", ""], parse_epoch_ms) == [1474983000000, None, None, None]
    ms = 1474983000000  # Tuesday 2016-09-27 13:30 UTC
    row = spark.range(1).select(utc_hour(F.lit(ms)), utc_weekday(F.lit(ms)), utc_day(F.lit(ms))).first()
    assert (row[0], row[1], str(row[2])) == (13, 3, "2016-09-27")
    assert spark.range(1).select(utc_day(F.lit(-1))).first()[0].isoformat() == "1969-12-31"


def test_nonblank_count_has_no_row_when_all_lines_are_blank(spark):
    from adloom.operators.text import count_nonblank

    blank = spark.createDataFrame([("",), (" \t",), ("\r",)], "line string")
    assert count_nonblank(blank).collect() == []
    mixed = blank.unionByName(spark.createDataFrame([("a\tb",), ("a\tb",)], "line string"))
    assert [r.line_count for r in count_nonblank(mixed).collect()] == [2]
