"""Reports and quarantines on a few made-up lines, with the rows worked out by hand."""

import datetime

import pytest

from adloom.plans import  impressions
from tests import ad_lines
from tests.ad_lines import click, impression

T = 1772409600000  # midnight UTC at the start of Monday, 2 March 2026
HOUR = 3_600_000
MON, SUN = datetime.date(2026, 3, 2), datetime.date(2026, 3, 1)
IMP, LATER, CLK = "imp/dt=2026-03-02/a.log", "imp/dt=2026-03-03/b.log", "clk/dt=2026-03-02/c.log"

FIRST = impression(f0=" 1", f1="Acme", f2="c1", f6="slp", f8="s1", f9="1.5", f15="Product", f18="T1", f20=T + HOUR, f24="1299.5")
SHOWN = [
    "accountId,brand",
    FIRST,
    impression(f0="1", f1="Acme", f2="c1", f8="s1", f9="0.25", f15="product", f18=" t1 ", f20=T + HOUR + 5, f24="1e1", f25="4.9"),
    impression(f0="2", f1='"Bo, Ltd"', f2="c2", f8="s2", f9="x", f15="search_ad", f18="T2", f20=T - 1, f24="3"),
    impression(f0="16777217", f1="Acme", f2="c2", f15="product", f18="T3", f20="soon", f24="x", f26="-2.7"),
    "1,2,3",
]
CLICKED = [
    click(f2="c1", f18="T1", f20=T + HOUR + 5000, f21="2.00"),
    click(f2="c1", f18="t1 ", f20=T + HOUR + 9000, f21="0.1"),
    click(f2=" c1", f18="t2", f20=T + 24 * HOUR, f21=""),
    click(f18="Z9", f20="", f21="0.2"),
    "1,2,3",
]
PLACED = {line: offset for _, offset, line in ad_lines.rows_of(SHOWN, IMP)}
AT = [offset for _, offset, _ in ad_lines.rows_of(SHOWN, IMP)]


def plain(value):
    return [tuple(x) if isinstance(x, tuple) else x for x in value] if isinstance(value, list) else value


def test_conflicting_lines_of_a_tracker(spark, scratch_dir):
    lines = [impression(f1=brand, f18=key) for brand, key in (("a", "X"), ("b", " X"), ("b", " X"), ("a", "x"), ("a", "Y"), ("a", "Y"))]
    folder = ad_lines.store(spark, scratch_dir, impression_log=ad_lines.rows_of(lines))
    assert [tuple(r) for r in impressions.tracker_conflicts(spark, folder).collect()] == [("X", 2, 3)]
