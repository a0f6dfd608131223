"""Click jobs and activity sessions against brute force, with one key holding a third of all rows."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from adloom.operators.ordered import in_blocks, running_sum
from adloom.plans import activity, clicks
from tests import ad_lines

DAY = 86_400_000
START = 1772409600000  # 2026-03-02, UTC


def made_up_logs(seed=1, n=400):
    """Random logs: tracker Hot has a third of the lines, times and costs repeat, trackers differ in case and padding."""
    pick = random.Random(seed)
    tracker = lambda: pick.choice(["Hot", " hot", "HOT ", *(pick.choice(["", "A", "b", "c ", "D", "e", "f", "G"]) + str(pick.randrange(9)) for _ in range(5)), ""])
    time = lambda: pick.choice([START + pick.randrange(40) * 1000, START + DAY + pick.randrange(5), "", "soon"])
    shown = [ad_lines.impression(f0=7, f18=tracker(), f20=time()) for _ in range(n)] + ["accountId,brand", "1,2,3"]
    clicked = [ad_lines.click(f0=pick.choice(["1", " 1", "2", ""]), f2=pick.choice(["big", "big", "x", ""]), f18=tracker(), f20=time(),
                              f21=pick.choice(["1", "3", "3.0", "0.1", "9", "9.000001", "-2", "1e1", "", "n/a"])) for _ in range(n)]
    files = [f"logs/dt=2026-03-0{i}/{x}.log" for i in (2, 3) for x in "ba"]
    spread = lambda lines: [row for i, file in enumerate(files) for row in ad_lines.rows_of(lines[i::4], file)]
    return spread(shown), spread(clicked)


@pytest.fixture(params=["made up", "sf0.001", "odd"])
def logs(request, spark, sf_tiny, odd_dir, scratch_dir):
    """Folder, impression rows and click rows."""
    if request.param == "made up":
        shown, clicked = made_up_logs()
        return ad_lines.store(spark, scratch_dir, impression_log=shown, click_log=clicked), shown, clicked
    folder = sf_tiny if request.param == "sf0.001" else odd_dir
    return folder, ad_lines.stored(spark, folder, "impression_log"), ad_lines.stored(spark, folder, "click_log")


@pytest.mark.parametrize("blocks", [None, 7])
def test_clicks_are_attributed_to_the_latest_impression(spark, logs, blocks):
    _, shown, clicked = logs
    known = defaultdict(list)
    for file, offset, f in ad_lines.impressions(shown):
        if f[18] and ad_lines.whole(f[20]) is not None:
            known[f[18].lower()].append((int(f[20]), file, offset))
    expected = []
    for file, offset, f in ad_lines.clicks(clicked, 21):
        at = ad_lines.whole(f[20])
        if at is None:
            continue
        before = [x for x in known[f[18].lower()] if x[0] <= at]
        best = min(before, key=lambda x: (-x[0], x[1], x[2])) if before else None
        expected.append((file, offset, f[18].lower(), *((best[1], best[2], at - best[0]) if best else (None,) * 3)))
    frames = [spark.createDataFrame(rows, "file string, offset bigint, line string") for rows in (shown, clicked)]
    found = [tuple(r) for r in clicks.attribute_clicks(*frames, blocks=blocks).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and expected


def test_every_click_is_settled_once(spark, logs, scratch_dir):
    folder, shown, clicked = logs
    known = {f[18].lower() for _, _, f in ad_lines.impressions(shown)} - {""}
    lines = [(int(f[20]), file, offset, f) for file, offset, f in ad_lines.clicks(clicked, 22, headers=False) if ad_lines.whole(f[20]) is not None]
    seen, accounts, refused = set(), defaultdict(lambda: [0, 0, 0, Decimal(0)]), set()
    for _, file, offset, f in sorted(lines, key=lambda x: x[:3]):
        key, account = f[18].lower(), accounts[f[0]]
        outcome = 2 if key not in known else 1 if key in seen else 0
        account[outcome] += 1
        if outcome:
            refused.add((file, offset, ("double", "orphan")[outcome - 1]))
        else:
            account[3] += ad_lines.number(f[21]) or 0
        seen.add(key)
    found = clicks.account_invoices(spark, folder, f"{scratch_dir}/refused").collect()
    assert {tuple(r) for r in found} == {(a, *counts[:3], float(counts[3])) for a, counts in accounts.items()}
    assert {(r.file, r.offset, r.reason) for r in spark.read.parquet(f"{scratch_dir}/refused").collect()} == refused


@pytest.mark.parametrize("blocks", [None, 5])
def test_outliers_cost_more_than_three_times_the_median(spark, logs, blocks):
    _, _, clicked = logs
    groups = defaultdict(list)
    for file, offset, f in ad_lines.clicks(clicked, 22, headers=False):
        if ad_lines.whole(f[20]) is not None and ad_lines.number(f[21]) is not None:
            day = datetime.datetime.fromtimestamp(int(f[20]) / 1000, datetime.UTC).date()
            groups[f[2], day].append((file, offset, ad_lines.number(f[21])))
    expected = {(file, offset, *key, float(cost), float(median(c for *_, c in rows))) for key, rows in groups.items()
                for file, offset, cost in rows if cost > 3 * median(c for *_, c in rows)}
    frame = spark.createDataFrame(clicked, "file string, offset bigint, line string")
    assert {tuple(r) for r in clicks.expensive_clicks(frame, blocks=blocks).collect()} == expected


def test_cost_at_the_limit_is_no_outlier(spark):
    # Even number of clicks: the median is 1.5, so 4.5 is at the limit and 4.6 above it.
    lines = [ad_lines.click(f2=campaign, f20=START, f21=cost) for campaign, costs in {"a": [1, 1, 2, 4.5], "b": [1, 1, 2, 4.6], "c": [1, 1, "1e40"]}.items() for cost in costs]
    found = clicks.expensive_clicks(spark.createDataFrame(ad_lines.rows_of(lines), "file string, offset bigint, line string")).collect()
    assert {(r.campaign, r.cost, r.typical_cost) for r in found} == {("b", 4.6, 1.5), ("c", 1e40, 1.0)}


def paired(lines):
    events = set()
    for line in lines:
        user, *rest = line.split(",")
        if len(rest) >= 2 and ad_lines.whole(rest[1].strip(ad_lines.CONTROL)) is not None and rest[0].strip(ad_lines.CONTROL) in ("START", "STOP"):
            events.add((user, int(rest[1]), rest[0].strip(ad_lines.CONTROL) == "START"))
    ordered = sorted(events)
    return {(a[0], a[1], b[1], b[1] - a[1]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0] and a[2] and not b[2]}


@pytest.mark.parametrize("blocks", [None, 6])
def test_sessions_pair_each_start_with_the_next_stop(spark, sf_small, blocks):
    pick = random.Random(3)
    lines = [f"{pick.choice(['busy', 'busy', 'Busy', 'a', 'b', 'c'])},{pick.choice(['START', ' STOP', 'STOP', 'start'])},{pick.choice([' 5', '9 ', str(pick.randrange(90)), 'x'])}"
             for _ in range(500)] + ["busy,START"]
    frame = spark.createDataFrame(ad_lines.rows_of(lines + lines[:50]), "file string, offset bigint, line string")
    assert {tuple(r) for r in activity.sessions(activity.activity_events(frame), blocks).collect()} == paired(lines)
    stored = [line for *_, line in ad_lines.stored(spark, sf_small, "activity_lines")]
    found = [tuple(r) for r in activity.activity_sessions(spark, sf_small).collect()]
    assert set(found) == paired(stored) and len(found) == len(set(found))


def test_running_sum_over_blocks(spark):
    rows = [("a", i, i % 5) for i in range(60)] + [("b", i, 1) for i in range(3)]
    blocked = in_blocks(spark.createDataFrame(rows, "k string, i int, n int"), ["k"], ["i"], 9)
    assert blocked.select("_block").distinct().count() > 5
    found = {(r.k, r.i): r.total for r in running_sum(blocked, ["k"], ["i"], "n", "total").collect()}
    assert found == {(k, i): sum(n for key, j, n in rows if key == k and j <= i) for k, i, _ in rows}
