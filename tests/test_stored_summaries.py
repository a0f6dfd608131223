"""Reach, tracker history, document search and audience reports against brute force in plain Python."""

import datetime
import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adloom.plans import audience, reach, search, tracker_store
from tests import ad_lines

DAY = datetime.timedelta(days=1)


def day_of(file):
    return datetime.date.fromisoformat(re.search(r"dt=([0-9-]+)/", file)[1])


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Made-up logs: three accounts, users and campaigns over a few days, one of each far more frequent, some lines repeated."""
    pick = random.Random(4)
    often = lambda name, n: pick.choice([name] * n + [f"{name}{i}" for i in range(n)])
    lines = {"imp": [], "clk": []}
    for _ in range(500):
        lines["imp"].append(ad_lines.impression(f0=often("acc", 2), f2=pick.choice(["", "c", "c", " c", "d", "e"]), f12=pick.choice(["", f"d{pick.randrange(300)}"]),
                                                f14=pick.choice(["", "u", "u", *"vwxyz"]), f18=pick.choice(["", "T", "t ", f"t{pick.randrange(200)}"]),
                                                f20=pick.choice([5, 7, pick.randrange(99), "soon"])))
        lines["clk"].append(ad_lines.click(f18=pick.choice(["", " T", f"T{pick.randrange(400)}"]), f20=pick.choice([8, "", 3]), f21=pick.choice(["0.1", "2", "x", ""])))
    lines["imp"] += ["accountId,brand", "1,2", *lines["imp"][:60]]
    days = [f"x/dt=2026-03-{d:02}/a.log" for d in (2, 3, 9, 20)]
    rows = {name: [row for i, file in enumerate(days) for row in ad_lines.rows_of(found[i::4], file)] for name, found in lines.items()}
    folder = str(tmp_path_factory.mktemp("logs"))
    ad_lines.store(spark, folder, impression_log=rows["imp"], click_log=rows["clk"])
    return folder, ad_lines.impressions(rows["imp"]), ad_lines.clicks(rows["clk"]), rows


def test_reach_of_any_span(spark, logs, scratch_dir):
    folder, shown, _, rows = logs
    devices = defaultdict(set)
    for file, _, f in shown:
        devices[f[0], day_of(file)] |= {f[12]} - {""}
    last_days = {d for _, d in devices}
    expected = defaultdict(set)
    for (account, day), found in devices.items():
        for last in last_days:
            for span in (1, 7, 30):
                if last - span * DAY < day <= last:
                    expected[account, last, span] |= found
    estimates = {(r.account, r.last_day, r.days): r.devices_est for r in reach.reach_by_span(spark, folder, f"{scratch_dir}/reach").collect()}
    assert estimates.keys() == expected.keys()
    assert all(abs(estimates[k] - len(found)) <= 0.05 * len(found) for k, found in expected.items())
    # A file that arrives again changes nothing, and a new day needs only its own lines.
    again = spark.createDataFrame(rows["imp"], "file string, offset bigint, line string").where(F.col("file").contains("03-09"))
    reach.add_daily_reach(again, f"{scratch_dir}/reach")
    reach.add_daily_reach(again.withColumn("file", F.lit("x/dt=2026-03-21/b.log")), f"{scratch_dir}/reach")
    later = {(r.account, r.last_day, r.days): r.devices_est for r in reach.reach_over_spans(spark, f"{scratch_dir}/reach", (1, 7, 30)).collect()}
    assert all(round(later[k], 6) == round(v, 6) for k, v in estimates.items())
    assert {k[1] for k in later} == last_days | {datetime.date(2026, 3, 21)}


def test_tracker_history_joins_the_stored_logs_as_they_lie(spark, logs, scratch_dir):
    folder, shown, clicked, rows = logs
    expected = {}
    for kind, found in enumerate((shown, clicked)):
        for _, _, f in found:
            row = expected.setdefault(f[18].lower(), [0, 0, [], [], Decimal(0)])
            row[kind] += 1
            row[2 + kind] += [int(f[20])] if ad_lines.whole(f[20]) is not None else []
            row[4] += (ad_lines.number(f[21]) or 0) if kind else 0
    span = lambda times: (min(times, default=None), max(times, default=None))
    found = tracker_store.tracker_history(spark, folder, f"{scratch_dir}/store", buckets=3)
    assert sorted(map(tuple, found.collect())) == sorted((t, a, b, *span(s), *span(c), float(cost)) for t, (a, b, s, c, cost) in expected.items())
    frames = [spark.createDataFrame(rows[k], "file string, offset bigint, line string") for k in ("imp", "clk")]
    impressions, clicks = tracker_store.store_logs(spark, *frames, f"{scratch_dir}/again", "joined_again", 3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labels = impressions.join(clicks.select("tracker_id").distinct(), "tracker_id", "left_semi")
        assert "Exchange" not in labels._jdf.queryExecution().executedPlan().toString()
        assert labels.count() == sum(f[18].lower() in {c[18].lower() for *_, c in clicked} for *_, f in shown)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_search_ranks_like_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "FIRST_DOCUMENTS", 12)  # so that short lists already show which words are weak
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choice(["the", "The", "of", "a", *(f"w{i}" for i in range(60)), "end."]) for _ in range(n))
    docs = [(i, text(pick.choice([3, 20, 90]))) for i in range(300)] + [(900, None), (901, ""), (902, "the " * 500)]
    docs += [(1000 + i, docs[i][1]) for i in range(40)]  # copies score the same
    queries = [(i, text(pick.choice([1, 4, 12]))) for i in range(25)] + [(50, "the"), (51, "unknown words"), (52, None), (53, "w1 w1 W1"), (54, "w1")]
    bags = {i: Counter(re.findall("[^ \t\n\r\f]+", (t or "").lower())) for i, t in docs}
    bags = {i: b for i, b in bags.items() if b}
    mean, held = sum(b.total() for b in bags.values()) / len(bags), Counter(w for b in bags.values() for w in b)
    expected = []
    for item, query in queries:
        asked, scores = set((query or "").lower().split()), {}
        for i, bag in bags.items():
            if asked & bag.keys():
                scores[i] = round(sum(math.log(1 + (len(bags) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * bag[w] / (bag[w] + 0.3 + 0.9 * bag.total() / mean)
                                      for w in asked & bag.keys()), 6)
        expected += [(item, rank, i, s) for rank, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10], 1)]
    folder = search.work_dir(spark, "search-test")
    search.write_index(spark.createDataFrame(docs, "doc_id bigint, text string"), folder)
    found = sorted(map(tuple, search.search(spark, folder, spark.createDataFrame(queries, "item_id bigint, text string")).collect()))
    assert [x[:3] for x in found] == [x[:3] for x in expected]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(found, expected, strict=True))


def test_index_keeps_the_words_of_a_document_together(spark):
    folder, setting = search.work_dir(spark, "search-test"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so that a small index has several files, too
    try:
        docs = [(i, " ".join(f"w{i * k % 97}" for k in range(40))) for i in range(60)]
        search.write_index(spark.createDataFrame(docs, "doc_id bigint, text string"), folder)
    finally:
        spark.conf.set(setting, before)
    stored = spark.read.parquet(f"{folder}/postings").select("doc_id", F.input_file_name().alias("part")).distinct()
    assert stored.count() == 60 and stored.select("part").distinct().count() > 1


def test_field_profile(spark, logs):
    folder, shown, _, _ = logs
    counts = defaultdict(Counter)
    for file, _, f in shown:
        for i in range(36):
            counts[day_of(file), i][f[i] if i < len(f) else ""] += 1
    expected = []
    for (day, i), found in counts.items():
        lines, top = found.total(), min(((-n, v) for v, n in found.items() if v), default=(0, None))
        expected.append((day, i, audience.FIELD_NAMES[i], lines, lines - found[""], len(found.keys() - {""}), top[1], -top[0]))
    assert sorted(map(tuple, audience.impression_field_profile(spark, folder).collect())) == sorted(expected)


@pytest.mark.parametrize("blocks", [None, 5])
def test_exposures(spark, logs, blocks):
    _, _, clicked, rows = logs
    trackers = {f[18].lower() for *_, f in clicked}
    shown = sorted({(f[14], f[2], int(f[20]), line) for line in {line for *_, line in rows["imp"]} for *_, f in ad_lines.impressions([("", 0, line)])
                    if f[14] and ad_lines.whole(f[20]) is not None})
    seen, expected = Counter(), []
    for user, campaign, ms, line in shown:
        seen[user, campaign] += 1
        expected.append((user, campaign, ms, int(ad_lines.fields(line)[18].lower() in trackers), seen[user, campaign]))
    frames = [spark.createDataFrame(rows[k], "file string, offset bigint, line string") for k in ("imp", "clk")]
    assert sorted(map(tuple, audience.exposures(*frames, blocks).collect())) == sorted(expected)


def test_rates_and_overlaps(spark, logs):
    folder, shown, _, _ = logs
    found = audience.ctr_by_exposure(spark, folder).orderBy("exposure").collect()
    assert [r.exposure for r in found] == list(range(1, len(found) + 1)) and all(r.ctr == r.clicks / r.impressions for r in found)
    assert all(a.impressions >= b.impressions for a, b in zip(found, found[1:]))
    users = defaultdict(set)
    for *_, f in shown:
        users[f[2]] |= {f[14]} - {""}
    expected = {(a, b, len(users[a] & users[b]), len(users[a]), len(users[b]), len(users[a] & users[b]) / min(len(users[a]), len(users[b])))
                for a in users for b in users if a < b and users[a] & users[b]}
    assert {tuple(r) for r in audience.campaign_audience_overlap(spark, folder).collect()} == expected
