"""Streaming jobs on small hand-built arrivals: window edges, restarts and de-duplication."""

from random import Random

from adloom.streaming import jobs
from adloom.streaming.click_labels import click_labels, label_by_clicks, stream_click_labels
from adloom.streaming.tables import compact_versions, read_newest, write_version

DAY = 86_400_000
T0 = 1_772_400_000_000


def _impression(tracker, ms):
    fields = [""] * 36
    fields[0], fields[18], fields[20] = "7", tracker, str(ms)
    return ",".join(fields)


def _click(tracker, ms):
    fields = [""] * 22
    fields[18], fields[20] = tracker, str(ms)
    return ",".join(fields)


def _arrive(spark, folder, file, lines):
    rows = [(file, i * 100, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file string, offset bigint, line string").coalesce(1).write.mode("append").parquet(folder)


def test_click_labels_window_edges_and_restart(spark, scratch_dir):
    imp_in, clk_in = f"{scratch_dir}/imp", f"{scratch_dir}/clk"
    out_i, out_m, ckpt = f"{scratch_dir}/shown", f"{scratch_dir}/matched", f"{scratch_dir}/ckpt"
    # Made-up trackers: A clicked at its impression time, B exactly 24 h later, C one ms too late,
    # D clicked before its impression, E clicked with upper case and padding.
    _arrive(spark, imp_in, "impressions/dt=2026-03-02/a.log",
            [_impression(t, T0) for t in ("A", "B", "C", "D", "e")])
    _arrive(spark, clk_in, "clicks/dt=2026-03-02/a.log", [_click("A", T0), _click("D", T0 - 1)])
    stream_click_labels(spark, imp_in, clk_in, out_i, out_m, ckpt)
    _arrive(spark, clk_in, "clicks/dt=2026-03-03/a.log",
            [_click("B", T0 + DAY), _click("C", T0 + DAY + 1), _click(" E ", T0 + 5)])
    stream_click_labels(spark, imp_in, clk_in, out_i, out_m, ckpt)
    labels = {r.tracker_id: r.label for r in click_labels(spark, out_i).collect()}
    assert labels == {"a": 1, "b": 1, "c": 0, "d": 0, "e": 1}


def test_click_labels_of_days_arriving_in_reverse(spark, scratch_dir):
    # Made-up trackers, one per day, each clicked 5 ms after its impression; "busy" is shown and clicked every day,
    # "late" only clicked a day and an hour after it was shown. One file per micro-batch, newest day first.
    folders = [f"{scratch_dir}/{name}" for name in ("imp", "clk", "shown", "clicked", "ckpt")]
    for day in (9, 5, 1, 0):
        at = T0 + day * DAY
        _arrive(spark, folders[0], f"impressions/dt=2026-03-{day + 2:02}/a.log",
                [_impression(f"day{day}", at), _impression("busy", at), _impression("late", at)])
        _arrive(spark, folders[1], f"clicks/dt=2026-03-{day + 2:02}/a.log",
                [_click(f"day{day}", at + 5), _click("busy", at + DAY // 2)])
        stream_click_labels(spark, *folders, files_per_batch=1)
    _arrive(spark, folders[1], "clicks/dt=2026-03-20/a.log", [_click("late", T0 + 10 * DAY + 3_600_000)])
    stream_click_labels(spark, *folders, files_per_batch=1)
    labels = sorted((r.tracker_id, r.label) for r in click_labels(spark, folders[2]).collect())
    assert labels == sorted([("day0", 1), ("day1", 1), ("day5", 1), ("day9", 1), *[("busy", 1)] * 4, *[("late", 0)] * 4])


def test_click_labels_equal_a_pairwise_comparison(spark):
    hour, random = 3_600_000, Random(5)
    # Made-up times around whole hours, before and after 1970, for a few trackers.
    times = [(random.choice("abcdefgh"), random.randrange(-40, 40) * hour + random.choice((-1, 0, 1, 77))) for _ in range(400)]
    shown, clicks = times[:300], times[300:330]
    rows = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(shown)], "i int, tracker_id string, event_ms bigint")
    found = {r.i: r.label for r in label_by_clicks(rows, spark.createDataFrame(clicks, "tracker_id string, click_ms bigint")).collect()}
    assert found == {i: int(any(k == c and t <= ct <= t + DAY for c, ct in clicks)) for i, (k, t) in enumerate(shown)}


def test_click_labels_send_no_table_to_every_executor(spark, capsys):
    rows = spark.createDataFrame([("a", T0)], "tracker_id string, event_ms bigint")
    label_by_clicks(rows, spark.createDataFrame([("a", T0 + 1)], "tracker_id string, click_ms bigint")).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_dedupe_keeps_the_first_day_in_path_order(spark, scratch_dir):
    line = _impression("X", T0)
    # The later day's folder arrives first, with the line twice; the earlier folder's copy still wins.
    _arrive(spark, f"{scratch_dir}/in", "impressions/dt=2026-03-05/a.log", [line, line, _impression("Y", T0)])
    jobs.stream_dedupe_impressions(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    _arrive(spark, f"{scratch_dir}/in", "impressions/dt=2026-03-02/a.log", [line])
    jobs.stream_dedupe_impressions(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    rows = sorted((r.line.split(",")[18], str(r.day)) for r in read_newest(spark, f"{scratch_dir}/out", ["digest"]).collect())
    assert rows == [("X", "2026-03-02"), ("Y", "2026-03-05")]


def test_aggregating_streams_go_on_after_a_restart(spark, scratch_dir):
    # Made-up lines; the second arrival changes one key of the first, adds one and leaves one alone.
    cases = {
        "words": (jobs.stream_word_counts, "word", ["n"], ["a b a"], ["a c"], [("a", 3), ("b", 1), ("c", 1)]),
        "stats": (jobs.stream_group_stats, "key", ["count", "sum", "max", "min"], ["k\tx\t2", "m\tx\t7"], ["k\ty\t-3", "n\ty\t1"],
                  [("k", 2, -1.0, 2.0, -3.0), ("m", 1, 7.0, 7.0, 7.0), ("n", 1, 1.0, 1.0, 1.0)]),
        "spans": (jobs.stream_activity_duration, "user", ["duration"], ["u,START,100", "v,START,5"], ["u,STOP,160", "w,START,9"],
                  [("u", 60), ("v", 0), ("w", 0)]),
    }
    for name, (job, key, columns, first, second, expected) in cases.items():
        arrivals, table, checkpoint = (f"{scratch_dir}/{name}-{part}" for part in ("in", "table", "checkpoint"))
        _arrive(spark, arrivals, "a.txt", first)
        job(spark, arrivals, table, checkpoint)
        _arrive(spark, arrivals, "b.txt", second)
        for _ in range(2):  # the second run finds nothing new
            job(spark, arrivals, table, checkpoint)
            assert sorted(map(tuple, read_newest(spark, table, [key]).select(key, *columns).collect())) == expected


def test_appending_streams_go_on_after_a_restart(spark, scratch_dir):
    d = scratch_dir
    lines = "file string, offset bigint, line string"
    # Made-up subscribers, codes and log lines.
    subscribers = spark.createDataFrame([("s", 0, "1, Ann"), ("s", 9, "2, Bo")], lines)
    codes = spark.createDataFrame([("c", 0, "7, delivered")], lines)
    for file, line in (("a.txt", "1, 7"), ("b.txt", "2, 8")):
        _arrive(spark, f"{d}/deliveries", file, [line])
        jobs.stream_delivery_report(spark, f"{d}/deliveries", subscribers, codes, f"{d}/report", f"{d}/report-checkpoint")
    rows = sorted(map(tuple, spark.read.parquet(f"{d}/report").select("phone", "name", "code", "status").collect()))
    assert rows == [("1", "Ann", "7", "delivered"), ("2", "Bo", "8", None)]
    for day in ("2026-03-02", "2026-03-03"):
        _arrive(spark, f"{d}/imp", f"impressions/dt={day}/a.log", [_impression(day, T0), "short,line"])
        _arrive(spark, f"{d}/clk", f"clicks/dt={day}/a.log", [_click(day, T0)])
        jobs.stream_consolidate_logs(spark, f"{d}/imp", f"{d}/clk", f"{d}/all", f"{d}/rejected", f"{d}/all-checkpoint")
    rows = sorted((r.source, str(r.day), r.tracker_id) for r in spark.read.parquet(f"{d}/all").collect())
    assert rows == [(source, day, day) for source in ("click", "impression") for day in ("2026-03-02", "2026-03-03")]
    assert spark.read.parquet(f"{d}/rejected").count() == 2


def test_a_replayed_version_changes_nothing_else(spark, scratch_dir):
    old, new = (spark.createDataFrame(rows, "k string, n int") for rows in ([("a", 1), ("b", 1)], [("a", 2), ("c", None)]))
    write_version(old, f"{scratch_dir}/t", 0)
    for _ in range(2):
        write_version(new, f"{scratch_dir}/t", 1)
    expected = [("a", 2, 1), ("b", 1, 0), ("c", None, 1)]
    assert sorted(map(tuple, read_newest(spark, f"{scratch_dir}/t", ["k"]).collect())) == expected
    compact_versions(spark, f"{scratch_dir}/t", ["k"], f"{scratch_dir}/compacted")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/compacted").collect())) == expected
