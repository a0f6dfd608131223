"""Jobs that read raw files below folders give the same rows as over line tables."""

import gzip
import os

from adloom.plans.layouts import (labelled_raw_log_from_folders, labelled_raw_rows, labelled_pairs,
                                  resplit_labelled_folder)


def _write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    opener = gzip.open if compress else open
    with opener(path, "wb") as fh:
        fh.write(data)


def _impression(tracker, brand="b"):
    fields = [""] * 36
    fields[0], fields[1], fields[18] = "1", brand, tracker
    return ",".join(fields)


def _click(tracker):
    return ",".join([""] * 18 + [tracker, "", "5", "0.1"])


def test_labelled_raw_log_from_nested_folders(spark, scratch_dir):
    # Made-up log lines: tracker T1 is clicked (in a later day's folder), T2 is not, T1 is logged twice.
    _write(f"{scratch_dir}/imp/dt=2026-03-02/a.log", ["accountId,brand", _impression("T1", "a"), _impression("T2")])
    _write(f"{scratch_dir}/imp/dt=2026-03-03/b.log.gz", [_impression("T1", "z")], compress=True)
    _write(f"{scratch_dir}/clk/dt=2026-03-04/c.log", [_click(" T1 ")])
    got = labelled_raw_log_from_folders(spark, f"{scratch_dir}/imp", f"{scratch_dir}/clk", f"{scratch_dir}/out")
    rows = sorted((r.tracker_id, r.line.split(",")[1], r.label) for r in got.collect())
    assert rows == [("T1", "z", 1), ("T2", "b", 0)]
    direct = labelled_raw_rows(spark.createDataFrame([(l,) for l in [_impression("T1", "a"), _impression("T1", "z"),
                                                                    _impression("T2")]], "line string"),
                               spark.createDataFrame([(_click(" T1 "),)], "line string"))
    assert sorted((r.tracker_id, r.line.split(",")[1], r.label) for r in direct.collect()) == rows


def test_resplit_folder_matches_line_rows(spark, scratch_dir):
    lines = [" 1\t1:2 3:4 ", "0\t2:5 ", "", "no tab here", "0\t2:5 "]
    _write(f"{scratch_dir}/in/part-00000", lines[:3])
    _write(f"{scratch_dir}/in/more/part-00001.gz", lines[3:], compress=True)
    got = sorted(tuple(r) for r in resplit_labelled_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect())
    want = sorted(tuple(r) for r in labelled_pairs(spark.createDataFrame([(l,) for l in lines], "line string")).collect())
    assert got == want == [("0", "2:5"), ("0", "2:5"), ("1", "1:2 3:4")]
