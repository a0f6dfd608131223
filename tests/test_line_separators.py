"""Characters that some readers take for line ends, inside lines made up for the tests, change no result."""

import pytest

from adloom.functions.numbers import is_decimal, lenient_float32, parse_epoch_ms
from adloom.functions.strings import split_drop_trailing, split_quote_aware, trim_ctl
from adloom.operators.sinks import merge_part_files
from adloom.plans import impressions, messaging, people, training
from adloom.plans.ingest import ingest_text_logs
from adloom.sources.xml import read_xml_elements

SEPARATORS = ["\r", "\u0085", "\u2028"]


def store(spark, folder, **tables):
    """Line tables of one file each."""
    for name, lines in tables.items():
        rows, offset = [], 0
        for line in lines:
            rows.append((f"{name}/dt=2026-03-02/a.log", offset, line))
            offset += len(line.encode()) + 1
        spark.createDataFrame(rows, "file string, offset bigint, line string").write.parquet(f"{folder}/{name}.parquet")
    return folder


def impression(tracker, brand="b", time="1772400000000", price="5", ad_type="product", relevancy="", browser="chrome"):
    fields = {0: "1", 1: brand, 15: ad_type, 18: tracker, 20: time, 21: relevancy, 24: price, 32: browser}
    return ",".join(fields.get(i, "") for i in range(36))


def column(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression("v").alias("x")).first().x


@pytest.mark.parametrize("sep", SEPARATORS)
def test_text_functions(spark, sep):
    kept = "" if sep == "\r" else sep
    assert column(spark, f" a {sep}", trim_ctl) == ("a" if sep == "\r" else f"a {kept}")
    assert column(spark, f"a,,{sep}", lambda v: split_drop_trailing(v, ",")) == ["a", "", sep]
    assert column(spark, f'a,"b,c",{sep}', split_quote_aware) == ["a", '"b,c"', sep]
    assert column(spark, f"5{sep}", is_decimal) is False
    assert column(spark, f"5{sep}", parse_epoch_ms) is None
    assert column(spark, f"5{sep}", lenient_float32) == 0.0


@pytest.mark.parametrize("sep", SEPARATORS)
def test_raw_files_keep_their_lines(spark, scratch_dir, sep):
    lines = [f"a{sep}b", "", f"c{sep}"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{scratch_dir}/in")
    assert sorted(r.line for r in merge_part_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/merged", 2).collect()) == sorted(lines)
    table = ingest_text_logs(spark, f"{scratch_dir}/in", f"{scratch_dir}/table", tasks=2)
    assert [r.line for r in table.orderBy("line_no").collect()] == lines


@pytest.mark.parametrize("sep", SEPARATORS)
def test_xml_text(spark, scratch_dir, sep):
    folder = store(spark, scratch_dir, person_xml=["<record>", "<id>1</id>", f"<first_name>A{sep}B</first_name>", "</record>"])
    found = people.scan_xml_records(spark, folder).first()
    assert (found.id, found.first_name) == ("1", f"A{sep}B")
    with open(f"{scratch_dir}/raw.xml", "w", encoding="utf-8", newline="") as out:
        out.write(f"<item><name>A{sep}B</name></item><item/>")
    names = [r.name for r in read_xml_elements(spark, f"{scratch_dir}/raw.xml", "name string", "item").collect()]
    assert names in ([f"A{sep}B", None], ["A\nB", None])  # XML itself reads a carriage return as a line feed


@pytest.mark.parametrize("sep", SEPARATORS)
def test_messaging_lines(spark, scratch_dir, sep):
    folder = store(spark, scratch_dir, subscriber_lines=[f"1, a{sep}b"], delivery_lines=["1, 003"], status_codes=[f"003, sent{sep}x"])
    assert [tuple(r) for r in messaging.delivery_report(spark, folder).collect()] == [("1", f"a{sep}b", "003", f"sent{sep}x")]


def test_training_sets_keep_exactly_the_lines_that_pass(spark, scratch_dir):
    lines = ["accountId,brand", impression("t1"), impression("t2", time="soon"), impression("t3", price="1e-50"),
             impression("t4", relevancy="NaN"), impression("t5", brand="b\u2028c"), impression("t6", price="0"),
             impression("t7", price="NaN"), impression("t8", price="5\u0085"), impression("t9", ad_type="search_ad")]
    folder = store(spark, scratch_dir, impression_log=lines, click_log=[",".join([""] * 18 + [" T1", "", "1772400000001", "1"])])
    rejected = {r.offset for r in impressions.impression_rejects(spark, folder).collect()}
    assert len(rejected) == 5
    logs = impressions.impressions_table(spark, folder), impressions.clicks_table(spark, folder)
    assert {r.tracker_id for r in training.rows_per_tracker(*logs).collect()} == {"t1", "t2", "t3", "t4", "t5"}
    per_row = training.rows_per_impression(*logs).collect()
    assert rejected.isdisjoint(r.offset for r in per_row) and len(per_row) == 5
    assert sorted(r.label for r in training.training_set_per_row(spark, folder).collect()) == [0, 0, 0, 0, 1]
