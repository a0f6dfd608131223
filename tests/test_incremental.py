"""Reruns of the incremental jobs: same results, files applied once, loads appended."""

from pyspark.sql import functions as F

from adloom.functions.strings import folder_day
from adloom.plans import catalog_jobs, incremental
from adloom.plans.equivalent_sql import equivalent_sql
from adloom.plans.impressions import clicks_table, impressions_table
from adloom.sources.catalog import define_table
from adloom.sources.tables import read_lines
from adloom.streaming.tables import read_newest
from tests.oracle import normalized


def _rows(df):
    return normalized(df.collect())


def _totals(spark, table):
    return read_newest(spark, table, ["key"]).select("key", "count", "sum", "max", "min")


def test_last_day_is_built_again_when_its_next_clicks_land(spark, sf_small, scratch_dir):
    imps, clicks = impressions_table(spark, sf_small), clicks_table(spark, sf_small)
    days = incremental.folder_days(imps)
    early = clicks.where(folder_day("file") <= F.lit(days[2]))
    imps = imps.where(folder_day("file") <= F.lit(days[2]))
    for arrived in (early, clicks):
        for next_day in (True, False):
            incremental.build_pending_days(spark, imps, arrived, f"{scratch_dir}/labels", require_next_day=next_day)
    fresh = incremental.labels_for_days(imps, clicks, days[:3])
    early_labels = incremental.labels_for_days(imps, early, days[:3])
    stored = spark.read.parquet(f"{scratch_dir}/labels").select(fresh.columns)
    assert _rows(stored) == _rows(fresh) != _rows(early_labels)


def test_measure_files_are_applied_once(spark, sf_small, scratch_dir):
    lines = read_lines(spark, sf_small, "measure_lines")
    # Made-up second delivery: the same lines again under another file name.
    again = lines.withColumn("file", F.concat(F.col("file"), F.lit(".redelivered")))
    table, log = f"{scratch_dir}/stats", f"{scratch_dir}/applied"
    assert incremental.apply_measure_files(spark, lines, table, log) > 0
    first = _rows(_totals(spark, table))
    assert incremental.apply_measure_files(spark, lines, table, log) == 0
    assert _rows(_totals(spark, table)) == first
    incremental.apply_measure_files(spark, lines.unionByName(again), table, log)
    doubled = {r.key: r["count"] for r in _totals(spark, table).collect()}
    assert all(doubled[row[0]] == 2 * row[1] for row in first)


def test_catalog_loads_append(spark, sf_small, scratch_dir):
    name = define_table(spark, "adloom_catalog_test", "titles_twice", f"{scratch_dir}/titles",
                        database_location=f"{scratch_dir}/db")
    lines = read_lines(spark, sf_small, "title_lines")
    files = [r[0] for r in lines.select("file").distinct().collect()]
    catalog_jobs.append_loads(spark, name, lines, files)
    catalog_jobs.append_loads(spark, name, lines, files[:1])
    expected = lines.count() + lines.where(F.col("file") == files[0]).count()
    assert spark.table(name).count() == expected


def test_catalog_lists_databases(spark, scratch_dir):
    from adloom.sources.catalog import create_database, list_databases

    create_database(spark, "adloom_listed", f"{scratch_dir}/listed.db")
    assert "adloom_listed" in [r[0] for r in list_databases(spark).collect()]


def test_catalog_load_describe_and_drop(spark, sf_small, scratch_dir):
    from adloom.sources.catalog import describe_table

    rows = catalog_jobs.catalog_table_load(spark, sf_small, database="adloom_drop_test", table="titles",
                                           location=f"{scratch_dir}/titles", drop=True)
    assert not spark.catalog.tableExists("adloom_drop_test.titles")
    assert rows.count() == read_lines(spark, sf_small, "title_lines").count()
    catalog_jobs.catalog_table_load(spark, sf_small, database="adloom_drop_test", table="titles2",
                                    location=f"{scratch_dir}/titles2")
    info = {r.col_name: r.data_type for r in describe_table(spark, "`adloom_drop_test`.`titles2`").collect()}
    assert info["Provider"] == "csv" and info["Type"] == "EXTERNAL"
    assert spark.catalog.currentDatabase() == "default"
