"""Catalog table jobs: define and load the title table, query it, quarantine bad rows, append loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.strings import split_keep_all
from adloom.session import checkpoint_root, work_dir
from adloom.sources.catalog import define_table, describe_table, drop_table, load_lines
from adloom.sources.tables import read_lines

DATABASE = "adloom_catalog"
TABLE = "titles"


def database_location(spark: SparkSession) -> str:
    """Where the catalog database lives when this job creates it: a stable folder below the checkpoint folder."""
    root = checkpoint_root(spark)
    return (root[len("file:"):] if root.startswith("file:") else root).rstrip("/") + "/adloom-catalog.db"


def catalog_table_load(spark: SparkSession, base_dir: str, database: str = DATABASE, table: str = TABLE,
                       location: str | None = None, drop: bool = False) -> DataFrame:
    """Create the database and title table, load every title file into it, describe it and read it back.

    The session's current database is switched to ``database`` for the load
    and restored afterwards. With ``drop`` the table definition is dropped
    after loading; the returned DataFrame was resolved against the table's
    folder, which an external table keeps, so it still reads the loaded rows.
    """
    previous = spark.catalog.currentDatabase()
    name = define_table(spark, database, table, location or work_dir(spark, "titles-table"),
                        database_location=database_location(spark))
    try:
        spark.sql(f"USE `{database}`")
        load_lines(spark, name, read_lines(spark, base_dir, "title_lines"))
        describe_table(spark, name)
        rows = spark.table(name)
        if drop:
            drop_table(spark, name)
        return rows
    finally:
        spark.sql(f"USE `{previous}`")


def profession_year_counts(spark: SparkSession, base_dir: str, database: str = DATABASE,
                           table: str = TABLE) -> DataFrame:
    """Titles per (profession, year), queried with SQL from the loaded title table."""
    catalog_table_load(spark, base_dir, database, table)
    return spark.sql(f"SELECT profession, year, count(*) AS titles FROM `{database}`.`{table}` "
                     "GROUP BY profession, year")


def title_reject_reasons(lines: DataFrame) -> DataFrame:
    """Title lines that do not fit the five-column schema, with the first failed check."""
    fields = split_keep_all("line", ",")
    reason = (F.when(F.size(fields) != 5, "field_count")
              .when(~F.get(fields, 0).rlike(r"^[+-]?[0-9]{1,9}\z"), "bad_year"))
    return lines.select("file", "offset", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_rejects(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine title lines that do not fit the table schema, written as Parquet and read back."""
    target = quarantine_dir or work_dir(spark, "titles-quarantine")
    title_reject_reasons(read_lines(spark, base_dir, "title_lines")).write.parquet(target)
    return spark.read.parquet(target)


def append_loads(spark: SparkSession, name: str, lines: DataFrame, files: list[str]) -> None:
    """Load the given files into the table one load at a time, in the given order; each load appends."""
    for path in files:
        load_lines(spark, name, lines.where(F.col("file") == path))


def catalog_append_load(spark: SparkSession, base_dir: str, database: str = DATABASE,
                        table: str = "titles_appended", location: str | None = None) -> DataFrame:
    """Create the title table empty, then append every title file as its own load, in path order."""
    name = define_table(spark, database, table, location or work_dir(spark, "titles-appended"),
                        database_location=database_location(spark))
    lines = read_lines(spark, base_dir, "title_lines")
    # The file list is metadata (one row per file), not data.
    files = [r["file"] for r in lines.select("file").distinct().orderBy("file").collect()]
    append_loads(spark, name, lines, files)
    return spark.table(name)
