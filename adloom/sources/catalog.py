"""A catalog table over comma-delimited title files.

The table is an external CSV data-source table: its folder holds the raw title
lines, and Spark's CSV reader applies the schema at read time, as a delimited
text table does. Loading a file means appending its lines as a text file to
the table folder (what a load statement does), so a load never rewrites
earlier loads. No quoting is recognised; ``\\N`` and empty fields read as NULL,
a malformed year reads as NULL, short rows are padded with NULLs and fields
after the fifth are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

TITLE_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("role", StringType()),
    StructField("p_date", StringType()),
    StructField("profession", StringType()),
    StructField("name", StringType()),
])
# Reader options of the delimited table: comma separator, no quote character,
# \N for NULL, and malformed fields read as NULL rather than failing the row.
DELIMITED_OPTIONS = {"sep": ",", "quote": "", "nullValue": "\\N", "mode": "PERMISSIVE"}


def list_databases(spark: SparkSession) -> DataFrame:
    """The databases of the session catalog."""
    return spark.sql("SHOW DATABASES")


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, optionally at an explicit (shared) location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def define_table(spark: SparkSession, database: str, table: str, location: str,
                 schema: StructType = TITLE_SCHEMA, replace: bool = True, database_location: str | None = None) -> str:
    """Create the external delimited table ``database.table`` over ``location``; returns its name.

    With ``replace`` an existing definition is dropped first; dropping an
    external table removes only its definition, never the files.
    """
    create_database(spark, database, database_location)
    name = f"`{database}`.`{table}`"
    if replace:
        if (spark.catalog.tableExists(f"{database}.{table}")
                and spark.catalog.getTable(f"{database}.{table}").tableType != "EXTERNAL"):
            raise ValueError(f"{name} is not an external table; dropping it would delete its data")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.catalog.createTable(f"{database}.{table}", path=location, source="csv", schema=schema,
                                  **DELIMITED_OPTIONS)
    return name


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table reads its files from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def load_lines(spark: SparkSession, name: str, lines: DataFrame, line: str = "line") -> None:
    """Append raw lines to the table's folder as a new text file and refresh the table.

    The CSV reader skips blank lines, so a blank line is written as a row of
    empty fields, which reads as NULLs.
    """
    blank = "," * (len(TITLE_SCHEMA) - 1)
    text = F.when(F.col(line).rlike(r"^[\x00-\x20]*\z"), blank).otherwise(F.col(line))
    lines.select(text.alias("value")).write.mode("append").text(table_location(spark, name))
    spark.catalog.refreshTable(name.replace("`", ""))


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """The extended description of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table definition (an external table keeps its files)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
