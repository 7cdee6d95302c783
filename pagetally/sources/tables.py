"""Typed access to the page dump tables (one Parquet dataset per table).

Every reader passes an explicit schema, so no file footer is inferred on the driver and
a column that changes type fails the read instead of silently changing the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

PAGE_TITLES = StructType([
    StructField("page_id", LongType()),
    StructField("title", StringType()),
    StructField("loaded_at", TimestampType()),
])

LINK_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("crawled_at", TimestampType()),
    StructField("loaded_at", TimestampType()),
])

LEAGUE_MEMBERS = StructType([
    StructField("league_id", IntegerType()),
    StructField("page_id", LongType()),
])

STOP_WORDS = StructType([
    StructField("list_name", StringType()),
    StructField("word", StringType()),
])

DELIMITER_SETS = StructType([
    StructField("set_name", StringType()),
    StructField("chars", StringType()),
])

SCHEMAS = {
    "page_titles": PAGE_TITLES,
    "link_lines": LINK_LINES,
    "league_members": LEAGUE_MEMBERS,
    "stop_words": STOP_WORDS,
    "delimiter_sets": DELIMITER_SETS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one dump table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_titles")


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def league_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "league_members")


def stop_words(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """The entries of one stop-word list, verbatim (not trimmed or lower-cased), NULLs dropped.

    Repeated entries are removed so that a join with the list never multiplies rows.
    """
    return (read_table(spark, tables_dir, "stop_words")
            .where((F.col("list_name") == list_name) & F.col("word").isNotNull())
            .select("word").distinct())


def delimiter_chars(spark: SparkSession, tables_dir: str, set_name: str = "default") -> str:
    """The characters of one delimiter set.

    This is a parameter lookup of a single row (``set_name`` is unique); the result is
    compiled into the tokenising regex, so it has to be known when the plan is built.
    """
    rows = (read_table(spark, tables_dir, "delimiter_sets")
            .where(F.col("set_name") == set_name).select("chars").limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"delimiter set {set_name!r} not found exactly once")
    return rows[0]["chars"]


def league(spark: SparkSession, tables_dir: str, league_id: int = 1) -> DataFrame:
    """Distinct non-NULL member ids of one league, as ``page_id``."""
    return (league_members(spark, tables_dir)
            .where((F.col("league_id") == league_id) & F.col("page_id").isNotNull())
            .select("page_id").distinct())
