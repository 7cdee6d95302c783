"""Plain text input and output: line files, saved ``key<TAB>value`` counts and lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE = StructType([StructField("value", StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob, as column ``line``.

    Lines end at LF, CR or CRLF, as with the usual line readers.
    """
    return spark.read.schema(LINE).text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines with their place in the output: ``pos`` (from 1) and ``line``.

    Part files sort by name in written order. Lines are numbered within each piece of a
    file that a task reads; only one row per piece is needed to add up the places.
    """
    lines = spark.read.schema(LINE).option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    pieces = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "block")) - F.col("n")
    return (lines.join(pieces.select("file", "block", "first", before.alias("before")), ["file", "block"])
            .select((F.col("before") + F.col("at") - F.col("first") + 1).alias("pos"), "line"))


def read_key_values(spark: SparkSession, path: str, key_type: str = "string") -> DataFrame:
    """Read saved ``key<TAB>count`` lines back into typed ``(key, cnt)`` rows.

    A line is split at its first tab only, so a key may not contain a tab but anything
    else is kept. Lines end only at LF here, so a key holding a CR survives the round
    trip. A value that is not a BIGINT fails the job.
    """
    lines = spark.read.schema(LINE).option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "\t", 2)
    value = F.get(parts, 1)
    cnt = value.try_cast("bigint")
    checked = F.when(cnt.isNull(), F.raise_error(F.concat(F.lit("not a key<TAB>count line: "),
                                                          F.col("value")))).otherwise(cnt)
    key = F.get(parts, 0)
    if key_type != "string":
        key = key.cast(key_type)
    return lines.select(key.alias("key"), checked.cast("bigint").alias("cnt"))


def read_list(spark: SparkSession, path: str, item_type: str = "string") -> DataFrame:
    """Read a one-entry-per-line list (stop words, league ids) as column ``item``.

    Entries are used verbatim. A blank line gives an empty string, or NULL once cast to
    a numeric type.
    """
    item = F.col("value")
    if item_type != "string":
        item = F.when(F.btrim(item) == "", F.lit(None)).otherwise(item).cast(item_type)
    return spark.read.schema(LINE).text(path).select(item.alias("item"))


def render_key_value(key: Column | str, value: Column | str | None = None) -> Column:
    """``key<TAB>value`` as text (or the bare key), numbers in plain decimal."""
    key = F.col(key) if isinstance(key, str) else key
    if value is None:
        return key.cast("string")
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(key.cast("string"), F.lit("\t"), value.cast("string"))


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None,
                     mode: str = "errorifexists", order_by: list | None = None) -> None:
    """Write ``key<TAB>value`` lines (or bare keys), with no header or quoting.

    ``mode='errorifexists'`` refuses to touch an existing folder; ``'overwrite'`` replaces
    it. ``order_by`` gives the written order; it becomes one distributed range sort.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(render_key_value(key, value).alias("value")).write.mode(mode).text(path)
