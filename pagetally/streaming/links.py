"""Streaming link jobs: link lines arrive as files; counts and tables stay current.

Every job reads the landing folder in arrival order and first drops re-delivered copies
by ``line_id`` across all batches (exact: the state store remembers every line id seen;
the recommended session settings keep that state in RocksDB, on local disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.links import GOOD
from pagetally.operators import graph
from pagetally.operators.relational import competition_rank, top_n
from pagetally.sources.tables import LINK_LINES
from pagetally.streaming.sinks import BatchFolders, KeyedUpdates

ROLES_SCHEMA = "page_id BIGINT, cnt BIGINT, heads BIGINT"
CLEAN_SCHEMA = "line_id BIGINT, src BIGINT, dsts ARRAY<BIGINT>, loaded_at TIMESTAMP"
QUARANTINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, reason STRING"
DAILY_SCHEMA = "day DATE, page_id BIGINT, links BIGINT"
LATE_SCHEMA = "line_id BIGINT, src BIGINT, crawled_at TIMESTAMP, loaded_at TIMESTAMP, delay_minutes BIGINT"


def link_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving link-line files, oldest first, with the declared schema."""
    return (spark.readStream.schema(LINK_LINES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def distinct_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The arriving lines, each ``line_id`` once across all batches, with verdicts."""
    unique = link_stream(spark, landing, files_per_batch).dropDuplicates(["line_id"])
    return graph.classify_lines(unique, keep=["line_id", "file_name", "line_no", "crawled_at", "loaded_at"])


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_page_roles(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1,
                   available_now: bool = True):
    """Keep every page's in-degree (``cnt``) and number of good lines it heads (``heads``)
    current in ``<root>/roles``. The counts are Spark's streaming aggregation state;
    each batch writes the pages it changed."""
    lines = distinct_line_stream(spark, landing, files_per_batch)
    good = lines.where(F.col("status") == GOOD)
    roles = (good.select(F.posexplode(F.concat(F.array("src"), F.col("dsts"))).alias("pos", "page_id"))
             .groupBy("page_id")
             .agg(F.count_if(F.col("pos") > 0).cast("bigint").alias("cnt"),
                  F.count_if(F.col("pos") == 0).cast("bigint").alias("heads")))
    sink = KeyedUpdates(f"{root}/roles", ["page_id"])
    builder = roles.writeStream.outputMode("update").foreachBatch(sink.write)
    return _run(builder, f"{root}/_checkpoints/roles", available_now)


def page_roles(spark: SparkSession, root: str) -> DataFrame:
    """The current ``page_id, cnt, heads`` table kept by ``run_page_roles``."""
    return KeyedUpdates(f"{root}/roles", ["page_id"]).current(spark, ROLES_SCHEMA)


def current_in_degree(spark: SparkSession, root: str) -> DataFrame:
    return page_roles(spark, root).select("page_id", "cnt")


def current_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Pages heading a good line that no link points to (a page leaves once linked)."""
    roles = page_roles(spark, root)
    return roles.where((F.col("heads") > 0) & (F.col("cnt") == 0)).select("page_id")


def current_top_links(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return top_n(current_in_degree(spark, root), "cnt", "page_id", n)


def current_league_rank(spark: SparkSession, root: str, members: DataFrame) -> DataFrame:
    """Ranks of the linked members among themselves, from the current in-degree."""
    linked = current_in_degree(spark, root).where(F.col("cnt") > 0)
    counts = linked.join(members.select("page_id").distinct(), on="page_id", how="left_semi")
    return competition_rank(counts, "cnt", "league_rank").select("page_id", "league_rank")


def run_ingest(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1,
               available_now: bool = True):
    """Append each batch's good lines to ``<root>/clean`` and its bad, blank and NULL lines,
    with their raw text and reason, to ``<root>/quarantine``."""
    clean_sink, quarantine_sink = BatchFolders(f"{root}/clean"), BatchFolders(f"{root}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean_sink.write(batch.where(F.col("status") == GOOD).select("line_id", "src", "dsts", "loaded_at"),
                             batch_id)
            quarantine_sink.write(batch.where(F.col("status") != GOOD).select(
                "line_id", "file_name", "line_no", "line", F.col("status").alias("reason")), batch_id)
        finally:
            batch.unpersist()

    lines = distinct_line_stream(spark, landing, files_per_batch)
    return _run(lines.writeStream.foreachBatch(write), f"{root}/_checkpoints/ingest", available_now)


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return BatchFolders(f"{root}/clean").read(spark, CLEAN_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return BatchFolders(f"{root}/quarantine").read(spark, QUARANTINE_SCHEMA).drop("batch_id")


ON_TIME_MICROS = 48 * 3600 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def run_daily_on_time(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1,
                      available_now: bool = True):
    """Links per target page per crawl day from on-time lines (loaded within 48 hours of
    the crawl), kept in ``<root>/daily``; late good lines go to ``<root>/late``.

    The crawl time is the event time with a 48-hour watermark: since lines arrive in
    load order, an on-time line is never behind the watermark, and a day's state is
    dropped (the day is final) once crawls 48 hours past its end have arrived.
    """
    good = distinct_line_stream(spark, landing, files_per_batch).where(F.col("status") == GOOD)
    delay = F.unix_micros("loaded_at") - F.unix_micros("crawled_at")
    on_time = F.col("crawled_at").isNotNull() & (delay <= F.lit(ON_TIME_MICROS))
    daily = (good.where(on_time)
             .withWatermark("crawled_at", "48 hours")
             .select(F.window("crawled_at", "1 day").alias("w"), F.explode("dsts").alias("page_id"))
             .groupBy("w", "page_id").agg(F.count(F.lit(1)).alias("links"))
             .select(utc_day(F.col("w.start")).alias("day"), "page_id", "links"))
    daily_sink = KeyedUpdates(f"{root}/daily", ["day", "page_id"])
    daily_query = _run(daily.writeStream.outputMode("update").foreachBatch(daily_sink.write),
                       f"{root}/_checkpoints/daily", available_now)
    late = (good.where(~on_time)
            .select("line_id", "src", "crawled_at", "loaded_at",
                    F.floor(delay / F.lit(60_000_000)).cast("bigint").alias("delay_minutes")))
    late_sink = BatchFolders(f"{root}/late")
    late_query = _run(late.writeStream.foreachBatch(late_sink.write), f"{root}/_checkpoints/late", available_now)
    return daily_query, late_query


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return KeyedUpdates(f"{root}/daily", ["day", "page_id"]).current(spark, DAILY_SCHEMA)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return BatchFolders(f"{root}/late").read(spark, LATE_SCHEMA).drop("batch_id")
