"""Bursts in which a page was crawled again and again, kept up to date as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.links import GOOD
from pagetally.sources.layers import LayeredTable
from pagetally.streaming.links import _run, distinct_line_stream

BURSTS = "page_id BIGINT, first_crawled TIMESTAMP, last_crawled TIMESTAMP, lines BIGINT"
GAP_SECONDS = 30 * 60


def join_bursts(bursts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Bursts of a page that overlap or lie at most ``gap_seconds`` apart become one."""
    earlier = Window.partitionBy("page_id").orderBy("first_crawled", "last_crawled").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("page_id").orderBy("first_crawled", "last_crawled").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.unix_micros("first_crawled") - F.unix_micros(F.max("last_crawled").over(earlier))
    starts = bursts.withColumn("_new", F.coalesce((gap > gap_seconds * 1_000_000).cast("int"), F.lit(1)))
    return (starts.withColumn("_burst", F.sum("_new").over(up_to)).groupBy("page_id", "_burst")
            .agg(F.min("first_crawled").alias("first_crawled"), F.max("last_crawled").alias("last_crawled"), F.sum("lines").alias("lines"))
            .drop("_burst"))


def crawls_by_slot(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The crawls of ``lines(src, crawled_at)`` as small bursts, one per page and slot of
    ``gap_seconds``. Crawls in one slot always belong together, so a page with very many lines is
    down to its number of slots before any task sees all of it."""
    slot = F.floor(F.unix_micros("crawled_at") / (gap_seconds * 1_000_000))
    return (lines.where("crawled_at IS NOT NULL").groupBy(F.col("src").alias("page_id"), slot.alias("_slot"))
            .agg(F.min("crawled_at").alias("first_crawled"), F.max("crawled_at").alias("last_crawled"), F.count("*").alias("lines"))
            .drop("_slot"))


def run_crawl_bursts(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1, available_now: bool = True):
    """Keep every page's bursts current in ``<root>/bursts``: runs of good lines each crawled at
    most 30 minutes after the one before.

    A batch's crawls are joined with the stored bursts of the same pages, so a line may come any
    time late and still extend a burst or join two. Only those pages are written. Lines without a
    crawl time are left out; copies of a line count once, whatever batch they come in.
    """
    table = LayeredTable(f"{root}/bursts", ["page_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = crawls_by_slot(batch).persist()
        try:
            stored = table.current(batch.sparkSession, BURSTS).join(new.select("page_id").distinct(), "page_id", "left_semi")
            table.put(join_bursts(stored.unionByName(new)), f"batch {batch_id}")
        finally:
            new.unpersist()

    lines = distinct_line_stream(spark, landing, files_per_batch).where(F.col("status") == GOOD).select("src", "crawled_at")
    return _run(lines.writeStream.foreachBatch(write), f"{root}/_checkpoints/bursts", available_now)


def crawl_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The current ``page_id, first_crawled, last_crawled, lines`` kept by ``run_crawl_bursts``."""
    return LayeredTable(f"{root}/bursts", ["page_id"]).current(spark, BURSTS)
