"""Streaming title word count: title rows arrive as files; word counts stay current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.operators.relational import count_by_key
from pagetally.operators.text import title_words
from pagetally.sources.tables import PAGE_TITLES
from pagetally.streaming.links import _run
from pagetally.streaming.sinks import KeyedUpdates

COUNTS_SCHEMA = "word STRING, cnt BIGINT"


def run_title_count(spark: SparkSession, landing: str, root: str, delimiters: str, stopwords: DataFrame,
                    files_per_batch: int = 1, available_now: bool = True):
    """Count kept title words as title files arrive, into ``<root>/word_counts``.

    The stop-word list is a static table joined to the stream; each batch writes the
    words whose counts changed.
    """
    titles = spark.readStream.schema(PAGE_TITLES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    counts = count_by_key(title_words(titles, delimiters, stopwords), "word")
    sink = KeyedUpdates(f"{root}/word_counts", ["word"])
    return _run(counts.writeStream.outputMode("update").foreachBatch(sink.write),
                f"{root}/_checkpoints/word_counts", available_now)


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return KeyedUpdates(f"{root}/word_counts", ["word"]).current(spark, COUNTS_SCHEMA)
