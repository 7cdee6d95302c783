"""The six classic jobs from plain text files to plain text results, each on its own.

Inputs hold one value per line, ended by LF, CR or CRLF: titles, link lines, stop words, league
ids, and one line of delimiter characters. The title jobs and the orphan job refuse an output
folder that exists; the two popularity jobs replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators import graph
from pagetally.operators.relational import count_by_key
from pagetally.operators.text import title_words
from pagetally.plans.reports import league_job, page_jobs, word_jobs
from pagetally.sources.text import read_lines, read_list


def _word_counts(spark: SparkSession, titles: str, stop_words: str, delimiters: str) -> DataFrame:
    rows = read_lines(spark, delimiters).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{delimiters} must hold exactly one line of delimiter characters")
    stops = read_list(spark, stop_words).select(F.col("item").alias("word")).distinct()
    words = title_words(read_lines(spark, titles).withColumnRenamed("line", "title"), rows[0]["line"], stops)
    return count_by_key(words, "word")


def _in_degrees(spark: SparkSession, links: str) -> DataFrame:
    return graph.in_degree(graph.good_lines(read_lines(spark, links)))


def title_count(spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str) -> None:
    """Every kept title word with its count, by word."""
    word_jobs(_word_counts(spark, titles, stop_words, delimiters))[0].write(output)


def top_titles(spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str, n: int = 10) -> None:
    """The ``n`` most frequent words, by count and word."""
    word_jobs(_word_counts(spark, titles, stop_words, delimiters), n)[1].write(output)


def top_title_statistics(spark: SparkSession, titles: str, stop_words: str, delimiters: str, output: str,
                         n: int = 10) -> None:
    """Mean, Sum, Min, Max and Var of the ``n`` largest word counts."""
    word_jobs(_word_counts(spark, titles, stop_words, delimiters), n)[2].write(output)


def orphan_pages(spark: SparkSession, links: str, output: str) -> None:
    """Pages that head a line but that nothing links to, by id."""
    page_jobs(_in_degrees(spark, links))[0].write(output)


def top_popular_links(spark: SparkSession, links: str, output: str, n: int = 10) -> None:
    """The ``n`` most linked-to pages, by count and id."""
    page_jobs(_in_degrees(spark, links), n)[1].write(output)


def popularity_league(spark: SparkSession, links: str, league: str, output: str) -> None:
    """The league's linked members with their ranks, by rank and id as text."""
    members = read_list(spark, league, "bigint").select(F.col("item").alias("page_id")).where("page_id IS NOT NULL")
    league_job(_in_degrees(spark, links), members.distinct()).write(output)
