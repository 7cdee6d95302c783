"""Stored tables behind a search of the titles: each word's pages, and suggestions while typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.text import CONTROL_AND_SPACE, normalize_word
from pagetally.operators.iterative import RoundTables
from pagetally.operators.ordering import in_order
from pagetally.operators.prefixes import top_by_prefix
from pagetally.plans import links, titles
from pagetally.session import scratch_path
from pagetally.sources import tables

POSTINGS = "word STRING, page_id BIGINT, inbound BIGINT, _part INT, _row BIGINT"
#: Where a word's pages start in one part of the postings, and how many it has in earlier parts.
STARTS = "word STRING, _part INT, first BIGINT, before BIGINT"


class TitleIndex:
    """An index stored below ``root``.

    The postings lie in order of word and then of position, cut into parts of about equal size, so
    Parquet's statistics let a lookup skip all files and row groups but those of its word. A very
    common word fills several parts. A second, small table says where each word starts in a part;
    a page's position follows from that and its row, so no task ever ranks all pages of a word.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def build(self, words: DataFrame, inbound: DataFrame, parts: int | None = None) -> None:
        """Writes the index of ``words(word, page_id)`` and ``inbound(page_id, cnt)``; repeated rows
        of ``words`` count once, and pages without a count have 0. ``parts`` sets their number."""
        rows = words.select("word", "page_id").distinct().join(inbound, "page_id", "left").select(
            "word", "page_id", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("inbound"))
        by = ["word", F.desc("inbound"), F.desc("page_id")]
        in_order(rows, by, parts).write.parquet(f"{self._root}/postings")
        runs = self._postings().groupBy("word", "_part").agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
        earlier = Window.partitionBy("word").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = runs.select("word", "_part", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
        starts.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{self._root}/starts")

    def _postings(self) -> DataFrame:
        return self._spark.read.schema(POSTINGS).parquet(f"{self._root}/postings")

    def _placed(self, postings: DataFrame, starts: DataFrame) -> DataFrame:
        return postings.join(starts, ["word", "_part"]).select(
            "word", "page_id", "inbound", (F.col("before") + F.col("_row") - F.col("first") + 1).alias("pos"))

    def table(self) -> DataFrame:
        """The whole index: ``word, page_id, inbound, pos``, positions from 1."""
        return self._placed(self._postings(), self._spark.read.schema(STARTS).parquet(f"{self._root}/starts"))

    def lookup(self, word: str) -> DataFrame:
        """One word's pages, read from its part of the index only."""
        same = F.col("word") == word
        return self._placed(self._postings().where(same), self._spark.read.schema(STARTS).parquet(f"{self._root}/starts").where(same))


def title_search_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Builds the index at ``root`` (a fresh folder by default) from the kept title words and every
    page's inbound links, and returns all of it."""
    index = TitleIndex(spark, root or scratch_path(spark, "title_index"))
    index.build(titles.kept_words(spark, tables_dir, keep=["page_id"]), links.page_in_degree(spark, tables_dir))
    return index.table()


class TitleSuggestions:
    """The most linked-to pages for whatever was typed so far, stored below ``root`` in order of
    the typed text, so that a lookup reads only its own part."""

    SCHEMA = "prefix STRING, pos INT, page_id BIGINT, title STRING"

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def build(self, pages: DataFrame, inbound: DataFrame, n: int = 10) -> None:
        """Writes the first ``n`` pages of every beginning of a title that has to be told apart, from
        ``pages(page_id, title)`` and ``inbound(page_id, cnt)``. Titles are compared without case, with
        underscores as spaces. Null and blank titles are left out."""
        keyed = pages.select("page_id", normalize_word(F.translate("title", "_", " ")).alias("key")).where(F.col("key") != "")
        keyed = keyed.join(inbound, "page_id", "left").select("page_id", "key", F.coalesce("cnt", F.lit(0)).alias("inbound"))
        work = RoundTables(self._spark, "suggestions")
        best = top_by_prefix(keyed, "key", ["inbound", "page_id"], n, work.cut)
        (best.join(pages.select("page_id", "title"), "page_id").select("prefix", "pos", "page_id", "title")
         .repartitionByRange("prefix", "pos").sortWithinPartitions("prefix", "pos").write.parquet(self._root))
        work.clear()

    def table(self) -> DataFrame:
        return self._spark.read.schema(self.SCHEMA).parquet(self._root)

    def lookup(self, typed: str) -> DataFrame:
        """``pos, page_id, title`` of the best pages whose titles begin with ``typed``, best first.

        Beginnings that few pages share aren't stored in every length: the longest stored one then
        holds all pages in question.
        """
        typed = typed.replace("_", " ").lstrip(CONTROL_AND_SPACE).lower()
        found = self.table().where(F.col("prefix").isin([typed[:i] for i in range(1, len(typed) + 1)]))
        longest = found.agg(F.max(F.length("prefix"))).first()[0] or 0
        key = normalize_word(F.translate("title", "_", " "))
        return (found.where((F.col("prefix") == typed[:longest]) & key.startswith(typed))
                .select("pos", "page_id", "title").orderBy("pos"))


def title_suggestions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Builds the suggestions at ``root`` (a fresh folder by default) from all titles and every page's
    inbound links, and returns all of them: ``prefix, pos, page_id, title``."""
    found = TitleSuggestions(spark, root or scratch_path(spark, "title_suggestions"))
    found.build(tables.page_titles(spark, tables_dir), links.page_in_degree(spark, tables_dir))
    return found.table()


TITLE_SUGGESTIONS_SQL = links.GOOD_LINES_CTE + f""",
keyed AS (SELECT page_id, title, {titles.folded_sql("replace(title, '_', ' ')")} AS key FROM page_titles WHERE title IS NOT NULL),
begun AS (SELECT page_id, title, n, left(key, n) AS prefix, left(key, n - 1) AS parent
          FROM (SELECT *, unnest(generate_series(1, length(key))) AS n FROM keyed)),
shared AS (SELECT prefix AS parent FROM begun GROUP BY prefix HAVING count(*) > 10)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY coalesce(cnt, 0) DESC, page_id DESC)::INTEGER AS pos, page_id, title
FROM begun LEFT JOIN indeg USING (page_id) WHERE n = 1 OR parent IN (SELECT parent FROM shared) QUALIFY pos <= 10"""

TITLE_SEARCH_INDEX_SQL = links.GOOD_LINES_CTE + "," + titles.WORDS_CTE.strip().removeprefix("WITH") + """,
found AS (SELECT DISTINCT word, page_id FROM kept)
SELECT word, page_id, coalesce(cnt, 0)::BIGINT AS inbound,
       row_number() OVER (PARTITION BY word ORDER BY coalesce(cnt, 0) DESC, page_id DESC) AS pos
FROM found LEFT JOIN indeg USING (page_id)"""
