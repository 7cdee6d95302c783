"""The link graph after pages with the same title became one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.text import normalize_word
from pagetally.operators.graph import edge_multiplicity
from pagetally.plans import links
from pagetally.plans.titles import folded_sql
from pagetally.session import scratch_path
from pagetally.sources import tables


def same_title_pages(titles: DataFrame) -> DataFrame:
    """``page_id, merged_id`` for each page that shares its title with another one, once case and
    surrounding U+0000..U+0020 are ignored; ``merged_id`` is the smallest id among them. Null and
    blank titles make no copies."""
    keyed = titles.select("page_id", normalize_word("title").alias("_key")).where(F.col("_key") != "")
    groups = keyed.groupBy("_key").agg(F.min("page_id").alias("merged_id"), F.max("page_id").alias("_last"))
    return keyed.join(groups.where(F.col("merged_id") < F.col("_last")), "_key").select("page_id", "merged_id")


def merge_links(edges: DataFrame, merged: DataFrame) -> DataFrame:
    """``src, dst, links`` of the graph in which each page of ``merged(page_id, merged_id)`` is replaced.

    Repeated links are added up before pages are replaced, so a page that is linked from
    everywhere takes one row per source into the joins, and once more after them.
    """
    found = edge_multiplicity(edges)
    for end in "src", "dst":
        names = merged.select(F.col("page_id").alias(end), F.col("merged_id").alias("_merged"))
        found = found.join(names, end, "left").withColumn(end, F.coalesce("_merged", end)).drop("_merged")
    return found.groupBy("src", "dst").agg(F.sum("links").alias("links"))


def merge_duplicate_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The merged link graph, after the pages and what each became are written to
    ``<root>/merged_pages`` (below a fresh folder by default). Links between copies become self-links."""
    path = f"{root or scratch_path(spark, 'merged')}/merged_pages"
    same_title_pages(tables.page_titles(spark, tables_dir)).write.mode("overwrite").parquet(path)
    merged = spark.read.schema("page_id BIGINT, merged_id BIGINT").parquet(path)
    return merge_links(links.edges(spark, tables_dir), merged)


MERGE_DUPLICATE_PAGES_SQL = links.GOOD_LINES_CTE + f""",
keyed AS (SELECT page_id, {folded_sql('title')} AS key FROM page_titles WHERE title IS NOT NULL),
merged AS (SELECT page_id, min(page_id) OVER (PARTITION BY key) AS merged_id FROM keyed WHERE key <> '')
SELECT coalesce(s.merged_id, src) AS src, coalesce(d.merged_id, dst) AS dst, count(*)::BIGINT AS links
FROM edges LEFT JOIN merged s ON src = s.page_id LEFT JOIN merged d ON dst = d.page_id GROUP BY 1, 2"""
