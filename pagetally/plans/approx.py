"""Sketch-based estimates: distinct counts, quantiles and frequent items at bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators import graph
from pagetally.operators.relational import top_n
from pagetally.plans import links
from pagetally.plans.titles import kept_words

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_words(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                          stop_list: str = "default") -> DataFrame:
    """Estimated number of distinct kept words (HyperLogLog++, 0.5% standard error)."""
    words = kept_words(spark, tables_dir, delimiter_set, stop_list)
    return words.agg(F.approx_count_distinct("word", rsd=0.005).cast("double").alias("distinct_words"))


def approx_distinct_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked page, the number of distinct pages linking to it (exact, which meets any
    error bound).

    Spark's HyperLogLog++ keeps a dense register array per group (about 12 KB at 1%
    error), which outweighs an exact count for the many pages with few referrers, and a
    per-row bound would need a finer sketch still. Distinct ``(dst, src)`` pairs, reduced
    map-side and then counted per target, are exact at the cost of one more shuffle.
    """
    pairs = links.edges(spark, tables_dir).select("dst", "src").distinct()
    return (pairs.groupBy(F.col("dst").alias("page_id"))
            .agg(F.count(F.lit(1)).cast("double").alias("referrers")))


def approx_distinct_link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct (source, target) pairs (HyperLogLog++, 0.5% error)."""
    edges = links.edges(spark, tables_dir)
    return edges.agg(F.approx_count_distinct(F.struct("src", "dst"), rsd=0.005).cast("double")
                     .alias("distinct_edges"))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree at q = 0.5, 0.9, 0.99, 0.999, with rank error at most 1/10000 of the pages."""
    degrees = links.in_degrees(spark, tables_dir)
    values = degrees.agg(F.percentile_approx("cnt", QUANTILES, 10_000).alias("_v"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("cnt"))).alias("_z"))
            .select(F.col("_z.q").cast("double").alias("q"), F.col("_z.cnt").cast("bigint").alias("cnt")))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.001,
                              delimiter_set: str = "default", stop_list: str = "default") -> DataFrame:
    """Words making up at least ``share`` of all kept occurrences, with their counts.

    The counts are exact: one grouped count, partial within each task, costs less than a
    sketch per task and leaves no error.
    """
    words = kept_words(spark, tables_dir, delimiter_set, stop_list).select("word")
    total = words.count()
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") >= F.lit(share * total))
            .select("word", F.col("cnt").cast("double").alias("est_cnt")))


def approx_top_popular_links(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most linked-to pages with their link counts (exact counts, which meet any
    error bound): ``page_id, est_cnt``."""
    degrees = graph.in_degree(links.adjacency(spark, tables_dir))
    best = top_n(degrees.where(F.col("cnt") > 0), "cnt", "page_id", n, ascending_output=False)
    return best.select("page_id", F.col("cnt").cast("double").alias("est_cnt"))
