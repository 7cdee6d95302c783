"""The strongest links that still hold a graph together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.operators.iterative import RoundTables, common_roots


def strongest_forest(pairs: DataFrame) -> DataFrame:
    """``page_a, page_b, links`` of a maximum spanning forest of ``pairs``, which has each pair of
    joined pages once.

    Pairs are ordered by ``links``, ``page_a`` and ``page_b``, all descending; a pair belongs to the
    forest unless earlier pairs already join its pages. In each round every group of joined pages,
    at first each page, takes its first pair to another group, and the groups so joined become
    one. At least half of the groups go in a round, so few rounds are needed. A page with very
    many pairs is no burden: tasks pass on only the first pair of each group.
    """
    tables, kept = RoundTables(pairs.sparkSession, "forest"), []
    result = RoundTables(pairs.sparkSession, "strongest")
    pair = F.struct("links", "page_a", "page_b")
    left = tables.cut(pairs.select(pair.alias("pair"), F.col("page_a").alias("a"), F.col("page_b").alias("b")))
    while not left.isEmpty():
        sides = left.select("pair", F.explode(F.array(F.struct(F.col("a").alias("group"), F.col("b").alias("partner")),
                                                      F.struct(F.col("b").alias("group"), F.col("a").alias("partner")))).alias("x"))
        chosen = tables.cut(sides.groupBy("x.group").agg(F.max(F.struct("pair", "x.partner")).alias("best"))
                            .select("group", "best.pair", "best.partner"))
        kept.append(chosen.select("pair.*").distinct())
        roots = common_roots(chosen.select("group", "partner"), tables)
        ends = [roots.select(F.col("group").alias(x), F.col("root").alias(f"_{x}")) for x in "ab"]
        new = tables.cut(left.join(ends[0], "a").join(ends[1], "b").where("_a != _b").select("pair", F.col("_a").alias("a"), F.col("_b").alias("b")))
        tables.drop(left)
        left = new
    found = pairs.select("links", "page_a", "page_b").limit(0)
    for part in kept:
        found = found.unionByName(part)
    forest = result.cut(found.select("page_a", "page_b", "links"))
    tables.clear()
    return forest
