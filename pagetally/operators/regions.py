"""The bow tie of a directed graph: its core, what leads there, what it leads to, and the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.operators.iterative import RoundTables, both_ways, dealt, hub_component, links_without, reach


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *[c for c in edges.columns if c not in ("src", "dst")])


def _trimmed(pages: DataFrame, links: DataFrame, tables: RoundTables) -> tuple[DataFrame, DataFrame]:
    """Takes out pages without a link from or to another page of their part, which are no cycle's,
    for as long as a round takes out a tenth of the pages."""
    while True:
        ends = links.select(F.explode(F.array(F.struct(F.col("src").alias("page_id"), F.lit(1).alias("end")),
                                              F.struct(F.col("dst").alias("page_id"), F.lit(2).alias("end")))).alias("x")).select("x.*")
        both = ends.groupBy("page_id").agg(F.bit_or("end").alias("ends")).where("ends = 3").select("page_id")
        before = pages.count()
        pages, seen = tables.observe(pages.join(both, "page_id", "left_semi"), pages=F.count(F.lit(1)))
        links = tables.cut(_inside(links.drop("part"), pages))
        if 10 * (before - seen.pages) <= before:
            return pages, links


def _inside(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``src, dst, part`` of the links whose two pages are in the same part."""
    part = [pages.select(F.col("page_id").alias(end), F.col("part").alias(f"_{end}")) for end in ("src", "dst")]
    return links.join(part[0], "src").join(part[1], "dst").where("_src = _dst").select("src", "dst", F.col("_src").alias("part"))


def largest_strong_component(nodes: DataFrame, ways: tuple[DataFrame, DataFrame], tables: RoundTables) -> DataFrame:
    """``page_id`` of the largest set of pages that all reach each other; of equally large ones,
    the set with the smallest page.

    From the best linked page, follow the links forwards and backwards (``ways``, see ``both_ways``):
    pages found both ways are its component. If as many are left, go on with those: from a
    well-linked page of theirs, every other component lies wholly among the pages found only
    forwards, only backwards or not at all. These parts are searched in the same way, all at once, but only those
    that could still hold a larger component. On most graphs the first page is in the core and
    little is left after it, so small components are never settled.
    """
    best = around = hub_component(ways, tables)
    size, least = best.agg(F.count("*"), F.min("page_id")).first()
    if size < 2:
        best = tables.cut(nodes.agg(F.min("page_id").alias("page_id")))
        size, least = 1, best.first()[0]
    pages = tables.cut(nodes.select("page_id", F.lit(0).cast("bigint").alias("part")).join(around, "page_id", "left_anti"))
    if pages.count() < size:
        return best
    links = tables.cut(links_without(ways, around).distinct().withColumn("part", F.lit(0).cast("bigint")))
    while True:
        pages, links = _trimmed(pages, links, tables)
        sizes = pages.groupBy("part").agg(F.count("*").alias("size"), F.min("page_id").alias("least"))
        worth = sizes.where((F.col("size") > size) | ((F.col("size") == size) & (F.col("least") < least))).select("part")
        pages = tables.cut(pages.join(worth, "part", "left_semi").select("page_id", "part"))
        if pages.isEmpty():
            return best
        links = tables.cut(links.join(worth, "part", "left_semi"))
        degrees = (links.groupBy(F.col("src").alias("page_id"), "part").agg(F.count("*").alias("to"))
                   .join(links.groupBy(F.col("dst").alias("page_id")).agg(F.count("*").alias("by")), "page_id", "right"))
        rank = F.struct((F.coalesce("to", F.lit(0)) * F.coalesce("by", F.lit(0))).alias("degree"), -F.col("page_id"))
        pivots = tables.cut(pages.join(degrees.drop("part"), "page_id", "left").groupBy("part").agg(F.max_by("page_id", rank).alias("page_id")))
        parted = [dealt(way, "src", "part") for way in (links, _reversed(links))]
        ahead, back = (reach(pivots, way, tables, by=("part",)).select("page_id", F.lit(True).alias(name))
                       for way, name in zip(parted, ("ahead", "back")))
        split = tables.cut(pages.join(ahead, "page_id", "left").join(back, "page_id", "left").select(
            "page_id", "part", F.coalesce("ahead", F.lit(False)).alias("ahead"), F.coalesce("back", F.lit(False)).alias("back")))
        for way in parted:
            way.unpersist()
        found = (split.where("ahead AND back").groupBy("part").agg(F.count("*").alias("size"), F.min("page_id").alias("least"))
                 .orderBy(F.desc("size"), "least").first())
        if (-found["size"], found["least"]) < (-size, least):
            size, least = found["size"], found["least"]
            best = tables.cut(split.where("ahead AND back").where(F.col("part") == found["part"]).select("page_id"))
        # Should two parts get the same hash, they are searched as one, which is as right.
        pages = tables.cut(split.where("NOT (ahead AND back)").select("page_id", F.xxhash64("part", "ahead", "back").alias("part")))
        links = tables.cut(_inside(links.drop("part"), pages))


def bow_tie(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id, region`` of every page: ``core`` (see ``largest_strong_component``), ``in`` (reaches
    the core), ``out`` (reached from it), ``tendril`` (joined to the core only if links count in
    both directions) or ``apart``. An empty graph gives no rows."""
    spark = nodes.sparkSession
    if nodes.isEmpty():
        return spark.createDataFrame([], "page_id BIGINT, region STRING")
    tables, kept = RoundTables(spark, "bow-tie"), RoundTables(spark, "regions")
    ways = both_ways(edges)
    core = largest_strong_component(nodes, ways, tables)
    known = core.select("page_id", F.lit("core").alias("region"))
    for way, name in zip(ways, ("out", "in")):
        known = known.unionByName(reach(core, way, tables).where("hops > 0").select("page_id", F.lit(name).alias("region")))
    known = tables.cut(known)
    # Only links of the other pages, in either direction, can lead on from here.
    others = tables.cut(nodes.select("page_id").join(known, "page_id", "left_anti")).withColumnRenamed("page_id", "src")
    near = ways[0].join(others, "src", "left_semi").unionByName(ways[1].join(others, "src", "left_semi"))
    near = tables.cut(_reversed(near))
    for way in ways:
        way.unpersist()
    joined = reach(known, near, tables).where("hops > 0").select("page_id", F.lit("tendril").alias("region"))
    regions = kept.cut(nodes.join(known.unionByName(joined), "page_id", "left")
                       .select("page_id", F.coalesce("region", F.lit("apart")).alias("region")))
    tables.clear()
    return regions
