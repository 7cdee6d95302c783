"""Iterative graph algorithms as DataFrame loops.

Each round is a few joins and aggregations; a loop stops when a round changes nothing,
which one small distributed aggregate tells the driver. Every round's working tables
are written as Parquet tables under the session's checkpoint folder and read back: that
cuts the lineage, so a lost executor recomputes at most one round, plans that refer to
the previous round twice do not grow, and size estimates restart from the real file
sizes instead of compounding from round to round. A round computes what the stopping
test needs (how many values changed, how far a value moved) next to the new values, and
Spark collects those figures while it writes the table (an ``Observation``), so the test
costs neither a join with the previous round nor a job of its own. A round's table is
deleted as soon as a later round has replaced it, so a long run keeps about two rounds
on the shared file system.

``nodes`` has a ``page_id`` column; ``edges`` has ``src, dst`` and, where weights
matter, ``links``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.operators.graph import undirected_simple_edges
from pagetally.operators.mixing import matrix, mix, most_stretched, products, shortest
from pagetally.session import broadcast_rows, scratch_path


class RoundTables:
    """The tables one run of an algorithm writes under the checkpoint folder.

    ``cut`` writes a table and reads it back; ``observe`` does the same and also returns
    aggregates over the written rows, gathered during the write; ``drop`` deletes the
    tables behind the given DataFrames once nothing reads them any more. Only tables
    written by this object are deleted; DataFrames it did not write are ignored.
    """

    def __init__(self, spark: SparkSession, name: str = "round"):
        self._spark = spark
        self._name = name
        self._written: list[tuple[DataFrame, str]] = []

    def cut(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, f"{self._name}-{len(self._written)}")
        df.write.parquet(path)
        out = self._spark.read.parquet(path)
        self._written.append((out, path))
        return out

    def observe(self, df: DataFrame, **figures: Column) -> tuple[DataFrame, Row]:
        watch = Observation()
        out = self.cut(df.observe(watch, *[expr.alias(name) for name, expr in figures.items()]))
        return out, Row(**watch.get)

    def drop(self, *dfs: DataFrame) -> None:
        jvm = getattr(self._spark, "_jvm", None)
        if jvm is None:
            return  # no Hadoop file system handle (Spark Connect): the tables stay
        for df in dfs:
            for i, (out, path) in enumerate(self._written):
                if out is df:
                    jvm_path = jvm.org.apache.hadoop.fs.Path(path)
                    jvm_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
                    del self._written[i]
                    break

    def clear(self) -> None:
        """Deletes all tables written so far that ``drop`` has not deleted."""
        self.drop(*[out for out, _ in self._written])


def unsettled() -> RuntimeError:
    """What a loop raises that reaches its round limit: its values aren't final yet."""
    return RuntimeError("the values still changed when the round limit was reached; allow more rounds")


def _any(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def _count_true(flag: Column) -> Column:
    return F.count(F.when(flag, F.lit(1)))


def dealt(links: DataFrame, *keys: str) -> DataFrame:
    """``links`` kept by the executors, dealt out by ``keys`` once, so that a join by them moves only
    the other side, a row per page instead of a row per link."""
    return links.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).persist()


def neighbours_by_page(edges: DataFrame) -> tuple[DataFrame, int]:
    """The undirected simple graph as pairs ``(src, dst)`` both ways, loops dropped, and their number.
    The executors keep the pairs, dealt out and sorted by ``src`` once."""
    links = edges.select("src", "dst").where("src != dst")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = both.repartition(parts, "src").distinct().sortWithinPartitions("src").persist()
    return kept, kept.count()


def count_neighbours(links: DataFrame, size: int, values: DataFrame, changed: DataFrame | None = None,
                     seen: Row | None = None) -> DataFrame:
    """``page_id, value, n``: how many neighbours of a page have each of the ``values(page_id, value)``.

    ``links`` and ``size`` are those of ``neighbours_by_page``. With ``changed(page_id)``, of which
    ``seen`` tells the number (``changed``) and all their links (``reach``), at least the pages next
    to those are counted. Unless they have few of all links, nearly every page is next to one, and each
    page tells its neighbours, which moves a link at most once. Otherwise only the links of pages
    next to a change are moved. The kept links stay where they are.
    """
    if changed is None or 64 * (seen.reach or 0) >= size:
        told = links.join(values.withColumnRenamed("page_id", "src"), "src").select(F.col("dst").alias("page_id"), "value")
    else:
        small = broadcast_rows(links.sparkSession, 16)
        ids = changed.select(F.col("page_id").alias("src"))
        near = links.join(F.broadcast(ids) if seen.changed <= small else ids, "src", "left_semi").select(F.col("dst").alias("src")).distinct()
        own = links.join(F.broadcast(near) if (seen.reach or 0) <= small else near, "src", "left_semi")
        told = own.join(values.withColumnRenamed("page_id", "dst"), "dst").select(F.col("src").alias("page_id"), "value")
    return told.groupBy("page_id", "value").agg(F.count(F.lit(1)).alias("n"))


# --- Components and distances --------------------------------------------------------------

def min_label_propagation(nodes: DataFrame, adjacency: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Each page's smallest label reachable along ``adjacency`` (``src -> dst``):
    ``page_id, label``. Labels start as the page ids; each round a page takes the
    smallest label offered by its in-neighbours."""
    tables = RoundTables(nodes.sparkSession, "labels")
    return _min_labels(nodes, adjacency, tables, max_rounds).select("page_id", "label")


def _min_labels(nodes: DataFrame, adjacency: DataFrame, tables: RoundTables, max_rounds: int = 1000) -> DataFrame:
    """``min_label_propagation`` as the last table ``tables`` wrote (or ``nodes`` labelled
    by themselves when no round runs)."""
    labels = nodes.select("page_id", F.col("page_id").alias("label"))
    for _ in range(max_rounds):
        offered = (adjacency.join(labels.select(F.col("page_id").alias("src"), "label"), on="src")
                   .groupBy(F.col("dst").alias("page_id")).agg(F.min("label").alias("_offer")))
        new, seen = tables.observe(
            labels.select("page_id", "label").join(offered, on="page_id", how="left")
            .select("page_id", F.least("label", F.coalesce("_offer", "label")).alias("label"),
                    F.col("label").alias("_old")),
            changed=_count_true(F.col("label") != F.col("_old")))
        tables.drop(labels)
        labels = new
        if not seen.changed:
            break
    else:
        raise unsettled()
    return labels


def common_roots(chosen: DataFrame, tables: RoundTables) -> DataFrame:
    """``group, root`` from each group's ``partner``: groups that hang together get one root.

    Every group points to one other, and the only circles are pairs that point to each other; the
    smaller of such a pair is the root. All others then jump along the pointers, twice as far
    in each round, until they stand at a root.
    """
    back = chosen.select(F.col("group").alias("partner"), F.col("partner").alias("_back"))
    own = (F.col("_back") == F.col("group")) & (F.col("group") < F.col("partner"))
    at = tables.cut(chosen.join(back, "partner").select("group", F.when(own, F.col("group")).otherwise(F.col("partner")).alias("root")))
    while True:
        ahead = at.select(F.col("group").alias("root"), F.col("root").alias("_next"))
        new, seen = tables.observe(at.join(ahead, "root").select("group", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("_moved")),
                                   moved=F.count(F.when(F.col("_moved"), 1)))
        tables.drop(at)
        at = new.select("group", "root")
        if not seen.moved:
            return at


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weak components, each named by its smallest page id: ``page_id, component``.

    In each round every group of joined pages, at first each page, takes its smallest neighbour
    for a partner, and the groups so joined become one. Only the links between different groups
    are left for the next round, each once. At least half of the groups go in a round and most
    links in the first, so all rounds together move little more than the first one.
    """
    tables, kept = RoundTables(nodes.sparkSession, "joined"), RoundTables(nodes.sparkSession, "components")
    left, merged = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a != b"), []
    while True:
        sides = left.select(F.explode(F.array(F.struct(F.col("a").alias("group"), F.col("b").alias("partner")),
                                              F.struct(F.col("b").alias("group"), F.col("a").alias("partner")))).alias("x"))
        chosen, seen = tables.observe(sides.groupBy("x.group").agg(F.min("x.partner").alias("partner")), groups=F.count(F.lit(1)))
        if not seen.groups:
            break
        merged.append(common_roots(chosen, tables))
        one, two = (merged[-1].select(F.col("group").alias(x), F.col("root").alias(f"_{x}")) for x in "ab")
        # Most pages on one side fall into few groups, which leaves few rows to move for the other side.
        half = left.join(one, "a").select(F.col("_a").alias("a"), "b").distinct()
        new = tables.cut(half.join(two, "b").where("a != _b")
                         .select(F.least("a", "_b").alias("a"), F.greatest("a", "_b").alias("b")).distinct())
        tables.drop(left, chosen)
        left = new
    roots = nodes.sparkSession.createDataFrame([], "group BIGINT, root BIGINT")
    for earlier in reversed(merged):
        later = roots.select(F.col("group").alias("root"), F.col("root").alias("_last"))
        roots = earlier.join(later, "root", "left").select("group", F.coalesce("_last", "root").alias("root"))
    placed = tables.cut(nodes.select("page_id").join(roots.withColumnRenamed("group", "page_id"), "page_id", "left")
                        .select("page_id", F.coalesce("root", "page_id").alias("root")))
    names = placed.groupBy("root").agg(F.min("page_id").alias("component"))
    result = kept.cut(placed.join(names, "root").select("page_id", "component"))
    tables.clear()
    return result


def reach(starts: DataFrame, edges: DataFrame, tables: RoundTables, by: tuple[str, ...] = (),
          max_rounds: int = 100_000) -> DataFrame:
    """All pages that links lead to from ``starts(page_id)``, with the fewest ``hops`` (0 for the
    starts themselves).

    With ``by``, pages and edges also have those columns, each page with one value of them, and
    only links with the same values as their source are followed: many separate searches in one.

    Each round follows the links of the pages that the last one found and writes only the new
    pages. All rounds are read together; after every 32 they are merged into one table. With edges
    that are ``dealt`` out by ``src`` and ``by``, a round moves no more links than it follows.
    """
    found = [tables.cut(starts.select("page_id", *by, F.lit(0).alias("hops")))]
    for round_no in range(1, max_rounds + 1):
        known = reduce(DataFrame.unionByName, found)
        new, seen = tables.observe(
            found[-1].select(F.col("page_id").alias("src"), *by).join(edges, on=["src", *by])
            .select(F.col("dst").alias("page_id"), *by).distinct()
            .join(known.select("page_id"), on="page_id", how="left_anti")
            .select("page_id", *by, F.lit(round_no).alias("hops")), pages=F.count(F.lit(1)))
        if not seen.pages:
            tables.drop(new)
            return known
        if len(found) == 32:
            whole = tables.cut(known)
            tables.drop(*found)
            found = [whole]
        found.append(new)
    raise unsettled()


def both_ways(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links between different pages and the same links reversed, each ``dealt`` out by ``src``."""
    links = edges.select("src", "dst").where("src != dst")
    return dealt(links, "src"), dealt(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "src")


def hub_component(ways: tuple[DataFrame, DataFrame], tables: RoundTables) -> DataFrame:
    """``page_id`` of the pages that reach the best linked page and are reached from it, itself
    included, following ``ways`` (see ``both_ways``). No rows if no page is linked both from and to others."""
    out, by = (way.groupBy("src").agg(F.count(F.lit(1)).alias(name)) for way, name in zip(ways, ("out", "by")))
    rank = F.struct((F.col("out") * F.col("by")).alias("degree"), (-F.col("src")).alias("least"))
    hub = out.join(by, "src").select("src", rank.alias("rank")).agg(F.max_by("src", "rank").alias("page_id")).where("page_id IS NOT NULL")
    hub = tables.cut(hub)
    ahead, back = (reach(hub, way, tables).select("page_id") for way in ways)
    return tables.cut(ahead.join(back, "page_id"))


def links_without(ways: tuple[DataFrame, DataFrame], pages: DataFrame) -> DataFrame:
    """``src, dst`` of the links of which neither end is in ``pages(page_id)``."""
    return (ways[0].join(pages.select(F.col("page_id").alias("src")), "src", "left_anti")
            .join(pages.select(F.col("page_id").alias("dst")), "dst", "left_anti"))


def bfs_hops(edges: DataFrame, origin: int, max_rounds: int = 100_000,
             tables: RoundTables | None = None) -> DataFrame:
    """Fewest links from ``origin`` to every reachable page: ``page_id, hops``.

    The result is one table of ``tables`` when given, so the caller can delete it after use.
    """
    spark = edges.sparkSession
    work, kept = RoundTables(spark, "hops"), tables or RoundTables(spark, "distances")
    e = edges.select("src", "dst").distinct().persist()
    start = spark.createDataFrame([(origin,)], "page_id BIGINT")
    hops = kept.cut(reach(start, e, work, max_rounds=max_rounds))
    work.clear()
    e.unpersist()
    return hops


# --- Rank propagation ----------------------------------------------------------------------

def weighted_out_edges(edges: DataFrame) -> DataFrame:
    """Edges with ``p = links / W(src)``, the share of the source's links."""
    totals = edges.groupBy("src").agg(F.sum("links").alias("_w"))
    return edges.join(totals, on="src").select("src", "dst", (F.col("links") / F.col("_w")).alias("p"))


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
              max_rounds: int = 1000, origin: int | None = None, floor: float = 1e-8) -> DataFrame:
    """PageRank: ``page_id, rank`` (ranks sum to 1).

    Links are weighted by multiplicity. The rank held by pages without out-links is spread
    evenly over all pages, or, with ``origin``, sent back to the origin together with the
    restart share (personalised PageRank). A round passes all ranks along the links once and
    stops the loop if that moves no rank by more than ``tol`` relative to itself (ranks below
    ``floor`` are compared absolutely); the remaining error is then about ``tol * d / (1 - d)``.

    Pages that only link among themselves come closer by no more than the share ``d`` a round.
    So the next round starts from the mix of the last four results whose moves cancel out best
    (see ``shortest``), which has the same solution and takes about a third of the rounds.
    """
    tables, kept = RoundTables(nodes.sparkSession, "ranks"), RoundTables(nodes.sparkSession, "page-ranks")
    n = nodes.count()
    p_edges = dealt(weighted_out_edges(edges), "src")
    sources = p_edges.select(F.col("src").alias("page_id")).distinct().withColumn("_out", F.lit(True))
    start = F.lit(1.0 / n) if origin is None else F.when(F.col("page_id") == origin, 1.0).otherwise(0.0)

    def dangling_rank(column: str) -> Column:
        return F.sum(F.when(~F.col("_out"), F.col(column)))

    written, seen = tables.observe(nodes.join(sources, on="page_id", how="left")
                                   .select("page_id", F.coalesce("_out", F.lit(False)).alias("_out"), start.alias("r0")),
                                   d0=dangling_rank("r0"))
    # Column r0 is the last round's result and m0 how far it moved, r1 and m1 those of the round before ...
    held, weights = 1, [1.0]
    for round_no in range(max_rounds):
        results = [f"r{i}" for i in range(held)]
        ranks = written.withColumn("_from", mix(results, weights))
        dangling = sum(float(w) * (seen[f"d{i}"] or 0.0) for i, w in enumerate(weights))
        flow = (p_edges.join(ranks.select(F.col("page_id").alias("src"), "_from"), on="src")
                .groupBy(F.col("dst").alias("page_id")).agg(F.sum(F.col("_from") * F.col("p")).alias("_in")))
        if origin is None:
            base = F.lit((1.0 - damping) / n + damping * dangling / n)
        else:
            base = F.when(F.col("page_id") == origin, F.lit(1.0 - damping + damping * dangling)).otherwise(0.0)
        rank = base + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        older = min(held, round_no, 3)  # the start is no result
        held = older + 1
        moves = [f"m{i}" for i in range(held)]
        relative = 1 / F.greatest("r0", F.lit(floor))
        new, seen = tables.observe(
            ranks.join(flow, on="page_id", how="left")
            .select("page_id", "_out", rank.alias("r0"), (rank - F.col("_from")).alias("m0"),
                    *[F.col(f"{c}{i}").alias(f"{c}{i + 1}") for i in range(older) for c in "rm"]),
            moved=F.max(F.abs("m0") * relative), **products(moves, weight=relative),
            **{f"d{i}": dangling_rank(f"r{i}") for i in range(held)})
        tables.drop(written)
        written = new
        if seen["moved"] is None or seen["moved"] <= tol:
            break
        weights = shortest(matrix(seen, held))
    else:
        raise unsettled()
    # Mixing may leave a rank that is almost zero a little below it.
    result = kept.cut(written.select("page_id", F.greatest("r0", F.lit(0.0)).alias("rank")))
    p_edges.unpersist()
    tables.clear()
    return result


def hits(nodes: DataFrame, edges: DataFrame, tol: float = 1e-7, max_rounds: int = 500) -> DataFrame:
    """Hub and authority scores over distinct links: ``page_id, hub, authority``.

    authority(v) = sum of hub(u) over links u -> v and hub(u) = sum of authority(v) over
    links u -> v, each scaled to unit Euclidean length, once both settle.

    Repeating these two sums takes the more rounds the larger the graph. Here each round sums up
    only what the last one left over, and goes on with the best mix of the authorities, that
    rest and the last change (see ``most_stretched``), which leads to the same scores in a few
    rounds. Stops once repeating the sums would move no authority by more than ``tol``.
    """
    tables, kept = RoundTables(nodes.sparkSession, "hits"), RoundTables(nodes.sparkSession, "hubs-and-authorities")
    e = tables.cut(edges.select("src", "dst").distinct())
    by_src, by_dst = dealt(e, "src"), dealt(e, "dst")

    def hubs(authority: DataFrame) -> DataFrame:
        return (by_dst.join(authority.select(F.col("page_id").alias("dst"), "v"), on="dst")
                .groupBy(F.col("src").alias("page_id")).agg(F.sum("v").alias("v")))

    def authorities(hub: DataFrame) -> DataFrame:
        return (by_src.join(hub.select(F.col("page_id").alias("src"), "v"), on="src")
                .groupBy(F.col("dst").alias("page_id")).agg(F.sum("v").alias("v")))

    def summed(scores: DataFrame, column: str, out: str) -> DataFrame:
        """``scores`` with the authorities that follow from those in ``column``."""
        new = authorities(hubs(scores.select("page_id", F.col(column).alias("v"))))
        return scores.join(new, on="page_id", how="left").withColumn(out, F.coalesce("v", F.lit(0.0))).drop("v")

    start = by_dst.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).cast("double").alias("x"))
    start = tables.cut(nodes.select("page_id").join(start, on="page_id", how="left").select("page_id", F.coalesce("x", F.lit(0.0)).alias("x")))
    written, seen = tables.observe(summed(start, "x", "mx"), **products(["x"]), **products(["x"], ["mx"], name="m"))
    length = (seen["p_0_0"] or 1.0) ** 0.5
    stretch = (seen["m_0_0"] or 0.0) / length ** 2
    state = written.select("page_id", (F.col("x") / length).alias("x"), (F.col("mx") / length).alias("mx"),
                           F.lit(0.0).alias("c"), F.lit(0.0).alias("mc"))
    for _ in range(max_rounds):
        rest = state.withColumn("r", F.col("mx") - F.lit(stretch) * F.col("x"))
        parts, images = ["x", "r", "c"], ["mx", "mr", "mc"]
        new, seen = tables.observe(summed(rest, "r", "mr"), rest=F.max(F.abs("r")), **products(parts), **products(parts, images, name="m"))
        tables.drop(written)
        written = new
        if (seen["rest"] or 0.0) <= tol * stretch:
            break
        inner, stretched = matrix(seen, 3), matrix(seen, 3, "m")
        weights = most_stretched(inner, stretched)
        stretch = float(weights @ stretched @ weights)
        state = written.select("page_id", mix(parts, weights).alias("x"), mix(images, weights).alias("mx"),
                               mix(parts[1:], weights[1:]).alias("c"), mix(images[1:], weights[1:]).alias("mc"))
    else:
        raise unsettled()
    # Mixing may leave a score that is zero a little below it.
    hub = tables.cut(hubs(written.select("page_id", F.greatest("x", F.lit(0.0)).alias("v"))))
    scores, seen = kept.observe(
        nodes.select("page_id").join(hub.withColumnRenamed("v", "h"), on="page_id", how="left")
        .join(authorities(hub).withColumnRenamed("v", "a"), on="page_id", how="left")
        .select("page_id", F.coalesce("h", F.lit(0.0)).alias("h"), F.coalesce("a", F.lit(0.0)).alias("a")),
        h=F.sum(F.col("h") * F.col("h")), a=F.sum(F.col("a") * F.col("a")))
    by_src.unpersist()
    by_dst.unpersist()
    tables.clear()
    return scores.select("page_id", *[(F.col(c) / F.lit((seen[c] or 1.0) ** 0.5)).alias(name) for c, name in (("h", "hub"), ("a", "authority"))])


def label_propagation(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Communities by label propagation on the undirected simple graph: ``page_id, community``.

    Every page starts with its own id and wants the label most common among its neighbours
    (ties to the smallest label; pages without neighbours keep theirs). In each round a
    different half of the pages, drawn by a hash of page and round, adopts what it wants:
    if all moved at once, two linked pages would swap labels for ever. Stops when every page
    has the label it wants, so the result is settled.

    Labels are counted per (page, label) pair, so a page with many neighbours is one
    aggregation, never a list. What a page wants depends only on its neighbours' labels, so
    once few pages change only those next to a change are recounted (see ``count_neighbours``).
    """
    tables = RoundTables(nodes.sparkSession, "communities")
    adj, size = neighbours_by_page(edges)
    degree = adj.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("_deg"))
    labels = (nodes.join(degree, on="page_id", how="left")
              .select("page_id", F.col("page_id").alias("community"), F.col("page_id").alias("_want"),
                      F.coalesce("_deg", F.lit(0)).alias("_deg")))
    changed, seen = None, None
    for round_no in range(max_rounds):
        votes = count_neighbours(adj, size, labels.select("page_id", F.col("community").alias("value")), changed, seen)
        best = votes.groupBy("page_id").agg(F.max(F.struct("n", (-F.col("value")).alias("_neg"))).alias("_b"))
        turn = F.pmod(F.xxhash64("page_id", F.lit(round_no)), F.lit(2)) == 0
        moved = F.col("community") != F.col("_old")
        new, seen = tables.observe(labels.select("page_id", F.col("community").alias("_old"), "_want", "_deg")
                                   .join(best, on="page_id", how="left")
                                   .withColumn("_want", F.coalesce(-F.col("_b._neg"), "_want"))
                                   .select("page_id", F.when(turn, F.col("_want")).otherwise(F.col("_old"))
                                           .alias("community"), "_old", "_want", "_deg"),
                                   changed=_count_true(moved), reach=F.sum(F.when(moved, F.col("_deg"))),
                                   unsettled=_count_true(F.col("_want") != F.col("_old")))
        tables.drop(labels)
        labels = new
        changed = labels.where(moved)
        if not seen.unsettled:
            break
    else:
        raise unsettled()
    adj.unpersist()
    return labels.select("page_id", "community")


# --- Cores and triangles -------------------------------------------------------------------

def core_numbers(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Core number of every page in the undirected simple graph: ``page_id, core``.

    Starting from the degrees, each round replaces a page's value by the h-index of its
    neighbours' values (the largest h with at least h neighbours valued h or more),
    capped at its own value; the values only fall and settle at the core numbers. The
    h-index is computed from counts per (page, value), which map-side aggregation
    shrinks before the shuffle, so a page with many neighbours sends at most one row per
    distinct value from each task. Capping the result equals capping every neighbour's
    value first, so the page's own value is needed only in the final join. After the
    first round only pages next to a page that changed can change, so once few pages
    change a round recomputes just those (see ``count_neighbours``).
    """
    tables = RoundTables(nodes.sparkSession, "cores")
    adj, size = neighbours_by_page(edges)
    degree = adj.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("core"))
    core = tables.cut(nodes.join(degree, on="page_id", how="left")
                      .select("page_id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"),
                              F.coalesce("core", F.lit(0)).cast("bigint").alias("_deg")))
    changed, seen = None, None
    for _ in range(max_rounds):
        offers = count_neighbours(adj, size, core.select("page_id", F.col("core").alias("value")), changed, seen)
        at_least = F.sum("n").over(Window.partitionBy("page_id").orderBy(F.col("value").desc())
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        h = (offers.select("page_id", "value", at_least.alias("_ge"))
             .groupBy("page_id").agg(F.max(F.least("value", "_ge")).alias("_h")))
        # Pages not recomputed keep their value; every recomputed page has neighbours.
        value = F.coalesce(F.least(F.col("_h").cast("bigint"), F.col("core")), F.col("core"))
        moved = F.col("core") != F.col("_old")
        new, seen = tables.observe(core.select("page_id", "core", "_deg").join(h, on="page_id", how="left")
                                   .select("page_id", value.alias("core"), F.col("core").alias("_old"), "_deg"),
                                   changed=_count_true(moved), reach=F.sum(F.when(moved, F.col("_deg"))))
        tables.drop(core)
        core = new
        changed = core.where(F.col("core") != F.col("_old"))
        if not seen.changed:
            break
    else:
        raise unsettled()
    adj.unpersist()
    return core.select("page_id", F.col("core").cast("int"))


def later_neighbours(pairs: DataFrame) -> DataFrame:
    """``v, later``: each page's neighbours with more neighbours than itself (or as many and a
    larger id), in that order. ``pairs(a, b)`` has each pair of neighbours once."""
    degree = (pairs.select(F.explode(F.array("a", "b")).alias("page_id")).groupBy("page_id")
              .agg(F.count(F.lit(1)).alias("deg")))
    ends = [degree.select(F.col("page_id").alias(end), F.struct("deg", "page_id").alias(f"_{end}")) for end in ("a", "b")]
    return (pairs.join(ends[0], "a").join(ends[1], "b")
            .select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"))
            .groupBy(F.col("low.page_id").alias("v")).agg(F.sort_array(F.collect_list("high")).alias("_later"))
            .select("v", F.col("_later.page_id").alias("later")))


def triangles_per_page(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles each page belongs to, in the undirected simple graph: ``page_id, triangles``.

    Links are oriented from the lower to the higher (degree, id) end, so every page has at
    most about sqrt(2m) later neighbours and high-degree pages have few. A page u sends each
    later neighbour v the ones after v as one list; those that v has too close a triangle, which
    is so found exactly once, at its lowest page, and credited to its three corners. Lists hold
    only page ids and are never sorted, where a row for each two-step path would take several
    times their size in the shuffle and again on disk.
    """
    tables, kept = RoundTables(nodes.sparkSession, "triangles"), RoundTables(nodes.sparkSession, "corners")
    later = tables.cut(later_neighbours(tables.cut(undirected_simple_edges(edges))))
    asked = (later.select(F.col("v").alias("u"), "later", F.posexplode("later").alias("_at", "v"))
             .where(F.col("_at") + 1 < F.size("later"))
             .select("u", "v", F.slice("later", F.col("_at") + 2, F.size("later")).alias("after")))
    closed = (asked.join(later, "v").select("u", "v", F.array_intersect("after", "later").alias("w"))
              .where(F.size("w") > 0))
    corners = closed.select(F.size("w").alias("n"), F.explode(F.concat(F.array("u", "v"), F.col("w"))).alias("page_id"),
                            "u", "v")
    # The first two corners are in as many triangles as the list has pages, the others in one.
    own = F.when(F.col("page_id").isin(F.col("u"), F.col("v")), F.col("n")).otherwise(1)
    counts = corners.groupBy("page_id").agg(F.sum(own).alias("triangles"))
    result = kept.cut(nodes.join(counts, on="page_id", how="left")
                      .select("page_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
    tables.clear()
    return result


# --- Strongly connected components ---------------------------------------------------------

def strongly_connected_components(nodes: DataFrame, edges: DataFrame, max_phases: int = 10_000) -> DataFrame:
    """Strongly connected components, each named by its smallest page id.

    On most graphs one component holds most of the links, so that of the best linked page is settled
    first, by following the links from there in both directions. Phases repeat on the pages not
    yet assigned: (1) trim pages with no in- or no
    out-link among the remaining ones (each is its own component), repeatedly; (2) give
    every page the smallest id that reaches it (forward min-label propagation); (3) from
    each page whose label is its own id, walk links backwards within the same label: the
    pages reached form that page's component. Every phase settles at least the component
    of the smallest remaining page.
    """
    spark = nodes.sparkSession
    tables, work = RoundTables(spark, "strong"), RoundTables(spark, "hub")
    ways = both_ways(edges)
    core = hub_component(ways, work)
    remaining = tables.cut(nodes.select("page_id").distinct().join(core, "page_id", "left_anti"))
    e = tables.cut(links_without(ways, core).distinct())
    least = core.agg(F.min("page_id")).first()[0]
    done = tables.cut(core.select("page_id", F.lit(least).cast("bigint").alias("component")))
    for way in ways:
        way.unpersist()
    work.clear()

    def within(edges_now: DataFrame, pages: DataFrame) -> DataFrame:
        return (edges_now.join(pages.select(F.col("page_id").alias("src")), on="src", how="left_semi")
                .join(pages.select(F.col("page_id").alias("dst")), on="dst", how="left_semi"))

    for _ in range(max_phases):
        if not _any(remaining):
            break
        # (1) Trimming.
        while True:
            has_in = e.select(F.col("dst").alias("page_id")).distinct()
            has_out = e.select(F.col("src").alias("page_id")).distinct()
            keep = remaining.join(has_in, on="page_id", how="left_semi").join(has_out, on="page_id", how="left_semi")
            trimmed = tables.cut(remaining.join(keep, on="page_id", how="left_anti"))
            if not _any(trimmed):
                tables.drop(trimmed)
                break
            grown = tables.cut(done.unionByName(trimmed.select("page_id", F.col("page_id").alias("component"))))
            kept = tables.cut(keep)
            kept_edges = tables.cut(within(e, kept))
            tables.drop(done, trimmed, remaining, e)
            done, remaining, e = grown, kept, kept_edges
        if not _any(remaining):
            break
        # (2) Forward colouring.
        colour_table = _min_labels(remaining, e, tables)
        colours = colour_table.select("page_id", "label")
        # (3) Backward reach from each colour's root, within the colour.
        same = (e.join(colours.select(F.col("page_id").alias("src"), F.col("label").alias("_cs")), on="src")
                .join(colours.select(F.col("page_id").alias("dst"), F.col("label").alias("_cd")), on="dst")
                .where(F.col("_cs") == F.col("_cd")).select("src", "dst", F.col("_cs").alias("label"))).persist()
        reached = colours.where(F.col("page_id") == F.col("label"))
        frontier = reached
        for _ in range(100_000):
            back = tables.cut(same.join(frontier.select(F.col("page_id").alias("dst"), "label"), on=["dst", "label"])
                              .select(F.col("src").alias("page_id"), "label").distinct()
                              .join(reached, on="page_id", how="left_anti"))
            if not _any(back):
                tables.drop(back, frontier)
                break
            grown = tables.cut(reached.unionByName(back))
            tables.drop(reached, frontier)
            reached, frontier = grown, back
        else:
            raise unsettled()
        settled = reached.select("page_id", F.col("label").alias("component"))
        grown = tables.cut(done.unionByName(settled))
        left = tables.cut(remaining.join(settled, on="page_id", how="left_anti"))
        left_edges = tables.cut(within(e, left))
        same.unpersist()
        tables.drop(done, reached, colour_table, remaining, e)
        done, remaining, e = grown, left, left_edges
    else:
        raise unsettled()
    tables.drop(remaining, e)
    return done
