"""Link-graph operators: from raw link lines to adjacency rows, edges and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.links import GOOD, candidate_ids, line_status


def classify_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse every raw line: ``status`` (good, null, empty, bad_token), and for good lines
    ``src`` and ``dsts`` (targets in line order, repeats kept; empty when there are none).

    Map-side only: no shuffle. ``keep`` columns are carried along.
    """
    keep = list(keep or [])
    good = F.col("status") == GOOD
    return (lines
            .select(*keep, F.col(line_col), line_status(line_col).alias("status"),
                    candidate_ids(line_col).alias("_ids"))
            .select(*keep, line_col, "status",
                    F.when(good, F.get("_ids", 0)).alias("src"),
                    F.when(good, F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0)))).alias("dsts")))


def distinct_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id: re-delivered copies of a line collapse into one.

    Written as a grouping with ``any_value`` rather than ``dropDuplicates``: the two mean
    the same, but Spark recognises two identical ``any_value`` sub-plans as one and
    reuses their shuffle, which it does not do for the ``first`` that ``dropDuplicates``
    becomes. Jobs that use the parsed lines twice (a rank joined back to its counts, a
    report over several results) then parse them once.
    """
    others = [c for c in lines.columns if c != key]
    return lines.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others])


def parse_adjacency(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Good lines only, one row per distinct ``line_id``: ``line_id, src, dsts`` (+ ``keep``).

    Re-delivered copies collapse first, in the one shuffle on ``line_id`` that exact
    deduplication needs; parsing then runs in every shuffle partition, however few
    files or row groups the input has. Good lines are kept by a generator rather than
    a filter: a filter would be pushed below the parsing projection and evaluate the
    line checks twice.
    """
    keep = [c for c in (keep or []) if c != "line_id"]
    unique = distinct_lines(lines.select("line_id", "line", *keep))
    return good_lines(unique, ["line_id"], keep)


def good_lines(lines: DataFrame, first: list[str] | None = None, last: list[str] | None = None) -> DataFrame:
    """The good ones of ``lines`` as ``src, dsts``, between the columns named ``first`` and
    ``last``. Every row counts as a line of its own."""
    first, last = list(first or []), list(last or [])
    row = F.struct(*first, "src", "dsts", *last)
    return classify_lines(lines, keep=[*first, *last]).select(F.inline(F.when(F.col("status") == GOOD, F.array(row))))


def link_edges(adjacency: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per link: ``line_id, pos`` (1-based place among the targets), ``src, dst``.
    Repeats and self-links are kept; lines without targets give no rows."""
    keep = list(keep or [])
    return (adjacency
            .select("line_id", "src", *keep, F.posexplode("dsts").alias("pos", "dst"))
            .select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "src", "dst", *keep))


def in_degree(adjacency: DataFrame) -> DataFrame:
    """In-degree of every page seen, zeros included: ``page_id, cnt``.

    Each line contributes its source with weight 0 and each target with weight 1, so
    one scan and one shuffle cover pages that only ever appear as sources. Ids of good
    lines are never NULL; saying so keeps the plan the same when a later join on
    ``page_id`` lets Spark infer that filter, so every user of the table shares one
    shuffle.
    """
    pages = (adjacency.select(F.posexplode(F.concat(F.array("src"), F.col("dsts"))).alias("pos", "page_id"))
             .where(F.col("page_id").isNotNull()))
    return pages.groupBy("page_id").agg(F.count_if(F.col("pos") > 0).cast("bigint").alias("cnt"))


def page_roles(adjacency: DataFrame) -> DataFrame:
    """Per page seen: ``cnt`` (in-degree) and ``heads`` (good lines it heads), in one pass."""
    pages = adjacency.select(F.posexplode(F.concat(F.array("src"), F.col("dsts"))).alias("pos", "page_id"))
    return pages.groupBy("page_id").agg(F.count_if(F.col("pos") > 0).cast("bigint").alias("cnt"),
                                        F.count_if(F.col("pos") == 0).cast("bigint").alias("heads"))


def out_degree(adjacency: DataFrame) -> DataFrame:
    """Per source page: ``lines`` it heads and ``out_links`` in them."""
    return (adjacency.groupBy(F.col("src").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size("dsts")).cast("bigint").alias("out_links")))


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """The simple directed graph: each distinct ``(src, dst)`` with its number of ``links``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def undirected_simple_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple graph as ordered pairs ``(a, b)``, ``a < b``: self-links dropped,
    direction and repeats collapsed."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())
