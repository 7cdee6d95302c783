"""Link-graph jobs over the raw link dump.

A link line reads ``src: dst dst ...``; colon and space both separate tokens. Rows that
share a ``line_id`` are re-deliveries of one line and count once. A line with any token
that is not a plain non-negative BIGINT is bad and ignored whole; blank and NULL lines
are skipped. Repeated targets and self-links count as links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators import graph
from pagetally.operators.relational import (competition_rank, count_by_key, integer_summary,
                                            summary_rows, top_n, zero_count_keys)
from pagetally.plans.titles import WORDS_CTE, kept_words, summary_sql
from pagetally.sources import tables


def adjacency(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Good lines, one row each: ``line_id, src, dsts`` (+ ``keep`` columns of link_lines)."""
    return graph.parse_adjacency(tables.link_lines(spark, tables_dir), keep=keep)


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.link_edges(adjacency(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.in_degree(adjacency(spark, tables_dir))


# --- The graph as parsed -----------------------------------------------------------------

def parse_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per good line: ``line_id, src, dsts`` (targets in order, repeats kept)."""
    return adjacency(spark, tables_dir)


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link: ``line_id, pos, src, dst``."""
    return edges(spark, tables_dir)


def page_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree of every source and target page: ``page_id, cnt`` (zeros included)."""
    return in_degrees(spark, tables_dir)


def page_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source page: ``page_id, lines, out_links``."""
    return graph.out_degree(adjacency(spark, tables_dir))


# --- The three classic link jobs ---------------------------------------------------------

def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that head a good line but are the target of no link: ``page_id``.

    Sources enter the in-degree with weight 0, so a zero count marks exactly the pages
    seen only as sources (a page linked only by itself has count 1).
    """
    return zero_count_keys(in_degrees(spark, tables_dir), "page_id")


def top_popular_links(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pages with most inbound links, ties to the larger id, zero-count pages
    filling in; ascending ``(cnt, page_id)``."""
    return top_n(in_degrees(spark, tables_dir), "cnt", "page_id", n)


def popularity_league(spark: SparkSession, tables_dir: str, league_id: int = 1) -> DataFrame:
    """Rank the linked members of one league: ``league_rank`` = how many linked members
    have strictly fewer inbound links (zero-based; ties share; gaps follow).

    Links are counted per target before the member list is joined, so a much-linked page
    reaches the shuffle as one partial count per task. When the list is known to be small,
    Spark broadcasts it and drops links to other pages before it counts.
    """
    counts = league_link_counts(spark, tables_dir, league_id)
    return competition_rank(counts, "cnt", "league_rank").select("page_id", "league_rank")


# --- Whole-graph statistics --------------------------------------------------------------

def in_degree_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its in-degree and zero-based competition rank ``in_rank``."""
    ranked = competition_rank(in_degrees(spark, tables_dir), "cnt", "in_rank")
    return ranked.select("page_id", "cnt", "in_rank")


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pages have each in-degree: ``cnt, pages``."""
    return count_by_key(in_degrees(spark, tables_dir), "cnt", out="pages")


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer Mean, Sum, Min, Max, Var of in-degree over all pages, as ``(stat, value)``."""
    return summary_rows(integer_summary(in_degrees(spark, tables_dir), "cnt"))


def distinct_link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``(src, dst)`` with its number of ``links``."""
    return graph.edge_multiplicity(edges(spark, tables_dir))


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages linking to themselves, with how often: ``page_id, self_links``."""
    loops = edges(spark, tables_dir).where(F.col("src") == F.col("dst")).select(F.col("src").alias("page_id"))
    return count_by_key(loops, "page_id", out="self_links")


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages linked to that head no good line: ``page_id, cnt``.

    Heads and links are counted in the same single aggregation as the in-degree, so no
    join between sources and targets is needed.
    """
    roles = graph.page_roles(adjacency(spark, tables_dir))
    return roles.where((F.col("heads") == 0) & (F.col("cnt") > 0)).select("page_id", "cnt")


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets without a page_titles row, with their number of links."""
    targets = count_by_key(edges(spark, tables_dir).select(F.col("dst").alias("page_id")), "page_id")
    titled = tables.page_titles(spark, tables_dir).select("page_id")
    return targets.join(titled, on="page_id", how="left_anti")


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs ``a < b`` linking both ways, with the link count in each direction.

    Each directed pair is keyed by its unordered form, so one aggregation on
    ``(least, greatest)`` sees both directions -- no self-join of the edge table.
    """
    pairs = distinct_link_edges(spark, tables_dir).where(F.col("src") != F.col("dst"))
    forward = F.col("src") < F.col("dst")
    return (pairs.groupBy(F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b"))
            .agg(F.sum(F.when(forward, F.col("links"))).cast("bigint").alias("a_to_b"),
                 F.sum(F.when(~forward, F.col("links"))).cast("bigint").alias("b_to_a"))
            .where(F.col("a_to_b").isNotNull() & F.col("b_to_a").isNotNull()))


def top_out_degree_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sources with most outbound links, ties to the larger id."""
    out = page_out_degree(spark, tables_dir).select("page_id", "out_links")
    return top_n(out, "out_links", "page_id", n)


def recrawled_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages heading two or more good lines, with their first and last crawl times."""
    adj = adjacency(spark, tables_dir, keep=["crawled_at"])
    return (adj.groupBy(F.col("src").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("crawled_at").alias("first_crawled"),
                 F.max("crawled_at").alias("last_crawled"))
            .where(F.col("lines") >= 2))


# --- Titles joined to the graph ----------------------------------------------------------

def top_linked_titles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most linked-to pages with their raw titles (NULL when missing).

    The top ``n`` is taken first and its ids are broadcast to the titles, so only titles
    of those pages are shuffled.
    """
    best = top_n(in_degrees(spark, tables_dir), "cnt", "page_id", n, ascending_output=False)
    titles = tables.page_titles(spark, tables_dir).select("page_id", "title")
    named = titles.join(F.broadcast(best.select("page_id")), on="page_id", how="left_semi")
    return best.join(named, on="page_id", how="left").select("page_id", "cnt", "title")


def orphan_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan pages with their raw titles (NULL when missing)."""
    titles = tables.page_titles(spark, tables_dir).select("page_id", "title")
    return orphan_pages(spark, tables_dir).join(titles, on="page_id", how="left")


def title_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How titles and graph cover each other: graph_pages, titled, untitled, unlinked_titles.

    One full outer join of the graph's pages with the title rows, then one aggregate.
    """
    pages = in_degrees(spark, tables_dir).select("page_id", F.lit(True).alias("_in_graph"))
    titles = tables.page_titles(spark, tables_dir).select(
        "page_id", F.lit(True).alias("_has_row"), F.col("title").isNotNull().alias("_titled"))
    both = pages.join(titles, on="page_id", how="full_outer")
    in_graph = F.col("_in_graph").isNotNull()
    summary = both.agg(
        F.count_if(in_graph).alias("graph_pages"),
        F.count_if(in_graph & F.coalesce("_titled", F.lit(False))).alias("titled"),
        F.count_if(in_graph & ~F.coalesce("_titled", F.lit(False))).alias("untitled"),
        F.count_if(~in_graph & F.col("_has_row").isNotNull()).alias("unlinked_titles"))
    return summary.select(F.expr(
        "stack(4, 'graph_pages', graph_pages, 'titled', titled, 'untitled', untitled, "
        "'unlinked_titles', unlinked_titles) as (measure, value)")).select(
        "measure", F.col("value").cast("bigint"))


def link_weighted_word_count(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
                             stop_list: str = "default") -> DataFrame:
    """Per kept title word, the summed in-degree of the distinct pages whose title has it."""
    page_words = kept_words(spark, tables_dir, delimiter_set, stop_list, keep=["page_id"]).distinct()
    inlinks = in_degrees(spark, tables_dir)
    joined = page_words.join(inlinks, on="page_id", how="left")
    return joined.groupBy("word").agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("inbound"))


# --- Leagues -----------------------------------------------------------------------------

def league_links(spark: SparkSession, tables_dir: str, league_id: int = 1) -> DataFrame:
    """Every link pointing at a member of the league: ``line_id, pos, src, dst``."""
    members = tables.league(spark, tables_dir, league_id).select(F.col("page_id").alias("dst"))
    return edges(spark, tables_dir).join(members, on="dst", how="left_semi").select("line_id", "pos", "src", "dst")


def league_link_counts(spark: SparkSession, tables_dir: str, league_id: int = 1) -> DataFrame:
    """Inbound link counts of the league members that have any: ``page_id, cnt``."""
    members = tables.league(spark, tables_dir, league_id).select("page_id")
    return _target_counts(spark, tables_dir).join(members, on="page_id", how="left_semi")


def _target_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound link counts of all pages that have any: ``page_id, cnt``."""
    return count_by_key(edges(spark, tables_dir).select(F.col("dst").alias("page_id")), "page_id")


def league_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(league_id, page_id)`` of every league, blank lines dropped."""
    return (tables.league_members(spark, tables_dir).where(F.col("page_id").isNotNull())
            .select("league_id", "page_id").distinct())


def league_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity ranks within every league at once: ``league_id, page_id, cnt, league_rank``.

    Link targets are counted once for all leagues, then joined to the membership table;
    the rank is partitioned by league.
    """
    members = league_lists(spark, tables_dir)
    per_league = members.join(_target_counts(spark, tables_dir), on="page_id", how="inner")
    ranked = competition_rank(per_league, "cnt", "league_rank", partition_by=["league_id"])
    return ranked.select("league_id", "page_id", "cnt", "league_rank")


def league_unlinked_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members no link points to (left out of the ranking), and whether they have a title row.

    Repeated link targets collapse within each task before the anti join's shuffle.
    """
    members = league_lists(spark, tables_dir)
    linked = edges(spark, tables_dir).select(F.col("dst").alias("page_id")).distinct()
    unlinked = members.join(linked, on="page_id", how="left_anti")
    titled = tables.page_titles(spark, tables_dir).select("page_id", F.lit(True).alias("_t"))
    return (unlinked.join(titled, on="page_id", how="left")
            .select("league_id", "page_id", F.coalesce("_t", F.lit(False)).alias("titled")))


# --- Reference SQL (DuckDB) for the default parameters -------------------------------------
# Used by the tests to check the jobs; the views carry the table names.

GOOD_LINES_CTE = """
WITH uniq AS (SELECT * FROM link_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
ltok AS (
  SELECT *, list_filter(list_transform(regexp_extract_all(line, '[^: ]+'),
                        lambda t: regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                        lambda t: t <> '') AS toks
  FROM uniq),
judged AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN len(toks) = 0 THEN 'empty'
                 WHEN list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[0-9]+')
                                    AND try_cast(t AS BIGINT) IS NOT NULL)) THEN 'good'
                 ELSE 'bad_token' END AS status
  FROM ltok),
good AS (
  SELECT line_id, toks[1]::BIGINT AS src, list_transform(toks[2:], lambda t: t::BIGINT) AS dsts,
         file_name, line_no, crawled_at, loaded_at
  FROM judged WHERE status = 'good'),
edges AS (SELECT line_id, generate_subscripts(dsts, 1)::INTEGER AS pos, src, unnest(dsts) AS dst FROM good),
roles AS (SELECT src AS page_id, 0 AS w FROM good UNION ALL SELECT dst, 1 FROM edges),
indeg AS (SELECT page_id, sum(w)::BIGINT AS cnt, count(*) FILTER (WHERE w = 0) AS heads FROM roles GROUP BY page_id),
members AS (SELECT DISTINCT league_id, page_id FROM league_members WHERE page_id IS NOT NULL),
member_counts AS (
  SELECT m.league_id, e.dst AS page_id, count(*)::BIGINT AS cnt
  FROM edges e JOIN members m ON e.dst = m.page_id GROUP BY m.league_id, e.dst)
"""

PARSE_LINK_LINES_SQL = GOOD_LINES_CTE + "SELECT line_id, src, dsts FROM good"
LINK_EDGES_SQL = GOOD_LINES_CTE + "SELECT line_id, pos, src, dst FROM edges"
PAGE_IN_DEGREE_SQL = GOOD_LINES_CTE + "SELECT page_id, cnt FROM indeg"
PAGE_OUT_DEGREE_SQL = GOOD_LINES_CTE + (
    "SELECT src AS page_id, count(*)::BIGINT AS lines, sum(len(dsts))::BIGINT AS out_links FROM good GROUP BY src")
ORPHAN_PAGES_SQL = GOOD_LINES_CTE + "SELECT page_id FROM indeg WHERE cnt = 0"
TOP_POPULAR_LINKS_SQL = GOOD_LINES_CTE + "SELECT page_id, cnt FROM indeg ORDER BY cnt DESC, page_id DESC LIMIT 10"
POPULARITY_LEAGUE_SQL = GOOD_LINES_CTE + (
    "SELECT page_id, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS league_rank FROM member_counts WHERE league_id = 1")
IN_DEGREE_RANK_SQL = GOOD_LINES_CTE + (
    "SELECT page_id, cnt, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS in_rank FROM indeg")
IN_DEGREE_HISTOGRAM_SQL = GOOD_LINES_CTE + "SELECT cnt, count(*)::BIGINT AS pages FROM indeg GROUP BY cnt"
DISTINCT_LINK_EDGES_SQL = GOOD_LINES_CTE + "SELECT src, dst, count(*)::BIGINT AS links FROM edges GROUP BY src, dst"
SELF_LINKS_SQL = GOOD_LINES_CTE + (
    "SELECT src AS page_id, count(*)::BIGINT AS self_links FROM edges WHERE src = dst GROUP BY src")
DANGLING_PAGES_SQL = GOOD_LINES_CTE + "SELECT page_id, cnt FROM indeg WHERE heads = 0 AND cnt > 0"
BROKEN_LINKS_SQL = GOOD_LINES_CTE + (
    "SELECT dst AS page_id, count(*)::BIGINT AS cnt FROM edges "
    "WHERE dst NOT IN (SELECT page_id FROM page_titles) GROUP BY dst")
RECIPROCAL_LINKS_SQL = GOOD_LINES_CTE + """,
pairs AS (SELECT src, dst, count(*)::BIGINT AS links FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS page_a, f.dst AS page_b, f.links AS a_to_b, b.links AS b_to_a
FROM pairs f JOIN pairs b ON f.src = b.dst AND f.dst = b.src WHERE f.src < f.dst"""
TOP_OUT_DEGREE_PAGES_SQL = GOOD_LINES_CTE + (
    "SELECT src AS page_id, sum(len(dsts))::BIGINT AS out_links FROM good GROUP BY src "
    "ORDER BY out_links DESC, page_id DESC LIMIT 10")
RECRAWLED_SOURCES_SQL = GOOD_LINES_CTE + (
    "SELECT src AS page_id, count(*)::BIGINT AS lines, min(crawled_at) AS first_crawled, "
    "max(crawled_at) AS last_crawled FROM good GROUP BY src HAVING count(*) >= 2")
TOP_LINKED_TITLES_SQL = GOOD_LINES_CTE + """,
best AS (SELECT page_id, cnt FROM indeg ORDER BY cnt DESC, page_id DESC LIMIT 10)
SELECT b.page_id, b.cnt, t.title FROM best b LEFT JOIN page_titles t ON b.page_id = t.page_id"""
ORPHAN_TITLES_SQL = GOOD_LINES_CTE + (
    "SELECT i.page_id, t.title FROM indeg i LEFT JOIN page_titles t ON i.page_id = t.page_id WHERE i.cnt = 0")
TITLE_COVERAGE_SQL = GOOD_LINES_CTE + """
SELECT 'graph_pages' AS measure, count(*)::BIGINT AS value FROM indeg
UNION ALL SELECT 'titled', count(*) FROM indeg WHERE page_id IN (SELECT page_id FROM page_titles WHERE title IS NOT NULL)
UNION ALL SELECT 'untitled', count(*) FROM indeg WHERE page_id NOT IN (SELECT page_id FROM page_titles WHERE title IS NOT NULL)
UNION ALL SELECT 'unlinked_titles', count(*) FROM page_titles WHERE page_id NOT IN (SELECT page_id FROM indeg)"""
LEAGUE_LINKS_SQL = GOOD_LINES_CTE + (
    "SELECT line_id, pos, src, dst FROM edges WHERE dst IN (SELECT page_id FROM members WHERE league_id = 1)")
LEAGUE_LINK_COUNTS_SQL = GOOD_LINES_CTE + "SELECT page_id, cnt FROM member_counts WHERE league_id = 1"
LEAGUE_LISTS_SQL = GOOD_LINES_CTE + "SELECT league_id, page_id FROM members"
LEAGUE_REPORT_SQL = GOOD_LINES_CTE + (
    "SELECT league_id, page_id, cnt, (rank() OVER (PARTITION BY league_id ORDER BY cnt) - 1)::BIGINT AS league_rank "
    "FROM member_counts")
LEAGUE_UNLINKED_MEMBERS_SQL = GOOD_LINES_CTE + (
    "SELECT league_id, page_id, page_id IN (SELECT page_id FROM page_titles) AS titled FROM members "
    "WHERE page_id NOT IN (SELECT dst FROM edges)")
LINK_GRAPH_SUMMARY_SQL = summary_sql(GOOD_LINES_CTE, "SELECT cnt AS c FROM indeg")
LINK_WEIGHTED_WORD_COUNT_SQL = WORDS_CTE.rstrip() + ",\n" + GOOD_LINES_CTE.strip().removeprefix("WITH ") + """,
page_words AS (SELECT DISTINCT page_id, word FROM kept)
SELECT w.word, coalesce(sum(i.cnt), 0)::BIGINT AS inbound
FROM page_words w LEFT JOIN indeg i ON w.page_id = i.page_id GROUP BY w.word"""
