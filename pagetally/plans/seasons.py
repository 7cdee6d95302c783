"""How the leagues' ranks moved from one crawl day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.operators.iterative import RoundTables
from pagetally.operators.relational import competition_rank
from pagetally.plans import links


def daily_counts(crawls: DataFrame, pages: DataFrame, work: RoundTables) -> DataFrame:
    """``day, page_id, cnt``: the links that each of ``pages(page_id)`` has at the end of each day.

    ``crawls`` has ``src, line_id, crawled_at, dsts``. Days are the UTC dates on which anything was
    crawled. A source page has the links of its latest line until then; a line without a time comes
    before all others. Counts are followed by their changes: a line adds its links on its day and
    takes them back on the day of the source's next line. So a source that nobody crawls for a month
    costs two rows a link, not thirty, and what one window sorts is at most a row a day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("crawled_at") / F.lit(86_400_000_000)).cast("int"))
    last = F.max(F.struct("crawled_at", "line_id", "dsts")).alias("last")
    lines = work.cut(crawls.withColumn("day", day).groupBy("src", "day").agg(last).select("src", "day", "last.dsts"))
    # One row per calendar day.
    days = lines.where("day IS NOT NULL").select("day").distinct().withColumn("at", F.row_number().over(Window.orderBy("day")) - 1)
    days = work.cut(days.coalesce(1))
    total = days.count()
    following = F.lead("at").over(Window.partitionBy("src").orderBy("at", F.col("day").asc_nulls_first()))
    held = (lines.join(F.broadcast(days), "day", "left").withColumn("at", F.coalesce("at", F.lit(0)))
            .withColumn("until", F.coalesce(following, F.lit(total))).where(F.col("at") < F.col("until")))
    linked = held.select("at", "until", F.explode("dsts").alias("page_id")).join(pages, "page_id", "left_semi")
    changes = (linked.select("page_id", F.inline(F.array(F.struct(F.col("at"), F.lit(1).alias("more")),
                                                         F.struct(F.col("until").alias("at"), F.lit(-1).alias("more")))))
               .groupBy("page_id", "at").agg(F.sum("more").alias("more")))
    order = Window.partitionBy("page_id").orderBy("at")
    steps = (changes.withColumn("cnt", F.sum("more").over(order)).withColumn("until", F.coalesce(F.lead("at").over(order), F.lit(total)))
             .where((F.col("cnt") > 0) & (F.col("at") < F.col("until"))))
    return (steps.select("page_id", "cnt", F.explode(F.sequence("at", F.col("until") - 1)).alias("at"))
            .join(F.broadcast(days), "at").select("day", "page_id", "cnt"))


def league_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, league_id, page_id, cnt, league_rank, move`` for each league member that is linked to at
    the end of a crawl day. ``move`` is the change of its rank since the last earlier day on which it
    was linked to, and null on the first."""
    work = RoundTables(spark, "season")
    members = links.league_lists(spark, tables_dir)
    counts = daily_counts(links.adjacency(spark, tables_dir, keep=["crawled_at"]), members.select("page_id").distinct(), work)
    table = work.cut(counts.join(members, "page_id"))
    ranked = competition_rank(table, "cnt", "league_rank", partition_by=["league_id", "day"])
    before = F.lag("league_rank").over(Window.partitionBy("league_id", "page_id").orderBy("day"))
    return ranked.select("day", "league_id", "page_id", "cnt", "league_rank", (F.col("league_rank") - before).alias("move"))


LEAGUE_SEASON_SQL = links.GOOD_LINES_CTE + """,
dated AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(crawled_at) // 86400000000 AS INTEGER) AS day FROM good),
days AS (SELECT DISTINCT day AS today FROM dated WHERE day IS NOT NULL),
held AS (SELECT today, src, dsts FROM days JOIN dated ON day IS NULL OR day <= today
         QUALIFY row_number() OVER (PARTITION BY today, src ORDER BY crawled_at DESC NULLS LAST, line_id DESC) = 1),
links AS (SELECT today, unnest(dsts) AS page_id FROM held),
counts AS (SELECT today AS day, league_id, page_id, count(*)::BIGINT AS cnt FROM links JOIN members USING (page_id) GROUP BY ALL),
ranked AS (SELECT *, (rank() OVER (PARTITION BY day, league_id ORDER BY cnt) - 1)::BIGINT AS league_rank FROM counts)
SELECT *, league_rank - lag(league_rank) OVER (PARTITION BY league_id, page_id ORDER BY day) AS move FROM ranked"""
