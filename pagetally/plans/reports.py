"""The graded run: the six classic jobs, their written outputs and their reports.

Each job's result renders as text lines (``key<TAB>value``, or the bare id for orphan
pages). A report is the first 100 lines in a fixed report order; its digest is the MD5
of those lines, each followed by LF, and is what two runs are compared by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators.relational import (SUMMARY_STATS, competition_rank, integer_summary,
                                            summary_rows, top_n, zero_count_keys)
from pagetally.operators.report import report_digest, report_head
from pagetally.plans import links, titles
from pagetally.session import scratch_path
from pagetally.sources import tables
from pagetally.sources.text import LINE, render_key_value, write_key_values

JOBS = ["title_count", "top_titles", "top_title_statistics", "orphan_pages",
        "top_popular_links", "popularity_league"]


@dataclass
class JobResult:
    """One job's result with how it renders, how it is written and how it is reported."""
    name: str
    df: DataFrame
    key: str
    value: str | None
    write_order: list[Column]
    report_order: list[tuple[Column, bool]]
    mode: str

    def line(self) -> Column:
        return render_key_value(self.key, self.value)

    def write(self, path: str) -> None:
        """Writes the lines in their order; ``mode`` decides what happens to earlier output."""
        write_key_values(self.df, path, self.key, self.value, mode=self.mode, order_by=self.write_order)


def word_jobs(counts: DataFrame, n: int = 10) -> list[JobResult]:
    """The three title jobs over ``word, cnt``: all counts, the top ``n`` and their statistics."""
    best = top_n(counts, "cnt", "word", n)
    stats = summary_rows(integer_summary(top_n(counts, "cnt", "word", n, ascending_output=False), "cnt"))
    stat_order = F.array_position(F.array(*[F.lit(s) for s in SUMMARY_STATS]), F.col("stat"))
    return [
        JobResult("title_count", counts, "word", "cnt", [F.col("word")],
                  [(F.col("cnt"), True), (F.col("word"), True)], "errorifexists"),
        JobResult("top_titles", best, "word", "cnt", [F.col("cnt"), F.col("word")],
                  [(F.col("cnt"), True), (F.col("word"), True)], "errorifexists"),
        JobResult("top_title_statistics", stats, "stat", "value", [stat_order],
                  [(F.col("stat"), False)], "errorifexists"),
    ]


def page_jobs(degrees: DataFrame, n: int = 10) -> list[JobResult]:
    """Orphan pages and the ``n`` most linked-to pages, over ``page_id, cnt``."""
    return [
        JobResult("orphan_pages", zero_count_keys(degrees, "page_id"), "page_id", None, [F.col("page_id")],
                  [(F.col("page_id"), False)], "errorifexists"),
        JobResult("top_popular_links", top_n(degrees, "cnt", "page_id", n), "page_id", "cnt",
                  [F.col("cnt"), F.col("page_id")],
                  [(F.col("cnt"), True), (_as_text("page_id"), True)], "overwrite"),
    ]


def league_job(degrees: DataFrame, members: DataFrame) -> JobResult:
    """The ranks of the linked members of one league, over ``page_id, cnt``."""
    counts = degrees.where(F.col("cnt") > 0).join(members, on="page_id", how="left_semi")
    ranks = competition_rank(counts, "cnt", "league_rank").select("page_id", "league_rank")
    return JobResult("popularity_league", ranks, "page_id", "league_rank",
                     [F.col("league_rank"), _as_text("page_id")],
                     [(F.col("league_rank"), True), (_as_text("page_id"), True)], "overwrite")


def six_jobs(spark: SparkSession, tables_dir: str, delimiter_set: str = "default",
             stop_list: str = "default", n: int = 10, league_id: int = 1) -> list[JobResult]:
    """The six results, sharing one word count and one in-degree table.

    Spark reuses the shuffle of an identical sub-plan, and the graded run also persists
    the two shared tables, so neither is computed more than once. The league counts are
    read off the in-degree table (members with at least one link) rather than counted
    again from the links, so the link lines are parsed once for all three link jobs.
    """
    counts = titles.title_count(spark, tables_dir, delimiter_set, stop_list)
    degrees = links.in_degrees(spark, tables_dir)
    members = tables.league(spark, tables_dir, league_id)
    return [*word_jobs(counts, n), *page_jobs(degrees, n), league_job(degrees, members)]


def _as_text(col: str) -> Column:
    return F.col(col).cast("string")


def report_heads(jobs: list[JobResult]) -> DataFrame:
    heads = [report_head(job.df, job.line(), job.report_order, job.name) for job in jobs]
    out = heads[0]
    for head in heads[1:]:
        out = out.unionByName(head)
    return out


def report_head_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 report lines of each of the six jobs: ``job, pos, line``."""
    return report_heads(six_jobs(spark, tables_dir))


def report_digest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 of each non-empty job report: ``job, digest``."""
    return report_digest(report_head_all(spark, tables_dir))


def graded_run(spark: SparkSession, tables_dir: str, output_root: str, delimiter_set: str = "default",
               stop_list: str = "default", n: int = 10, league_id: int = 1) -> DataFrame:
    """Run the six jobs with shared parameters and write, under ``output_root``:

    * ``<job>/result``  -- the result lines in the job's written order,
    * ``<job>/report``  -- the first 100 report lines,
    * ``summary``       -- one row per job: ``job, rows, digest`` (Parquet).

    Title-count and top-N outputs refuse an existing folder; the popularity outputs
    replace it. Any failing job fails the run. Returns the summary table, read back.
    """
    jobs = six_jobs(spark, tables_dir, delimiter_set, stop_list, n, league_id)
    shared = [jobs[0].df, links.in_degrees(spark, tables_dir)]
    for df in shared:
        df.persist()
    try:
        for job in jobs:
            job.write(f"{output_root}/{job.name}/result")
        heads = report_heads(jobs)
        heads.write.mode("errorifexists").parquet(f"{output_root}/_report_heads")
    finally:
        for df in shared:
            df.unpersist()
    stored_heads = spark.read.parquet(f"{output_root}/_report_heads")
    for job in jobs:
        (stored_heads.where(F.col("job") == job.name).orderBy("pos").select("line")
         .coalesce(1).write.mode("errorifexists").text(f"{output_root}/{job.name}/report"))
    rows = None
    for job in jobs:
        written = spark.read.schema(LINE).option("lineSep", "\n").text(f"{output_root}/{job.name}/result")
        counted = (written.agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(job.name).alias("job"), "rows"))
        rows = counted if rows is None else rows.unionByName(counted)
    summary = rows.join(report_digest(stored_heads), on="job", how="left").select("job", "rows", "digest")
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{output_root}/summary")
    return spark.read.parquet(f"{output_root}/summary")


def graded_run_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graded run with default parameters, written to a fresh folder under the
    session's checkpoint root."""
    return graded_run(spark, tables_dir, scratch_path(spark, "graded_run"))


# --- Reference SQL (DuckDB) for the default parameters -------------------------------------

def _report_sql() -> str:
    from pagetally.plans.links import GOOD_LINES_CTE
    from pagetally.plans.titles import WORDS_CTE
    return WORDS_CTE.rstrip() + ",\n" + GOOD_LINES_CTE.strip().removeprefix("WITH ") + """,
top_words AS (SELECT word, cnt FROM counts ORDER BY cnt DESC, word DESC LIMIT 10),
tsum AS (SELECT count(*) AS k, sum(cnt) AS s, min(cnt) AS mn, max(cnt) AS mx FROM top_words),
tvar AS (SELECT k, s, mn, mx, s // k AS m,
                (SELECT sum((cnt - s // k)::HUGEINT * (cnt - s // k)) FROM top_words) // k AS v
         FROM tsum WHERE k > 0),
stats AS (SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat, unnest([m, s, mn, mx, v])::BIGINT AS value
          FROM tvar),
top_pages AS (SELECT page_id, cnt FROM indeg ORDER BY cnt DESC, page_id DESC LIMIT 10),
league AS (SELECT page_id, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS league_rank
           FROM member_counts WHERE league_id = 1),
results AS (
  SELECT 'title_count' AS job, word || chr(9) || cnt AS line,
         row_number() OVER (ORDER BY cnt DESC, word DESC) AS pos FROM counts
  UNION ALL SELECT 'top_titles', word || chr(9) || cnt, row_number() OVER (ORDER BY cnt DESC, word DESC) FROM top_words
  UNION ALL SELECT 'top_title_statistics', stat || chr(9) || value, row_number() OVER (ORDER BY stat) FROM stats
  UNION ALL SELECT 'orphan_pages', page_id::VARCHAR, row_number() OVER (ORDER BY page_id) FROM indeg WHERE cnt = 0
  UNION ALL SELECT 'top_popular_links', page_id || chr(9) || cnt,
                   row_number() OVER (ORDER BY cnt DESC, page_id::VARCHAR DESC) FROM top_pages
  UNION ALL SELECT 'popularity_league', page_id || chr(9) || league_rank,
                   row_number() OVER (ORDER BY league_rank DESC, page_id::VARCHAR DESC) FROM league),
heads AS (SELECT job, pos::INTEGER AS pos, line FROM results WHERE pos <= 100),
digests AS (SELECT job, md5(string_agg(line || chr(10), '' ORDER BY pos)) AS digest FROM heads GROUP BY job),
sizes AS (SELECT job, count(*)::BIGINT AS rows FROM results GROUP BY job),
jobs AS (SELECT unnest(['title_count', 'top_titles', 'top_title_statistics', 'orphan_pages',
                        'top_popular_links', 'popularity_league']) AS job)
"""


REPORT_HEAD_SQL = _report_sql() + "SELECT job, pos, line FROM heads"
REPORT_DIGEST_SQL = _report_sql() + "SELECT job, digest FROM digests"
GRADED_RUN_SQL = _report_sql() + (
    "SELECT j.job, coalesce(s.rows, 0)::BIGINT AS rows, d.digest FROM jobs j "
    "LEFT JOIN sizes s ON j.job = s.job LEFT JOIN digests d ON j.job = d.job")
