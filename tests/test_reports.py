"""Reports and their digests against lines worked out by hand."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pagetally.operators.report import report_head
from pagetally.plans import reports

# Words: red twice, sea, river and blue once. Inbound links: page 2 three, pages 3, 9 and 10 one each, 4 and 11 none.
TITLES = [(1, "Red river"), (2, "the_RED_sea"), (3, "blue")]
LINES = ["11: 2 2 3", "4: 10 9", "10: 2", "5: x"]
WANT = {
    "title_count": ["red\t2", "sea\t1", "river\t1", "blue\t1"],
    "top_titles": ["red\t2", "sea\t1", "river\t1", "blue\t1"],
    "top_title_statistics": ["Max\t2", "Mean\t1", "Min\t1", "Sum\t5", "Var\t0"],
    "orphan_pages": ["4", "11"],
    "top_popular_links": ["2\t3", "9\t1", "3\t1", "10\t1", "4\t0", "11\t0"],
    "popularity_league": ["2\t2", "9\t0", "10\t0"],
}


def test_reports_and_digests_of_all_jobs(spark, make_tables):
    folder = make_tables(titles=TITLES, lines=LINES, leagues=[(1, 2), (1, 10), (1, 9), (1, 7), (2, 3)])
    found = {}
    for r in reports.report_head_all(spark, folder).orderBy("job", "pos").collect():
        found.setdefault(r.job, []).append((r.pos, r.line))
    assert found == {job: list(enumerate(lines, 1)) for job, lines in WANT.items()}
    digests = {r.job: r.digest for r in reports.report_digest_all(spark, folder).collect()}
    assert digests == {job: hashlib.md5("".join(f"{x}\n" for x in lines).encode()).hexdigest() for job, lines in WANT.items()}


def test_a_report_ends_after_its_limit(spark):
    head = report_head(spark.range(150).repartition(4), F.col("id").cast("string"), [(F.col("id"), True)], "ids")
    assert [tuple(r) for r in head.orderBy("pos").collect()] == [("ids", i, str(150 - i)) for i in range(1, 101)]
