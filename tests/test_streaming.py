"""Streaming jobs: results equal the batch jobs, across stops, restarts and copies."""

from __future__ import annotations

import datetime as dt


from pagetally.operators import graph
from pagetally.sources.tables import LINK_LINES, PAGE_TITLES
from pagetally.streaming import bursts
from pagetally.streaming import links as slinks
from pagetally.streaming import titles as stitles

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up deliveries: line 2 is delivered again in the third file, line 5 is bad and
# line 6 is late (loaded three days after its crawl).
DELIVERIES = [
    [(1, "1: 2 3 3", 0, 1), (2, "2: 3", 0, 2)],
    [(3, "4: 4", 1, 25), (4, "5:", 1, 26), (5, "6: x", 1, 27)],
    [(2, "2: 3", 0, 2), (6, "7: 1 2", 2, 72 + 50), (7, "1: 9", 30, 31)],
]


def _rows(batch):
    return [(line_id, "links/f.txt", line_id, line, T0 + dt.timedelta(hours=c), T0 + dt.timedelta(hours=l))
            for line_id, line, c, l in batch]


def _land(spark, landing, i):
    spark.createDataFrame(_rows(DELIVERIES[i]), LINK_LINES).coalesce(1).write.parquet(f"{landing}/{i:04d}")


def test_in_degree_survives_a_restart_and_ignores_copies(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    slinks.run_page_roles(spark, landing + "/*", root)
    first = dict(tuple(r) for r in slinks.current_in_degree(spark, root).collect())
    assert first == {1: 0, 2: 1, 3: 3, 4: 1, 5: 0}
    _land(spark, landing, 2)
    slinks.run_page_roles(spark, landing + "/*", root)  # restart from the checkpoint
    got = sorted(tuple(r) for r in slinks.current_in_degree(spark, root).collect())
    everything = spark.createDataFrame([r for b in DELIVERIES for r in _rows(b)], LINK_LINES)
    want = sorted(tuple(r) for r in graph.in_degree(graph.parse_adjacency(everything)).collect())
    assert got == want
    assert sorted(r[0] for r in slinks.current_orphans(spark, root).collect()) == [5, 7]


def test_ingest_and_daily_counts(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for i in range(3):
        _land(spark, landing, i)
    slinks.run_ingest(spark, landing + "/*", root, files_per_batch=1)
    assert sorted(r.line_id for r in slinks.clean_lines(spark, root).collect()) == [1, 2, 3, 4, 6, 7]
    assert [(r.line_id, r.reason) for r in slinks.quarantined_lines(spark, root).collect()] == [(5, "bad_token")]
    slinks.run_daily_on_time(spark, landing + "/*", root, files_per_batch=1)
    daily = sorted(tuple(r) for r in slinks.daily_counts(spark, root).collect())
    day1, day2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert daily == [(day1, 2, 1), (day1, 3, 3), (day1, 4, 1), (day2, 9, 1)]
    assert [r.line_id for r in slinks.late_lines(spark, root).collect()] == [6]


def test_streaming_title_count(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    rows = [[(1, "The_Red_Fox", T0)], [(2, "red_river", T0)], [(3, None, T0), (4, "Fox", T0)]]
    for i, batch in enumerate(rows):
        spark.createDataFrame(batch, PAGE_TITLES).coalesce(1).write.parquet(f"{landing}/{i:04d}")
    stops = spark.createDataFrame([("the",)], "word STRING")
    stitles.run_title_count(spark, landing + "/*", root, "_", stops)
    got = sorted(tuple(r) for r in stitles.word_counts(spark, root).collect())
    assert got == [("fox", 2), ("red", 2), ("river", 1)]


def test_late_lines_extend_and_join_bursts(spark, tmp_path):
    landing, root, lines = str(tmp_path / "landing"), str(tmp_path / "state"), {}
    # Made-up minutes of crawls: a late line at minute 55 joins two bursts of page 1; line 4 comes twice.
    batches = [[(1, 1, 0), (2, 1, 30), (3, 1, 80), (4, 2, 10)], [(5, 1, 200), (4, 2, 10), (6, 2, None)], [(7, 1, 55), (8, 1, 231), (9, 3, 5)]]
    for i, batch in enumerate(batches):
        rows = [(n, "f", n, f"{page}: 9", None if m is None else T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(days=1 + i)) for n, page, m in batch]
        spark.createDataFrame(rows, LINK_LINES).coalesce(1).write.parquet(f"{landing}/{i:04d}")
        bursts.run_crawl_bursts(spark, landing + "/*", root)
        lines |= {n: (page, m) for n, page, m in batch if m is not None}
        want, last = [], None
        for page, m in sorted(lines.values()):
            if last and last[0] == page and m - last[2] <= 30:
                last[2:] = [m, last[3] + 1]
            else:
                want.append(last := [page, m, m, 1])
        found = [[r.page_id, *((t - T0).total_seconds() / 60 for t in (r.first_crawled, r.last_crawled)), r.lines]
                 for r in bursts.crawl_bursts(spark, root).collect()]
        assert sorted(found) == want
