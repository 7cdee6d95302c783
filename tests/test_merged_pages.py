"""Merged copies of pages, and the leagues' ranks day by day, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pagetally.plans.merged_pages import merge_duplicate_pages
from pagetally.plans.seasons import league_season


def test_copies_become_the_smallest_page(spark, make_tables, tmp_path):
    folder = make_tables(
        titles=[(5, "Rome"), (3, " ROME\r"), (9, "rome"), (4, None), (6, None), (7, " "), (8, ""), (2, "Oslo")],
        lines=["9: 5 5 2", "5: 2 3", "4: 6 7 8 9 77", "2: 2", "bad: 1", (6, "4: 6"), (6, "4: 6")])
    got = {tuple(r) for r in merge_duplicate_pages(spark, folder, str(tmp_path / "out")).collect()}
    assert got == {(3, 3, 3), (3, 2, 2), (4, 6, 2), (4, 7, 1), (4, 8, 1), (4, 3, 1), (4, 77, 1), (2, 2, 1)}
    merged = spark.read.parquet(str(tmp_path / "out" / "merged_pages"))
    assert {tuple(r) for r in merged.collect()} == {(3, 3), (5, 3), (9, 3)}


def line(line_id, text, day, hour=12):
    at = day and dt.datetime(2026, 3, day, hour)
    return line_id, "links/part-0.txt", line_id, text, at, dt.datetime(2026, 4, 1)


def test_ranks_follow_each_days_latest_lines(spark, make_tables):
    folder = make_tables(leagues=[(1, 10), (1, 10), (1, 11), (1, 12), (1, None), (2, 11)], lines=[
        line(1, "1: 10 10 11", 2), line(2, "2: 11", None), line(3, "2: 10", None),    # of two lines without time, the later id
        line(4, "1: 11 11", 4, 1), line(5, "1: 11 12 12 12", 4, 2), line(5, "1: 11 12 12 12", 4, 2),
        line(6, "3: 99", 5), line(7, "1:", 7), line(8, "2: 12", 7), line(9, "x: 12", 8), line(10, "1: 10", 9)])
    day = lambda n: dt.date(2026, 3, n)
    want = {(day(2), 1, 10, 3, 1, None), (day(2), 1, 11, 1, 0, None), (day(2), 2, 11, 1, 0, None),
            (day(7), 1, 12, 1, 0, -2), (day(9), 1, 12, 1, 0, 0), (day(9), 1, 10, 1, 0, 0)}
    for n, moved in (4, True), (5, False):
        want |= {(day(n), 1, 10, 1, 0, -1 if moved else 0), (day(n), 1, 11, 1, 0, 0), (day(n), 2, 11, 1, 0, 0),
                 (day(n), 1, 12, 3, 2, None if moved else 0)}
    found = [tuple(r) for r in league_season(spark, folder).collect()]
    assert len(found) == len(want) and set(found) == want


def test_a_season_needs_a_dated_line(spark, make_tables):
    assert league_season(spark, make_tables(leagues=[(1, 2)], lines=[line(1, "1: 2", None)])).count() == 0
