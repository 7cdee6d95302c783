"""Estimates against exact answers computed by the exact jobs."""

from __future__ import annotations

import pytest

from pagetally.plans import approx, links, titles


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_words_within_two_percent(spark, tables_dir):
    exact = titles.title_count(spark, tables_dir).count()
    est = approx.approx_distinct_words(spark, tables_dir).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_edges_within_two_percent(spark, tables_dir):
    exact = links.distinct_link_edges(spark, tables_dir).count()
    est = approx.approx_distinct_link_edges(spark, tables_dir).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_referrers_within_five_percent_for_every_page(spark, tables_dir):
    edges = links.edges(spark, tables_dir)
    exact = {r[0]: r[1] for r in edges.select("dst", "src").distinct().groupBy("dst").count().collect()}
    est = dict(tuple(r) for r in approx.approx_distinct_referrers(spark, tables_dir).collect())
    assert set(est) == set(exact)
    assert all(abs(est[p] - n) <= 0.05 * n for p, n in exact.items())


def test_heavy_hitters_are_complete_and_exact(spark, tables_dir):
    counts = dict(tuple(r) for r in titles.title_count(spark, tables_dir).collect())
    total = sum(counts.values())
    got = dict(tuple(r) for r in approx.approx_heavy_hitter_words(spark, tables_dir).collect())
    must = {w for w, c in counts.items() if c >= 0.001 * total}
    assert must <= set(got)
    assert all(counts[w] >= 0.0009 * total and got[w] == counts[w] for w in got)


def test_quantiles_within_rank_error(spark, tables_dir):
    values = sorted(r[0] for r in links.page_in_degree(spark, tables_dir).select("cnt").collect())
    n = len(values)
    for q, cnt in approx.approx_in_degree_quantiles(spark, tables_dir).collect():
        ranks = [i for i, v in enumerate(values, start=1) if v == cnt]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_top_links_bounds(spark, tables_dir):
    degrees = dict(tuple(r) for r in links.page_in_degree(spark, tables_dir).collect())
    total = sum(degrees.values())
    got = dict(tuple(r) for r in approx.approx_top_popular_links(spark, tables_dir, n=10).collect())
    c_n = sorted(degrees.values(), reverse=True)[9]
    assert len(got) == 10
    assert all(degrees[p] >= c_n - 0.0001 * total and abs(est - degrees[p]) <= 0.0001 * total
               for p, est in got.items())
    assert all(p in got for p, c in degrees.items() if c > c_n + 0.0001 * total)
