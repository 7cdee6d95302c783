"""Bow-tie regions and degrees of separation against brute force on made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from pagetally.operators import iterative, regions
from pagetally.operators.regions import bow_tie


def hops_from(starts, edges):
    out, seen = defaultdict(set), dict.fromkeys(starts, 0)
    for a, b in edges:
        out[a].add(b)
    queue = deque(starts)
    while queue:
        page = queue.popleft()
        for other in out[page] - seen.keys():
            seen[other] = seen[page] + 1
            queue.append(other)
    return seen


def plain_bow_tie(nodes, edges):
    back = [(b, a) for a, b in edges]
    sets = {n: frozenset(hops_from([n], edges).keys() & hops_from([n], back).keys()) for n in nodes}
    core = min(set(sets.values()), key=lambda s: (-len(s), min(s)))
    ahead, behind, joined = (hops_from(core, e).keys() for e in (edges, back, edges + back))
    return {n: "core" if n in core else "in" if n in behind else "out" if n in ahead else "tendril" if n in joined else "apart"
            for n in nodes}


def ring(*pages):
    return list(zip(pages, pages[1:] + pages[:1]))


def sparse(seed, pages, links):
    pick = random.Random(seed)
    return [(pick.randrange(pages), min(pick.randrange(pages), pick.randrange(pages))) for _ in range(links)]


GRAPHS = {
    "random": sparse(3, 60, 120),
    # A hub in a small component draws the first search; two larger ones are equally large.
    "equal cores": ring(1, 2, 3) + [(1, n) for n in range(20, 30)] + [(n, 1) for n in range(30, 40)]
    + ring(54, 51, 52, 53, 55) + ring(41, 45, 44, 43, 42) + [(3, 54), (54, 60), (61, 60), (70, 71)],
    "no cycle": [(5, 4), (4, 3), (9, 3), (8, 7), (2, 2)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_regions_equal_brute_force(spark, name):
    edges = GRAPHS[name] + GRAPHS[name][:5]
    nodes = {n for e in edges for n in e} | {1000}
    found = bow_tie(spark.createDataFrame([(n,) for n in nodes], "page_id long"), spark.createDataFrame(edges, "src long, dst long"))
    assert dict(map(tuple, found.collect())) == plain_bow_tie(nodes, edges)


def test_links_of_the_core_are_never_written_again(spark, monkeypatch):
    """Nine pages that all link to each other hold most links; only those of the pages around them are left to work on."""
    links, cut = [], iterative.RoundTables.cut

    def watched(self, df):
        out = cut(self, df)
        links.append(out.count() if {"src", "dst"} <= set(out.columns) else 0)
        return out

    monkeypatch.setattr(iterative.RoundTables, "cut", watched)
    pairs = [(a, b) for a in range(11, 20) for b in range(11, 20)] + [(1, 11), (12, 2), (3, 2), (5, 6), (6, 5)]
    edges = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    nodes = spark.createDataFrame([(p,) for p in {p for pair in pairs for p in pair}], "page_id BIGINT")
    found = dict(map(tuple, regions.bow_tie(nodes, edges).collect()))
    assert found == {p: "core" for p in range(11, 20)} | {1: "in", 2: "out", 3: "tendril", 5: "apart", 6: "apart"}
    assert sum(links) < 20
