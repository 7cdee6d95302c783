"""Graph algorithms against brute-force versions on a small graph the test builds."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from pagetally.operators import iterative


def made_up_lines(seed=7, pages=60, lines=90):
    """Random link lines with odd rows: repeats, self-links, a bad line, a blank line,
    a source without targets and a re-delivered line."""
    rng = random.Random(seed)
    out = []
    for i in range(lines):
        src = rng.randint(1, pages)
        dsts = [rng.choice([1, 2, 3, rng.randint(1, pages * 2)]) for _ in range(rng.randint(0, 5))]
        if i % 17 == 0:
            dsts.append(src)
        out.append((i + 1, f"{src}: " + " ".join(map(str, dsts))))
    out += [(500, "7: 12x4"), (501, "   "), (502, None), (503, "200:"), (1, out[0][1]),
            (504, "300: 301"), (505, "301: 300")]
    return out


def parsed_edges(lines):
    edges, nodes = [], set()
    seen = set()
    for line_id, line in lines:
        if line_id in seen or line is None:
            continue
        seen.add(line_id)
        toks = [t for t in line.replace(":", " ").split(" ") if t.strip()]
        if not toks or not all(t.isdigit() for t in toks):
            continue
        ids = [int(t) for t in toks]
        nodes.update(ids)
        edges += [(ids[0], d) for d in ids[1:]]
    return sorted(nodes), edges


@pytest.fixture(scope="module")
def graph_folder(spark, tmp_path_factory):
    from pagetally.sources.tables import SCHEMAS
    import datetime as dt
    folder = str(tmp_path_factory.mktemp("graph"))
    t0 = dt.datetime(2026, 3, 1)
    rows = [(i, "f", i, line, t0, t0) for i, line in made_up_lines()]
    spark.createDataFrame(rows, SCHEMAS["link_lines"]).write.parquet(f"{folder}/link_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def truth():
    return parsed_edges(made_up_lines())


def undirected_sets(nodes, edges):
    adj = {n: set() for n in nodes}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def exact_page_rank(nodes, edges, d=0.85, origin=None):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    if origin is None:
        m = d * p.T + d * np.outer(np.ones(n), dangling) / n
        rhs = np.full(n, (1 - d) / n)
    else:
        e = np.zeros(n)
        e[idx[origin]] = 1
        m = d * p.T + d * np.outer(e, dangling)
        rhs = (1 - d) * e
    r = np.linalg.solve(np.eye(n) - m, rhs)
    return {node: r[idx[node]] for node in nodes}


def _graph(spark, pairs):
    edges = spark.createDataFrame([(s, d, 1) for s, d in pairs], "src BIGINT, dst BIGINT, links BIGINT")
    return spark.createDataFrame([(p,) for p in sorted({x for e in pairs for x in e})], "page_id BIGINT"), edges


def test_pair_star_and_two_sided_graph_are_one_community_each(spark):
    # Made-up graphs side by side: a linked pair, a star and a complete two-sided graph.
    pairs = [(1, 2)] + [(10, x) for x in range(11, 16)] + [(a, b) for a in range(20, 23) for b in range(30, 34)]
    got = dict(tuple(r) for r in iterative.label_propagation(*_graph(spark, pairs)).collect())
    assert [len({got[p] for p in part}) for part in ((1, 2), range(10, 16), [20, 21, 22, 30, 31, 32, 33])] == [1, 1, 1]


def test_loops_raise_at_their_round_limit(spark):
    nodes, edges = _graph(spark, [(i, i % 8 + 1) for i in range(1, 9)])  # a made-up cycle
    for run in (lambda: iterative.min_label_propagation(nodes, edges, max_rounds=2),
                lambda: iterative.label_propagation(nodes, edges, max_rounds=1),
                lambda: iterative.core_numbers(*_graph(spark, [(1, 2), (2, 3), (3, 4)]), max_rounds=1),
                lambda: iterative.bfs_hops(edges, 1, max_rounds=2)):
        with pytest.raises(RuntimeError, match="round limit"):
            run()


def test_runs_keep_only_their_final_table(spark):
    """Superseded round tables are deleted; each run leaves just the table its result reads."""
    import os

    from pagetally.session import checkpoint_root

    # A small made-up graph: a chain, a cycle and a hub.
    pairs = [(1, 2), (2, 3), (3, 4), (4, 2), (5, 1), (5, 2), (5, 3), (5, 4), (6, 6)]
    edges = spark.createDataFrame([(s, d, 1) for s, d in pairs], "src BIGINT, dst BIGINT, links BIGINT")
    nodes = spark.createDataFrame([(p,) for p in range(1, 7)], "page_id BIGINT")
    folder = os.path.join(checkpoint_root(spark), "pagetally")

    def tables_now():
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    # Loose tolerances keep the rank loops short; convergence is checked elsewhere.
    for run in (iterative.connected_components, iterative.core_numbers,
                lambda n, e: iterative.page_rank(n, e, tol=1e-2), lambda n, e: iterative.hits(n, e, tol=1e-2),
                iterative.label_propagation, iterative.strongly_connected_components,
                lambda n, e: iterative.bfs_hops(e, 5)):
        before = tables_now()
        result = run(nodes, edges)
        assert result.count() > 0
        assert len(tables_now() - before) == 1


def test_triangles_need_no_row_per_path(spark):
    """A page keeps one list of the neighbours after it, and none for a hub's many paths."""
    # A made-up hub 9 with five spokes, two of them linked.
    pairs = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (4, 9), (5, 9), (1, 2)], "a BIGINT, b BIGINT")
    assert {r.v: r.later for r in iterative.later_neighbours(pairs).collect()} == {
        1: [2, 9], 2: [9], 3: [9], 4: [9], 5: [9]}
    nodes = spark.createDataFrame([(p,) for p in (1, 2, 3, 4, 5, 7, 9)], "page_id BIGINT")
    found = iterative.triangles_per_page(nodes, pairs.toDF("src", "dst"))
    assert dict(tuple(r) for r in found.collect()) == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 7: 0, 9: 1}


def test_hits_settle_in_few_rounds_on_nearly_equal_groups(spark):
    """Two groups whose scores draw apart slowly: repeating the sums would take over 100 rounds."""
    # Made-up stars of 10 and 11 links with one page linking to both centres.
    pairs = [(s, 1) for s in range(10, 20)] + [(s, 2) for s in range(20, 31)] + [(40, 1), (40, 2)]
    got = {r.page_id: r.authority for r in iterative.hits(*_graph(spark, pairs), max_rounds=8).collect()}
    # Authorities are the main axis of [[11, 1], [1, 12]].
    want = np.linalg.eigh(np.array([[11.0, 1], [1, 12]]))[1][:, -1]
    assert [got[1], got[2]] == pytest.approx(sorted(abs(want)), abs=1e-6)


def test_page_rank_settles_in_few_rounds_beside_closed_circles(spark):
    """Pages that only link among themselves settle slowly by repetition: over 60 rounds."""
    # Made-up pages: a chain into a pair, and a page that links to itself.
    pairs = [(1, 2), (2, 3), (3, 4), (4, 3), (5, 5), (1, 5), (2, 5)]
    nodes, edges = _graph(spark, pairs)
    for origin in (None, 1):
        got = dict(tuple(r) for r in iterative.page_rank(nodes, edges, origin=origin, max_rounds=12).collect())
        want = exact_page_rank(sorted(got), pairs, origin=origin)
        assert got == pytest.approx(want, rel=1e-5)


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    """The smallest page stands at one end and the ids fall towards the other, so its id has the whole way to go."""
    written, cut = [], iterative.RoundTables.cut
    monkeypatch.setattr(iterative.RoundTables, "cut", lambda self, df: written.append(1) or cut(self, df))
    chain = [1, *range(60, 1, -1)]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (70, 71), (72, 72)], "src BIGINT, dst BIGINT")
    nodes = spark.createDataFrame([(p,) for p in [*chain, 70, 71, 72, 73]], "page_id BIGINT")
    found = {r.page_id: r.component for r in iterative.connected_components(nodes, edges).collect()}
    assert found == {p: 1 for p in chain} | {70: 70, 71: 70, 72: 72, 73: 73}
    assert len(written) < 30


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
    found = dict(map(tuple, iterative.strongly_connected_components(nodes, edges).collect()))
    assert found == {p: 11 for p in range(11, 20)} | {1: 1, 2: 2, 3: 3, 5: 5, 6: 5}
    assert sum(links) < 20
