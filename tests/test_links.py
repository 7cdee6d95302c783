"""Link-graph jobs: hand-worked cases for parsing, in-degree, orphans, top-N and leagues."""

from __future__ import annotations

from pagetally.plans import links

# The worked example: '7 3' has no colon; 4 links to itself; 5 has no targets.
EXAMPLE = ["1: 2 3 3", "2: 3 10", "4: 4", "5:", "6: 2 9 10", "1: 9", "7 3"]
# The league lists 3 twice and 99, which no line mentions.
LEAGUE = [(1, p) for p in [2, 3, 4, 5, 9, 10, 99, 3]] + [(2, 3), (2, None)]


def example(make_tables):
    return make_tables(lines=EXAMPLE, leagues=LEAGUE)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_in_degree_counts_repeats_and_self_links(spark, make_tables):
    got = sorted(rows(links.page_in_degree(spark, example(make_tables))))
    assert got == [(1, 0), (2, 2), (3, 4), (4, 1), (5, 0), (6, 0), (7, 0), (9, 2), (10, 2)]


def test_orphans_exclude_self_linked_and_target_only_pages(spark, make_tables):
    assert sorted(rows(links.orphan_pages(spark, example(make_tables)))) == [(1,), (5,), (6,), (7,)]


def test_top_popular_links_numeric_tie_break_and_zero_fill(spark, make_tables):
    folder = example(make_tables)
    assert rows(links.top_popular_links(spark, folder, n=3)) == [(9, 2), (10, 2), (3, 4)]
    assert rows(links.top_popular_links(spark, folder, n=6)) == [(7, 0), (4, 1), (2, 2), (9, 2), (10, 2), (3, 4)]
    assert rows(links.top_popular_links(spark, folder, n=0)) == []


def test_popularity_league_leaves_out_unlinked_members(spark, make_tables):
    got = sorted(rows(links.popularity_league(spark, example(make_tables))))
    assert got == [(2, 1), (3, 4), (4, 0), (9, 1), (10, 1)]


def test_league_report_ranks_within_each_league(spark, make_tables):
    got = sorted(rows(links.league_report(spark, example(make_tables))))
    assert got == [(1, 2, 2, 1), (1, 3, 4, 4), (1, 4, 1, 0), (1, 9, 2, 1), (1, 10, 2, 1), (2, 3, 4, 0)]


def test_league_unlinked_members(spark, make_tables):
    folder = make_tables(lines=EXAMPLE, leagues=LEAGUE, titles=[(99, "Ninety_nine")])
    assert sorted(rows(links.league_unlinked_members(spark, folder))) == [(1, 5, False), (1, 99, True)]


def test_parse_keeps_order_and_repeats_and_skips_bad_lines(spark, make_tables):
    # Made-up dirty lines: leading zeros, CR, a tab inside a token, signs, overflow.
    folder = make_tables(lines=[(1, "007: 3 3\r"), (2, "8:"), (3, "9: 1\t2"), (4, "10: +8"), (5, "  "),
                                (6, None), (7, "11: 99999999999999999999"), (8, "12:  4  5 "),
                                (1, "007: 3 3\r")])
    got = sorted(rows(links.parse_link_lines(spark, folder)))
    assert got == [(1, 7, [3, 3]), (2, 8, []), (8, 12, [4, 5])]


def test_edges_positions_and_out_degree(spark, make_tables):
    folder = example(make_tables)
    edges = sorted(rows(links.link_edges(spark, folder)))
    assert edges[:3] == [(1, 1, 1, 2), (1, 2, 1, 3), (1, 3, 1, 3)]
    assert len(edges) == 11
    assert sorted(rows(links.page_out_degree(spark, folder))) == [
        (1, 2, 4), (2, 1, 2), (4, 1, 1), (5, 1, 0), (6, 1, 3), (7, 1, 1)]


def test_graph_statistics(spark, make_tables):
    folder = example(make_tables)
    assert sorted(rows(links.in_degree_histogram(spark, folder))) == [(0, 4), (1, 1), (2, 3), (4, 1)]
    # In-degrees 0,0,0,0,1,2,2,2,4: Sum 11, Mean 1, Var (4*1 + 0 + 3*1 + 9) // 9 = 1.
    assert rows(links.link_graph_summary(spark, folder)) == [
        ("Mean", 1), ("Sum", 11), ("Min", 0), ("Max", 4), ("Var", 1)]
    ranks = dict((p, r) for p, _, r in rows(links.in_degree_rank(spark, folder)))
    assert ranks[1] == 0 and ranks[4] == 4 and ranks[2] == 5 and ranks[3] == 8


def test_self_dangling_broken_reciprocal(spark, make_tables):
    folder = make_tables(lines=EXAMPLE + ["3: 1", "10: 6"], titles=[(p, f"P{p}") for p in [1, 2, 3, 4, 5]])
    assert rows(links.self_links(spark, folder)) == [(4, 1)]
    assert sorted(rows(links.dangling_pages(spark, folder))) == [(9, 2)]
    assert sorted(rows(links.broken_links(spark, folder))) == [(6, 1), (9, 2), (10, 2)]
    assert sorted(rows(links.reciprocal_links(spark, folder))) == [(1, 3, 2, 1), (6, 10, 1, 1)]


def test_distinct_edges_add_up_across_recrawls(spark, make_tables):
    folder = make_tables(lines=["1: 2 2", "1: 2 3"])
    assert sorted(rows(links.distinct_link_edges(spark, folder))) == [(1, 2, 3), (1, 3, 1)]
    assert rows(links.recrawled_sources(spark, folder).select("page_id", "lines")) == [(1, 2)]


def test_titles_joined_to_the_graph(spark, make_tables):
    folder = make_tables(lines=EXAMPLE, titles=[(3, "Three"), (1, None), (50, "Unlinked")])
    # Pages 2 and 10 have as many links; the larger id wins.
    assert sorted(rows(links.top_linked_titles(spark, folder, n=2))) == [(3, 4, "Three"), (10, 2, None)]
    assert sorted(rows(links.orphan_titles(spark, folder))) == [(1, None), (5, None), (6, None), (7, None)]
    assert dict(rows(links.title_coverage(spark, folder))) == {
        "graph_pages": 9, "titled": 1, "untitled": 8, "unlinked_titles": 1}


def _verdict_by_tokens(line):
    """Per-token verdict written plainly in Python, to check the compiled line scans."""
    if line is None:
        return ("null", None, None)
    tokens = [t.strip("".join(chr(c) for c in range(0x21))) for t in line.replace(":", " ").split(" ")]
    tokens = [t for t in tokens if t]
    if not tokens:
        return ("empty", None, None)
    if not all(t.isascii() and t.isdigit() and int(t) <= 2 ** 63 - 1 for t in tokens):
        return ("bad_token", None, None)
    ids = [int(t) for t in tokens]
    return ("good", ids[0], ids[1:])


def test_line_verdict_matches_token_by_token_check(spark):
    import random

    from pyspark.sql.types import StringType, StructField, StructType

    from pagetally.operators import graph

    # Made-up lines around the BIGINT limit, with leading zeros, controls and signs.
    edge = ["9223372036854775807: 1", "9223372036854775808: 1", "1: 09223372036854775807",
            "1: 0009223372036854775808", "1: 10000000000000000000", "1: 99999999999999999999",
            "1: 1922337203685477580", "1: 922337203685477580 7", "1:\t9223372036854775807\t",
            "1: 9223372036854775807\x019", "1: 2\x01 3", ":::", " \t\r", "", "1:2:3", "-1: 2",
            "1: ２", "1: 1e3", None]
    rng = random.Random(7)
    alphabet = ["1", "0", "9", "5", ":", " ", "\t", "\r", "\x00", "x", "+"]
    rand = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    rand += [f"{rng.randint(0, 10 ** 20)}: {'0' * rng.randint(0, 3)}{rng.randint(0, 10 ** 20)}"
             for _ in range(200)]
    lines = edge + rand
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)],
                               StructType([StructField("i", StringType()), StructField("line", StringType())]))
    got = {int(r["i"]): (r["status"], r["src"], r["dsts"])
           for r in graph.classify_lines(df, keep=["i"]).collect()}
    for i, s in enumerate(lines):
        assert got[i] == _verdict_by_tokens(s), repr(s)
