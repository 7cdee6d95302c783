"""Physical plan checks: no Python evaluation, pruned scans, top-N as a bounded sort."""

from __future__ import annotations

import pytest

from pagetally.operators.edits import one_edit_pairs
from pagetally.operators.iterative import count_neighbours, neighbours_by_page
from pagetally.plans import approx, links, titles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [titles.title_count, titles.top_titles, links.orphan_pages,
                                 links.top_popular_links, links.popularity_league, links.page_in_degree,
                                 approx.approx_heavy_hitter_words])
def test_no_python_evaluation(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "InPandas" not in text


def test_top_n_is_a_bounded_sort(spark, tables_dir):
    df = titles.top_titles(spark, tables_dir)
    df.collect()
    assert "TakeOrderedAndProject" in plan_text(df)


def test_link_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(links.page_in_degree(spark, tables_dir))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


def test_links_are_counted_before_the_members_are_joined(spark, tables_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(links.league_link_counts(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Printed from the last step to the first: the join stands above the counts.
    assert text.index("SortMergeJoin") < text.index("partial_count(1)")


def test_texts_without_a_partner_are_not_taken_apart(spark):
    texts = spark.createDataFrame([("abc",), ("abd",), ("aabd",), ("x" * 3000,)], "text STRING").groupBy("text").count().select("text")
    pairs = one_edit_pairs(texts)
    assert "lambda" not in plan_text(pairs)
    assert sorted(map(tuple, pairs.collect())) == [("aabd", "abd"), ("abc", "abd")]


def test_telling_neighbours_a_value_moves_each_link_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 3), (4, 2)], "src BIGINT, dst BIGINT")
        links, size = neighbours_by_page(edges)
        assert size == 6
        counts = count_neighbours(links, size, spark.createDataFrame([(1, 7), (2, 8), (3, 7), (4, 9)], "page_id BIGINT, value BIGINT"))
        # Only the counts are exchanged above the links, which stay in place.
        assert plan_text(counts).split("InMemoryTableScan")[0].count("Exchange") == 1
        assert sorted(map(tuple, counts.collect())) == [(1, 8, 1), (2, 7, 2), (2, 9, 1), (3, 8, 1), (4, 8, 1)]
        links.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
