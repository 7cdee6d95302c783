"""Which texts the exact comparison moves."""

from __future__ import annotations

from pagetally.llm import exact


def test_texts_are_marked_before_they_are_shuffled(spark):
    texts = spark.createDataFrame([(1, "a  b"), (2, "c"), (None, "c")], "doc_id BIGINT, text STRING")
    pairs = exact.grouped(exact.text_digests(texts.where("doc_id = 1")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact.matched_texts(texts, pairs, exact._marks(pairs), "keep_id", "t")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
        assert [r.t for r in found.collect()] == ["a b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
