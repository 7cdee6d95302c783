"""Measures of texts against plain Python, and which texts are kept."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagetally.llm import quality

# Made-up prose: common short words between others.
PROSE = " ".join(f"the w{i}x of q{i * 7}y and" for i in range(40))
TEXTS = {
    1: PROSE, 2: None, 3: "", 4: " \t\n ", 5: "a b c d e f g h i j a b c d e", 6: PROSE.upper(),
    7: PROSE.replace(" ", "&&& "), 8: "x " * 500, 9: "one\none\n\ntwo\x0btwo\none \n", 10: "\n".join([PROSE] * 3),
    11: "ß é 漢字 𝒳 #*$%&|<> " + PROSE, 12: PROSE + " " + PROSE[:60], 13: "the of and " * 3 + "end", 14: "lang not told " + PROSE}


def plain(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i == 14 else "xx") for i, text in TEXTS.items()] + [(None, PROSE, "xx"), (1, PROSE, "xx")]
    rows += [(100 + i, PROSE, "xx") for i in range(30)]
    # Columns with the names that the operator uses itself.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("classes", F.lit("mine")) \
        .withColumn("_words", F.lit(1)).withColumn("n_words", F.lit("x"))


def test_measures_equal_plain_python(docs):
    found = quality.judge(docs, quality.learn_references(docs)).collect()
    assert len(found) == docs.count()
    for r in found:
        want = plain(TEXTS.get(r.doc_id, PROSE))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, r.doc_id
    kept = {r.doc_id for r in found if r.kept}
    assert kept >= {None, 1, 12, 14, 100} and not kept & {2, 3, 4, 6, 7, 8, 10}
    assert {r.doc_id for r in found if r.nearest_lang is None} >= {2, 3, 4, 5, 9, 13}


def test_distance_is_jensen_shannon(spark):
    refs = spark.createDataFrame([("xx", [0.5, 0.25, 0.25, 0.0, 0.0, 0.0], {"a": 0.5, "b": 0.25})],
                                 "lang string, classes array<double>, words map<string,double>")
    docs = spark.createDataFrame([(1, "a a a b b c d e f G")], "doc_id long, text string")
    found = quality.judge(docs, refs, judged_words=1).first()

    def distance(p, q):
        from math import log2, sqrt
        return sqrt(sum(x * log2(2 * x / (a + b)) / 2 for a, b in zip(p, q) for x in (a, b) if x))

    assert found.word_distance == pytest.approx(distance([.3, .2, .5], [.5, .25, .25]))
    assert found.class_distance == pytest.approx(distance([9 / 19, 9 / 19, 1 / 19], [.5, .25, .25]))


def test_no_rows_and_no_references(spark, docs):
    empty = docs.limit(0)
    assert quality.judge(empty, quality.learn_references(empty)).collect() == []
    assert [r.kept for r in quality.judge(docs.where("doc_id IN (6, 8)"), quality.learn_references(empty)).orderBy("doc_id").collect()] == [
        True, False]
