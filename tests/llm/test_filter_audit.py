"""Filter audits against applying every order to every text."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pagetally.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(200))
# Made-up texts: most fail several filters, some are copies, in the same language or another.
ROWS = [(5, LONG, "en"), (2, LONG, "de"), (9, LONG, None), (1, None, "en"), (3, "", "en"), (4, "a b", "en"), (6, "A b", "en"),
        (7, "x " * 300, "de"), (8, "X# " * 300, "de"), (10, LONG + " $", ""), (11, LONG.upper(), "en"), (12, "A b", "en"),
        (13, "x " * 300, "en"), (14, "x | y", "de"), (15, LONG + "\n", "en"), (16, "X# " * 300, "fr")]
LABELS = [(5, 1, 0), (9, 1, 1), (1, 0, 1), (4, 1, None), (6, 1, 1), (6, 1, 1), (13, 1, 0), (14, None, 1), (99, 1, 1)]


def plain(rows, labels):
    def fails(i, text, lang):
        words, out = text.split(), ""
        out += "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        out += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * bool(set(text) & set("#$%&*|"))
        return out + "E" * any((t or "") == text and j < i for j, t, _ in rows)

    docs = [(i, lang or "", fails(i, text or "", lang)) for i, text, lang in rows]
    good, toxic = ({x[0] for x in labels if x[k] == 1} for k in (1, 2))
    out = {}
    for part in {d[1] for d in docs}:
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine = [d for d in docs if d[1] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                total[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f in d[2] for d in mine) - len(gone), sum(f == d[2] for d in mine),
                                          sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_applying_it(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumn("mask", F.lit("mine")).withColumn("words", F.lit(1))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.audit_filters(docs, labels).collect()}
    assert found == plain(ROWS, LABELS)


def test_spans_cover_each_order_once():
    orders = list(permutations(range(4)))
    hit = {}
    for mask, step, first, behind in filter_audit.removal_spans(4):
        for rank in range(first, behind):
            assert (mask, rank) not in hit
            hit[mask, rank] = step
    assert hit == {(mask, rank): next(i for i, f in enumerate(order, 1) if mask >> f & 1)
                   for mask in range(1, 16) for rank, order in enumerate(orders)}


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (1, "a", "x"), (1, "a", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    masks = filter_audit.failure_masks(docs, labels).collect()
    assert sorted(tuple(r) for r in masks) == [("x", 1, 1, 0, 0), ("x", 17, 2, 0, 0)]
    assert filter_audit.audit_filters(docs.limit(0), labels).collect() == []
    with pytest.raises(ValueError):
        filter_audit.audit(filter_audit.failure_masks(docs, labels), "BA")
