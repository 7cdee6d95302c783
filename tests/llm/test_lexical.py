"""Ranked search against scoring every document for every item."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from pagetally.llm import lexical

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, most):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 50 + 50 * b.total() * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * b[t] // (1000 * b[t] + 20 * m))
                        for t in set(terms(text)) if b[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def table(spark, rows, name):
    return spark.createDataFrame(rows, f"{name} long, text string, score string, id string, n string, rank int")


@pytest.fixture
def rows():
    random = np.random.default_rng(4)
    vocabulary = np.array(["The", "of", "AND", "Élan", "élan", "漢字", "7", *[f"w{i}" for i in range(300)]])
    odds = 1 / np.arange(1, len(vocabulary) + 1)

    def text(size):
        return " ,".join(random.choice(vocabulary, size, p=odds / odds.sum()))

    docs = [(i, text(int(random.integers(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(20)] + [(2000, None), (2001, " -- "), (2002, text(20000))]
    items = [(i, text(15)) for i in range(30)] + [(50, None), (51, "..."), (52, "nowhere"), (53, docs[5][1]), (54, "the The THE")]
    return docs, items


def test_equals_scoring_every_document(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical, "WINDOW", 64)
    docs, items = rows
    clash = (None, None, None, None)
    for at_once, most in ((1000, 10), (16, 3)):
        found = lexical.search(table(spark, [(*d, *clash) for d in docs], "doc_id").repartition(3),
                               table(spark, [(*i, *clash) for i in items], "item_id"), most, at_once)
        assert sorted(map(tuple, found.collect())) == plain(docs, items, most)


def test_windows_skip_nothing_that_counts():
    random = np.random.default_rng(8)
    best, want = lexical.Best(5), []
    for window in range(30):
        ids, total, lists = np.arange(window * 200, window * 200 + 200), np.zeros(200, np.int64), []
        for size in (1, 3, 8, 40, 120, 200):
            places = np.sort(random.choice(200, size, replace=False))
            values = random.integers(1, 400 // size + 3, size)
            total[places] += values
            lists.append((places, values))
        lexical.rank_window(lists, 200, ids, best)
        want += zip((-total).tolist(), ids.tolist())
    want = sorted(want)[:5]
    assert list(zip((-best.scores).tolist(), best.ids.tolist())) == want


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c d e"), (5, "f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "item_id long, text string")
    found = sorted((r.item_id or 0, r["rank"], r.doc_id or 0) for r in lexical.search(docs, items).collect())
    assert found == [(0, 1, 4), (1, 1, 0), (1, 2, 3), (1, 3, 3)]
    assert lexical.search(docs.limit(0), items).collect() == [] == lexical.search(docs, items.limit(0)).collect()
