"""The title index and near-duplicate titles against plain Python."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from pagetally.operators.edits import one_edit_pairs
from pagetally.plans import search, titles
from pagetally.plans.search import TitleIndex, TitleSuggestions


def test_positions_of_a_word_that_fills_many_parts(spark, tmp_path):
    pick = random.Random(1)
    rows = [("common", i) for i in range(3000)] + [(f"w{pick.randrange(900):03}", pick.randrange(3000)) for _ in range(3000)]
    counts = {i: pick.choice([0, 1, 1, 2, 50]) for i in range(2500)}
    index = TitleIndex(spark, str(tmp_path / "index"))
    index.build(spark.createDataFrame(rows, "word string, page_id long"),
                spark.createDataFrame([(i, n) for i, n in counts.items() if n], "page_id long, cnt long"), parts=12)
    want, pages = set(), {}
    for word, page in set(rows):
        pages.setdefault(word, []).append((-counts.get(page, 0), -page))
    for word, own in pages.items():
        want |= {(word, -page, -n, pos) for pos, (n, page) in enumerate(sorted(own), 1)}
    found = [tuple(r) for r in index.table().collect()]
    assert len(found) == len(want) and set(found) == want
    for word in "common", "w007", "nowhere":
        assert {tuple(r) for r in index.lookup(word).collect()} == {r for r in want if r[0] == word}

    # A rare word's lookup can skip nearly all row groups, and asks Parquet to.
    groups = [pq.ParquetFile(f).metadata.row_group(g).column(0).statistics
              for f in glob.glob(str(tmp_path / "index" / "postings" / "*.parquet"))
              for g in range(pq.ParquetFile(f).metadata.num_row_groups)]
    assert len(groups) >= 10 and sum(g.min <= "w007" <= g.max for g in groups) <= 2
    plan = index.lookup("w007")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(word,w007)") == 2


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_edit_pairs_equal_comparing_all(spark):
    pick = random.Random(6)
    texts = {"".join(pick.choice("ab") for _ in range(pick.randrange(1, 9))) for _ in range(150)} | {"é", "漢", "𝒳", "é漢"}
    long = ["".join(pick.choice("abcdé𝒳") for _ in range(n)) for n in (62, 63, 64, 65, 130, 3000)]
    for text in long:
        texts |= {text, text[:-1], text[1:], text + "x", "y" + text[1:], text[:40] + "zz" + text[42:], text[:31] + text[32:]}
    # Many long texts with one half in common.
    texts |= {"same half " * 9 + "".join(pick.choice("01") for _ in range(90)) for _ in range(60)}
    want = {(min(a, b), max(a, b)) for a in texts for b in texts if abs(len(a) - len(b)) < 2 and a != b and one_edit(a, b)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for short in 4, 64:
        found = [tuple(r) for r in one_edit_pairs(rows, short).collect()]
        assert len(found) == len(want) and set(found) == want


def test_titles_count_pages_and_ignore_case(spark, make_tables):
    folder = make_tables(titles=[(1, "Rome"), (2, " ROME\r"), (3, "Rom"), (4, "Roma"), (5, None), (6, " "), (7, "mroe"), (8, "x")])
    found = {tuple(r) for r in titles.near_duplicate_titles(spark, folder).collect()}
    assert found == {("rom", "rome", 1, 2), ("rom", "roma", 1, 1), ("roma", "rome", 1, 2)}


def test_suggestions_equal_counting_every_beginning(spark, tmp_path):
    pick = random.Random(3)
    names = ["".join(pick.choice("ab_𝒳") for _ in range(pick.randrange(7))) for _ in range(300)]
    # One title that more pages share than are listed, and some that go on after it.
    names += ["Same Name"] * 14 + ["same_names", "same name too"] + [" \x01", None, "İx", "x" * 400, "x" * 399 + "y"]
    pages = list(enumerate(names))
    counts = {i: pick.choice([0, 1, 1, 7]) for i, _ in pages[::2]}
    found = TitleSuggestions(spark, str(tmp_path / "suggestions"))
    found.build(spark.createDataFrame(pages, "page_id long, title string"),
                spark.createDataFrame(list(counts.items()), "page_id long, cnt long"))
    control = "".join(map(chr, range(33)))
    keys = {i: name.replace("_", " ").strip(control).lower() for i, name in pages if name}
    starting = lambda text: sorted((i for i, key in keys.items() if key.startswith(text)), key=lambda i: (-counts.get(i, 0), -i))
    begun, want = {key[:1] for key in keys.values() if key}, set()
    while begun:
        wide = {text for text in begun if len(starting(text)) > 10}
        want |= {(text, pos, i, names[i]) for text in begun for pos, i in enumerate(starting(text)[:10], 1)}
        begun = {key[:len(text) + 1] for text in wide for key in keys.values() if key.startswith(text) and len(key) > len(text)}
    rows = [tuple(r) for r in found.table().collect()]
    assert len(rows) == len(want) and set(rows) == want
    for typed in "S", "same_name", "Same Names", "x" * 400, "nothing", "":
        best = starting(typed.lower().replace("_", " "))[:10] if typed else []
        assert [r.page_id for r in found.lookup(typed).collect()] == best


def test_suggestions_without_titles(spark, make_tables):
    assert search.title_suggestions(spark, make_tables(lines=["1: 2"])).count() == 0
