"""Licence templates against a plain comparison with every window."""

import random

from pagetally.llm import licenses


def test_templates_equal_comparing_every_window(spark):
    pick = random.Random(4)
    made_up = {f"own-{i}": [" ".join(pick.choice("abcdefghijklmnop") + pick.choice("xyz") for _ in range(n))]
               for i, n in enumerate([5, 7, 12, 40, 90])}
    texts = [None, "", "ax bx"]
    for _ in range(180):
        words = []
        for _ in range(pick.randrange(1, 4)):
            own = pick.choice(list(made_up.values()))[0].split()
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                own[pick.randrange(len(own))] = pick.choice(["new", "words, put in", "-"])
            words += [f"w{pick.randrange(99)}" for _ in range(pick.choice([0, 3, 60]))] + own[pick.choice([0, 0, 5]):]
        texts.append(" ".join(words))
    shingled = lambda text: [tuple(w[i:i + 5]) for w in [text.replace(",", " ").replace("-", " ").split()] for i in range(len(w) - 4)]
    want = {}
    for i, text in enumerate(texts):
        own = shingled(text or "")
        for name, (template,) in made_up.items():
            looked = set(shingled(template))
            n = len(looked)
            for start in range(0, len(own), max(n // 2, 1)):
                held = len(looked & set(own[start:start + 2 * n])) / n
                if held >= (0.8 if n >= licenses.SHORT else 1):
                    most, first = want.get((i, name), (0, start))
                    want[i, name] = max(most, held), first
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), made_up).collect()
    assert {(r.doc_id, r.license): (r.containment, r.word) for r in got} == want
    assert len(want) > 100 and {r.found_by for r in got} == {"template"}


def test_usual_notices_are_found_as_templates_and_others_by_their_form(spark):
    # Made-up notices; each names one licence only.
    stated = {"This work is licensed under the GNU General Public License, version 3.": ("GPL-3.0", "template"),
              "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "template"), "released under the MIT license": ("MIT", "template"),
              "SPDX-License-Identifier: MIT": ("MIT", "notice"), "Covered by the MIT license": ("MIT", "notice")}
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(stated)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.found_by) for r in rows) == [(i, *x) for i, x in enumerate(stated.values())]
