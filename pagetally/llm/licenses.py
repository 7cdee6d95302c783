"""Finds licence texts and notices in documents, with DataFrame functions only.

Licence texts, and the usual notices that grant a licence, are looked for as templates. SPDX
lines and notices in other words are then read by ``notices``.

Texts and templates are sets of shingles. A template as long as ``n`` shingles is looked for
in windows of ``2 n`` shingles that start every ``n / 2``, so a copy lies whole in a window
even if half as many words again were put into it. A window retrieves a template if they agree
on the smallest hash in one of ``BANDS`` bands.
Where at least 0.8 of a template lies in its window, the two share at least 0.8 / 2.2 of
their shingles, so all bands miss it less than once in 50,000 times. What is retrieved counts
only if the window holds 0.8 of the template's shingles, compared as text, or all of a short one's.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.license_texts import PASSAGES, usual_notices
from pagetally.llm.notices import find_notices

BANDS = 24
SHINGLE = 5
#: Templates of fewer shingles have to be there in full: one other word can name another licence.
SHORT = 12

#: Licence texts as projects state them, and notices. "BSD" is what all BSD licences share.
TEMPLATES = {
    "MIT": ["""Permission is hereby granted, free of charge, to any person
        obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software."""],
    "Apache-2.0": ["""Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "BSD": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer."""],
}
for more in PASSAGES, usual_notices():
    TEMPLATES |= {name: [*TEMPLATES.get(name, []), *own] for name, own in more.items()}


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(of: str, hashed: bool = True) -> Column:
    """Every ``SHINGLE`` words in a row, as a hash or as text."""
    make = F.xxhash64 if hashed else lambda *w: F.concat_ws(" ", *w)
    return F.when(F.size(of) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(of) - SHINGLE), lambda i: make(*[F.get(F.col(of), i + k) for k in range(SHINGLE)]))
    ).otherwise(F.array().cast("array<long>" if hashed else "array<string>"))


def _constant(values: str, kind: str) -> Column:
    """JSON as one constant: thousands of literals would take Spark longer to plan than to scan."""
    return F.from_json(F.lit(values), kind)


def _templates(docs: DataFrame, texts: dict[str, list[str]]) -> tuple[Column, Column]:
    """The templates as one array of structs, and all hashes that a band can agree on."""
    rows = json.dumps([{"i": i, "license": name, "text": x} for i, (name, x) in enumerate(
        (name, x) for name, own in texts.items() for x in own)])
    made = (docs.sparkSession.range(1).select(F.inline(_constant(rows, "array<struct<i: int, license: string, text: string>>")))
            .select("i", "license", words(F.col("text")).alias("w")).where(F.size("w") >= SHINGLE))
    shingles = made.select("i", "license", F.inline(F.arrays_zip(_shingles("w").alias("hash"), _shingles("w", False).alias("text"))))
    least = [F.min(F.struct(F.xxhash64("hash", F.lit(b)), "hash")) for b in range(1, BANDS + 1)]
    own = shingles.groupBy("i", "license").agg(F.collect_set("text").alias("shingles"), F.array(*least).alias("bands"))
    own = own.select(F.struct("license", "shingles", F.array_distinct("bands.hash").alias("marks"),
                              F.col("bands.col1").alias("least"), F.size("shingles").alias("n")).alias("t"))
    found, marks = own.agg(F.to_json(F.collect_list("t")), F.to_json(F.array_distinct(F.flatten(F.collect_list("t.marks"))))).first()
    if marks == "[]":
        raise ValueError(f"no template has {SHINGLE} words")
    kind = "array<struct<license: string, shingles: array<string>, marks: array<bigint>, least: array<bigint>, n: int>>"
    return _constant(found, kind), _constant(marks, "array<bigint>")


def scan_licenses(docs: DataFrame, texts: dict[str, list[str]] | None = None, contained: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, word, found_by`` for each licence found in each text of ``docs``.

    ``texts`` has one or more templates per licence, of five words or more (shorter ones are
    never found). Without it, the templates are ``TEMPLATES``, and what ``notices`` reads counts
    as well; ``found_by`` is "template", or "notice" for a licence that no template found.
    ``containment`` is the largest share of a template's shingles in one window, ``contained``
    at least, and ``word`` the number of the first such window's first word. A notice has
    containment 1 and the number of its own first word.
    Case and punctuation don't count. Texts that are null or empty have no licence. Rows that share an id, or have none, are reported together; other
    columns are not read.
    """
    templates, marks = _templates(docs, TEMPLATES if texts is None else texts)
    # A window can only agree with a template where it holds a shingle that is smallest in
    # one of the template's bands, so all other texts and windows are left out beforehand.
    marked = (docs.select("doc_id", words(F.col("text").cast("string")).alias("w"))
              .withColumn("hashes", _shingles("w"))
              .withColumn("t", F.explode_outer(F.when(F.arrays_overlap("hashes", marks), F.filter(
                  templates, lambda t: F.arrays_overlap(t["marks"], F.col("hashes"))))))
              .where(F.col("t").isNotNull()))
    n = F.col("t.n")
    places = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1),
                      lambda i: F.array_contains(F.col("t.marks"), F.get(F.col("hashes"), i)))
    step = F.greatest(F.floor(n / 2), F.lit(1)).cast("int")
    number = lambda i: F.floor(i / step).cast("int")
    windows = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
        F.greatest(number(i - n * 2) + 1, F.lit(0)), number(i)))))
    window = F.slice("hashes", F.col("start") + 1, n * 2)
    agrees = F.exists(F.sequence(F.lit(1), F.lit(BANDS)),
                      lambda b: F.array_min(F.transform("window", lambda x: F.xxhash64(x, b)))
                      == F.get(F.col("t.least"), b - 1))
    found = (marked.withColumn("start", F.explode(windows)).withColumn("start", F.col("start") * step)
            .withColumn("window", window).where(agrees)
            .withColumn("w", F.slice("w", F.col("start") + 1, n * 2 + SHINGLE - 1)).withColumn("own", _shingles("w", False))
            .withColumn("containment", F.size(F.array_intersect("t.shingles", "own")) / n)
            .where(F.col("containment") >= F.when(n < SHORT, 1.0).otherwise(contained)).select("doc_id", "t.license", "containment", F.col("start").alias("word"),
                                                             F.lit("template").alias("found_by")))
    if texts is None:
        found = found.unionByName(find_notices(docs).withColumns({"containment": F.lit(1.0), "found_by": F.lit("notice")}))
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"),
                                                  F.max("found_by").alias("found_by"))
