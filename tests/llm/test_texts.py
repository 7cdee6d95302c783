"""Operators on texts against plain single-machine versions, over made-up odd rows too."""

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetally.llm import exact, language, licenses, packing, pieces, simhash, substrings, token_files
from pagetally.llm.tokens import tokenizer_path
from pagetally.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{i}" for i in range(30))
#: Made up: nulls, empty and blank texts, copies, a shared passage, text without spaces.
ODD = [None, "", " \n", "one", "one", "one two  three\n", f"a b {PASSAGE} c", f"{PASSAGE} d", f"x {PASSAGE}\nx {PASSAGE}",
       "One Two three four five", "one two three four five", "é" * 3000, "word " * 3000, "it's  <|endoftext|> \t▁ 漢字 😀 İ_ a%%%."]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    real = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(10_000 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    # A column named like one that operators work with.
    both = real.unionByName(odd).withColumn("hash", F.lit("x")).persist()
    return both, {r.doc_id: r.text for r in both.collect()}


def test_remove_repeats(documents):
    docs, texts = documents
    seen = set()
    want = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        want[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    got = substrings.remove_repeats(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for i, r in rows.items()} == want
    assert all(r.text == texts[i] for i, r in rows.items() if not r.n_removed)


def test_near_duplicates(documents):
    import xxhash
    docs, texts = documents

    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_large_buckets_are_split_without_losing_pairs(spark):
    random = np.random.default_rng(2)
    # Equal in the first two blocks of bits, so all of them share a bucket; half are 4 bits from another one.
    some = random.integers(0, 2 ** 42, 1000, np.uint64) << np.uint64(22)
    near = some.copy()
    for k in range(4):
        near ^= np.uint64(1) << (22 + 10 * k + random.integers(0, 10, 1000)).astype(np.uint64)
    rows = [(x, x) for x in np.concatenate([some, near]).view(np.int64).tolist()]
    prints = spark.createDataFrame(rows, "id long, fingerprint long")
    assert simhash.buckets(prints, most=500).groupBy("key").count().agg(F.max("count")).first()[0] <= 500
    links = {frozenset(r) for r in simhash.link_close(prints, most=500).collect()}
    assert links >= {frozenset(x) for x in zip(some.view(np.int64).tolist(), near.view(np.int64).tolist())}


def test_exact_duplicates(documents):
    docs, texts = documents
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact.deduplicate(docs).collect()}
    assert got == {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).digest())
                   for text, ids in groups.items() for i in ids}


def test_copies_with_repeated_and_missing_ids(spark):
    # Made up: an id with two texts, a row delivered twice, rows without id.
    long = [" ".join(f"{c}{i}" for i in range(300)) for c in "abcde"]
    rows = [(1, long[0]), (9, long[0]), (9, long[1]), (3, long[2]), (3, long[2]), (None, long[0]), (None, long[3]), (None, long[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact.deduplicate(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 0, 2), (1, 1, 3), (3, 3, 2), (9, 9, 1)]
    once = [(1, long[0]), (3, long[2]), (9, long[1]), (None, long[3])]
    assert sorted(map(tuple, exact.without_copies(docs).collect()), key=str) == sorted(once, key=str)
    near = [*once, (9, long[0] + " more"), (None, long[1] + " more")]
    left = simhash.without_near_copies(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted(once, key=str)


def test_packing_is_gapless_and_tight(documents):
    from tokenizers import Tokenizer
    docs, texts = documents
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    sequences = collections.defaultdict(list)
    for r in packing.pack(docs, path, room=512).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start:r.start + 512] and r.start == 512 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        assert sorted(a for a, _ in own) == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
    total = sum(map(len, ids.values()))
    assert sum(n for own in sequences.values() for _, n in own) == total
    assert max(sum(n for _, n in own) for own in sequences.values()) <= 512
    # No packing can do with fewer sequences than the tokens fill; this one needs at most 1 % more.
    assert len(sequences) <= 1.01 * -(-total // 512)


def test_token_files_round_trip(spark, documents):
    from tokenizers import Tokenizer
    docs, texts = documents
    path, tokenizer = scratch_path(spark, "test-ids"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, tokenizer, block_ids=1000)
    library, at = Tokenizer.from_file(tokenizer), 0
    library.encode_special_tokens = True
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_simple8b_with_wide_ids():
    ids = np.random.default_rng(1).integers(0, 2 ** 63, 3000, np.uint64) >> np.arange(3000, dtype=np.uint64) % np.uint64(63)
    ids[7] = 2 ** 64 - 1
    words, wide_at, wide = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(words, len(ids), wide_at, wide) == ids).all()


def test_pieces_match_the_library(documents):
    docs, texts = documents
    path = tokenizer_path("piece_bpe_32k.model")
    library = pieces.PieceModel(path).library
    for r in pieces.encode_pieces(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)


def test_language_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = language.identify(docs.where(held), language.train(docs.where(~held), sample=100)).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert sum(r.rejected for r in rows) <= 0.01 * len(rows)


def test_language_of_odd_texts(spark, documents):
    docs, _ = documents
    models = language.train(docs, sample=30)
    odd = spark.createDataFrame([(None,), ("",), ("12 %%",)], "text string")
    assert {(r.lang_pred, r.score, r.rejected) for r in language.identify(odd, models).collect()} == {("und", 0.0, True)}


def test_licenses(spark):
    # Made-up texts around real notices.
    rows = [(1, f"{'filler text here ' * 40} Released under the MIT license. {'more ' * 90}"), (2, "under the MIT"), (3, None),
            (4, "abc " * 33 + licenses.TEMPLATES["Apache-2.0"][1].upper()), (5, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (4, "Apache-2.0")}


def test_license_notices(spark):
    # Made-up sentences in the usual wordings.
    header = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, " \
             "either version {} of the License, or (at your option) any later version."
    stated = {
        "Licensed under the MIT License": {"MIT"},
        "x = 1\n# SPDX-License-Identifier: MIT\ny": {"MIT"},
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR mit) AND Own-1.0": {"GPL-2.0", "MIT", "Own-1.0"},
        header.format("General Public License", 2): {"GPL-2.0"},
        header.format("General Public License", 3): {"GPL-3.0"},
        header.format("Lesser General Public License", "2.1"): {"LGPL-2.1"},
        header.format("Affero General Public License", 3): {"AGPL-3.0"},
        "licensed under version 2 of the GNU General Public License": {"GPL-2.0"},
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": {"MPL-2.0"},
        "This work is licensed under CC BY 4.0.": {"CC-BY-4.0"},
        "Released under CC BY-SA 3.0": {"CC-BY-SA-3.0"},
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": {"CC-BY-NC-ND-4.0"},
        "Dedicated to the public domain under CC0 1.0": {"CC0-1.0"},
        "Released under the Unlicense.": {"Unlicense"},
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": {"Apache-2.0", "MIT"},
        "Licensed under the MIT license. The GPL does not apply.": {"MIT"},
        "License: GPLv3+": {"GPL-3.0"},
        "Distributed under the 3-clause BSD license": {"BSD-3-Clause"},
        "under the MIT": set(), "shared with MIT students; used by Apache": set(),
        "x " * 70 + licenses.PASSAGES["LGPL-2.1"][0]: {"LGPL-2.1"},
    }
    found = collections.defaultdict(set)
    for r in licenses.scan_licenses(spark.createDataFrame(enumerate(stated), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert {text: found[i] for i, text in enumerate(stated)} == stated


def test_license_with_a_clause_put_in(spark):
    own, clause = [f"t{i}" for i in range(84)], [f"c{i}" for i in range(40)]
    rows = [(k, " ".join([*(f"a{i}" for i in range(k)), *own[:42], *clause, *own[42:], *(f"b{i}" for i in range(200))]))
            for k in range(0, 160, 4)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"own": [" ".join(own)]}).collect()
    assert {r.doc_id: r.containment for r in got} == {k: 0.95 for k, _ in rows}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    path = scratch_path(spark, "test-none")
    token_files.write_token_files(none, path, tokenizer_path("byte_bpe_50k.json"))
    for result in (substrings.remove_repeats(none), simhash.near_duplicates(none), exact.deduplicate(none),
                   packing.pack(none, tokenizer_path("word_bpe_49k.json")), token_files.read_token_files(spark, path),
                   licenses.scan_licenses(none), language.identify(none, language.train(none))):
        assert result.count() == 0
