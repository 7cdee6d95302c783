"""Ranks documents for many queries at once by the words they share.

Documents are read once into postings: which of the queries' terms each one has, and how
often. Every task then goes through its documents in windows. For a query, the terms with few
postings in a window are summed up term by term first. Those sums count as one more list with
a known highest value, and are merged with the long lists document by document: once enough
good documents are known, lists whose highest values cannot reach them together only are
looked up for documents that another list brings in. Each task returns its best documents
per query, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.common import NO_ID, Words, id_or_first, slices, stored
from pagetally.llm.hashing import word_hashes

RESULT = "item_id long, rank int, doc_id long, score long"
#: Documents in a window, and the share of them up to which a list of postings is short.
WINDOW, SHORT = 4096, 1 / 16

#: All bytes but digits, ASCII letters and those of other characters.
_APART = np.ones(256, bool)
_APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The terms of each text and their hashes: runs of digits, letters and any characters
    beyond ASCII, with only A-Z lower-cased."""
    words = Words(texts, _APART)
    words.data = _LOWER[words.data]
    return words, word_hashes(words)


def find_postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``id, n, terms, times`` of each document with a term: its number of terms, and which of
    the ``known`` ones (sorted hashes; given by their place) it has how often."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, hashes = _terms(part["text"])
                n = np.diff(words.first)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                pairs, times = np.unique(words.rows[hit] * len(known) + at[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(known)).astype(np.int32)
                terms, times = (pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % len(known), times))
                yield pa.record_batch([part["id"], pa.array(n), terms, times], ["id", "n", "terms", "times"]).filter(pa.array(n > 0))

    return docs.select(id_or_first().alias("id"), "text").mapInArrow(find, "id long, n long, terms array<int>, times array<int>")


class Best:
    """The ``most`` highest scores so far of one query, equal ones by ascending id."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # what a document needs to get in

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort([ids, -scores])[:self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


def rank_window(lists: list[tuple[np.ndarray, np.ndarray]], size: int, ids: np.ndarray, best: Best) -> None:
    """Adds the documents of one window to the ``best`` of a query.

    ``lists`` has the places (ascending, below ``size``) and values of each term's postings.
    """
    short = [x for x in lists if len(x[0]) <= size * SHORT]
    merged = [x for x in lists if len(x[0]) > size * SHORT]
    if short:
        places, at = np.unique(np.concatenate([x[0] for x in short]), return_inverse=True)
        sums = np.zeros(len(places), np.int64)
        np.add.at(sums, at, np.concatenate([x[1] for x in short]))
        merged.append((places, sums))
    merged.sort(key=lambda x: x[1].max())
    reach = np.cumsum([x[1].max() for x in merged])  # the most that a list and all before it can add up to
    needed = int(np.searchsorted(reach, best.least))  # lists before this one cannot bring in a document
    if needed == len(merged):
        return
    total = np.zeros(size, np.int64)
    for places, values in merged[needed:]:
        total[places] += values
    found = np.flatnonzero(total)
    scores = total[found]
    for (places, values), rest in zip(merged[:needed][::-1], reach[:needed][::-1]):
        hopeful = scores + rest >= best.least
        found, scores = found[hopeful], scores[hopeful]
        at = np.minimum(np.searchsorted(places, found), len(places) - 1)
        scores = scores + np.where(places[at] == found, values[at], 0)
    good = scores >= best.least
    if good.any():
        best.add(ids[found[good]], scores[good])


def _rank_postings(postings: DataFrame, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray,
                   docs: int, terms: int, most: int) -> DataFrame:
    """Each task's best documents per item, as ``item_id, id, score``."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in items]
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                part = batch.slice(start, WINDOW)
                ids, n = (np.asarray(part[c]) for c in ("id", "n"))
                term, tf = (np.asarray(part[c].flatten(), np.int64) for c in ("terms", "times"))
                place = np.repeat(np.arange(len(ids)), np.asarray(part["terms"].value_lengths()))
                length = 50 + 50 * n * docs // terms
                values = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[place]))
                order = np.argsort(term, kind="stable")
                place, values = place[order], values[order]
                ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
                for (_, own), top in zip(items, best):
                    lists = [(place[a:b], values[a:b]) for a, b in zip(ends[own], ends[own + 1]) if a < b]
                    if lists:
                        rank_window(lists, len(ids), ids, top)
        for (item, _), top in zip(items, best):
            if len(top.ids):
                yield pa.record_batch([pa.array([item] * len(top.ids), pa.int64()), pa.array(top.ids), pa.array(top.scores)],
                                      ["item_id", "id", "score"])

    return postings.mapInArrow(rank, "item_id long, id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 50, items_at_once: int = 1000) -> DataFrame:
    """The ``most`` best documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``:
    ``item_id, rank`` (from 1), ``doc_id, score``, equal scores by ascending id.

    With N documents that have a term, L terms in them, and df documents that have a given term,
    the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms that has it
    tf times scores ``weight * (10**9 * tf div (1000 * tf + 20 * (50 + 50 * n * N div L)))`` for it, summed
    over an item's different terms. All but the weight's logarithm is whole numbers.

    Items are worked on in groups of ``items_at_once``, which bounds what goes to the tasks; the
    documents are read once per group. Null texts have no terms and neither find nor are found.
    The texts of a repeated ``item_id`` count as one. Documents that repeat an id, or have none,
    are ranked each for itself. Terms are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    rows = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).toLocalIterator()
    found = spark.createDataFrame([], RESULT)
    while group := list(islice(rows, items_at_once)):
        words, hashes = _terms(pa.array([row.text for row in group], pa.string()))
        known = np.unique(hashes)
        if not len(known):
            continue
        own = [(row.item_id, np.unique(np.searchsorted(known, hashes[a:b])))
               for row, a, b in zip(group, words.first, words.first[1:])]
        postings = stored(find_postings(docs, known), "postings")
        sums = postings.agg(F.count("n"), F.sum("n")).first()
        weights = np.zeros(len(known), np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row.term] = floor(1000 * log((2 * sums[0] + 2) / (2 * row["count"] + 1)))
        best = _rank_postings(postings, own, weights, *sums, most)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
        found = found.unionByName(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
            "item_id", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "score"))
    return found
