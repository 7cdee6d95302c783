"""Removes passages that already occur earlier in the corpus.

Two texts that share ``window`` consecutive words also share, at one aligned place, a
shorter anchor whose start lies on a difference cover: a few residues modulo a period such
that any two offsets can be shifted by the same amount onto the cover. So only about a
third of all positions are hashed and shuffled. Anchors that occur once rule their
surroundings out; around the others the anchor is extended to the full windows, and of
equal windows the earliest keeps its words. Of texts that are copies as a whole only the
earliest goes through this; every window of the others is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.common import Words, id_or_first, slices
from pagetally.llm.hashing import mixed, run_hashes, word_hashes

#: Perfect difference covers: every residue modulo the period is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9)}

#: A word's number in its text is shifted by so many bits; below them stands a tag of the text.
_TAG_BITS = 24


def remove_repeats(docs: DataFrame, window: int = 20, period: int = 13) -> DataFrame:
    """``docs`` with every word taken out of ``text`` that a repeated window covers.

    A window is ``window`` consecutive words of one text; it is repeated if the same words
    also start earlier: in a row with a smaller ``doc_id``, or before it in the same text.
    Windows are judged on the texts as given. Adds ``n_words`` and ``n_removed``. A text
    that loses nothing stays as it is, byte for byte; else each removed word goes with the
    white space after it. All other columns are carried along; ``n_words`` and
    ``n_removed`` replace columns of those names.

    Null texts stay null and have no words; texts shorter than a window stay whole. Rows
    without id count as earliest. Rows that repeat an id with the same text count as one
    text; with different texts they are judged each for itself, and of equal windows at
    the same place the text with the smaller hash keeps its words.
    """
    if period not in COVERS or window <= period:
        raise ValueError(f"the period must be one of {[*COVERS]} and shorter than the window")
    anchor = window - period + 1
    tag = F.xxhash64("text").bitwiseAND(F.lit(2 ** _TAG_BITS - 1))
    # All joins below read exactly these columns, so Spark moves the texts only once.
    texts = docs.select(id_or_first().alias("id"), tag.alias("tag"), "text", F.struct(*[
        F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_words", "n_removed")]).alias("rest"))

    firsts = (docs.groupBy(F.md5(F.col("text").cast("binary")))
              .agg(F.min(F.struct(id_or_first().alias("id"), tag.alias("tag"))).alias("first"))
              .groupBy("first.id").agg(F.collect_set("first.tag").alias("firsts")))
    texts = texts.join(firsts, "id", "left")
    is_first = F.array_contains("firsts", F.col("tag"))
    originals = texts.where(is_first).drop("firsts")

    anchors = originals.mapInArrow(lambda batches: _anchors(batches, anchor, period),
                                                    "known binary, id long, hash long")
    shared = (anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("hash")))
              .where((F.col("n") > 1) | F.col("known").isNotNull())
              .groupBy("id").agg(F.collect_list(F.when(F.col("known").isNull(), F.col("hash"))).alias("hashes"),
                                 F.collect_list("known").alias("known")))
    windows = originals.join(shared, "id").mapInArrow(
        lambda batches: _windows(batches, window, period), "known binary, id long, place long, hash long, check int")
    earliest = F.min(F.struct("id", "place")).over(Window.partitionBy("hash", "check"))
    repeated = (windows.withColumn("earliest", earliest)
                .where(F.col("known").isNotNull() | (F.col("earliest") != F.struct("id", "place")))
                .groupBy("id", F.col("place").bitwiseAND(F.lit(2 ** _TAG_BITS - 1)).alias("tag"))
                .agg(F.collect_list(F.when(F.col("known").isNull(), F.shiftright("place", _TAG_BITS).cast("int")))
                     .alias("at"), F.collect_list("known").alias("known")))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(text: pa.Array, at: pa.Array, known: pa.Array, copy: pa.Array) -> pa.Array:
        return _cut(text, at, known, copy, window)

    by_text = repeated.groupBy("id").agg(F.collect_list(F.struct("tag", "at", "known")).alias("found"))
    own = F.get(F.filter("found", lambda x: x["tag"] == F.col("tag")), F.lit(0))
    result = (texts.join(by_text, "id", "left").withColumn("own", own)
              .withColumn("cut", cut("text", "own.at", "own.known", ~F.coalesce(is_first, F.lit(False)))))
    return result.select(*["cut.text" if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns
                           if c not in ("n_words", "n_removed")], "cut.n_words", "cut.n_removed")


def _packed(rows: np.ndarray, values: np.ndarray, n: int) -> list[bytes | None]:
    """The values of each of ``n`` rows in one byte string, or None."""
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(n + 1))
    values = values[order]
    return [values[a:b].tobytes() if b > a else None for a, b in zip(cuts, cuts[1:])]


def _numbers(single: pa.Array, known: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of everything in a list column of numbers and one of packed numbers."""
    packed = pc.list_flatten(known).to_pylist()
    width = np.dtype(kind).itemsize
    rows = [np.asarray(pc.list_parent_indices(single), np.int64),
            np.repeat(np.asarray(pc.list_parent_indices(known), np.int64), [len(x) // width for x in packed])]
    return np.concatenate(rows), np.concatenate([np.asarray(pc.list_flatten(single)).astype(kind),
                                                 np.frombuffer(b"".join(packed), kind)])


def _anchors(batches: Iterator[pa.RecordBatch], anchor: int, period: int) -> Iterator[pa.RecordBatch]:
    """Each different anchor at a cover position once per slice of rows; those seen several
    times in the slice also packed in a row per text (``known``)."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part["text"])
            at, hashes = _covered(words, anchor, period)
            _, first, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = count[group] > 1
            first = np.sort(first)  # in the order of the texts, which packs better
            ids = np.asarray(part["id"])
            packed = _packed(words.rows[at[again]], hashes[again], len(ids))
            full = _full(packed)
            # What rows have in common stands first, so that shuffled rows compress well.
            yield pa.RecordBatch.from_arrays([
                pa.array([None] * len(first) + [packed[i] for i in full], pa.binary()),
                pa.array(np.concatenate([ids[words.rows[at[first]]], ids[full]])),
                pa.array(np.concatenate([hashes[first], mixed(ids[full].astype(np.uint64))]).astype(np.int64))],
                names=["known", "id", "hash"])


def _covered(words: Words, anchor: int, period: int, single: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The words at cover positions that begin an anchor, and the anchors' hashes."""
    cover = np.zeros(period, bool)
    cover[list(COVERS[period])] = True
    at = words.runs(anchor)
    at = at[cover[words.place()[at] % period]]
    return at, run_hashes(word_hashes(words) if single is None else single, anchor)[at]


def _full(packed: list[bytes | None]) -> np.ndarray:
    return np.array([i for i, x in enumerate(packed) if x is not None], np.int64)


def _windows(batches: Iterator[pa.RecordBatch], window: int, period: int) -> Iterator[pa.RecordBatch]:
    """Windows around shared anchors: the earliest of equal ones in the slice as a row, the
    starts of the others, which are repeated for certain, packed in a row per text."""
    for batch in batches:
        for part in slices(batch.take(pc.sort_indices(batch, [("id", "ascending"), ("tag", "ascending")])),
                           "text"):
            words = Words(part["text"])
            single = word_hashes(words)
            rows, shared = _numbers(part["hashes"], part["known"], np.uint64)
            at, hashes = _covered(words, window - period + 1, period, single)
            # A text's own shared anchors: its row is mixed into the hashes compared.
            common = np.isin(hashes ^ mixed(words.rows[at].astype(np.uint64)), shared ^ mixed(rows.astype(np.uint64)))
            marks = np.zeros(len(words.starts) + period + 1, np.int64)
            marks[at[common] + 1] = 1
            marks = np.cumsum(marks)
            starts = words.runs(window)
            starts = starts[marks[starts + period] > marks[starts]]
            hashes = run_hashes(single, window)[starts]
            checks = (run_hashes(single, window, 1)[starts] >> np.uint64(32)).astype(np.int32)
            place = words.place()[starts]
            texts = words.rows[starts]
            # Rows are in id order; of a repeated id, the smaller place comes first.
            ids, tags = np.asarray(part["id"]), np.asarray(part["tag"])
            full = (place << _TAG_BITS) | tags[texts]
            order = np.lexsort((full, ids[texts], checks, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (checks[order[1:]] != checks[order[:-1]])
            # An equal window of the same id, text and place is the same window of a repeated row.
            keep, rest = order[new], order[~new]
            head = keep[np.cumsum(new)[~new] - 1]
            rest = rest[(ids[texts[rest]] != ids[texts[head]]) | (full[rest] != full[head])]
            keep = np.sort(keep)
            packed = _packed(texts[rest], place[rest].astype(np.uint32), len(ids))
            has = _full(packed)
            yield pa.RecordBatch.from_arrays([
                pa.array([None] * len(keep) + [packed[i] for i in has], pa.binary()),
                pa.array(np.concatenate([ids[texts[keep]], ids[has]])),
                pa.array(np.concatenate([full[keep], tags[has]])),
                pa.array(np.concatenate([hashes[keep], mixed(ids[has].astype(np.uint64))]).astype(np.int64)),
                pa.array(np.concatenate([checks[keep], np.zeros(len(has), np.int32)]))],
                names=["known", "id", "place", "hash", "check"])


def _cut(text: pa.Array, at: pa.Array, known: pa.Array, copy: pa.Array, window: int) -> pa.Array:
    """Each text without the words that windows starting at the given places cover; a copy
    loses all its words if it has a window at all."""
    words = Words(text)
    rows, starts = _numbers(at, known, np.uint32)
    starts = starts.astype(np.int64)
    edges = np.zeros(len(words.starts) + 1, np.int64)
    starts = np.unique(words.first[rows] + starts)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    whole = np.flatnonzero(np.asarray(copy) & (np.diff(words.first) >= window))
    np.add.at(edges, words.first[whole], 1)
    np.add.at(edges, words.first[whole + 1], -1)
    gone = np.cumsum(edges)[:-1] > 0
    removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (np.diff(words.first) > 0) \
        if len(text) else np.zeros(0, np.int64)
    out = text.to_pylist()
    data = words.data.tobytes()
    for row in np.flatnonzero(removed):
        first, last = words.first[row], words.first[row + 1]
        stays = ~gone[first:last]
        # A run of kept words reaches from its first word to the next removed one.
        turn = np.flatnonzero(np.diff(np.concatenate([[False], stays, [False]]).astype(np.int8)))
        stops = np.append(words.starts[first:last], words.offsets[row + 1])
        pieces = [data[stops[a]:stops[b]] for a, b in zip(turn[::2], turn[1::2])]
        head = data[words.offsets[row]:words.starts[first]] if stays[0] else b""
        out[row] = (head + b"".join(pieces)).decode("utf-8", "replace")
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(np.diff(words.first)),
                                       pa.array(removed.astype(np.int64))], names=["text", "n_words", "n_removed"])
