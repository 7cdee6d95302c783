"""Near duplicates by SimHash fingerprints, found through blocks of equal bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.common import Words, slices, stored
from pagetally.llm.components import components

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEED = 42
#: Fingerprints that are searched together before their bucket is split.
BUCKET = 10_000


def _text_hash() -> Column:
    """Tells rows apart that share an id."""
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint, text_hash`` of every text; the fingerprint is a 64-bit long.

    A-Z become lower case; the text's words, split at ASCII white space, form shingles of
    ``shingle`` words joined by one space, repeats included. Each shingle's XXH64 (seed 42)
    votes on every bit, and a bit is set if more than half of the votes are for it. A text
    with fewer words is one shingle; a null text or one without words has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bits = _fingerprints(part["text"], shingle)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(bits.view(np.int64)), part["text_hash"]],
                                                 names=["doc_id", "fingerprint", "text_hash"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash().alias("text_hash")).mapInArrow(
        run, "doc_id long, fingerprint long, text_hash string")


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words(texts)
    size = words.ends - words.starts
    # All words again, lower-cased and with one space after each.
    to = np.cumsum(size + 1) - size - 1
    joined = np.full(int((size + 1).sum()), 32, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[to + size] = False
    covered = np.zeros(len(words.data) + 1, np.int8)
    covered[words.starts] += 1
    covered[words.ends] -= 1
    joined[inside] = _LOWER[words.data[np.cumsum(covered[:-1], dtype=np.int8) > 0]]
    joined = joined.tobytes()
    out = np.zeros(len(texts), np.uint64)
    for row in np.flatnonzero(np.diff(words.first)):
        first, last = words.first[row], words.first[row + 1]
        n = min(shingle, last - first)
        begin, end = to[first:last - n + 1], to[first + n - 1:last] + size[first + n - 1:last]
        votes = np.zeros(64, np.int64)
        for at in range(0, len(begin), 1 << 14):
            cut = map(joined.__getitem__, map(slice, begin[at:at + (1 << 14)].tolist(),
                                              end[at:at + (1 << 14)].tolist()))
            hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, cut, repeat(_SEED))), np.uint8)
            votes += np.unpackbits(hashes).reshape(-1, 64).sum(0, np.int32)
        out[row] = np.packbits(votes * 2 > len(begin)).view(">u8")[0]
    return out


def _blocks(bits: list[int], n: int) -> list[int]:
    """``bits`` cut into ``n`` masks of about the same size."""
    cuts = np.linspace(0, len(bits), n + 1).round().astype(int)
    return [sum(1 << x for x in bits[a:b]) for a, b in zip(cuts, cuts[1:])]


def buckets(prints: DataFrame, distance: int = 4, most: int = BUCKET) -> DataFrame:
    """``key, fingerprint, id``: rows of ``prints(id, fingerprint)`` in buckets, so that any two
    fingerprints at most ``distance`` bits apart share one.

    The 64 bits are cut into ``distance + 2`` blocks. Two close fingerprints agree on two
    blocks at least, so they meet in the bucket of one pair of blocks. Where that has over
    ``most`` rows, its other bits are cut into ``distance + 1`` blocks, of which the two agree
    on one at least, and each gives a bucket of its own.
    """
    pairs = [x | y for x, y in combinations(_blocks(list(range(64)), distance + 2), 2)]
    signed = lambda m: F.lit(m - 2 ** 64 if m >= 2 ** 63 else m)
    key = lambda i, m: F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(signed(m)))
    finer = [[pair | m for m in _blocks([x for x in range(64) if not pair >> x & 1], distance + 1)] for pair in pairs]
    found = prints.select("fingerprint", "id", F.posexplode(F.array(*[key(i, m) for i, m in enumerate(pairs)])).alias("pair", "key"))
    large = found.groupBy("key").count().where(F.col("count") > most).select("key", F.lit(True).alias("large"))
    parts = F.lit(None)
    for i, masks in enumerate(finer):
        parts = F.when(F.col("pair") == i, F.array(*[key(len(pairs) + i * len(masks) + k, m) for k, m in enumerate(masks)])).otherwise(parts)
    return (found.join(large, "key", "left")
            .select(F.explode(F.when(F.col("large"), parts).otherwise(F.array("key"))).alias("key"), "fingerprint", "id"))


def link_close(prints: DataFrame, distance: int = 4, most: int = BUCKET) -> DataFrame:
    """``a, b`` links that join all ``fingerprint`` values of ``prints(id, fingerprint)``
    at most ``distance`` bits apart into the same groups as all such pairs would.

    Distances are counted within ``buckets``. A bucket gives a spanning forest of its close
    pairs, never all pairs. ``prints`` needs each fingerprint once.
    """
    return (buckets(prints, distance, most).repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(lambda batches: _forest(batches, distance), "a long, b long"))


def _forest(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    def links(keys, prints, ids):
        """Of each run of equal keys: (from, to) along breadth-first searches by distance."""
        cuts = np.flatnonzero(np.diff(keys)) + 1
        begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        found = []
        pair = np.flatnonzero(end - begin == 2)
        near = np.bitwise_count(prints[begin[pair]] ^ prints[begin[pair] + 1]) <= distance
        found.append(np.stack([ids[begin[pair][near]], ids[begin[pair][near] + 1]], 1))
        for a, b in zip(*(x[end - begin > 2].tolist() for x in (begin, end))):
            left = np.arange(a, b)
            while len(left) > 1:
                queue, left = [left[0]], left[1:]
                while queue and len(left):
                    at = queue.pop()
                    close = np.bitwise_count(prints[left] ^ prints[at]) <= distance
                    if close.any():
                        new, left = left[close], left[~close]
                        found.append(np.stack([np.full(len(new), ids[at]), ids[new]], 1))
                        queue.extend(new.tolist())
        both = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    kept = []  # the last run of a batch may go on in the next
    for batch in batches:
        keys = np.asarray(batch["key"])
        if not len(keys):
            continue
        kept.append((keys, np.asarray(batch["fingerprint"]).view(np.uint64), np.asarray(batch["id"])))
        if keys[0] == keys[-1] == kept[0][0][-1]:
            continue
        keys, prints, ids = map(np.concatenate, zip(*kept))
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield links(keys[:cut], prints[:cut], ids[:cut])
        kept = [(keys[cut:], prints[cut:], ids[cut:])]
    if kept:
        yield links(*map(np.concatenate, zip(*kept)))


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id, fingerprint, text_hash, first`` of every row; ``first`` is the ``doc_id`` and
    ``text_hash`` of the group's first row, rows without id last."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    joined = components(link_close(groups.select("fingerprint", F.col("fingerprint").alias("id")), distance))
    # Most fingerprints are close to no other and need no common first row.
    linked = groups.join(joined, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first")
    common = linked.groupBy("component").agg(F.min("first").alias("common"))
    better = linked.join(common, "component").select("fingerprint", "common")
    classes = groups.join(better, "fingerprint", "left").select("fingerprint", F.coalesce("common", "first").alias("first"))
    return prints.join(classes, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Texts are linked whose fingerprints (see ``fingerprints``) differ in ``distance`` bits
    at most; ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included. Equal fingerprints are brought together first, so a group of copies counts
    once in the search. Empty and null texts share fingerprint 0 and are linked like any
    other. Rows without id are linked too but name no component unless it has no other row;
    then it is null. Repeated ids give a row each, and don't link different texts. Other
    columns are not read.
    """
    return _grouped(docs, shingle, distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The first row of each group of near duplicates, by ``doc_id`` and then by a hash of the
    text. Rows that share both all stay or go, so exact copies should be taken out before."""
    gone = (_grouped(docs, shingle, distance)
            .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))))
            .select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), _text_hash().alias("hash"))
    return rows.join(gone, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash")), "left_anti").select("row.*")
