"""Exact duplicates: new batches of texts against the texts already kept.

The texts kept so far form an immutable snapshot with a static filter over their digests.
The digests of a new batch are first grouped among themselves, then screened by the filter.
Only those it may hold are looked up in the snapshot and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.common import WHITE, stored
from pagetally.llm.filters import build, may_contain


#: Matched digests are marked in a table of up to ``2 ** 18`` rows of 64 bits.
MARK_BITS = 18


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE, " ")


def text_digest() -> Column:
    """The SHA-256 of the normalised text."""
    return F.unhex(F.sha2(normalised(), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, row`` of every text; ``row`` is a number of its own, which changes if
    the result is computed again."""
    return docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"), F.monotonically_increasing_id().alias("row"))


def grouped(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, keep_row, n`` of every different digest: the row with the smallest id,
    and how many there are. Rows without id come last."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    return (digests.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n"))
            .select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "n"))


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in digests), ">u8").astype(np.uint64)


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """``bucket, seed, segment, slots``: a binary-fuse filter for each bucket of digests."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows.bucket[0], *build(np.unique(_keys(rows.digest))))],
                            columns=["bucket", "seed", "segment", "slots"])
    return (snapshot.select("digest", _bucket(buckets)).groupBy("bucket")
            .applyInPandas(run, "bucket int, seed int, segment int, slots binary"))


def screened(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``batch`` that the snapshot behind ``filters`` may hold."""
    def run(new: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(new) or not len(own):
            return new[:0][["digest"]]
        return new[may_contain((own.seed[0], own.segment[0], own.slots[0]), _keys(new.digest))][["digest"]]
    return (batch.select("digest", _bucket(buckets)).groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(run, "digest binary"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _mark_of(digest: str) -> Column:
    return F.shiftright(F.xxhash64(digest), 64 - MARK_BITS)


def _bit_of(digest: str) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(63)).cast("int")


def _marks(digests: DataFrame) -> DataFrame:
    """``mark, bits``: one bit for each of the digests, to tell most other texts apart before
    they are moved. At most ``2 ** MARK_BITS`` rows, whatever the number of digests, so it can
    go to every task; with very many digests it lets more texts through."""
    return F.broadcast(digests.groupBy(_mark_of("digest").alias("mark"))
                       .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit_of("digest"))).alias("bits")))


def matched_texts(texts: DataFrame, pairs: DataFrame, marks: DataFrame, kept: str, name: str) -> DataFrame:
    """``digest`` and the text, as ``name``, of the row that each group of ``pairs`` keeps; ids may
    repeat or be missing. The marks are a semi join of their own: Spark would move an inner join
    behind the one with the pairs, for which all texts would then be shuffled."""
    own = texts.select(F.col("doc_id").cast("long").alias("id"), text_digest().alias("d"), normalised().alias("t"))
    marked = (_mark_of("d") == F.col("mark")) & (F.getbit("bits", _bit_of("d")) == 1)
    return (own.join(marks, marked, "left_semi")
            .join(pairs, (F.col("d") == F.col("digest")) & F.col("id").eqNullSafe(F.col(kept)), "left_semi")
            .groupBy(F.col("d").alias("digest")).agg(F.any_value("t").alias(name)))


def add_batch(snapshot: DataFrame, kept_texts: DataFrame, batch: DataFrame, new_texts: DataFrame,
              per_bucket: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """Screens a batch's groups against a snapshot's: ``(known, fresh)``.

    ``snapshot`` and ``batch`` come from ``grouped``; ``kept_texts`` and ``new_texts`` are the
    ``doc_id, text`` rows behind them. ``known`` has each batch group whose text the snapshot
    holds, with the ``old_id`` and ``old_row`` kept there and its ``old_n`` rows; ``fresh`` has the others.
    Digests are spread over buckets of about ``per_bucket``, which bounds each filter.
    """
    buckets = 1 + max(snapshot.count(), batch.count()) // per_bucket
    maybe = screened(batch, snapshot_filters(snapshot, buckets), buckets)
    old = snapshot.select("digest", F.col("keep_id").alias("old_id"), F.col("keep_row").alias("old_row"),
                          F.col("n").alias("old_n"))
    pairs = stored(batch.join(maybe, "digest", "left_semi").join(old, "digest"), "matches")

    marks = _marks(pairs)

    same = (matched_texts(new_texts, pairs, marks, "keep_id", "a").join(matched_texts(kept_texts, pairs, marks, "old_id", "b"), "digest")
            .where("a = b").select("digest"))
    known = stored(pairs.join(same, "digest", "left_semi"), "known")
    return known, batch.join(known, "digest", "left_anti")


def deduplicate(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row of ``docs``.

    Texts are equal if they are the same once each run of ASCII white space is one space; of
    equal texts the row with the smallest ``doc_id`` stays, and ``group_size`` counts them
    all. Of rows that repeat an id and a text, one stays. The rows in the lower half of the id range are taken as the snapshot, the others as
    a new batch. Null texts count as empty. A row without id only stays (as ``keep_id`` null)
    if no equal text has an id. Other columns are not read.
    """
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = ((ends.low or 0) + (ends.high or 0)) // 2
    late = F.coalesce(F.col("doc_id") > middle, F.lit(True))
    digests = stored(text_digests(docs).withColumn("late", late), "digests")
    snapshot, batch = (stored(grouped(digests.where(x)), "groups") for x in (~F.col("late"), F.col("late")))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known, fresh = add_batch(snapshot, texts.where(~late), batch, texts.where(late))
    total = (F.coalesce("more", F.lit(0)) + F.col("n")).alias("group_size")
    groups = (snapshot.join(known.select("digest", F.col("n").alias("more")), "digest", "left")
              .select("digest", F.lit(False).alias("late"), "keep_id", "keep_row", total)
              .unionByName(known.select("digest", F.lit(True).alias("late"), F.col("old_id").alias("keep_id"), F.col("old_row").alias("keep_row"),
                                        (F.col("n") + F.col("old_n")).alias("group_size")))
              .unionByName(fresh.select("digest", F.lit(True).alias("late"), "keep_id", "keep_row", F.col("n").alias("group_size"))))
    return digests.join(groups, ["digest", "late"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text: the one that ``deduplicate`` keeps."""
    rows = (deduplicate(docs).groupBy(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest"))
            .agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("n")).where("not stays or n > 1"))
    rows = stored(rows, "copies")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_digest().alias("text_digest"))
    same = (F.col("text_digest") == F.col("own_digest")) & F.col("id").eqNullSafe(F.col("own_id"))
    # Rows that share id and text can't be told apart by a join.
    again = keyed.join(rows.where("stays"), same, "left_semi").dropDuplicates(["id", "text_digest"])
    return keyed.join(rows, same, "left_anti").unionByName(again).select("row.*")
