"""Pairs of texts that one edit turns into each other, without comparing all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts take part only if another text shares a half with them.
SHORT = 16


def _with_half_shared(texts: DataFrame, least: int) -> DataFrame:
    """The texts of ``least`` or more code points that share a half with another text, which may
    be one shorter.

    One edit leaves the half without it unchanged. Where the lengths differ, the longer text is
    cut where the shorter one is, so each text is cut for its own length and for one less. Only
    halves that occur twice are looked for, never pairs, so a very common half costs no more.
    """
    def halves(length: Column) -> list[Column]:
        cut = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("n"), F.lit(side).alias("side"), part.alias("half")) for side, part in (
            ("start", F.xxhash64(F.substring("text", F.lit(1), cut))),
            ("end", F.xxhash64(F.right("text", length - cut))))]

    size = F.length("text")
    parts = texts.where(size >= least - 1).select("id", F.inline(F.array(*halves(size), *halves(size - 1))))
    shared = parts.groupBy("n", "side", "half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    keep = parts.join(shared, ["n", "side", "half"], "left_semi").select("id").distinct()
    return texts.where(size >= least).join(keep, "id", "left_semi")


def one_edit_pairs(texts: DataFrame, short: int = SHORT) -> DataFrame:
    """``a, b`` for all pairs of different texts where inserting, deleting or replacing exactly one
    code point of ``a`` gives ``b``; ``a`` is the smaller in code-point order.

    ``texts(text)`` holds each text once, none of them null or empty. Two texts of equal length
    are such a pair if they become equal once the character at one same place is left out; else
    leaving out one of the longer text's characters gives the shorter one. So every text meets its
    partners, and only them, on its one-character deletions: a group of m texts gives m * m / 2
    result rows and nothing besides. A text has as many deletions as characters; to keep long
    texts cheap, those above ``short`` are first checked for a half in common with another text.
    Deletions are matched by a 64-bit hash, and the pairs found are compared once more.
    """
    named = texts.select("text", F.xxhash64("text").alias("id"))
    taken = named.where(F.length("text") < short).unionByName(_with_half_shared(named, short))
    # One row per character, not an array per text: Spark would work the array out again for every
    # text as a filter, the long ones without a partner too.
    letters = taken.select("id", "text", F.length("text").alias("n"), F.explode(F.sequence(F.lit(1), F.length("text"))).alias("place"))
    before, after = F.substring("text", F.lit(1), F.col("place") - 1), F.substring("text", F.col("place") + 1, F.col("n"))
    # Within a run of one character, leaving out any of them gives the same text; the last one stands for all.
    last = F.substring("text", F.col("place"), F.lit(1)) != F.substring("text", F.col("place") + 1, F.lit(1))
    rest = F.concat(before, after)
    left_out = letters.select("id", F.xxhash64("n", "place", rest).alias("key"), F.xxhash64(rest).alias("rest"), last.alias("last"))
    # Spark takes these rows for as few as the texts, so it has to be told not to broadcast them.
    replaced = (left_out.select("id", "key").hint("merge")
                .join(left_out.select(F.col("id").alias("other"), "key"), "key").where("id < other"))
    inserted = (left_out.where("last").select("id", F.col("rest").alias("other"))
                .join(named.select(F.col("id").alias("other")), "other", "left_semi"))
    pairs = replaced.select("id", "other").unionByName(inserted.select("id", "other"))
    one = named.select("id", F.col("text").alias("x"))
    two = named.select(F.col("id").alias("other"), F.col("text").alias("y"))
    return (pairs.join(one, "id").join(two, "other").where(F.levenshtein("x", "y", 1) == 1)
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
