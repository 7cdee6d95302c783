"""What each of several filters removes, in every order that they could be applied in.

A text fails a set of filters, its mask; in any order, the first of them removes it. All
orders that begin alike stand together when orders are numbered lexicographically (their
Lehmer rank). So for one mask and one step, the orders in which that step removes it form a
few runs of ranks. Each mask's number of texts is added where such a run begins and taken off
behind its end; running sums over the ranks then give every order's figures at once. Texts are
read once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.common import id_or_first, stored, words_of

COUNTED = ["texts", "good", "toxic"]


def first_rank(prefix: tuple[int, ...], n: int) -> int:
    """The lexicographic number, from 0, of the first order of ``n`` things that begins so."""
    return sum(sum(later < here for later in set(range(n)) - set(prefix[:i])) * factorial(n - 1 - i)
               for i, here in enumerate(prefix))


def removal_spans(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``mask, step, first, behind``: ranks ``first`` to ``behind - 1`` remove the mask at ``step``.

    The filters before that step aren't in the mask, the step's own is, later ones may be.
    """
    for step in range(1, n + 1):
        for prefix in permutations(range(n), step):
            first, later = first_rank(prefix, n), set(range(n)) - set(prefix)
            for size in range(len(later) + 1):
                for others in combinations(later, size):
                    yield sum(1 << f for f in (prefix[-1], *others)), step, first, first + factorial(n - step)


def audit(masks: DataFrame, letters: str) -> DataFrame:
    """Every order's figures from ``masks(part, mask, texts, good, toxic)``, which holds numbers
    of texts; bit ``i`` of a mask is the filter ``letters[i]``.

    A row per ``part``, ``filter_order`` and ``step``: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail the step's filter but were removed before), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (of those removed), and ``shapley``, what the
    filter removes summed over all orders. No masks give no rows.
    """
    n = len(letters)
    if not 1 <= n <= 6 or list(letters) != sorted(set(letters)):
        raise ValueError("between one and six different letters are needed, in order")
    spark = masks.sparkSession
    spans = spark.createDataFrame(list(removal_spans(n)), "mask int, step int, first int, behind int")
    counts = [F.col(c) for c in COUNTED]
    ends = F.array(F.struct(F.col("first").alias("rank"), *counts),
                   F.struct(F.col("behind").alias("rank"), *[(-c).alias(name) for c, name in zip(counts, COUNTED)]))
    changes = (masks.join(spans, "mask").select("part", "step", F.inline(ends))
               .groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTED]))

    parts = masks.groupBy("part").agg(F.sum("texts").alias("all"))
    grid = (parts.select("part", "all", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")))
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    removed = grid.join(changes, ["part", "step", "rank"], "left").select(
        "part", "all", "rank", "step", *[F.coalesce(F.sum(c).over(by_rank), F.lit(0)).alias(c) for c in COUNTED])

    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    named = removed.withColumn("filter_order", F.get(orders, F.col("rank"))).withColumn(
        "letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    failing = masks.select("part", "texts", "mask", F.posexplode(F.array(*map(F.lit, letters))).alias("bit", "letter")).where(
        F.expr("shiftright(mask, bit) & 1 = 1"))
    fails = failing.groupBy("part", "letter").agg(
        F.sum("texts").alias("fails"), F.sum(F.when(F.expr("mask = shiftleft(1, bit)"), F.col("texts"))).alias("unique"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    whole = named.select("*", (F.col("all") - F.sum("texts").over(so_far)).alias("kept"),
                         F.sum("texts").over(Window.partitionBy("part", "letter")).alias("shapley"))
    none = F.lit(0)
    return whole.join(fails, ["part", "letter"], "left").select(
        "part", "filter_order", "step", "kept", F.col("texts").alias("removed"),
        (F.coalesce("fails", none) - F.col("texts")).alias("redundant"), F.coalesce("unique", none).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley")


def text_filters() -> dict[str, Column]:
    """Failure conditions over ``text`` and its ``words``, by letter. E, for copies, needs other rows."""
    text, words = F.col("text"), F.col("words")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]++", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals.cast("long") > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many texts of each ``part`` (language; null counts as empty) fail which filters.

    Bits 0 to 3 are A (under 200 words), B (under half of them different), C (over 3 % capital
    letters A-Z) and D (a character of ``#$%&*|``); bit 4 is E, equal to the text of a smaller
    ``doc_id`` anywhere in ``docs``. ``good`` and ``toxic`` count rows with ``quality`` or
    ``toxic`` 1 in ``labels(doc_id, quality, toxic)``; of repeated labels one such is enough.

    Null texts count as empty. Rows without id count as earliest and have no labels. Of rows that
    repeat an id and text, all but one count as copies.
    """
    filters = text_filters()
    mask = reduce(Column.__add__, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())])
    judged = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("words", words_of(F.col("text")))
              .select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")))
    judged = stored(judged, "failures")  # what follows reads it twice, the texts once
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    judged = judged.join(marks, "doc_id", "left").select(
        "part", "mask", "digest", id_or_first().alias("id"), F.lit(1).cast("long").alias("texts"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])
    # Every row first counts as a copy; then the earliest of each text is moved. So a text with
    # very many copies never meets in one task.
    copy = 1 << len(filters)
    firsts = judged.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", *COUNTED)).alias("first")).select("first.*")
    moved = F.array(F.struct("part", "mask", *COUNTED), F.struct(
        "part", (F.col("mask") + copy).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTED]))
    every = judged.select("part", (F.col("mask") + copy).alias("mask"), *COUNTED)
    return (every.unionByName(firsts.select(F.inline(moved))).groupBy("part", "mask")
            .agg(*[F.sum(c).alias(c) for c in COUNTED]).where("texts > 0"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit`` of the five filters that ``failure_masks`` describes over ``docs(doc_id, text, lang)``."""
    return audit(stored(failure_masks(docs, labels), "failure-masks"), "ABCDE")
