"""The best rows for every beginning of a text that many rows share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.operators.ordering import numbered


def common_length(a: str, b: str) -> Column:
    """How many code points two texts have in common from their start."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    return F.when(F.col(a) == F.col(b), F.length(a)).otherwise(F.array_position(same, False) - 1).cast("int")


def top_by_prefix(rows: DataFrame, text: str, best: list[str], n: int, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``prefix, pos, *best`` of the first ``n`` rows of each prefix, in descending order of ``best``,
    whose columns must tell all rows apart.

    Prefixes are the first character of each text, and the beginnings one character longer than a
    prefix of more than ``n`` rows. How long a row's prefixes get follows from its neighbours in the
    order of the texts: ``n + 1`` rows in a row share what the first and the last of them share. So
    nothing goes through the prefixes length by length, and no prefix is made that isn't wanted.
    Before rows of a prefix meet, each task keeps only its own first ``n``. ``cut`` writes a table
    and reads it back.
    """
    placed = cut(numbered(rows.select(text, *best), [text, *best], cut))
    last = placed.select((F.col("number") - n).alias("number"), F.col(text).alias("_last"))
    runs = placed.select("number", text).join(last, "number").select("number", common_length(text, "_last").alias("_shared"))
    shared = (runs.where(F.col("_shared") > 0)
              .select(F.explode(F.sequence("number", F.col("number") + n)).alias("number"), "_shared")
              .groupBy("number").agg(F.max("_shared").alias("_shared")))
    longest = F.least(F.coalesce("_shared", F.lit(0)) + 1, F.length(text))
    begun = (placed.join(shared, "number", "left").select(text, *best, F.explode(F.sequence(F.lit(1), longest)).alias("_n"))
             .select(F.left(F.col(text), F.col("_n")).alias("prefix"), *best))
    order = Window.partitionBy("prefix").orderBy(*[F.desc(c) for c in best])
    return begun.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n).select("prefix", "pos", *best)
