"""Generic relational steps: grouped counts, top-N, ranks and integer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_STATS = ["Mean", "Sum", "Min", "Max", "Var"]


def count_by_key(df: DataFrame, key: str | list[str], out: str = "cnt") -> DataFrame:
    """Rows per key. Spark counts map-side before the shuffle, which also absorbs hot keys."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def keep_members(df: DataFrame, members: DataFrame, key: str, member_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``members`` (a semi join: never multiplies rows)."""
    member_key = member_key or key
    right = members.select(F.col(member_key).alias(key)).where(F.col(key).isNotNull())
    return df.join(right, on=key, how="left_semi")


def top_n(df: DataFrame, measure: str, key: str, n: int = 10, ascending_output: bool = True) -> DataFrame:
    """The ``n`` largest ``(measure, key)`` pairs; a tie on the measure goes to the larger key.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own top ``n`` and
    one task merges them, so only ``n`` rows per task cross the network. The result is
    returned in ascending ``(measure, key)`` order, the order in which it is written.
    """
    n = max(int(n), 0)
    best = df.orderBy(F.col(measure).desc(), F.col(key).desc()).limit(n)
    if ascending_output:
        best = best.orderBy(F.col(measure).asc(), F.col(key).asc())
    return best


def competition_rank(df: DataFrame, col: str, out: str = "rank",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Zero-based competition rank: the number of rows (in the same partition) with a
    strictly smaller ``col``. Ties share a rank and leave a gap (1, 2, 2, 4 give 0, 1, 1, 3).

    Rather than one window over every row (a single task), rows are first counted per
    distinct value; a running sum over those counts gives each value its rank, and the
    ranks are joined back. The distinct values of a count column that sums to L number at
    most about sqrt(2L), so the ranked table stays small however many rows are ranked.
    """
    parts = list(partition_by or [])
    freq = df.groupBy(*parts, col).agg(F.count(F.lit(1)).alias("_rows"))
    window = Window.partitionBy(*parts).orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select(*parts, col, F.coalesce(F.sum("_rows").over(window), F.lit(0))
                        .cast("bigint").alias(out))
    return df.join(ranks, on=[*parts, col], how="inner")


def integer_summary(df: DataFrame, col: str) -> DataFrame:
    """One row of integer statistics of ``col``: ``k, Sum, Min, Max, Mean, Var``.

    ``Mean = Sum div k`` and ``Var = sum((c - Mean)^2) div k``, taken around the truncated
    mean, computed in one pass from ``sum(c)`` and ``sum(c^2)`` with exact decimals, so
    nothing overflows silently. Values are assumed non-negative (counts), where ``div``
    equals floor division. An empty input gives ``k = 0``.
    """
    c = F.col(col).cast("decimal(38,0)")
    agg = df.agg(F.count(col).alias("k"), F.sum(c).alias("_s"), F.sum(c * c).alias("_s2"),
                 F.min(col).cast("bigint").alias("Min"), F.max(col).cast("bigint").alias("Max"))
    with_mean = agg.selectExpr("k", "_s", "_s2", "Min", "Max",
                               "CASE WHEN k > 0 THEN _s div k END AS Mean")
    return with_mean.selectExpr(
        "k", "CAST(_s AS BIGINT) AS Sum", "Min", "Max", "Mean",
        "CAST(CASE WHEN k > 0 THEN (_s2 - 2 * Mean * _s + k * Mean * Mean) div k END AS BIGINT) AS Var")


def summary_rows(summary: DataFrame) -> DataFrame:
    """Reshape an ``integer_summary`` row into ``(stat, value)`` rows Mean, Sum, Min, Max,
    Var, in that order. ``k = 0`` (no values) gives no rows."""
    stack = "stack(5, " + ", ".join(f"'{name}', `{name}`" for name in SUMMARY_STATS) + ") as (stat, value)"
    return (summary.where(F.col("k") > 0)
            .select(F.expr(stack))
            .select(F.col("stat"), F.col("value").cast("bigint")))


def zero_count_keys(counts: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Keys whose count is zero, without the count."""
    return counts.where(F.col(cnt) == 0).select(key)
