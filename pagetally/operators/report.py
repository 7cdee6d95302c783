"""Report steps: the ordered first lines of a result and a digest of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_LINES = 100


def report_head(df: DataFrame, line: Column, order: list[tuple[Column, bool]], job: str,
                limit: int = REPORT_LINES) -> DataFrame:
    """The first ``limit`` rendered lines of ``df``: ``job, pos, line``.

    ``order`` lists ``(expression, descending)`` sort keys. ``orderBy().limit()`` runs as
    a per-task top-``limit`` plus one merge, so only ``limit`` rows per task move; ``pos``
    is then numbered over those few rows.
    """
    names = [f"_o{i}" for i in range(len(order))]
    keyed = df.select(line.alias("line"), *[expr.alias(name) for (expr, _), name in zip(order, names)])
    sort = [F.col(name).desc() if desc else F.col(name).asc() for (_, desc), name in zip(order, names)]
    head = keyed.orderBy(*sort).limit(max(int(limit), 0))
    pos = F.row_number().over(Window.orderBy(*sort)).cast("int")
    return head.select(F.lit(job).alias("job"), pos.alias("pos"), "line")


def report_digest(head: DataFrame) -> DataFrame:
    """MD5 of each job's report lines in ``pos`` order, each followed by LF: ``job, digest``.

    A report holds at most a fixed number of lines, so gathering one job's lines into a
    single array is bounded.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", "line")))
    text = F.array_join(F.transform(ordered, lambda r: F.concat(r["line"], F.lit("\n"))), "")
    return head.groupBy("job").agg(F.md5(F.encode(text, "UTF-8")).alias("digest"))
