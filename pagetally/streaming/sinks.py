"""Exactly-once sinks for ``foreachBatch``, and readers for what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.sources.layers import LayeredTable, read_folder


class BatchFolders:
    """Each micro-batch's rows in ``<root>/batch_id=<id>`` (replacing a replayed batch)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows written so far, with their ``batch_id`` (empty before the first batch)."""
        return read_folder(spark, self.root, f"{schema}, batch_id BIGINT")


class KeyedUpdates:
    """A keyed table kept current by the rows that each micro-batch changed.

    Each batch is a layer of a ``LayeredTable``, so a replayed batch changes nothing and reading
    does not slow down with the number of batches.
    """

    def __init__(self, root: str, keys: list[str]):
        self._table = LayeredTable(root, keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._table.put(df, f"batch {batch_id}")

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._table.current(spark, schema)
