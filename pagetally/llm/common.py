"""Small helpers the operators share: tables, stored intermediate results, words of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.session import scratch_path

#: ASCII white space, which separates words everywhere in this subpackage.
WHITE = "[\\x20\\x09-\\x0D]+"
WHITE_CHARS = " \t\n\x0b\f\r"
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Takes the place of a missing id, so that such rows sort first and still join.
NO_ID = -(2 ** 63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage and keeps costly columns from being computed again; a lost executor
    takes nothing along.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_first(name: str = "doc_id") -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def words_of(text: Column) -> Column:
    """The maximal runs of other characters than white space; null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE_CHARS, " " * len(WHITE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most_bytes`` of text each (one row at least),
    which bounds the memory of whatever is computed per byte or word."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), np.int64))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks


class Words:
    """The words of a column of texts, as positions in one byte buffer.

    ``data`` holds the UTF-8 bytes of all rows, ``offsets`` each row's first byte and the
    end; ``starts``, ``ends`` and ``rows`` have an entry per word, and row ``r`` owns the
    words ``first[r]`` to ``first[r + 1] - 1``. A null text has no words. ``apart`` says of each
    byte whether it separates words.
    """

    def __init__(self, texts: pa.Array, apart: np.ndarray = _IS_WHITE):
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
            if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[:self.offsets[-1]]
        solid = ~apart[self.data]
        heads = self.offsets[:-1][np.diff(self.offsets) > 0]
        begin, end = solid.copy(), solid.copy()
        begin[1:] &= ~solid[:-1]
        begin[heads] = solid[heads]
        end[:-1] &= ~solid[1:]
        end[heads[1:] - 1] = solid[heads[1:] - 1]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def place(self) -> np.ndarray:
        """Each word's number within its text, from 0."""
        return np.arange(len(self.starts)) - self.first[self.rows]

    def runs(self, length: int) -> np.ndarray:
        """Numbers of the words that begin ``length`` words of one text."""
        n = max(len(self.starts) - length + 1, 0)
        return np.flatnonzero(self.rows[:n] == self.rows[length - 1:length - 1 + n])
