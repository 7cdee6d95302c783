"""Token ids in compact files: Simple-8b words, in blocks of whole documents.

A file is a Parquet part whose rows are blocks in document order. A block holds the ids of
its documents as 64-bit words: the top four bits select how many ids the other 60 bits
carry and how wide each is. Ids too wide for any slot leave a zero there and are listed
beside the words. The documents' lengths give each document's place in the block, and
``start`` gives the block's place in its part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.tokens import encoder

#: Ids per word and bits per id, by selector.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
             (3, 20), (2, 30), (1, 60)]
#: Text pieces that a Python worker remembers while it writes, in about 150 MB.
REMEMBERED = 800_000
_COUNTS = np.array([n for n, _ in SELECTORS])

BLOCK = "part int, block int, start long, doc_ids array<long>, lengths array<long>, words binary, " \
        "wide_at array<long>, wide array<decimal(20,0)>"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unsigned ids as 64-bit words, and the places and values of ids of over 60 bits.

    Each word takes as many of the next ids as fit one selector.
    """
    ids = ids.astype(np.uint64)
    wide_at = np.flatnonzero(ids >> np.uint64(60))
    wide = ids[wide_at]
    ids[wide_at] = 0
    n = len(ids)
    padded = np.append(ids, np.zeros(60, np.uint64))
    # widest[m][i]: bits of the widest of the m ids from i on. Rounding to a float only matters beyond 53 bits,
    # where the last selector is the only one left.
    widest = {1: np.frexp(padded.astype(np.float64))[1].astype(np.uint8)}
    for m in (1, 2, 4, 8, 16):
        widest[2 * m] = np.maximum(widest[m][:-m], widest[m][m:])
    choice = np.full(n, len(SELECTORS) - 1, np.int8)
    for k in range(len(SELECTORS) - 2, -1, -1):  # the fullest word that fits comes last and stays
        count, bits = SELECTORS[k]
        m = 1 << count.bit_length() - 1
        m, rest = min(m, 32), count - min(m, 32)
        choice[np.maximum(widest[m][:n], widest[m][rest:rest + n]) <= bits] = k
    step, at, starts = _COUNTS[choice].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(chosen == k)
        if len(own):
            first, packed = starts[own], words[own]
            for i in range(count):
                packed |= padded[first + i] << np.uint64(i * bits)
            words[own] = packed
    return words, wide_at, wide


def unpack_ids(words: np.ndarray, n: int, wide_at: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ``n`` ids behind ``pack_ids``'s results."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    starts = np.cumsum(_COUNTS[chosen]) - _COUNTS[chosen]
    out = np.zeros(n + 60, np.uint64)
    for k, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(chosen == k)
        for i in range(count if len(own) else 0):
            out[starts[own] + i] = words[own] >> np.uint64(i * bits) & np.uint64((1 << bits) - 1)
    out[wide_at] = wide
    return out[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = 1 << 18) -> None:
    """Writes every text's ids, followed by ``end_id``, in ascending ``doc_id`` order.

    A block is closed at the first document end after ``block_ids`` ids. Null texts count as
    empty and leave ``end_id`` only. Rows without id come first; rows that repeat an id stand
    side by side, in the order of their texts. An empty table writes no block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, REMEMBERED).encode_column, TaskContext.get().partitionId()
        block, start, size, docs, own = 0, 0, 0, [], []

        def closed():
            words, wide_at, wide = pack_ids(np.concatenate(own))
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "start": start, "doc_ids": docs, "lengths": [len(x) for x in own],
                "words": words.astype("<u8").tobytes(), "wide_at": wide_at.tolist(), "wide": wide.tolist()}], schema)

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch)):
                docs.append(doc)
                own.append(np.append(ids, np.uint32(end_id)))
                size += len(own[-1])
                if size >= block_ids:
                    yield closed()
                    block, start, size, docs, own = block + 1, start + size, 0, [], []
        if own:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("words", pa.binary()),
                        ("wide_at", pa.list_(pa.int64())), ("wide", pa.list_(pa.decimal128(20, 0)))])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(run, BLOCK).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: its place among all ids, and its ids as
    little-endian unsigned 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch[name][row].as_py() for name in batch.schema.names}
                ends = np.cumsum(x["lengths"])
                ids = unpack_ids(np.frombuffer(x["words"], "<u8"), int(ends[-1]), np.array(x["wide_at"], np.int64),
                                 np.array([int(v) for v in x["wide"]], np.uint64)).astype("<u4")
                starts = ends - x["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(x["doc_ids"], pa.int64()), pa.array(starts + x["start"] + x["before"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row per part, so that one task can add them up and every task can have them all.
    parts = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    return blocks.join(F.broadcast(parts.select("part", before.alias("before"))), "part").mapInArrow(
        run, "doc_id long, start long, ids binary")
