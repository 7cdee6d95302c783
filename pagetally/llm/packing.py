"""Packs documents into as few token sequences of a fixed length as it can.

Only lengths decide how pieces fit together, so the plan is made for the histogram of
piece lengths, which has as many entries as a sequence has tokens, whatever the size of
the corpus. Each pattern of lengths is used as often as the histogram allows, and Spark then
hands every piece its place in the sequences of a pattern.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.common import stored
from pagetally.llm.tokens import encoder

#: A plan entry: of ``length``-token pieces, those numbered from ``first`` on fill, ``each`` to
#: a sequence, the sequences from ``sequence`` on, at ``offset``.
SLOT = ["length", "first", "each", "sequence", "offset"]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how often each is taken, whose sum comes closest to ``room`` from below.

    Subset sums as the bits of one number: bit ``s`` is set once some choice sums to ``s``.
    A length available ``n`` times is added in chunks of 1, 2, 4, ... copies.
    """
    steps, sums = [], 1
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left:
            chunk = min(chunk, left)
            steps.append((length, chunk, sums))
            sums |= sums << (length * chunk) & within
            left -= chunk
            chunk *= 2
        if sums >> room:
            break
    best, taken = sums.bit_length() - 1, {}
    for length, chunk, before in reversed(steps):
        if not before >> best & 1:
            best -= length * chunk
            taken[length] = taken.get(length, 0) + chunk
    return taken


def plan_sequences(counts: dict[int, int], room: int) -> np.ndarray:
    """Minimum bin slack over a histogram of piece lengths: an array with columns ``SLOT``.

    A sequence takes the longest piece left and the fullest feasible combination beside it.
    The same pattern is repeated until one of its lengths runs out, so there are at most as
    many patterns as lengths.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fullest({k: n for k, n in left.items() if n}, room - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[k] // n for k, n in pattern.items())
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            slots.append((length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, len(SLOT))


def token_pieces(docs: DataFrame, tokenizer: str, room: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids, task, number``: every text's ids and ``end_id``,
    cut into pieces of ``room`` tokens.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``number`` counts the pieces of one
    length that a task has made, so that they can be numbered overall without a sort.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode_column, TaskContext.get().partitionId()
        made = np.zeros(room + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch)):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), room):
                    part = ids[start:start + room]
                    rows.append((doc, start // room, start, len(part), part.tobytes(), task, int(made[len(part)])))
                    made[len(part)] += 1
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "task", "number"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, task int, number long")


def pack(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` of every piece.

    Only texts with more than ``room`` tokens, ``end_id`` included, are cut. A sequence's
    pieces follow each other from offset 0 without a gap. A null text counts as empty and
    makes a piece of one token; rows that repeat an id, or have none, are packed each for
    itself. Other columns are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, room, end_id), "pieces")
    # Pieces of a length are numbered on from task to task.
    made = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    made = made.select("length", "task", before.alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = plan_sequences(counts, room)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = np.asarray(length), np.asarray(number)
        order = np.lexsort((number, length))
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
        for a, b in _runs(length[order]):
            at = order[a:b]
            own = slots[np.searchsorted(slots[:, 0], length[at[0]]):np.searchsorted(slots[:, 0], length[at[0]], "right")]
            _, first, each, base, begin = own[np.searchsorted(own[:, 1], number[at], "right") - 1].T
            sequence[at] = base + (number[at] - first) // each
            offset[at] = begin + (number[at] - first) % each * length[at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    # The ids stay out of the way of Python: only lengths and numbers go there.
    key = ["length", "task", "number"]
    placed = stored(pieces.select(key).join(made, ["length", "task"])
                    .select(*key, place("length", F.col("before") + F.col("number")).alias("place")), "places")
    return pieces.join(placed, key).select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
