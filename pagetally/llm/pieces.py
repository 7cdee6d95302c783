"""SentencePiece BPE encoding by a table of each prefix's last token, and decoding.

Merging pieces step by step gives every prefix of a text one encoding, so each prefix has a
unique last token. It is among the vocabulary's matches that end there, which an automaton
lists: the one that may stand after the last token of the prefix before it. Whether two
tokens may stand side by side depends on them alone. The ids then follow backwards from the
whole text's last token.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"

#: Stretches remembered per Python worker; beyond it, the memory starts afresh.
REMEMBERED = 1_000_000
#: Longer stretches aren't remembered: in text with few spaces, they are nearly whole texts.
LONGEST = 32


class PieceModel:
    """Encoder and decoder for a SentencePiece model of type BPE.

    The model must leave texts as they are, but for a space put in front and spaces turned
    into its space mark, and must spell unknown characters as bytes.
    """

    def __init__(self, path: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" a  Åﬁ b ") != f"{_SPACE}{_SPACE}a{_SPACE * 2}Åﬁ b{_SPACE}":
            raise ValueError(f"{path} changes texts before it encodes them, which isn't supported")
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self._rank = {model.id_to_piece(i): (-model.get_score(i), i) for i in range(len(model))
                      if not any(test(i) for test in special)}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._ends = model.bos_id(), model.eos_id()
        # A piece counts only if merging its characters leads to it.
        self._matches = ahocorasick.Automaton()
        for piece in self._rank:
            if self._merged(piece) == [piece]:
                self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        # Without pieces that go on after a space mark, merging never crosses one.
        self._cut = not any(_SPACE in piece.lstrip(_SPACE) for piece in self._rank)
        self._fit: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes | None] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best score first and leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            best = min(range(len(joined)), key=lambda i: (*self._rank.get(joined[i], (np.inf, 0))[:1], i))
            if joined[best] not in self._rank:
                break
            parts[best:best + 2] = [joined[best]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging keeps ``left`` and ``right`` apart when they stand side by side."""
        found = self._fit.get((left, right))
        if found is None:
            if len(self._fit) > REMEMBERED:
                self._fit.clear()
            found = self._fit[left, right] = self._merged(left + right) == [left, right]
        return found

    def _stretch(self, text: str) -> bytes:
        """Ids of a stretch of marked text that no merge leaves."""
        last: list[str | None] = [None] * (len(text) + 1)
        for end, piece in self._matches.iter(text):  # in the order of their ends
            at = end + 1
            before = last[at - len(piece)]  # None at the start and after a character that no piece has
            if last[at] is None and (before is None or self._fits(before, piece)):
                last[at] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece is None:
                ids.extend(self._bytes[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                ids.append(self._rank[piece][1])
                at -= len(piece)
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` between the begin and end ids."""
        if not text:
            return np.array(self._ends, "<u4")
        text = text.replace(_SPACE, " ")
        if len(self._known) > REMEMBERED:
            self._known.clear()
        parts = text.split(" ") if self._cut else [text.replace(" ", _SPACE)]
        if "" in parts:  # spaces side by side stay with the word after them
            joined, marks = [], ""
            for part in parts[:-1]:
                marks += _SPACE
                if part:
                    joined.append(marks[1:] + part)
                    marks = ""
            parts = [*joined, marks + parts[-1]]
        found = list(map(self._known.get, parts))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self._known.get(parts[i]) or self._stretch(_SPACE + parts[i])
                    if len(parts[i]) <= LONGEST:
                        self._known[parts[i]] = found[i]
        first, last = (np.uint32(x).tobytes() for x in self._ends)
        return np.frombuffer(b"".join([first, *found, last]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@functools.lru_cache(1)
def piece_model(path: str) -> PieceModel:
    """One model per Python worker, kept between its tasks."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row: the ids of its text with begin and end ids, as
    little-endian unsigned 32-bit numbers, and the text that they decode to.

    A null text counts as empty: begin and end id, decoded as the empty text. Rows with
    repeated or missing ids give a row each; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [pieces.encode(text.as_py() or "") for text in part["text"]]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([pieces.decode(x) for x in ids], pa.string())], names=["doc_id", "ids", "decoded"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, decoded string")
