"""Whole texts to token ids, remembering the pieces between single spaces."""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pagetally.llm.common import slices

#: Pieces remembered per Python worker; beyond it, the later half is forgotten. Common pieces
#: turn up early, so they stay.
REMEMBERED = 200_000
#: Longer pieces are encoded anew each time: in text with few spaces, pieces are nearly whole texts.
LONGEST = 32
#: ASCII punctuation that a tokenizer never joins to a letter before it.
_TAIL = "!\"#$%&()*,-./:;?@[]^_`{|}~"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Stands for pieces that white space begins or ends. No id has these bytes, nor do two side by side.
_UNSURE = b"\xff" * 4


@functools.lru_cache(None)
def _packer(n: int) -> struct.Struct:
    return struct.Struct(f"<{n}I")


class _Pieces(dict):
    """The ids of pieces with a space before them, worked out when first asked for."""

    def __init__(self, tokenizer, remembered: int):
        super().__init__()
        self._tokenizer, self._remembered, self._tails = tokenizer, remembered, {}
        # How the tokenizer spells Latin letters, and what it puts before a word after a space, by
        # the time it merges. İ becomes two characters and is left out.
        letters = [c for c in map(chr, range(0x180)) if c.isalpha() and c != "\u0130"]
        self._mark = self._spelled(" a")[:-1]
        self._letters = str.maketrans({c: self._spelled(f" {c}")[len(self._mark):] for c in letters})
        self._plain = re.compile(f"[{''.join(letters)}]+").fullmatch

    def _spelled(self, text: str) -> str:
        normal = self._tokenizer.normalizer
        return "".join(x for x, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text))

    def whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if self._plain(piece):
            # Such a word is never split, so the merges can be asked for at once.
            found = [x.id for x in self._tokenizer.model.tokenize(self._mark + piece.translate(self._letters))]
            ids = _packer(len(found)).pack(*found)
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            ids = _UNSURE
        else:
            head = piece.rstrip(_TAIL)
            tail = piece[len(head):]
            if tail and head and head[-1].lower().isalpha():
                if tail not in self._tails:
                    if len(self._tails) > 10_000:
                        self._tails.clear()
                    self._tails[tail] = self.whole(f"a{tail}")[len(self.whole("a")):]
                ids = self[head] + self._tails[tail]
            else:
                ids = self.whole(f" {piece}")
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def forget(self) -> None:
        """Keeps the earlier half once there are too many."""
        if len(self) > self._remembered:
            for piece in list(itertools.islice(self, self._remembered // 2, None)):
                del self[piece]


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` file exactly as the library does, but faster.

    A tokenizer that splits texts by a pattern before it merges never joins what stands on
    both sides of a single space between two other characters; it only may attach the space
    to what follows. So a text is cut there, and each piece is encoded once and remembered.
    Punctuation after a piece's last letter is a piece of its own. A text with white space
    next to a space is encoded whole. Strings of special tokens inside a text count as
    ordinary text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._known = _Pieces(tokenizer, remembered)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit numbers, without special tokens."""
        known, out = self._known, []
        known.forget()
        for text in texts:
            head, *rest = text.split(" ")
            ids = b"".join(map(known.__getitem__, rest))
            if rest and (_UNSURE in ids or not head or head[-1].isspace()):
                ids, head = b"", text
            out.append(np.frombuffer(known.whole(head) + ids, "<u4"))
        return out

    def encode_column(self, batch: pa.RecordBatch, text: str = "text") -> Iterator[np.ndarray]:
        """The ids of each text of a column; null counts as empty. Works through some
        megabytes of text at a time, however long the texts are."""
        for part in slices(batch, text, 2 << 20):
            yield from self.encode([x or "" for x in part[text].to_pylist()])


@functools.lru_cache(1)
def encoder(path: str, remembered: int = REMEMBERED) -> ChunkEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return ChunkEncoder(path, remembered)
