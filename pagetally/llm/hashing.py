"""Vectorised 64-bit hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np

from pagetally.llm.common import Words

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_LETTER = np.random.default_rng(20260301).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, _BLOCK + 1024), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = x + np.uint64(salt)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Polynomial hashes from running sums over blocks of bytes, so the work is a few array
    operations per byte whatever the number of words.
    """
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, low + _BLOCK, "right")))
        size = int(words.ends[to - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_LETTER[words.data[low:low + size]] * _power(_BASE, size), out=sums[1:])
        begin = words.starts[at:to] - low
        out[at:to] = (sums[words.ends[at:to] - low] - sums[begin]) * _power(_INVERSE, size)[begin]
        at = to
    return mixed(out)


def run_hashes(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """For each word that ``length - 1`` more follow: a hash of those ``length`` words."""
    n = max(len(hashes) - length + 1, 0)
    hashes = mixed(hashes, salt) if salt else hashes
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)
