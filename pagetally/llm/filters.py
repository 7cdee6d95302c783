"""Binary-fuse filters: static sets of 64-bit keys in about nine bits each.

Asking for a member always says yes; asking for another key does so once in 256 times.
"""

from __future__ import annotations

import numpy as np

from pagetally.llm.hashing import mixed


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots per key in consecutive segments, and the key's 8-bit fingerprint."""
    x = mixed(keys, seed)
    first = (x >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inside = np.stack([mixed(x, k) & np.uint64(segment - 1) for k in (1, 2, 3)])
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inside).astype(np.int64), \
        mixed(x, 4).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """``seed, segment length, slots`` of a filter over different 64-bit keys.

    A key is settled once one of its slots belongs to no other key left. All such keys are
    taken out at a time; going back over these steps, each gives its own slot the value that
    makes its three slots spell its fingerprint. Should keys remain, another seed is taken.
    """
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    segments = max(1, -(-int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))) // segment))
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, segment, segments)
        size = (segments + 2) * segment
        left, steps = np.ones(n, bool), []
        uses, number = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for row in slots:
            np.add.at(uses, row, 1)
            np.bitwise_xor.at(number, row, np.arange(n))
        free = np.flatnonzero(uses == 1)
        while len(free):
            taken, first = np.unique(number[free], return_index=True)
            steps.append((taken, free[first]))
            left[taken] = False
            for row in slots[:, taken]:
                np.subtract.at(uses, row, 1)
                np.bitwise_xor.at(number, row, taken)
            near = np.unique(slots[:, taken])
            free = near[uses[near] == 1]
        if left.any():
            continue
        table = np.zeros(size, np.uint8)
        for taken, own in reversed(steps):
            table[own] = 0
            table[own] = prints[taken] ^ table[slots[0, taken]] ^ table[slots[1, taken]] ^ table[slots[2, taken]]
        return seed, segment, table.tobytes()
    raise ValueError("the keys must differ from each other")


def may_contain(built: tuple[int, int, bytes], keys: np.ndarray) -> np.ndarray:
    seed, segment, table = built
    table = np.frombuffer(table, np.uint8)
    slots, prints = _places(keys, seed, segment, len(table) // segment - 2)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints
