"""Static binary fuse filters: small, immutable tests of set membership.

A filter answers "maybe" for every key it was built from and for one in 256
other keys.  It takes about nine bits per key and cannot be extended.
"""

from __future__ import annotations

import numpy as np

from simlytics.llm.shingles import mix


def _layout(n: int) -> tuple[int, int]:
    """Length (a power of two) and number of the segments for ``n`` keys."""
    length = 1 << max(2, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    slots = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) + 8
    return length, int(np.ceil(slots / length)) + 2


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots per key, in consecutive segments, and its fingerprint."""
    spread = mix(keys + np.uint64(seed * 2 + 1) * np.uint64(0xD6E8FEB86659FD93))
    low = np.uint64(length - 1)
    first = ((spread >> np.uint64(32)) * np.uint64(segments - 2)) >> np.uint64(32)
    inner = mix(spread)
    offsets = [inner & low, (inner >> np.uint64(20)) & low, (inner >> np.uint64(40)) & low]
    slots = np.stack([(first + np.uint64(k)) * np.uint64(length) + o for k, o in enumerate(offsets)])
    return slots.astype(np.int64), (spread & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, bytes]:
    """(seed, table) of a filter over ``keys``, distinct unsigned 64-bit integers."""
    length, segments = _layout(len(keys))
    for seed in range(1000):
        slots, prints = _places(keys, seed, length, segments)
        users = np.bincount(slots.ravel(), minlength=length * segments)
        owner = np.zeros(len(users), np.int64)  # per slot the sum of the keys' numbers: with one user, that key
        for row in slots:
            np.add.at(owner, row, np.arange(len(keys)))
        layers, alone = [], np.flatnonzero(users == 1)
        while len(alone):
            peeled, where = np.unique(owner[alone], return_index=True)
            layers.append((peeled, alone[where]))
            touched = slots[:, peeled]
            np.subtract.at(users, touched.ravel(), 1)
            np.subtract.at(owner, touched.ravel(), np.tile(peeled, 3))
            near = np.unique(touched)
            alone = near[users[near] == 1]
        if sum(len(peeled) for peeled, _ in layers) == len(keys):
            table = np.zeros(len(users), np.uint8)
            for peeled, own in reversed(layers):
                a, b, c = slots[:, peeled]
                table[own] = prints[peeled] ^ table[a] ^ table[b] ^ table[c]
            return seed, table.tobytes()
    raise ValueError("the keys are not distinct")


def may_contain(keys: np.ndarray, n: int, seed: int, table: bytes) -> np.ndarray:
    """Whether each key may be among the ``n`` keys that the filter was built from."""
    slots, prints = _places(keys, seed, *_layout(n))
    t = np.frombuffer(table, np.uint8)
    return (t[slots[0]] ^ t[slots[1]] ^ t[slots[2]]) == prints
