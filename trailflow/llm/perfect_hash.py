"""A minimal perfect hash: n known keys to the slots 0..n-1 without collisions."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import xxhash

_MASK = 2**64 - 1


def _slot(hashed: int, seed: int, slots: int) -> int:
    mixed = ((hashed ^ seed * 0x9E3779B97F4A7C15) & _MASK) * 0xBF58476D1CE4E5B9 & _MASK
    return (mixed >> 24) % slots


class MinimalPerfectHash:
    """Hash, displace and compress: keys fall into small groups, each with a seed of its own.

    Large groups choose their seeds first, while most slots are free. A group with one key gets
    a free slot directly, stored as a negative number. ``slot`` returns some slot for unknown
    keys too, so the caller compares the key stored there.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        self.slots = len(keys)
        groups: list[list[int]] = [[] for _ in range(self.slots // 2 + 1)]
        for hashed in map(xxhash.xxh3_64_intdigest, keys):
            groups[hashed % len(groups)].append(hashed)
        self.seeds = array("q", bytes(8 * len(groups)))
        taken = bytearray(self.slots)
        order = sorted(range(len(groups)), key=lambda g: -len(groups[g]))
        free = 0
        for group in order:
            members = groups[group]
            if len(members) > 1:
                seed = 1
                while True:
                    slots = {_slot(hashed, seed, self.slots) for hashed in members}
                    if len(slots) == len(members) and not any(taken[s] for s in slots):
                        break
                    seed += 1
                self.seeds[group] = seed
                for slot in slots:
                    taken[slot] = 1
            elif members:
                free = taken.index(0, free)
                taken[free] = 1
                self.seeds[group] = -free - 1

    def slot(self, key: bytes) -> int:
        hashed = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[hashed % len(self.seeds)]
        return -seed - 1 if seed < 0 else _slot(hashed, seed, self.slots)
