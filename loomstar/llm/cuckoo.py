"""Cuckoo filters over 64-bit keys, filled and emptied in bulk with numpy."""

from __future__ import annotations

import numpy as np

SLOTS = 4
LOAD = 0.8
ROUNDS = 500


class CuckooFilter:
    """Set of 16-bit fingerprints in buckets of four; can forget what it was told.

    `contains` is never wrong about a key that was added; it says yes to about one in
    8,000 others. Only keys that were added may be removed.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter sized for these distinct keys and filled with them."""
        size = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * LOAD)))))
        while not (made := cls(np.zeros((size, SLOTS), np.uint16)))._add(keys):
            size *= 2
        return made

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        prints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return prints, (keys & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.buckets) - 1))

    def _add(self, keys: np.ndarray) -> bool:
        """Add keys; False if some found no place."""
        prints, at = self._places(keys)
        chance = np.random.default_rng(len(keys))
        for turn in range(ROUNDS):
            order = np.argsort(at, kind="stable")
            prints, at = prints[order], at[order]
            starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else at
            rank = np.arange(len(at)) - np.repeat(starts, np.diff(np.r_[starts, len(at)]))
            free = self.buckets[at] == 0
            fits = free.sum(axis=1) > rank
            slot = np.argmax(free & (free.cumsum(axis=1) == rank[:, None] + 1), axis=1)
            self.buckets[at[fits], slot[fits]] = prints[fits]
            prints, at, rank = prints[~fits], at[~fits], rank[~fits]
            if not len(at):
                return True
            if turn:  # one newcomer per full bucket takes the place of a fingerprint there
                _, first = np.unique(at, return_index=True)
                slot = chance.integers(0, SLOTS, len(first))
                thrown = self.buckets[at[first], slot]
                self.buckets[at[first], slot] = prints[first]
                prints[first] = thrown
                at[first] = self._other(thrown, at[first])
            else:
                at = self._other(prints, at)
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, at = self._places(keys)
        here = (self.buckets[at] == prints[:, None]).any(axis=1)
        return here | (self.buckets[self._other(prints, at)] == prints[:, None]).any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added; equal fingerprints go one by one."""
        prints, at = self._places(keys)
        for fingerprint, home in zip(prints, at):
            for bucket in (home, int(self._other(fingerprint, home))):
                if len(slots := np.flatnonzero(self.buckets[bucket] == fingerprint)):
                    self.buckets[bucket, slots[0]] = 0
                    break
