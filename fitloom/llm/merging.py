"""Byte-pair merge rules applied to many words at once."""

from __future__ import annotations

import numpy as np

_NEVER = np.iinfo(np.int32).max
_MIX = np.uint64(0x9E3779B97F4A7C15)


class MergeRules:
    """Merge rules as arrays, with a hash table from a pair of ids to the rule's rank."""

    def __init__(self, left: list[int], right: list[int], merged: list[int], byte_ids: list[int]):
        made = dict(zip(merged, range(len(merged)), strict=True))
        if len(made) < len(merged) or any(made.get(p, -1) >= r for r, pair in enumerate(zip(left, right)) for p in pair):
            raise ValueError("each rule must make a new token from tokens that earlier rules made")
        self._merged = np.array(merged, np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._shift = np.uint64(64 - max(4, (4 * len(left)).bit_length()))
        size = 1 << (64 - int(self._shift))
        self._keys, self._ranks = np.full(size, -1, np.int64), np.full(size, _NEVER, np.int32)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slots(keys).tolist(), strict=True)):
            while self._keys[slot] not in (-1, key):
                slot = (slot + 1) % size
            if self._keys[slot] == -1:
                self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self._shift).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._ranks[slots], _NEVER)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out

    def apply(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit numbers.

        Every round merges, in each word that still has a rule, all pairs of
        the lowest rank, from left to right. A merge can only enable rules of
        higher rank, so this equals merging one pair at a time.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        parts = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), length)
        rank = np.full(len(parts), _NEVER, np.int32)
        self._refresh(np.arange(len(parts)), parts, word, rank)
        done = []
        while len(parts):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            ready = lowest == _NEVER
            done.append((word[ready], parts[ready]))
            parts, word, rank, lowest = parts[~ready], word[~ready], rank[~ready], lowest[~ready]
            at = np.flatnonzero(rank == lowest)
            opens = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # of runs in which each pair overlaps the next
            run = np.repeat(opens, np.diff(np.append(opens, len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            parts[at] = self._merged[rank[at]]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            parts, word, rank = parts[keep], word[keep], rank[keep]
            at = at - np.arange(len(at))
            self._refresh(np.concatenate([at, at[at > 0] - 1]), parts, word, rank)
        if not done:
            return [b""] * len(words)
        word, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        raw = parts[np.argsort(word, kind="stable")].tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _refresh(self, at: np.ndarray, parts: np.ndarray, word: np.ndarray, rank: np.ndarray) -> None:
        """Look up the rules of the pairs that begin at ``at``; a word's last part begins none."""
        last = at + 1 >= len(parts)
        rank[at[last]] = _NEVER
        at = at[~last]
        rank[at] = np.where(word[at] == word[at + 1], self._rank(parts[at], parts[at + 1]), _NEVER)
