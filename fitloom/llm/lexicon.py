"""A minimal acyclic transducer that maps frequent words to token ids.

Words that share endings share the states that spell them. Every arc carries
an output; the outputs along a word's path add up to the word's place in a
table of id sequences. All of it is flat 32-bit integers in one file, which
every Python worker on a machine maps into memory and so shares.
"""

from __future__ import annotations

from array import array

import numpy as np

_MAGIC = 0x4C455831


def compile_lexicon(entries: dict[bytes, bytes], path: str) -> None:
    """Write the transducer of ``word -> little-endian 32-bit ids`` to ``path``."""
    arcs, final, root = _minimal_states(sorted(w for w in entries if w))
    words_below = _words_below(arcs, final)
    base, owner, target, output = _displaced_rows(arcs, final, words_below)
    starts, ids = array("I", [0]), array("I")
    for word in sorted(w for w in entries if w):
        ids.frombytes(entries[word])
        starts.append(len(ids))
    parts = [base, array("I", map(int, final)), owner, target, output, starts, ids]
    with open(path, "wb") as out:
        array("I", [_MAGIC, root, *map(len, parts)]).tofile(out)
        for part in parts:
            part.tofile(out)


def _minimal_states(words: list[bytes]) -> tuple[list[tuple[tuple[int, int], ...]], list[bool], int]:
    """Arcs ``(byte, state)`` and finality of every state, built from sorted words.

    A state is settled once no later word can extend it; settled states with
    equal arcs and finality are one state.
    """
    known: dict[tuple, int] = {}
    arcs: list[tuple[tuple[int, int], ...]] = []
    final: list[bool] = []
    path: list[list] = [[[], False]]  # open states along the last word: arcs, final

    def settle(depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            state = (tuple(path[-1][0]), path[-1][1])
            if state not in known:
                known[state] = len(arcs)
                arcs.append(state[0])
                final.append(state[1])
            path.pop()
            path[-1][0].append((last[len(path) - 1], known[state]))

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared, last)
        path.extend([[], False] for _ in range(len(word) - shared))
        path[-1][1] = True
        last = word
    settle(0, last)
    arcs.append(tuple(path[0][0]))
    final.append(path[0][1])
    return arcs, final, len(arcs) - 1


def _words_below(arcs, final) -> list[int]:
    """Number of words that end at or after each state; targets precede their sources."""
    below: list[int] = []
    for own, ends in zip(arcs, final, strict=True):
        below.append(int(ends) + sum(below[to] for _, to in own))
    return below


def _displaced_rows(arcs, final, below) -> tuple[array, array, array, array]:
    """Lay all arcs into one table: the arc of state s for byte b is at ``base[s] + b``."""
    base = array("I", bytes(4 * len(arcs)))
    taken: set[int] = set()
    cells: dict[int, tuple[int, int, int]] = {}
    free = 0
    for state in sorted(range(len(arcs)), key=lambda s: -len(arcs[s])):
        own = arcs[state]
        if not own:
            continue
        first = own[0][0]
        at = max(free - first, 0)
        tries = 0
        while any(at + b in taken for b, _ in own):
            at += 1
            tries += 1
        if tries > 64:  # the lower cells are nearly full
            free = at + first - 32
        base[state] = at
        passed = int(final[state])
        for byte, to in own:
            taken.add(at + byte)
            cells[at + byte] = (state + 1, to, passed)
            passed += below[to]
    size = max(taken, default=0) + 257
    owner, target, output = (array("I", bytes(4 * size)) for _ in range(3))
    for cell, (state, to, passed) in cells.items():
        owner[cell], target[cell], output[cell] = state, to, passed
    return base, owner, target, output


class Lexicon:
    """A compiled transducer, mapped into memory."""

    def __init__(self, path: str):
        stored = np.memmap(path, np.uint32, "r")
        magic, self._root, *sizes = stored[:9].tolist()
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a lexicon")
        cuts = np.cumsum([9, *sizes])
        parts = [stored[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        self._base, self._final, self._owner, self._target, self._output, self._starts, self._ids = parts

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None when the lexicon does not hold it.

        All words walk through the transducer together, one byte at a time;
        a word leaves when it has no arc or no byte left.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length) - length
        place = np.full(len(words), -1, np.int64)
        live, state, passed = np.arange(len(words)), np.full(len(words), self._root, np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(live):
            over = length[live] == step
            ended = over & (self._final[state] == 1)
            place[live[ended]] = passed[ended]
            live, state, passed = live[~over], state[~over], passed[~over]
            cell = self._base[state].astype(np.int64) + data[start[live] + step]
            known = self._owner[cell] == state + 1
            live, cell = live[known], cell[known]
            state, passed = self._target[cell].astype(np.int64), passed[known] + self._output[cell]
            step += 1
        begins, ends = self._starts[place].tolist(), self._starts[place + 1].tolist()
        return [self._ids[a:b].tobytes() if p >= 0 else None for p, a, b in zip(place.tolist(), begins, ends, strict=True)]
