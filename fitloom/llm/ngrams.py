"""Hashed word and character n-gram features of UTF-8 texts, and logistic models over them.

Texts arrive as Arrow string columns and are hashed as whole byte buffers with
NumPy, a bounded slice at a time, so memory does not follow the batch size. A
text's features are the relative frequencies of its n-grams, hashed into
``2 ** bits`` slots. Scoring never builds the feature vector: the dot product
with a weight table is the mean weight over the text's n-grams.

Word n-grams are single tokens and pairs of neighbours. A token is a run of
letters, digits and other non-ASCII bytes, or a run of ASCII punctuation. A
token that repeats one of the two before it is also counted as a repeat, so a
model can learn repetition of words that it has never seen. Character n-grams
are runs of four bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once (one longer text is its own slice).
SLICE_BYTES = 1 << 20

#: Feature values are relative frequencies times this, so weights stay near 1.
SCALE = 16.0

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _KIND[_low : _high + 1] = _WORD

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_REPEAT = np.uint64(0x165667B19E3779F9)
#: One 64-bit code per byte value; white space adds nothing to a token's hash.
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * (_KIND != _SPACE)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, text offsets)``; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes * _BASE) >> np.uint64(64 - bits)).astype(np.int32)


def word_slots(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text of every word n-gram, ordered by text."""
    kind = _KIND[data]
    begins = kind != _SPACE
    begins[1:] &= kind[1:] != kind[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = kind[heads] != _SPACE
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.int32), np.empty(0, np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    tokens = np.add.reduceat(_CODE[data[starts[0] :]] * powers[place], starts - starts[0])
    text = np.searchsorted(offsets, starts, "right") - 1
    repeat = np.zeros(len(tokens), bool)
    for back in (1, 2):
        repeat[back:] |= (tokens[back:] == tokens[:-back]) & (text[back:] == text[:-back])
    marked = np.where(repeat, _REPEAT, tokens)
    pairs = (marked[:-1] * _PAIR + marked[1:])[text[1:] == text[:-1]]
    slots = np.concatenate([_slots(tokens, bits), _slots(pairs, bits)])
    owner = np.concatenate([text, text[1:][text[1:] == text[:-1]]])
    order = np.argsort(owner, kind="stable")
    return slots[order], owner[order]


def character_slots(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text of every run of four bytes within one text, ordered by text."""
    if len(data) < 4:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    code = np.zeros(len(data) - 3, np.uint32)
    for i in range(4):
        code |= data[i : len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    grams = np.maximum(np.diff(offsets) - 3, 0)
    owner = np.repeat(np.arange(len(grams)), grams)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams)
    return _slots(code[offsets[owner] + within].astype(np.uint64) + _PAIR, bits), owner


@dataclass(frozen=True)
class Features:
    """Which n-grams a model reads; each kind has its own table of ``2 ** bits`` slots."""

    bits: int = 18
    characters: bool = False

    @property
    def width(self) -> int:
        return (1 + self.characters) << self.bits

    def kinds(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield word_slots(data, offsets, self.bits)
        if self.characters:
            slots, owner = character_slots(data, offsets, self.bits)
            yield slots + (1 << self.bits), owner

    def rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's distinct slots and their values."""
        for _, data, offsets in text_slices(texts):
            parts = []
            for slots, owner in self.kinds(data, offsets):
                cells, counts = np.unique(owner * self.width + slots, return_counts=True)
                of = cells // self.width
                total = np.bincount(owner, minlength=len(offsets) - 1)
                parts.append((of, (cells % self.width).astype(np.int32), (SCALE * counts / total[of]).astype(np.float32)))
            of, slots, values = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(of, kind="stable")
            cuts = np.searchsorted(of[order], np.arange(1, len(offsets) - 1))
            yield from zip(np.split(slots[order], cuts), np.split(values[order], cuts), strict=True)

    def margins(self, texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
        """Dot product of every text's features with ``weights``, plus ``bias``."""
        out = np.full(len(texts), bias, np.float64)
        for first, data, offsets in text_slices(texts):
            n = len(offsets) - 1
            for slots, owner in self.kinds(data, offsets):
                total = np.bincount(owner, minlength=n)
                out[first : first + n] += SCALE * np.bincount(owner, weights[slots], n) / np.maximum(total, 1)
        return out


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))
