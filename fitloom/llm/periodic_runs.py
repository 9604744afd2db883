"""Finds words that repeat over and over within a text, and cuts the repetitions.

A run is a stretch of words that repeats a shorter one several times in a row,
such as a menu printed ten times or a model caught in a loop. It is as long as
it can be, and its period is the smallest one.

Runs are found with the suffix automaton of the words. Every state remembers
where its words ended last; the states that the automaton's links pass from a
new word to the root are recoloured with the new place. Where they held an
earlier place, that distance is a period, as long as it is no greater than the
words that both places share. States of one colour form paths that a link-cut
tree walks in one step, so a word costs little however many suffixes it ends.

Most words can't be part of a run, because the words around them don't recur.
They are left out first, for many texts at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.columns import add_text_columns

#: A run has this many words at least, and repeats its period this many times.
MIN_WORDS = 6
MIN_REPEATS = 4
#: Texts of so many bytes are looked at together.
GROUP_BYTES = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def _suffix_links(words: Sequence[int]) -> tuple[array, array, list[int]]:
    """Length and link of every state of the suffix automaton, and the state that each word leads to."""
    length, link, steps = array("i", [0]), array("i", [-1]), [{}]
    reached, state = [], 0
    for place, word in enumerate(words, 1):
        new = len(steps)
        length.append(place)
        link.append(0)
        steps.append({})
        while state >= 0 and (old := steps[state].setdefault(word, new)) == new:
            state = link[state]
        if state >= 0:
            shared = length[state] + 1
            if length[old] > shared:
                # the shorter words of ``old`` now end in more places than its longer ones
                shorter = len(steps)
                length.append(shared)
                link.append(link[old])
                steps.append(steps[old].copy())
                while state >= 0 and (step := steps[state]).get(word) == old:
                    step[word] = shorter
                    state = link[state]
                link[old] = shorter
                old = shorter
            link[new] = old
        reached.append(new)
        state = new
    return length, link, reached


def _meetings(link: array, reached: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Give all states from that of each word to the root the word's place.

    Yields this place, every earlier place that the states had, and the deepest
    state that had it. The tree of links is kept as paths of states whose words
    ended last in the same place. Every path is a splay tree ordered by depth;
    its top has the path's place.
    """
    above = array("i", link)
    less, more, places = (array("i", [-1]) * len(link) for _ in range(3))

    def lift(state: int, parent: int) -> int:
        """Swap ``state`` with its ``parent`` in their splay tree; returns the new parent."""
        grand = above[parent]
        if less[parent] == state:
            moved = less[parent] = more[state]
            more[state] = parent
        else:
            moved = more[parent] = less[state]
            less[state] = parent
        if moved >= 0:
            above[moved] = parent
        above[parent], above[state] = state, grand
        if grand >= 0 and less[grand] == parent:
            less[grand] = state
        elif grand >= 0 and more[grand] == parent:
            more[grand] = state
        else:
            places[state] = places[parent]
        return grand

    for place, state in enumerate(reached):
        below = -1
        while state >= 0:
            parent = above[state]
            while parent >= 0 and (less[parent] == state or more[parent] == state):  # until it is the top of its path
                grand = above[parent]
                if grand >= 0 and (less[grand] == parent or more[grand] == parent):
                    if (less[grand] == parent) == (less[parent] == state):
                        lift(parent, grand)
                    else:
                        parent = lift(state, parent)
                parent = lift(state, parent)
            earlier, deeper = places[state], more[state]
            if deeper >= 0:
                places[deeper] = earlier
            if earlier >= 0:
                yield place, earlier, state
            more[state] = below
            below, state = state, parent
        places[below] = place


def runs_of(words: Sequence[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """``(start, length, period)`` of every run, by start and period."""
    length, link, reached = _suffix_links(words)
    ends: dict[tuple[int, int], int] = {}
    for place, earlier, shared in _meetings(link, reached):
        period, common = place - earlier, length[shared]
        if common >= (min_repeats - 1) * period and common + period >= min_words:
            ends[place - common - period + 1, period] = place
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _recurring_stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """``(first, end)`` of the stretches that may hold runs: in them, every three words in a row recur.

    A run of at least six words that repeats its period four times has each of
    its triples three times. ``text`` numbers the texts that the words are from.
    """
    at, stretch = np.arange(len(words)), text
    shrinks = True
    while shrinks and len(at) >= MIN_WORDS:
        first, second, third = (words[at[i : len(at) - 2 + i]].astype(np.uint64) for i in range(3))
        triple = (((stretch[2:].astype(np.uint64) * _MIX + first) * _MIX + second) * _MIX + third) * _MIX
        order = np.argsort(triple)
        starts = np.flatnonzero(np.append(True, np.diff(triple[order]) != 0))
        n = np.diff(np.append(starts, len(order)))
        recurs = np.empty(len(order), bool)
        recurs[order] = np.repeat(n >= 3, n)
        recurs &= stretch[2:] == stretch[:-2]
        inside = np.zeros(len(at), bool)
        for i in range(3):
            inside[i : len(at) - 2 + i] |= recurs
        left, old = at[inside], stretch[inside]
        new = np.cumsum((np.diff(left, prepend=-1) != 1) | (np.diff(old, prepend=-1) != 0))
        long_enough = np.bincount(new)[new] >= MIN_WORDS
        left, new = left[long_enough], new[long_enough]
        shrinks = 20 * (len(at) - len(left)) > len(at)
        at, stretch = left, new
    if len(at) < MIN_WORDS:
        return []
    return [(int(s[0]), int(s[-1]) + 1) for s in np.split(at, np.flatnonzero(np.diff(stretch)) + 1)]


def text_runs(texts: pa.ListArray | Sequence[Sequence[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as lists of words."""
    if not isinstance(texts, pa.Array):
        texts = pa.array(texts, pa.list_(pa.binary()))
    words = texts.flatten().dictionary_encode().indices.to_numpy()
    sizes = texts.value_lengths().to_numpy()
    text, firsts = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    found: list[list[Run]] = [[] for _ in texts]
    for first, end in _recurring_stretches(words, text):
        own = int(text[first])
        shift = first - int(firsts[own])
        found[own] += [(start + shift, length, period) for start, length, period in runs_of(words[first:end].tolist())]
    return found


def _without_repeats(texts: pa.ListArray, runs: list[list[Run]]) -> pa.Array:
    """The words of each text but for those after the first period of a run, joined by a blank."""
    ends = np.append(0, np.cumsum(texts.value_lengths().to_numpy()))
    kept = np.ones(ends[-1], bool)
    for first, own in zip(ends, runs):
        for start, length, period in own:
            kept[first + start + period : first + start + length] = False
    ends = np.append(0, np.cumsum(kept))[ends]
    return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), texts.flatten().filter(kept)), " ")


def collapse_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add every text's word count, its runs and the text without repetitions.

    Words are separated by ASCII white space and numbered from 0. Adds
    ``n_words long``, ``runs array<struct<start, length, period>>`` by start and
    period, and ``collapsed string``: the words that no run holds after its
    first period, joined by a blank. Null and empty texts have no words and an
    empty ``collapsed``. Columns that have the name of a result are replaced.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(texts: pa.Array) -> list[pa.Array]:
        group = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // GROUP_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        parts = [collapse_group(texts[first:end]) for first, end in zip(bounds, bounds[1:])]
        return [pa.concat_arrays(columns) for columns in zip(*parts)]

    def collapse_group(texts: pa.Array) -> list[pa.Array]:
        texts = pc.ascii_trim_whitespace(texts.fill_null(""))
        words = pc.ascii_split_whitespace(texts)
        found = text_runs(words)
        # an empty text is split into one empty word
        n_words = pc.if_else(pc.equal(texts, ""), 0, words.value_lengths()).cast(pa.int64())
        runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in found], pa.list_(run))
        return [n_words, runs, _without_repeats(words, found).cast(pa.string())]

    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_text_columns(documents, text, added, collapse)


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of its collapsed text.

    Takes doc_id and text. Columns: doc_id, n_runs, start, length, period and
    exponent_milli of the longest run (null without runs; of equally long ones,
    the first), runs_sha256 and collapsed_sha256.
    """
    found = collapse_runs(documents.select("doc_id", "text")).drop("text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
