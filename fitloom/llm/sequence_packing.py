"""Packing of tokenised documents into training sequences of fixed length.

Documents are encoded and closed with an end token; those longer than a
sequence are cut. How many pieces there are of each length is all that the plan
depends on, so the plan is made on the driver from one small count per length,
however many documents there are:

1. Reduction: where some piece and a few others provably dominate every other
   way to fill that piece's sequence, they are fixed for good.
2. What is left is packed by best fit, longest pieces first.

Both steps treat all pieces of one length at once. The pieces are then numbered
within their length by Spark and take the places that the plan has for them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.bpe import BytePairTokenizer, vocabulary_file
from fitloom.llm.columns import SLICE_ROWS
from fitloom.session import checkpointed, read_table

SEQUENCE_TOKENS = 1024
#: Token that ends every document.
END_TOKEN = 2
#: Pieces of one length are numbered in this many lots at least, and in lots of about this many rows.
MIN_LOTS = 1024
LOT_ROWS = 1_000_000

#: The split rule of byte-level tokenizers.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that Unicode versions may class differently. Texts with them go to the tokenizer itself.
_DISPUTED = re.compile("[^\x00-ԯ -⁯]")


class DocumentEncoder:
    """Token ids as the ``tokenizers`` library gives them, without its special tokens around a text.

    Most texts take a faster encoder over the same vocabulary. It needs ids in
    the order of the merge rules; without that, every text goes to the library.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        stored = BytePairTokenizer.from_file(path)
        special = set(stored.special.values())
        ranks = {t: i for i, t in stored.tokens.items() if i not in special}
        merged = [ranks[a + b] for a, b in stored.merges]
        self.fast = None
        if merged == sorted(merged):
            self.fast = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=stored.special)

    def encode(self, text: str) -> np.ndarray:
        if self.fast and not _DISPUTED.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def document_pieces(
    documents: DataFrame, encoder: DocumentEncoder, text: str = "text", capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """One row for every piece of every document: its other columns, piece, start, length and ids.

    ``ids`` holds little-endian 32-bit numbers, the layout of flat token files.
    A document that fits into a sequence is one piece. A longer one is cut so
    that all pieces but the first are full. A null text counts as an empty one,
    which has an end token only. Columns that have the name of a result are
    replaced; repeated rows are encoded one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder)
    added = ["piece", "start", "length", "ids"]
    rest = [c for c in documents.columns if c.lower() not in (*added, text.lower())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                owner, piece, start, length, ids = [], [], [], [], []
                for row, value in enumerate(part.column(0)):
                    found = np.append(encode(value.as_py() or ""), np.uint32(end_token)).astype("<u4")
                    ends = range((len(found) - 1) % capacity + 1, len(found) + 1, capacity)
                    for number, end in enumerate(ends):
                        begin = ends[number - 1] if number else 0
                        owner.append(row)
                        piece.append(number)
                        start.append(begin)
                        length.append(end - begin)
                        ids.append(found[begin:end].tobytes())
                kept = part.drop_columns(["_text"]).take(pa.array(owner, pa.int64())).columns if rest else []
                made = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*rest, *added])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*rest).schema] if rest else []
    schema = ", ".join([*kinds, "piece int, start long, length long, ids binary"])
    return documents.select(F.col(text).alias("_text"), *rest).mapInArrow(cut, schema)


@dataclass
class Sequences:
    """``count`` sequences that hold the same lengths: ``pieces`` of (length, how many)."""

    pieces: tuple[tuple[int, int], ...]
    count: int
    room: int


def _longest_upto(left: np.ndarray) -> np.ndarray:
    """For every size, the largest size up to it of which there is a piece; 0 for none."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _fullest_pair(left: np.ndarray, room: int, above: int = 0) -> int:
    """The greatest sum up to ``room`` of two pieces that are both longer than ``above``; 0 for none."""
    one = np.flatnonzero(left[: room + 1])
    one = one[one > above]
    other = _longest_upto(left)[np.minimum(np.where(left[one] > 1, one, one - 1), room - one)]
    return int((one + other)[other > above].max(initial=0))


def dominant_partners(left: np.ndarray, size: int, capacity: int) -> tuple[int, ...] | None:
    """Pieces that fill the rest of a sequence with a piece of ``size`` at least as well as any others could.

    ``left[s]`` counts the pieces of length ``s``, this one included. A set
    dominates another if the other's pieces can be dealt out below its own,
    each taking the place of pieces that are no longer in sum: any packing can
    then be changed to hold the dominating set without a further sequence.
    None if no set of up to two partners is sure to dominate all others.
    """
    left = left.copy()
    left[size] -= 1
    room = capacity - size
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        return ()
    longest = int(sizes[-1])
    shortest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if longest == room or len(shortest) < 2 or shortest[:2].sum() > room:
        return (longest,)
    if len(shortest) == 3 and shortest.sum() <= room:
        return None
    # at most two partners fit
    if longest >= _fullest_pair(left, room):
        return (longest,)
    left[longest] -= 1
    second = int(_longest_upto(left)[room - longest])
    if second and _fullest_pair(left, room, above=second) <= longest:
        return (longest, second)
    return None


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Sequences]:
    """How to pack so many pieces of each length into few sequences."""
    if any(not 0 < size <= capacity for size in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] += n
    fixed = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size] and (partners := dominant_partners(left, size, capacity)) is not None:
                held = Counter([size, *partners])
                times = min(int(left[s]) // n for s, n in held.items())
                for s, n in held.items():
                    left[s] -= times * n
                fixed.append(Sequences(tuple(held.items()), times, capacity - size - sum(partners)))
                changed = True
    return fixed + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[Sequences]:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    open_: list[list[Sequences]] = [[] for _ in range(capacity + 1)]  # by room
    for size in np.flatnonzero(left)[::-1].tolist():
        n = int(left[size])
        while n:
            room = next((r for r in range(size, capacity + 1) if open_[r]), capacity)
            fit = room // size  # a sequence that takes one piece is the fullest for the next as well
            chosen = open_[room].pop() if open_[room] else Sequences((), -(-n // fit), capacity)
            whole = min(chosen.count, n // fit)
            part = n - whole * fit if whole < chosen.count else 0
            for count, each in ((whole, fit), (min(part, 1), part)):
                if count:
                    room_left = room - each * size
                    open_[room_left].append(Sequences((*chosen.pieces, (size, each)), count, room_left))
            untouched = chosen.count - whole - min(part, 1)
            if untouched:
                open_[room].append(Sequences(chosen.pieces, untouched, room))
            n -= whole * fit + part
    return [s for same_room in open_ for s in same_room]


def _places(plan: list[Sequences]) -> pd.DataFrame:
    """Where the plan puts pieces: from the ``first`` of a length on, ``each`` to a sequence."""
    rows, taken, sequence = [], Counter(), 0
    for kind in plan:
        offset = 0
        for size, each in kind.pieces:
            rows.append((size, taken[size], each, sequence, offset))
            taken[size] += each * kind.count
            offset += size * each
        sequence += kind.count
    return pd.DataFrame(rows, columns=["size", "first", "each", "sequence", "offset"]).sort_values(["size", "first"])


def place_pieces(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, so that few sequences hold all pieces.

    Lengths are 1 to ``capacity``. All columns stay, apart from earlier ones
    with the names of the two results. Repeated rows each take a place of their own.
    """
    spark = pieces.sparkSession
    pieces = pieces.select(*[c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")])
    columns = [F.col(f"`{c}`") for c in pieces.columns]
    rows = checkpointed(
        spark,
        pieces.select(
            F.struct(*columns).alias("row"), F.col(length).cast("long").alias("size"), F.xxhash64(*columns).alias("mark"), F.hash(*columns).alias("tie")
        ),
    )
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}  # at most ``capacity`` rows
    places = _places(plan_sequences(counts, capacity))
    lots = max(MIN_LOTS, sum(counts.values()) // LOT_ROWS)
    rows = rows.withColumn("lot", F.pmod("mark", F.lit(lots)))
    earlier = Window.partitionBy("size").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("size", "lot").count().select("size", "lot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "lot").orderBy("mark", "tie"))
    numbered = rows.withColumn("within", within).join(firsts, ["size", "lot"])
    shared = spark.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = shared.value
        begins = at["size"].to_numpy() << 44 | at["first"].to_numpy()
        row = at.iloc[np.searchsorted(begins, size.to_numpy() << 44 | number.to_numpy(), side="right") - 1]
        beyond = number.to_numpy() - row["first"].to_numpy()
        each = row["each"].to_numpy()
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + beyond // each, "offset": row["offset"].to_numpy() + beyond % each * size.to_numpy()})

    placed = numbered.select("row", place("size", F.col("before") + F.col("within") - 1).alias("place"))
    return placed.select("row.*", "place.*")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, n_tokens, ids)``: the tokens of every sequence, from pieces that have their places."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda found, part: F.concat(found, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every stored document stands in the training sequences.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = document_pieces(documents, DocumentEncoder(vocabulary_file()))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
