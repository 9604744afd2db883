"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

Words are counted over the whole corpus; the most frequent ones are encoded
once and compiled into a memory-mapped transducer. Texts are then cut into
words: known words take their ids from the transducer, all others go through
the merge rules one by one, so the lexicon decides the speed and never the
result. Encoding and decoding run in Arrow batches, without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from fitloom.llm.columns import add_text_columns
from fitloom.llm.lexicon import Lexicon, compile_lexicon
from fitloom.llm.merging import MergeRules
from fitloom.session import checkpointed, read_table

#: Frequent words in the lexicon, each with the blank before it.
LEXICON_WORDS = 50_000
#: Distinct words that a worker counts or remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Text that is encoded at once; longer texts are cut between two words.
PIECE_CHARS = 1 << 20

#: A word with the blank before it, or white space that belongs to no word. No
#: token crosses these borders.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_BORDER = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
#: The split rule of byte-level tokenizers.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From here on, Unicode versions disagree on which characters are letters.
_AGREED = "԰"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class BytePairTokenizer:
    """Token bytes, merge rules and special tokens of a byte-level vocabulary.

    ``lexicon`` names a file that Spark has sent to every worker; without one,
    every word is merged.
    """

    tokens: dict[int, bytes]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]
    lexicon: str | None = None

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte_of = _byte_alphabet()
        spell = lambda token: bytes(byte_of[c] for c in token)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens = {i: spell(t) for t, i in stored["model"]["vocab"].items() if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        return cls(tokens | {i: t.encode() for t, i in special.items()}, [(spell(a), spell(b)) for a, b in pairs], special)

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("tokens", "merges", "special", "lexicon")}

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        special = set(self.special.values())
        return {t: i for i, t in self.tokens.items() if i not in special}

    @cached_property
    def _rules(self) -> MergeRules:
        ids = self._ids
        left, right, merged = zip(*((ids[a], ids[b], ids[a + b]) for a, b in self.merges), strict=True)
        return MergeRules(left, right, merged, [ids[bytes([b])] for b in range(256)])

    @cached_property
    def _words(self) -> Lexicon | None:
        return Lexicon(SparkFiles.get(self.lexicon)) if self.lexicon else None

    @cached_property
    def _met(self) -> list[dict[str, bytes]]:
        """Ids of the chunks that this worker has met lately, the latest first."""
        return [{}, {}]

    @cached_property
    def _special_pattern(self):
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first))) if self.special else None

    def forget(self) -> None:
        """Free the ids of the chunks met so far."""
        self._met[:] = {}, {}

    def encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of each chunk: from the lexicon, or merged word by word when it lacks the chunk."""
        found = self._words.find([c.encode() for c in chunks]) if self._words else [None] * len(chunks)
        out = dict(zip(chunks, found, strict=True))
        unseen = {c: split_words(c) for c, ids in out.items() if ids is None}
        words = list({w for pieces in unseen.values() for w in pieces})
        merged = dict(zip(words, self._rules.apply([w.encode() for w in words]), strict=True))
        out.update((c, b"".join([merged[w] for w in pieces])) for c, pieces in unseen.items())
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Encode texts in turn, looking up the new words of many texts at once."""
        waiting: list[list[list[str] | bytes]] = []
        size = 0
        for text in texts:
            parts: list[list[str] | bytes] = []
            waiting.append(parts)
            for piece, special in self._pieces(text):
                parts.append(self._special_id(piece) if special else _CHUNKS.findall(piece))
                size += len(piece)
                if size >= PIECE_CHARS:
                    self._resolve(waiting)
                    yield from (b"".join(done) for done in waiting[:-1])
                    waiting, size = [parts], 0
        self._resolve(waiting)
        yield from (b"".join(done) for done in waiting)

    def _resolve(self, waiting: list[list[list[str] | bytes]]) -> None:
        """Replace all lists of chunks by their ids."""
        latest, older = self._met
        if len(latest) > REMEMBERED_WORDS:
            latest, older = self._met[:] = {}, latest
        chunks = [c for parts in waiting for p in parts if not isinstance(p, bytes) for c in p]
        found = list(map(latest.get, chunks))
        if None in found:
            new = {c for c, ids in zip(chunks, found, strict=True) if ids is None}
            again = {c: older[c] for c in new if c in older}
            latest.update(again)
            latest.update(self.encode_chunks(list(new.difference(again))))
            found = [latest[c] if ids is None else ids for c, ids in zip(chunks, found, strict=True)]
        at = 0
        for parts in waiting:
            for i, p in enumerate(parts):
                if not isinstance(p, bytes):
                    parts[i] = b"".join(found[at : at + len(p)])
                    at += len(p)

    def _special_id(self, token: str) -> bytes:
        return array("I", [self.special[token]]).tobytes()

    def _pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        at = 0
        for found in self._special_pattern.finditer(text) if self._special_pattern else ():
            yield from ((p, False) for p in _short_pieces(text[at : found.start()]))
            yield found[0], True
            at = found.end()
        yield from ((p, False) for p in _short_pieces(text[at:]))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def split_words(chunk: str) -> list[str]:
    """The words that the merge rules are applied to, one at a time."""
    if chunk.isascii() or max(chunk) < _AGREED:
        return [chunk] if chunk.removeprefix(" ").isalpha() else _WORDS.findall(chunk)
    pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(chunk)
    return [chunk[a:b] for _, (a, b) in pieces]


def _short_pieces(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PIECE_CHARS and (border := _BORDER.search(text, at + PIECE_CHARS)):
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each blank-separated word occurs in all texts.

    Each task sends on the counts of the distinct words that it has met, not
    the words themselves, so a very common word costs no more than a rare one.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                met.update(value.as_py().split())
                if len(met) > REMEMBERED_WORDS:
                    yield packed(met)
                    met.clear()
        yield packed(met)
        met.clear()
        pa.default_memory_pool().release_unused()

    def packed(met: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(met), pa.string()), pa.array(met.values(), pa.int64())], names=["word", "n"])

    found = documents.select(text).where(F.col(text).isNotNull()).mapInArrow(counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def with_lexicon(
    tokenizer: BytePairTokenizer, documents: DataFrame, text: str = "text", words: int = LEXICON_WORDS
) -> BytePairTokenizer:
    """The same tokenizer with a lexicon of the corpus's most frequent words on every worker.

    Words of about equal counts enter together, as long as no more than
    ``words`` do, so the driver receives just the words that it compiles.
    """
    spark = documents.sparkSession
    counted = checkpointed(
        spark, count_words(documents, text).where(F.length("word") <= 64).withColumn("level", F.floor(16 * F.log2("n")).cast("int"))
    )
    lowest, chosen = None, 0
    for r in counted.groupBy("level").count().orderBy(F.desc("level")).collect():  # under a thousand levels
        chosen += r["count"]
        if chosen > words:
            break
        lowest = r["level"]
    frequent = counted.where(F.col("level") >= F.lit(lowest))
    encoded = tokenizer.encode_chunks([f" {r['word']}" for r in frequent.collect()])
    entries = {chunk.encode(): ids for chunk, ids in encoded.items()}
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-", dir=SparkFiles.getRootDirectory()), name)
    compile_lexicon(entries, path)
    spark.sparkContext.addFile(path)
    return BytePairTokenizer(tokenizer.tokens, tokenizer.merges, tokenizer.special, name)


def _id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = array("i", [0])
    for ids in encoded:
        offsets.append(offsets[-1] + len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_documents(documents: DataFrame, tokenizer: BytePairTokenizer, text: str = "text") -> DataFrame:
    """Add ``ids array<int>``, the tokens of every whole text; null texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [_id_lists(list(shared.value.encode_all(t.as_py() or "" for t in texts)))]

    return add_text_columns(documents, text, "ids array<int>", encode, lambda: shared.value.forget())


def decode_documents(encoded: DataFrame, tokenizer: BytePairTokenizer, ids: str = "ids") -> DataFrame:
    """Add ``decoded string``, the text of every list of ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(lists: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.decode(array("I", x.as_py() or []).tobytes()) for x in lists], pa.string())]

    return add_text_columns(encoded, ids, "decoded string", decode)


def round_trip_digests(documents: DataFrame, tokenizer: BytePairTokenizer, text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and keep the token count and digests of both."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def digests(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for ids in shared.value.encode_all(t.as_py() or "" for t in texts):
            decoded = shared.value.decode(ids).encode()
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        n_tokens, of_ids, of_text = zip(*rows, strict=True) if rows else ((), (), ())
        return [pa.array(n_tokens, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    return add_text_columns(documents, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, lambda: shared.value.forget())


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every stored document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    tokenizer = with_lexicon(BytePairTokenizer.from_file(vocabulary_file()), documents)
    return round_trip_digests(documents, tokenizer).drop("text")


def encode_corpus(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids in place of their texts."""
    tokenizer = with_lexicon(BytePairTokenizer.from_file(vocabulary_file()), documents)
    return encode_documents(documents, tokenizer).drop("text")
