"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint: each bit is the majority vote of the
hashes of its word shingles. Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form groups.

Links are found by joining the set of distinct fingerprints with itself.
With at most two differing bits, one of three parts of the fingerprint must be
equal, so fingerprints are first grouped by each part. Within a group a binary
trie is joined with itself: pairs of nodes are followed downwards together,
their differing bits add up, and a pair is dropped as soon as it exceeds the
limit. Groups that are too large for one task are grouped again by a part of
their remaining bits. A group's links are reduced to one link per fingerprint
before they leave the task, which keeps it connected.

Connected groups come from repeated grouping and joining of those links in
Spark; neither fingerprints nor links pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.columns import add_text_columns
from fitloom.session import checkpointed, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Most distinct fingerprints that one task joins at once.
GROUP_LIMIT = 2000
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of one text; 0 when it has no word."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    last = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_digest
    raw = b"".join([digest(b" ".join(words[i : i + shingle_words]), _SEED) for i in range(last)])
    ones = np.zeros(64, np.int64)
    hashes = np.frombuffer(raw, np.uint8).reshape(-1, 8)
    for at in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def add_fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, the fingerprint as a signed 64-bit number, to every row."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = (fingerprint(texts[i].as_py(), shingle_words) for i in range(len(texts)))
        return [pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))]

    return add_text_columns(documents, text, "simhash long", compute)


def trie_links(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions, within one group, whose values differ in at most ``max_bits`` bits.

    ``values`` are unsigned, distinct and ascending within each group; groups
    are contiguous. A trie node is a range of positions that share their upper
    bits. All node pairs of one depth are followed at once.
    """
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    ends = np.append(starts[1:], len(values))
    a_low, a_high, b_low, b_high = starts, ends, starts, ends
    spent = np.zeros(len(starts), np.int8)
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_cut = a_high - (ones[a_high] - ones[a_low])
        b_cut = b_high - (ones[b_high] - ones[b_low])
        same = a_low == b_low
        sides = [
            (a_low, a_cut, b_low, b_cut, spent),
            (a_cut, a_high, b_cut, b_high, spent),
            (a_low, a_cut, b_cut, b_high, spent + 1),
            (a_cut, a_high, b_low, b_cut, np.where(same, max_bits + 1, spent + 1)),
        ]
        a_low, a_high, b_low, b_high, spent = (np.concatenate(x) for x in zip(*sides, strict=True))
        alone = (a_low == b_low) & (a_high - a_low < 2)
        live = (spent <= max_bits) & (a_low < a_high) & (b_low < b_high) & ~alone
        a_low, a_high, b_low, b_high, spent = (x[live] for x in (a_low, a_high, b_low, b_high, spent))
        if not len(spent):
            break
    return a_low, b_low


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` positions, the smallest position that each can reach over the links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        for side in (left, right):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _group_links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(np.asarray(members.offsets))
            first = 0
            while first < len(sizes):  # as many groups at once as a large one would take
                last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), 2 * GROUP_LIMIT)))
                part = members.slice(first, last - first)
                values = np.asarray(part.flatten()).view(np.uint64)
                groups = np.repeat(np.arange(len(part)), sizes[first:last])
                order = np.lexsort((values, groups))
                values = values[order]
                smallest = smallest_linked(len(values), *trie_links(values, groups, max_bits))
                moved = np.flatnonzero(smallest != np.arange(len(values)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[moved].view(np.int64)), pa.array(values[smallest[moved]].view(np.int64))],
                    names=["a", "b"],
                )
                first = last

    return links


def _parts(mask: int, count: int) -> list[int]:
    """Cut the set bits of ``mask`` into ``count`` runs of about equal length."""
    bits = [i for i in range(63, -1, -1) if mask >> i & 1]
    cuts = [len(bits) * i // count for i in range(count + 1)]
    return [sum(1 << i for i in bits[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``simhash`` within ``max_bits`` bits.

    Not every close pair has a link of its own, but every close pair is
    connected. Groups above ``group_limit`` are divided by further parts of
    their free bits until these are so few that the group must be small.
    """
    every = (1 << 64) - 1
    groups = fingerprints.select("simhash", F.lit(0).cast("long").alias("fixed"))
    found = None
    while True:
        masks = [r["fixed"] & every for r in groups.select("fixed").distinct().collect()]
        if not masks:
            break
        next_masks = {m: [m | part for part in _parts(every & ~m, max_bits + 1)] for m in masks}
        choices = F.create_map(
            *[x for m, more in next_masks.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in more]))]
        )
        keyed = groups.select("simhash", F.explode(choices[F.col("fixed")]).alias("fixed")).withColumn(
            "shared", F.col("simhash").bitwiseAND(F.col("fixed"))
        )
        final = all(2 ** (64 - k.bit_count()) <= group_limit for more in next_masks.values() for k in more)
        large = None
        if not final:
            large = checkpointed(
                fingerprints.sparkSession,
                keyed.groupBy("fixed", "shared").count().where(F.col("count") > group_limit).drop("count"),
            )
            if large.isEmpty():
                large = None
        small = keyed if large is None else keyed.join(large, ["fixed", "shared"], "left_anti")
        links = (
            small.groupBy("fixed", "shared")
            .agg(F.collect_set("simhash").alias("members"))
            .where(F.size("members") > 1)
            .select("members")
            .mapInArrow(_group_links(max_bits), "a long, b long")
        )
        found = links if found is None else found.union(links)
        if large is None:
            break
        groups = checkpointed(
            fingerprints.sparkSession, keyed.join(large, ["fixed", "shared"], "left_semi").select("simhash", "fixed")
        )
    if found is None:
        return fingerprints.sparkSession.createDataFrame([], "a long, b long")
    return found.distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node that each linked node can reach.

    Each round connects every node's larger neighbours, then its smaller ones,
    to its smallest neighbour, until every node links to its root alone. The
    number of rounds follows the logarithm of the number of nodes. Minima are
    aggregated before the shuffle, so a node with very many links is spread
    over many tasks.
    """
    spark = links.sparkSession
    edges = checkpointed(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        edges = checkpointed(spark, smaller.select("e.a", "e.b").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row ``(doc_id, simhash, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` in the row's group, its own
    when it has no near copy. Null and empty texts have fingerprint 0 and are
    linked like any other. Rows with a null id keep their group.
    """
    spark = documents.sparkSession
    marked = checkpointed(
        spark,
        add_fingerprints(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words)
        .select("doc_id", "simhash"),
    )
    prints = checkpointed(spark, marked.groupBy("simhash").agg(F.min("doc_id").alias("lowest")))
    roots = connected_groups(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "simhash")
    rooted = prints.join(roots, "simhash", "left").select("simhash", "lowest", F.coalesce("root", "simhash").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = rooted.join(smallest, "root").select("simhash", "component_id")
    return marked.join(groups, "simhash", "left").select("doc_id", "simhash", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document.

    Columns: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group.
    """
    found = near_duplicate_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns.

    Rows are told apart by id and text, so different texts under one id are
    judged one by one, rows without an id count after all others, and one of
    several equal rows stays.
    """
    key = {"no_id": F.col("doc_id").isNull(), "id": F.coalesce("doc_id", F.lit(0)), "text_hash": F.xxhash64("text")}
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), *[of.alias(name) for name, of in key.items()])
    groups = near_duplicate_groups(keyed.select(F.struct(*key).alias("key"), "row.text"), doc_id="key")
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct()
    return keyed.join(kept, list(key), "left_semi").dropDuplicates(list(key)).select("row.*")
