"""Mixing document sources to target weights.

Each source gets a budget of words. Whole passes over a source come first; the
rest of its budget is drawn without replacement, better documents likelier:
every document draws an exponential key, divided by its quality weight, and
the smallest keys are taken until the budget is used up.

No source is sorted as a whole. Keys are binned, the bins' sizes are summed in
order, and only the one bin in which a source's budget runs out is sorted.

There may be as many sources as web sites. Their budgets are a table, which Spark
sends to all workers while it is small and joins by a shuffle once it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.llm.columns import word_count
from fitloom.session import checkpointed, read_table

#: Size of the mix relative to all sources.
MIX_SHARE = 1.5
#: No document is used more often than this.
MAX_PASSES = 2
#: Weights of the sources in order of their names, repeated as needed.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
KEY_BINS = 4096
SEED = 17


def number_sources(totals: DataFrame) -> DataFrame:
    """Add ``place``, a source's number in the order of names (from 0, null last), without sorting in one task."""
    last = F.col("source").asc_nulls_last()
    parts = checkpointed(totals.sparkSession, totals.repartitionByRange(last).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(last)) - 1
    return parts.withColumn("within", within).join(starts, "part").withColumn("place", F.col("start") + F.col("within")).drop("part", "start", "within")


def words_per_weight(sources: DataFrame, total: float, max_passes: float = MAX_PASSES) -> float:
    """Words that a source gets for each unit of weight, so that all targets add up to ``total``.

    ``sources`` holds n (words) and weight. A source gets ``max_passes`` times
    its own words at most; what exceeds that goes to the others, which may fill
    them up in turn. Infinite when every source is full.
    """
    level, n_full = 0.0, -1
    limit = F.col("n") * max_passes
    while True:
        full = F.lit(level) * F.col("weight") > limit
        now_full, used, weight = (
            sources.where("n > 0").agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        )
        if now_full == n_full:
            return level
        if not weight:
            return float("inf")
        level, n_full = (total - (used or 0)) / weight, now_full


def text_quality(text: str) -> Column:
    """Quality weight from 0.1 to 1 that falls with the share of markup and filler symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.coalesce(F.try_divide(F.lit(5) * symbols, F.length(text)), F.lit(0)))


def draw_key(doc_id: str, text: str, quality: Column | None = None, seed: int = SEED) -> Column:
    """Exponential draw of a document, divided by its quality weight; the smallest keys are taken first."""
    unit = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(unit) / (text_quality(text) if quality is None else quality)


def _bin(key: str) -> Column:
    return F.least(F.floor(KEY_BINS * (1 - F.exp(-F.col(key)))).cast("int"), F.lit(KEY_BINS - 1))


def plan_sources(drawn: DataFrame, share: float = MIX_SHARE, weights: Sequence[float] = SOURCE_WEIGHTS) -> DataFrame:
    """One row per source: its size and target, its whole passes, and the last bin and key of the partial one.

    ``drawn`` holds source, doc_id, size and key of every document.
    """
    spark = drawn.sparkSession
    drawn = drawn.withColumn("bin", _bin("key"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = number_sources(drawn.groupBy("source").agg(F.sum("size").alias("n"))).withColumn("weight", weight)
    sources = checkpointed(spark, sources)
    total = sources.agg(F.sum("n")).first()[0] or 0
    target = F.least(F.lit(words_per_weight(sources, share * total)) * F.col("weight"), F.col("n") * float(MAX_PASSES))
    passes = F.when(F.col("n") > 0, F.floor(F.col("target") / F.col("n"))).otherwise(0).cast("int")
    budgets = (
        sources.withColumn("target", F.when(F.col("n") > 0, target).otherwise(0.0))
        .withColumn("passes", passes)
        .select(F.col("source").alias("in_source"), F.col("n").alias("source_size"), "target", "passes", (F.col("target") - F.col("passes") * F.col("n")).alias("rest"))
    )

    in_order = Window.partitionBy("source").orderBy("bin")
    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("n")).withColumn("upto", F.sum("n").over(in_order))
    runs_out = (F.col("upto") - F.col("n") < F.col("rest")) & (F.col("upto") >= F.col("rest"))
    last_bins = checkpointed(
        spark,
        bins.join(budgets, F.col("source").eqNullSafe(F.col("in_source")) & runs_out).select(
            F.col("source").alias("in_source"), F.col("bin").alias("last_bin"), (F.col("rest") - F.col("upto") + F.col("n")).alias("left")
        ),
    )
    by_key = Window.partitionBy("source", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        drawn.join(last_bins, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bin") == F.col("last_bin")))
        .withColumn("upto", F.sum("size").over(by_key))
        .groupBy("source", "last_bin")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("left"), F.col("key"))).alias("last_key"))
        .select(F.col("source").alias("cut_source"), "last_bin", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"))
    )
    return checkpointed(
        spark, budgets.join(cuts, F.col("in_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    )


def add_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``n_copies`` and the source's plan to rows with source, size and key; the plan is one row per source."""
    extra = (_bin("key") < F.col("last_bin")) | ((_bin("key") == F.col("last_bin")) & (F.col("key") <= F.col("last_key")))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.coalesce(extra, F.lit(False)).cast("int")).otherwise(0)
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("in_source"))).withColumn("n_copies", copies)


def draw_documents(
    documents: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    quality: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """``(doc_id, source, size, key)`` of every document, written once: later steps don't read texts."""
    drawn = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
        draw_key(doc_id, text, quality, seed).alias("key"),
    )
    return checkpointed(documents.sparkSession, drawn)


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    quality: Column | None = None,
    share: float = MIX_SHARE,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Decide how often each document goes into the mix.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words wanted from its source), n_copies and taken (words used).
    Rows without a source are a source of their own, the last. Empty texts are
    never needed and get no copy. Rows with the same id and text share their
    draw, which depends on these and ``seed`` alone, so reruns agree.
    """
    drawn = draw_documents(documents, source, doc_id, text, quality, seed)
    return add_copies(drawn, plan_sources(drawn, share, weights)).select(
        "doc_id", "source", "size", "source_size", "target", "n_copies", (F.col("n_copies") * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every stored document."""
    return mix_sources(read_table(spark, root, "documents")).drop("source", "n_copies")


def mixed_corpus(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The mix itself: every document as often as it was drawn, in its own columns.

    Each row is judged by itself against its source's plan, so texts are not
    shuffled and rows that share an id don't multiply each other.
    """
    plan = plan_sources(draw_documents(documents))
    drawn = documents.select(
        F.struct(*documents.columns).alias("document"), "source", word_count("text").alias("size"), draw_key("doc_id", "text").alias("key")
    )
    copies = add_copies(drawn, plan).where("n_copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), F.col("n_copies")))).select("document.*")
