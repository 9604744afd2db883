"""Decision trees of yes-or-no questions, found exactly.

Every level of the tree is one pass: rows are counted by node, feature and
value, and the counts are enough to measure every possible question. The driver
gets one question for each node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Gains this close to each other are equal; a question must gain more.
SAME_GAIN = 1e-9


@dataclass
class Node:
    """A group of rows and the question that parts it: ``feature <= threshold`` or ``feature = category``."""

    number: int
    n_rows: int
    n_positive: int
    feature: str | None = None
    threshold: float | None = None
    category: str | None = None
    gain: float | None = None

    def answer(self) -> Column:
        """True for the rows that go to node ``2 * number``, false for those that go to the next one."""
        return F.col(self.feature) == self.category if self.threshold is None else F.col(self.feature) <= self.threshold


def _impurity(n: Column, positive: Column) -> Column:
    """2s(1 - s) times the number of rows, for a share s of positive ones."""
    return 2 * positive * (n - positive) / n


def _best_questions(rows: DataFrame, label: str, features: Sequence[str], categories: Sequence[str], least: float) -> list:
    """For every node with a useful question: the best one, and how many rows say yes."""
    kind = lambda c, type_: (F.col(c) if (c in categories) == (type_ == "string") else F.lit(None)).cast(type_)
    values = F.array(*[F.struct(F.lit(i).alias("feature"), kind(c, "double").alias("number"), kind(c, "string").alias("category")) for i, c in enumerate(features)])
    counts = (
        rows.select("node", F.col(label).cast("long").alias("label"), F.explode(values).alias("value"))
        .groupBy("node", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("s"))
        .select("node", "value.*", "n", "s")
    )
    of_feature = Window.partitionBy("node", "feature")
    upto = of_feature.orderBy("number")  # all categories tie at null
    yes = lambda c: F.when(F.col("category").isNotNull(), F.col(c)).otherwise(F.sum(c).over(upto))
    asked = counts.select(
        "node", "feature", "number", "category", yes("n").alias("yes"), yes("s").alias("yes_s"),
        F.sum("n").over(of_feature).alias("n"), F.sum("s").over(of_feature).alias("s"),
    ).where((F.col("yes") >= least) & (F.col("n") - F.col("yes") >= least) & (F.col("yes") < F.col("n")))
    no, no_s = F.col("n") - F.col("yes"), F.col("s") - F.col("yes_s")
    gain = (_impurity(F.col("n"), F.col("s")) - _impurity(F.col("yes"), F.col("yes_s")) - _impurity(no, no_s)) / F.col("n")
    best = asked.withColumn("gain", gain).withColumn("most", F.max("gain").over(Window.partitionBy("node")))
    useful = best.where((F.col("gain") > SAME_GAIN) & (F.col("gain") >= F.col("most") - SAME_GAIN))
    return useful.groupBy("node").agg(F.min(F.struct("feature", "number", "category", "yes", "yes_s", "gain")).alias("question")).select("node", "question.*").collect()


def fit_tree(
    rows: DataFrame, label: str, features: Sequence[str], categories: Sequence[str], depth: int = 4, least_share: float = 0.01
) -> list[Node]:
    """The tree whose every question lowers its node's impurity most, by node number.

    Node i leads to nodes 2i (yes) and 2i + 1 (no), each with at least
    ``least_share`` of all rows. Of equally good questions, the one on the first
    of ``features`` is asked, then the one with the smallest value. ``label`` is
    0 or 1; neither it nor a feature is missing. No rows give no nodes.
    """
    rows = rows.select(label, *features, F.lit(1).alias("node")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total, positive = rows.agg(F.count(F.lit(1)), F.sum(F.col(label).cast("long"))).first()
        nodes = {1: Node(1, total, positive)} if total else {}
        frontier = rows
        for _ in range(depth if total else 0):
            found = _best_questions(frontier, label, features, categories, max(1, least_share * total))
            following = F.lit(None).cast("int")
            for q in found:
                node = nodes[q["node"]]
                node.feature, node.threshold, node.category, node.gain = features[q["feature"]], q["number"], q["category"], q["gain"]
                i = node.number
                nodes[2 * i] = Node(2 * i, q["yes"], q["yes_s"])
                nodes[2 * i + 1] = Node(2 * i + 1, node.n_rows - q["yes"], node.n_positive - q["yes_s"])
                following = F.when(F.col("node") == i, F.when(node.answer(), 2 * i).otherwise(2 * i + 1)).otherwise(following)
            if not found:
                break
            frontier = frontier.withColumn("node", following).where("node is not null")
        return [nodes[i] for i in sorted(nodes)]
    finally:
        rows.unpersist()
