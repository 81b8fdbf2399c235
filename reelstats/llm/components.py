"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.scratch import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns a, b, of type long).

    Each round hangs every node that has a smaller neighbour on the smallest
    one and redraws the edges between what they now hang on, until no edge is
    left. Only nodes without a smaller neighbour remain, so with ids that are
    hashes a long chain shrinks by a constant factor a round and a star is done
    in one. Rounds are stored tables: nothing is gathered in one place, and
    joins on a node with very many edges can be split.
    """
    def drawn(a: str, b: str) -> DataFrame:
        return left.where(f"{a} <> {b}").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()

    left = edges
    left = stored(drawn("a", "b"), "edges")
    labels = stored(left.select(F.explode(F.array("high", "low")).alias("node")).distinct().withColumn("root", F.col("node")), "labels")
    while not left.isEmpty():
        hung = stored(left.groupBy("high").agg(F.min("low").alias("onto")), "hung")
        low = hung.select(F.col("high").alias("low"), F.col("onto").alias("low_onto"))
        left = left.join(hung, "high").join(low, "low", "left").select(
            F.col("onto").alias("a"), F.coalesce("low_onto", "low").alias("b"))
        left = stored(drawn("a", "b"), "edges")
        labels = stored(labels.join(hung.withColumnRenamed("high", "root"), "root", "left").select(
            "node", F.coalesce("onto", "root").alias("root")), "labels")
    return labels
