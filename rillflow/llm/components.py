"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """Rows (node, root): for every node of `links` (a, b, both bigint), the smallest node it is connected with.

    Each round ties every node's larger neighbours to its smallest one, then
    its smaller ones likewise, until nothing changes; the number of rounds
    grows with the logarithm of the longest path. Each round's links are
    checkpointed to the session's shared folder. Roots of no link are left out.
    """
    checkpoint_root(links.sparkSession)
    ties = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    ties = ties.where("node != root").distinct().checkpoint()
    before = None
    while (state := _fingerprint(ties)) != before:
        before = state
        both = ties.union(ties.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least, "node")
        smaller = tied.select("node", "least").union(tied.where("root > least").select("root", "least"))
        ties = smaller.toDF("node", "root").distinct().checkpoint()
    return ties


def _fingerprint(ties: DataFrame) -> tuple:
    """Count and hash sum of the links: equal when two rounds gave the same ones."""
    return tuple(ties.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
