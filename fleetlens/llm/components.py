"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """Label every node of the links ``(a, b)`` with the smallest node it can reach.

    Returns ``(node, label)`` for nodes with a link to another node.  Each step
    first hangs every larger neighbour of a node below that node's smallest
    neighbour, then does the same among its smaller neighbours, until all links
    form stars.  Minima are combined before rows move, so a node with very many
    links doesn't gather them in one task.  Steps are written to the session's
    checkpoint folder.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    for _ in range(max_steps):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        after = hung.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")) \
            .select("l.*").where("a != b").distinct().checkpoint()
        same = [d.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first() for d in (links, after)]
        links = after
        if same[0] == same[1]:
            labels = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
            return labels.union(links.select("b", "b").distinct())
    raise RuntimeError(f"components are still changing after {max_steps} steps")
