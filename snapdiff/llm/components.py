"""Connected components of a link table by alternating star contractions.

Every node is repeatedly re-linked to the smallest node it can see: first the larger
neighbours of each node (large star), then the smaller ones (small star). The link
table shrinks to one link per node, pointing at the smallest node of its component,
after a number of rounds that grows with the logarithm of the longest path. A round is
two grouped minima and two inner joins, so a node with very many neighbours is
combined before the shuffle and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    seen = links.select(F.col("low").alias("node"), F.col("low").alias("least")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("least")))
    least = seen.groupBy("node").agg(F.min("least").alias("least"))
    return links.join(least, links["low"] == least["node"]).select("high", F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every node that reaches a smaller one: ``node`` and ``component``, the
    smallest node it reaches. Nodes missing from the result are their own component.
    Links with a null end are ignored; direction and repeats do not matter."""
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low"))).distinct())
    state = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if row[0] == 0 or tuple(row) == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = tuple(row)
        links = stored(_small_star(_large_star(links)))
