"""Resolution of link chains (each node points to at most one successor) by pointer jumping.

Every node keeps a pointer and the number of links it stands for. In each round a
node that has not reached the end of its chain replaces its pointer by its
target's pointer, so the distance covered doubles; a node whose target has
reached the end takes the target's end and is finished. Chains are contiguous, so
as long as some node on an acyclic chain is unfinished, some node finishes in the
next round: a round that finishes nobody leaves only nodes whose walk revisits a
node (cycles and the paths leading into them). The number of rounds is about
log2 of the longest chain; each round is one join, and its result is
checkpointed so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.session import cut_lineage


def resolve_chains(links: DataFrame, node: str = "node", target: str = "target") -> DataFrame:
    """For each node with a link: ``final`` (first node reached that has no link),
    ``hops`` (links followed) and ``cyclic`` (the walk revisits a node, in which
    case final and hops are null). ``links`` must hold one row per node."""
    edges = links.select(F.col(node).alias("node"), F.col(target).alias("ptr"))
    linked = links.select(F.col(node).alias("_t"))
    state = edges.join(linked, edges["ptr"] == linked["_t"], "left").select(
        "node", "ptr", F.lit(1).cast("bigint").alias("hops"), F.col("_t").isNull().alias("done")
    )
    state = cut_lineage(state)
    finished = state.where("done").count()
    while True:
        active = state.where(~F.col("done"))
        step = state.select(
            F.col("node").alias("_tn"), F.col("ptr").alias("_tp"), F.col("hops").alias("_th"), F.col("done").alias("_td")
        )
        moved = active.join(step, active["ptr"] == step["_tn"], "inner").select(
            "node", F.col("_tp").alias("ptr"), (F.col("hops") + F.col("_th")).alias("hops"), F.col("_td").alias("done")
        )
        state = cut_lineage(state.where("done").unionByName(moved))
        now_finished = state.where("done").count()
        if now_finished == finished:
            break
        finished = now_finished
    return state.select(
        F.col("node").alias(node),
        F.when(F.col("done"), F.col("ptr")).alias("final"),
        F.when(F.col("done"), F.col("hops")).alias("hops"),
        (~F.col("done")).alias("cyclic"),
    )
