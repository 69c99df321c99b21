"""Iterative graph algorithms over edge DataFrames.

Loops run on the Spark driver over iterations, never over rows.  Every iteration
ends in a reliable checkpoint, so a long loop neither grows its plan nor depends
on lost executors, and a loop that has not settled raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_PER_ROUND = 5


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_iter: int = 1000) -> DataFrame:
    """Undirected connected components by minimum-label propagation.

    Returns (node, component) where component is the smallest node id of its
    component (text by code point).  Each round every node takes the smallest
    label among itself and its neighbours; rounds stop when no label changes.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .distinct().checkpoint())
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_iter):
        offers = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        new = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        moved = new.join(labels.withColumnRenamed("label", "before"), "node").where("label != before")
        if moved.isEmpty():
            return new.select("node", F.col("label").alias("component"))
        labels = new
    raise RuntimeError(f"components not settled after {max_iter} rounds")


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
                      damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank; ranks sum to 1 and weights must be positive.

    rank(v) = (1 - d) / N + d * (sum over edges o->v of rank(o) * w(o, v) / W(o)
    + sum over nodes u without out-edges of rank(u) / N).

    All nodes receive the same from the first and the last term, so the ranks
    are a multiple of the solution of score(v) = 1 + d * (sum over edges).  That is
    iterated, a few steps at a time, and divided by its total at the end.
    """
    e = edges.select(F.col(src).alias("node"), F.col(dst).alias("next"), F.col(weight).cast("double").alias("w"))
    out = e.groupBy("node").agg(F.sum("w").alias("all"))
    share = e.join(out, "node").select("node", "next", (damping * F.col("w") / F.col("all")).alias("share")).checkpoint()
    base = (share.select("node").union(share.select("next")).distinct()
            .withColumn("score", F.lit(1.0)).checkpoint())
    scores = base
    for _ in range(max_rounds):
        new = scores
        for _ in range(STEPS_PER_ROUND):
            passed = share.join(new, "node").select(F.col("next").alias("node"), (F.col("share") * F.col("score")).alias("score"))
            new = base.unionByName(passed).groupBy("node").agg(F.sum("score").alias("score"))
        new = new.checkpoint()
        moved, total = (new.join(scores.withColumnRenamed("score", "before"), "node")
                        .agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first())
        if total is None or moved <= tol * total:
            return new.select("node", (F.col("score") / F.lit(total)).alias("rank"))
        scores = new
    raise RuntimeError(f"ranks not settled after {max_rounds * STEPS_PER_ROUND} steps")


def bounded_bfs(edges: DataFrame, starts: DataFrame, max_hops: int, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest directed hops from any start node, for nodes reachable within ``max_hops``.

    ``starts`` has one column ``node``; start nodes are at distance 0.
    """
    e = edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).distinct().checkpoint()
    dist = starts.select("node").distinct().withColumn("hops", F.lit(0)).checkpoint()
    for hop in range(1, max_hops + 1):
        last = dist.where(F.col("hops") == hop - 1)
        reached = last.join(e, "node").select(F.col("next").alias("node")).distinct()
        new = reached.join(dist, "node", "left_anti").withColumn("hops", F.lit(hop))
        dist = dist.unionByName(new).checkpoint()
    return dist
