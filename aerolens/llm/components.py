"""Connected components of large graphs by merging neighbours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.workspace import new_run_dir


def tie_to_least(ties: np.ndarray) -> np.ndarray:
    """Replace the edges of one batch by stars that connect the same nodes.

    Each row is (a, b, level), an edge between the nodes a and b of one level.
    Every node but the smallest of its component gets one row: (smallest, node, level).
    Fewer edges are then left for ``connected_components`` to shuffle.
    """
    if not len(ties):
        return ties
    node, level = np.concatenate((ties[:, 0], ties[:, 1])), np.tile(ties[:, 2], 2)
    order = np.lexsort((node, level))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (node[order][1:] != node[order][:-1]) | (level[order][1:] != level[order][:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    a, b = np.split(number, 2)
    node, level = node[order][new], level[order][new]
    root = np.arange(len(node))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    rest = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([node[root[rest]], node[rest], level[rest]], axis=1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b, level) with the smallest node of its level that it can reach.

    Returns (node, level, component) for the nodes that have an edge to another one.
    Each round merges every node into its smallest neighbour and keeps only the
    edges between what is left, so the graph shrinks several fold; the labels are
    then read back from the last round to the first.  Nodes should be hashes: a
    chain of ascending nodes would take a round for each.  Minima are combined
    before the shuffle, and rounds are tables in the session's shared folder, whose known
    sizes let Spark broadcast small ones and split the joins of busy nodes.
    """
    spark = edges.sparkSession
    root = new_run_dir(spark, "components")
    rounds: list[DataFrame] = []

    def table(rows: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}-{len(rounds)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    left = table(edges.select("a", "b", "level").where("a != b"), "edges")
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"), "level"))
        into = table(ends.groupBy(F.col("a").alias("node"), "level").agg(F.min("b").alias("least"))
                     .select("node", "level", F.least("node", "least").alias("component")), "merged")
        rounds.append(into)
        for end in ("a", "b"):
            left = (left.withColumnRenamed(end, "node").join(into, ["node", "level"])
                    .drop("node").withColumnRenamed("component", end))
        left = table(left.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "level")
                     .distinct(), "edges")
    if not rounds:
        return left.select(F.col("a").alias("node"), "level", F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        further = found.select(F.col("node").alias("component"), "level", F.col("component").alias("last"))
        found = (rounds.pop().join(further, ["component", "level"], "left")
                 .select("node", "level", F.coalesce("last", "component").alias("component")))
    return found
