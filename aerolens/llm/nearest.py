"""Exact top-k search by integer inner product.

The vectors are cut into shards, each held as a ball tree.  A block of queries
goes down a tree together, branch and bound: nodes come in the order of the
largest inner product they may hold, and a node is left out for the queries
whose current k-th score it cannot reach.  These scores are shared by all the
nodes of a tree and by all the trees that a task searches for a block.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEVELS = 256  # steps that a component of size 1 is cut into
SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
LEAF_VECTORS = 256
LARGEST = 1 << 20  # components from here on could let scores overflow a long


class BallTree:
    """A binary tree of balls; a node is (first, end, centre, radius, children)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors.astype(np.float64)
        self.nodes: list[tuple] = []
        self._grow(0, len(ids))
        self.ids, self.vectors = ids[self.order], self.vectors[self.order]

    def _grow(self, a: int, b: int) -> int:
        own = self.vectors[self.order[a:b]]
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max(initial=0)))
        at = len(self.nodes)
        self.nodes.append(())
        below: tuple = ()
        if b - a > LEAF_VECTORS and radius > 0:
            axis = own.var(axis=0).argmax()
            self.order[a:b] = self.order[a:b][np.argsort(own[:, axis], kind="stable")]
            middle = (a + b) // 2
            below = (self._grow(a, middle), self._grow(middle, b))
        self.nodes[at] = (a, b, centre, radius, below)
        return at

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k best (query, vector, score) that reach ``kth``, which rises as better scores are found."""
        wide = queries.astype(np.float64)
        length = np.sqrt((wide ** 2).sum(axis=1))
        largest = np.abs(wide).max(initial=0) * np.abs(self.vectors).max(initial=0) * max(wide.shape[1], 1)
        exact = largest < 2 ** 53  # else the products are formed from integers
        best = (np.zeros(0, np.int64),) * 3

        def bound(node: int) -> np.ndarray:
            _, _, centre, radius, _ = self.nodes[node]
            top = wide @ centre + length * radius
            return top + 1 + 1e-9 * length * (radius + np.sqrt((centre ** 2).sum()))  # covers rounding

        first = bound(0)
        ahead = [(-first.max(initial=0), 0, first)]
        while ahead:
            _, at, top = heapq.heappop(ahead)
            use = np.flatnonzero(top >= kth)
            if not len(use):
                continue
            a, b, _, _, below = self.nodes[at]
            if below:
                for child in below:
                    top = bound(child)
                    heapq.heappush(ahead, (-top[use].max(), child, top))
                continue
            if exact:
                score = (wide[use] @ self.vectors[a:b].T).astype(np.int64)
            else:
                score = queries[use].astype(np.int64) @ self.vectors[a:b].astype(np.int64).T
            i, j = np.nonzero((score >= kth[use][:, None]) & (ids[use][:, None] != self.ids[a:b][None, :]))
            best = self._merge(best, (use[i], self.ids[a:b][j], score[i, j]), k, kth)
        return best

    @staticmethod
    def _merge(old: tuple, new: tuple, k: int, kth: np.ndarray) -> tuple[np.ndarray, ...]:
        query, vector, score = (np.concatenate(x) for x in zip(old, new, strict=True))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        kth[query[last]] = np.maximum(kth[query[last]], score[last])
        return query[rank < k], vector[rank < k], score[rank < k]


def _packed(rows: DataFrame, size: int, name: str, as_tree: bool) -> DataFrame:
    """Gather about ``size`` vectors of one length at a time into a row (dim, <name>, <name>_packed)."""
    parts = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        vectors = table.column("v").combine_chunks()
        values = vectors.flatten() if isinstance(vectors, pa.ListArray) else pa.concat_arrays(
            [c.flatten() for c in vectors.chunks])
        matrix = values.to_numpy().reshape(len(ids), -1)
        held = BallTree(ids, matrix) if as_tree else (ids, matrix)
        return pa.table({"dim": table.column("dim")[:1], name: table.column(name)[:1],
                         f"{name}_packed": pa.array([pickle.dumps(held)], pa.binary())})

    return (rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).groupBy("dim", name)
            .applyInArrow(pack, f"dim int, {name} int, {name}_packed binary")), parts


def top_products(vectors: DataFrame, queries: F.Column, k: int = 5) -> DataFrame:
    """Find, for the rows that ``queries`` selects, the k other rows with the highest inner product.

    ``vectors`` has vec_id and embedding.  A component x counts as the integer
    floor(256 x).  Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id.  Rows without an id take no part, nor do vectors that are
    null or hold a null or a non-finite component.  A finite component of 2^20 or
    more raises an error, since scores may not fit a long.  Vectors
    of different lengths are not compared.  An id that repeats counts once, with
    the smallest of its vectors.  Other columns are not read.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    too_large = F.raise_error(F.lit(f"a vector component is {LARGEST} or more")).cast("int")
    v = F.transform("embedding", lambda x: F.when(
        F.abs(x.cast("double")) < LARGEST, F.floor(x.cast("double") * LEVELS).cast("int")).otherwise(too_large))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole)
            .select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("dim", F.size("v")))
    trees, shards = _packed(rows, SHARD_VECTORS, "shard", as_tree=True)
    blocks, _ = _packed(rows.where(queries), BLOCK_QUERIES, "block", as_tree=False)
    # Every block of queries is sent to every shard; both are single rows of bounded size.  All of them together are
    # not, and their size is underestimated until they exist, so neither side may be broadcast.
    pairs = (blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .join(trees.hint("merge"), ["dim", "shard"]).select("dim", "block", "block_packed", "shard_packed"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for dim, block, queries_, tree in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, matrix = pickle.loads(queries_)
                kth = reached.setdefault((dim, block), np.full(len(ids), np.iinfo(np.int64).min))
                query, vector, score = pickle.loads(tree).search(ids, matrix, k, kth)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vector), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
