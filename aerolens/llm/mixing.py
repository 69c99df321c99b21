"""Mix the sources of a corpus to target weights.

The documents form a tree of domains, languages and sources.  A token budget is
handed down the tree by weight.  A branch that cannot use its share, even when
its documents are repeated for the allowed number of epochs, leaves the rest to
its siblings, and only what they cannot use either goes back to the branches of
their parent.  Each leaf then takes its documents in a seeded order, whole epochs
first and a prefix of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEED = 17
MAX_EPOCHS = 4
SMOOTHING = 0.7
BUCKETS = 4096
BROADCAST_LEAVES = 100_000


def estimated_tokens() -> Column:
    """About one token for every four bytes of UTF-8 text."""
    return F.coalesce(F.ceil(F.octet_length(F.col("text").cast("string")) / 4), F.lit(0)).cast("long")


def source_family() -> Column:
    """The name of a source without the number at its end, as a domain for sources that state none."""
    return F.regexp_replace(F.col("source").cast("string"), "[-_]?[0-9]+$", "")


def _share(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none above its capacity.

    Children fill up in the order of capacity to weight.  The first that does not
    fill sets the level at which it and all after it share what is left.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    by_need = family.orderBy(F.col("capacity") / F.col("weight"), name)
    used = F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    leveled = (nodes.withColumn("level", (F.col("budget") - used) / left)
               .withColumn("full", F.col("capacity") <= F.col("weight") * F.col("level"))
               .withColumn("place", F.row_number().over(by_need)))
    level = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(family)["level"]
    return leveled.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * level)) \
        .drop("level", "full", "place")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float | None, weights: dict[tuple[str, ...], float],
                 max_epochs: int = MAX_EPOCHS, smoothing: float = SMOOTHING) -> DataFrame:
    """Hand a budget down the tree: ``leaves`` has a row for each leaf with its ``tokens``.

    ``weights`` gives the weight of a branch by its path from the root; others
    weigh their tokens to the power ``smoothing``.  Without a budget, the tokens
    of all leaves are shared out.
    """
    def weight(path: list[str]) -> Column:
        own = F.pow(F.greatest("tokens", F.lit(1)), F.lit(smoothing))
        for names, value in weights.items():
            if len(names) == len(path):
                same = F.lit(True)
                for column, part in zip(path, names, strict=True):
                    same = same & (F.col(column) == part)
                own = F.when(same, F.lit(float(value))).otherwise(own)
        return own

    nodes = leaves.withColumn("weight", weight(levels)).withColumn(
        "capacity", F.when(F.col("weight") > 0, F.col("tokens") * max_epochs).otherwise(0).cast("double"))
    tree = [nodes]
    for depth in range(len(levels) - 1, 0, -1):
        path = levels[:depth]
        above = tree[0].groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
        above = above.withColumn("weight", weight(path))
        tree.insert(0, above.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    shared = _share(tree[0].withColumn("weight", F.greatest("weight", F.lit(1e-9))).withColumn("budget", total),
                    [], levels[0])
    for depth in range(1, len(levels)):
        path = levels[:depth]
        children = tree[depth].withColumn("weight", F.greatest("weight", F.lit(1e-9)))
        shared = _share(children.join(shared.select(*path, "budget"), path), path, levels[depth])
    return shared.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, domain: Column | None = None, budget: float | None = None,
                weights: dict[tuple[str, ...], float] | None = None, max_epochs: int = MAX_EPOCHS,
                smoothing: float = SMOOTHING, seed: int = SEED) -> DataFrame:
    """Select documents so that the tree's branches reach their weights; see ``leaf_budgets``.

    Returns the selected rows of ``docs`` with all their columns, once for each
    epoch that takes them, and adds mix_epoch (from 0) and mix_order, the seeded
    order within the epoch.  A leaf never exceeds its budget.  A null domain,
    language or source is a branch of its own, shared with the empty name.  Rows
    repeated exactly are taken or left together.  Null and empty texts have no
    tokens; they come with the epochs that are taken whole or in part.
    """
    levels = ["__domain", "__lang", "__source"]
    named = [domain if domain is not None else source_family(), F.col("lang"), F.col("source")]
    rows = docs
    for level, column in zip(levels, named, strict=True):
        rows = rows.withColumn(level, F.coalesce(column.cast("string"), F.lit("")))
    rows = rows.withColumn("__tokens", estimated_tokens())

    def order(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))

    leaves = rows.groupBy(*levels).agg(F.sum("__tokens").alias("tokens"))
    plan = (leaf_budgets(leaves, levels, budget, weights or {}, max_epochs, smoothing)
            .withColumn("whole", F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-6) / F.col("tokens")))
                        .otherwise(1).cast("int"))
            .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
            .select(*levels, "whole", "rest").checkpoint())
    few = plan.count() <= BROADCAST_LEAVES

    def beside(leaf_rows: DataFrame) -> DataFrame:
        """A table with a row for each leaf at most goes to all executors if there are few leaves."""
        return F.broadcast(leaf_rows) if few else leaf_rows

    # The last, partial epoch ends at a place in the seeded order: sums over buckets of the order find the
    # bucket where the budget runs out, and running sums inside this bucket find the last document.
    small = rows.select(*levels, "doc_id", "__tokens").join(beside(plan), levels)
    small = small.withColumn("h", order(F.col("whole"))).withColumn("bucket", F.floor(F.col("h") / 2.0 ** 64 * BUCKETS))
    along = Window.partitionBy(*levels).orderBy("bucket")
    cut = (small.groupBy(*levels, "bucket").agg(F.sum("__tokens").alias("n"), F.first("rest").alias("rest"))
           .withColumn("before", F.sum("n").over(along) - F.col("n"))
           .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("n") > F.col("rest")))
           .select(*levels, "bucket", "before"))
    inside = Window.partitionBy(*levels).orderBy("h")
    last = (small.join(beside(cut), [*levels, "bucket"])
            .withColumn("sum", F.col("before") + F.sum("__tokens").over(inside))
            .groupBy(*levels).agg(F.max(F.when(F.col("sum") <= F.col("rest"), F.col("h"))).alias("end"),
                                  F.min("h").alias("begin"))
            .select(*levels, F.coalesce("end", F.col("begin") - 1).alias("end")))
    ends = plan.join(last, levels, "left")
    epochs = F.when(order(F.col("whole")) <= F.col("end"), F.col("whole") + 1).otherwise(F.col("whole"))
    taken = rows.join(beside(ends), levels).withColumn("__epochs", epochs).where("__epochs > 0")
    return (taken.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("__epochs") - 1)))
            .withColumn("mix_order", order(F.col("mix_epoch")))
            .select(*(docs[c] for c in docs.columns if c not in ("mix_epoch", "mix_order")), "mix_epoch", "mix_order"))


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a balanced corpus of the same size takes, and in which epochs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "lang", "source", "mix_epoch", "mix_order",
                                    estimated_tokens().alias("n_tokens"))
