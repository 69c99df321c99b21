"""Exact order statistics per group without sorting whole groups.

A group that holds a large share of the rows (one destination country can
hold a third of all bookings) must not be sorted in one task.  The exact
k-th smallest value per group is found in three aggregate passes:

1. per group, the row count and an approximate bracket [lo, hi] around the
   wanted rank from ``percentile_approx`` (bounded memory, rank error
   1 / ``accuracy``; the bracket is widened by three times that error, so the
   exact value lies inside it);
2. per group, how many values fall below lo, equal lo, lie strictly between,
   and equal hi -- which decides whether the answer is lo, hi, or one of the
   few values strictly inside the bracket;
3. only the values strictly inside the bracket (about 6 / ``accuracy`` of a
   group) are ranked with a window.

If the bracket ever missed (it cannot while the sketch keeps its error bound)
the values on the wrong side are ranked instead, so the answer stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__g_{k}"])
        cond = c if cond is None else cond & c
    return cond


def kth_smallest_by_group(df: DataFrame, keys: list[str], value: str, fraction: float = 0.5,
                          accuracy: int = 100_000) -> DataFrame:
    """Per group of ``keys`` (NULL keys form groups): ``n``, the count of non-NULL values, and
    ``kth``, the value at 1-based position ceil(``fraction`` * n) in ascending order.

    ``fraction = 0.5`` gives the lower median.
    """
    vals = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    eps = 1.0 / accuracy
    q_lo, q_hi = max(0.0, fraction - 3 * eps), min(1.0, fraction + 3 * eps)
    bounds = (vals.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("__v", [q_lo, q_hi], accuracy).alias("__b"))
              .select(*[F.col(k).alias(f"__g_{k}") for k in keys], "n",
                      F.ceil(F.col("n") * F.lit(fraction)).cast("bigint").alias("__k"),
                      F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi")))
    j = vals.join(bounds, _match(vals, bounds, keys), "inner")
    v, lo, hi = F.col("__v"), F.col("__lo"), F.col("__hi")
    counts = (j.groupBy(*[f"__g_{k}" for k in keys], "n", "__k", "__lo", "__hi")
              .agg(F.count(F.when(v < lo, 1)).alias("__lt"), F.count(F.when(v == lo, 1)).alias("__eqlo"),
                   F.count(F.when((v > lo) & (v < hi), 1)).alias("__mid"),
                   F.count(F.when((v == hi) & (hi > lo), 1)).alias("__eqhi")))
    k = F.col("__k")
    below, at_lo = F.col("__lt"), F.col("__lt") + F.col("__eqlo")
    inside = at_lo + F.col("__mid")
    at_hi = inside + F.col("__eqhi")
    decided = counts.select(
        "*",
        F.when(k <= below, "below").when(k <= at_lo, "lo").when(k <= inside, "inside")
        .when(k <= at_hi, "hi").otherwise("above").alias("__case"),
        F.when(k <= below, k).when(k <= inside, k - at_lo).otherwise(k - at_hi).alias("__r"))
    direct = decided.where(F.col("__case").isin("lo", "hi")).select(
        *[F.col(f"__g_{k}").alias(k) for k in keys], "n",
        F.when(F.col("__case") == "lo", F.col("__lo")).otherwise(F.col("__hi")).alias("kth"))
    ranked_groups = decided.where(F.col("__case").isin("below", "inside", "above")).select(
        *[f"__g_{k}" for k in keys], "__case", "__r", "__lo", "__hi", F.col("n").alias("__n"))
    cand = vals.join(ranked_groups, _match(vals, ranked_groups, keys), "inner").where(
        ((F.col("__case") == "below") & (v < lo)) | ((F.col("__case") == "inside") & (v > lo) & (v < hi))
        | ((F.col("__case") == "above") & (v > hi)))
    w = Window.partitionBy(*[f"__g_{k}" for k in keys]).orderBy("__v")
    picked = (cand.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == F.col("__r"))
              .select(*[F.col(f"__g_{k}").alias(k) for k in keys], F.col("__n").alias("n"),
                      F.col("__v").alias("kth")))
    return direct.unionByName(picked)
