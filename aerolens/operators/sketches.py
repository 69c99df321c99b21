"""Bounded-memory counting: approximate distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.joins import sized_broadcast


def hybrid_distinct_count(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01,
                          exact_below: int = 1000, alias: str = "approx_count") -> DataFrame:
    """Distinct non-NULL ``value`` per group: HyperLogLog++ for large groups, exact for small ones.

    A first aggregate keeps one HLL++ sketch per group (relative standard error
    ``rsd``).  Groups whose estimate is below ``exact_below`` -- so small that an
    exact count costs no more memory than the sketch -- are recounted exactly
    through a semi join on the list of small groups.  Large
    groups keep their estimate.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("__est"))
    small = est.where(F.col("__est") < exact_below).select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    # The small-group list is joined without a hint: adaptive execution
    # broadcasts it when its measured size is small and shuffles otherwise.
    exact = (df.join(small, cond, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(value).alias("__exact")))
    exact = exact.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__exact")
    out = est.join(exact, cond, "left")
    return out.select(*keys, F.coalesce(F.col("__exact"), F.col("__est")).cast("double").alias(alias))


def heavy_hitters(df: DataFrame, value: str, phi: float, total_rows: int | None = None) -> DataFrame:
    """Values of ``value`` holding more than ``phi`` of all rows, with their exact row counts.

    Candidates come from Spark's frequent-items sketch (one pass, at most
    1 / ``phi`` counters per task, no false negatives).  The bounded candidate
    list is then counted exactly with a broadcast semi join, so every returned
    count is exact and no value under the threshold is returned.
    """
    n = df.count() if total_rows is None else total_rows
    items = df.where(F.col(value).isNotNull()).stat.freqItems([value], support=phi).first()[0]
    spark = df.sparkSession
    cand = spark.createDataFrame([(x,) for x in (items or [])], f"`__cand` {df.schema[value].dataType.simpleString()}")
    counts = (df.join(sized_broadcast(cand), F.col(value) == F.col("__cand"), "left_semi")
              .groupBy(value).agg(F.count(F.lit(1)).alias("__rows")))
    return counts.where(F.col("__rows") > F.lit(phi * n))
