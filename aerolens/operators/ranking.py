"""Per-group top-k and report ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; ranks are never shared.

    ``row_number`` filtered by a constant lets Spark insert a group limit on both
    sides of the shuffle, so only k rows per group and task are exchanged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    name = rank_col or "__rank"
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def passenger_order() -> list[Column]:
    """Count descending, then country ascending with a NULL country last."""
    return [F.desc("no_of_passengers"), F.asc_nulls_last("destination_country")]


def order_report(df: DataFrame) -> DataFrame:
    """Report order: passengers descending, then season and weekday ascending."""
    return df.orderBy(F.desc("no_of_passengers"), F.asc_nulls_last("season"), F.asc_nulls_last("day_of_week"))
