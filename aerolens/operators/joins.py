"""Joins of booking legs with the airport dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  The airport
# file is a fixed-size snapshot of a few thousand rows; anything larger falls
# back to a shuffled join that Spark's adaptive execution may still convert.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking that it holds at most ``max_rows`` rows."""
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def origin_country_semi_join(legs: DataFrame, airports: DataFrame, country: str,
                             origin_col: str = "origin_airport") -> DataFrame:
    """Keep legs whose origin is the IATA code of an airport in ``country`` (exact text).

    A semi join never multiplies rows, and a NULL origin never matches.
    """
    home = (airports.where((F.col("country") == F.lit(country)) & F.col("IATA").isNotNull())
            .select(F.col("IATA").alias("__home_iata")).distinct())
    return legs.join(sized_broadcast(home), F.col(origin_col) == F.col("__home_iata"), "left_semi")


def destination_left_join(legs: DataFrame, airports: DataFrame, dest_col: str = "destination_airport",
                          columns: tuple[str, ...] = ("country", "timezone_tz"),
                          prefix: str = "destination_") -> DataFrame:
    """Add destination airport columns by IATA code.

    A code shared by several airports gives one row per airport; an unknown code
    keeps its leg with NULLs.  ``country`` becomes ``destination_country``;
    other columns keep their names.
    """
    dim = airports.where(F.col("IATA").isNotNull()).select(
        F.col("IATA").alias("__dest_iata"),
        *[F.col(c).alias(prefix + c if c == "country" else c) for c in columns],
    )
    joined = legs.join(sized_broadcast(dim), F.col(dest_col) == F.col("__dest_iata"), "left")
    return joined.drop("__dest_iata")
