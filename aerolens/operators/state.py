"""Reducing an event log to one row per key: the first row in a total order.

Implemented as a grouped ``min`` over a struct whose leading fields encode the
order.  Unlike a ``row_number`` window, this is an aggregate: Spark combines
rows map-side before the shuffle, so a key that holds a large share of the log
(a placeholder passenger on a busy flight) is reduced in every task instead of
being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(c: Column | str) -> list[Column | str]:
    """Sort fields for ascending order with NULLs last (struct order puts NULL first)."""
    return [F.col(c).isNull() if isinstance(c, str) else c.isNull(), c]


def desc_nulls_last(c: Column) -> list[Column]:
    """Sort fields for descending numeric order with NULLs last."""
    return [c.isNull(), -c]


def ordered_row(order: list[Column | str], payload: list[str]) -> Column:
    """A struct that sorts by ``order`` and holds the ``payload`` columns as fields of their own names.

    A column that ``order`` gives by its name is held once, for both uses.
    """
    fields = [F.col(o).alias(o) if isinstance(o, str) else o.alias(f"__o{i}") for i, o in enumerate(order)]
    return F.struct(*fields, *[F.col(p).alias(p) for p in payload if p not in [o for o in order if isinstance(o, str)]])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[str]) -> DataFrame:
    """For each distinct ``keys`` (NULL equal to NULL), the ``payload`` of the row that sorts first.

    ``order`` lists sort fields compared ascending, NULL first; build them with
    :func:`asc_nulls_last` and :func:`desc_nulls_last`.  Rows tied on every sort
    field must agree on ``payload`` for the result to be deterministic.
    """
    best = F.min(ordered_row(order, payload)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])
