"""Telling apart, without a shuffle, rows that a join may match and rows that it cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24  # bits of the table of marks, whatever the number of ids


def split_by_marks(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose integer ``key`` may be among ``ids``, and those whose key surely is not.

    Every id sets one bit of a table of fixed size that goes to all tasks.  A join of long
    rows with few ids then shuffles little more than the rows that match.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(PLACES))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marks = (ids.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bit"))
             .groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    marked = (rows.withColumn("__word", word).join(F.broadcast(marks), "__word", "left")
              .withColumn("__marked", F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1))
    return tuple(marked.where(side).select(*rows.columns) for side in (F.col("__marked"), ~F.col("__marked")))
