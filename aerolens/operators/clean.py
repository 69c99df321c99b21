"""Cleaning steps: placeholders, load stamps and exact duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_placeholders(df: DataFrame, columns: list[str], token: str = "\\N") -> DataFrame:
    """Turn text cells that equal ``token`` exactly into NULL; other text is untouched."""
    return df.select(*[
        F.when(F.col(c) != F.lit(token), F.col(c)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def audit_stamp(df: DataFrame, run_time: dt.datetime, column: str = "execution_datetime") -> DataFrame:
    """Stamp every row with one load time, the same value for the whole write."""
    return df.withColumn(column, F.lit(run_time).cast("timestamp"))


def drop_exact_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse rows equal in ``columns`` (all by default), NULL equal to NULL.

    Spark plans this as a hash aggregate with a map-side partial step, so a value
    repeated across the input is reduced before the shuffle.
    """
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()
