"""Erasing passengers from the curated bookings and the quarantine."""

from __future__ import annotations

import os
import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.schemas import CURATED_BOOKING_SCHEMA
from aerolens.sources import curated

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ascii_lower(text: Column) -> Column:
    """The text with only A-Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any(text: Column, words: list[str]) -> Column:
    """Whether the text holds any of the words anywhere.

    For each length of a word, all parts of the text of that length are looked up
    in the set of words, so the time taken does not grow with the number of words.
    """
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)

    def holds(size: int, known: list[str]) -> Column:
        parts = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))
        return F.exists(parts, lambda part: part.isin(known))

    return reduce(Column.__or__, [holds(size, known) for size, known in by_length.items()], F.lit(False))


def erase_passengers(spark: SparkSession, bookings_path: str, quarantine_path: str, passenger_ids: list[str]) -> int:
    """Remove the passengers' rows and every quarantined line that names one; returns the number of dates rewritten.

    Letters A-Z match in either case.  Only arrival dates that lose rows are
    rewritten, and the rows that stay keep all their values.  What stays is
    checkpointed first, so no file is read while it is replaced; a run that was broken off
    can be repeated.
    """
    ids = sorted({re.sub("[A-Z]+", lambda m: m[0].lower(), i) for i in passenger_ids if i})
    if not ids:
        return 0
    bookings = curated.read_curated_bookings(spark, bookings_path)
    erased = F.coalesce(ascii_lower(F.col("passenger_uci")).isin(ids), F.lit(False))
    hit = bookings.groupBy("arrival_date").agg(F.count(F.when(erased, 1)).alias("lost"), F.count("*").alias("all"))
    dates = hit.where("lost > 0").collect()  # bounded by the calendar
    if dates:
        known = [d["arrival_date"] for d in dates if d["arrival_date"] is not None]
        touched = F.coalesce(F.col("arrival_date").isin(known), F.lit(len(known) < len(dates)))
        left = bookings.where(touched & ~erased).checkpoint()
        (left.repartitionByRange("arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_date").parquet(bookings_path))
        # A date that lost all its rows gets an empty file, as a partition without rows is not rewritten.
        none = spark.createDataFrame([], CURATED_BOOKING_SCHEMA).drop("arrival_date").coalesce(1)
        for d in dates:
            if d["lost"] == d["all"]:
                folder = f"arrival_date={d['arrival_date'] or NULL_PARTITION}"
                none.write.mode("overwrite").parquet(os.path.join(bookings_path, folder))
    quarantine = curated.read_quarantine(spark, quarantine_path)
    named = contains_any(ascii_lower(F.col("raw_record")), ids)
    if not quarantine.where(named).isEmpty():
        curated.write_quarantine(quarantine.where(~named).checkpoint(), quarantine_path)
    return len(dates)
