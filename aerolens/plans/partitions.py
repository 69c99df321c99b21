"""Applying newly landed feed files by rewriting only the arrival-date partitions they touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.clean import audit_stamp, drop_exact_duplicates
from aerolens.plans import ingest
from aerolens.schemas import BOOKING_VALUE_COLUMNS
from aerolens.sources import curated
from aerolens.sources.bookings_json import BAD


def rewrite_arrival_partitions(spark: SparkSession, new_lines: DataFrame, bookings_path: str,
                               quarantine_path: str, run_time: dt.datetime) -> int:
    """Merge ``new_lines`` into the curated bookings at ``bookings_path``; returns the rows rewritten.

    New lines are parsed once, into a table in the session's work folder, then flattened
    and deduplicated as in the batch ingest.  For every arrival date they touch (NULL
    included), the partition is replaced by the deduplicated union of its existing rows and
    the new ones, stamped with ``run_time``; all other partitions are left as they are.  Bad
    new lines are appended to the quarantine.  The merged rows are
    checkpointed before the overwrite, so it never reads the files it replaces.
    """
    parsed = ingest.store_parsed(ingest.parse_feed(new_lines))
    parsed.where(F.col("line_kind") == BAD).select("raw_record").write.mode("append").parquet(quarantine_path)
    dates = [r[0] for r in ingest.arrival_dates(parsed).collect()]
    if not dates:
        return 0
    known = [d for d in dates if d is not None]
    touched = F.col("arrival_date").isin(*known) if known else F.lit(False)
    if any(d is None for d in dates):
        touched = touched | F.col("arrival_date").isNull()
    existing = curated.read_curated_bookings(spark, bookings_path).where(touched).select(
        *BOOKING_VALUE_COLUMNS, "arrival_date")
    new = ingest.rows_of_flights(ingest.flights_of(parsed)).select(*BOOKING_VALUE_COLUMNS, "arrival_date")
    # One shuffle both brings equal rows together and deals out ranges of dates, so that each date gets few files.
    dealt = (existing.unionByName(new).withColumn("__spread", F.xxhash64(*BOOKING_VALUE_COLUMNS))
             .repartitionByRange(F.col("arrival_date").asc_nulls_first(), F.col("__spread")))
    merged = audit_stamp(drop_exact_duplicates(dealt).drop("__spread"), run_time).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_date").parquet(bookings_path))
    return merged.count()


def load_then_rewrite(spark: SparkSession, booking_lines: DataFrame, bookings_path: str, quarantine_path: str,
                      cut_off: dt.datetime, run_time: dt.datetime) -> DataFrame:
    """Ingest the lines received before ``cut_off``, then apply the rest by partition rewrite."""
    before = F.col("received_at") < F.lit(cut_off).cast("timestamp")
    ingest.ingest_bookings(booking_lines.where(before), bookings_path, quarantine_path, run_time)
    rewrite_arrival_partitions(spark, booking_lines.where(~before), bookings_path, quarantine_path, run_time)
    return curated.read_curated_bookings(spark, bookings_path)
