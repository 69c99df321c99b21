"""Streaming source of landing files and shared helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.calendar import iso_instant
from aerolens.schemas import BOOKING_LINES_SCHEMA

HOUR_MICROS = 3_600_000_000


def read_landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Booking lines from Parquet landing files, oldest files first, ``files_per_batch`` files per batch."""
    return (spark.readStream.schema(BOOKING_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def utc_hour(instant: Column) -> Column:
    """An instant truncated to its UTC hour (whole-hour offsets or not, whatever the session zone)."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(F.floor(micros / F.lit(HOUR_MICROS)).cast("bigint") * F.lit(HOUR_MICROS))


def event_time(event: Column) -> Column:
    return iso_instant(event["timestamp"])


def run_to_end(query) -> None:
    """Wait for an available-now query to process everything, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
