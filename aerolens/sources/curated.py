"""Curated tables: reading them back and writing them.

* Airports: one Parquet snapshot, replaced on each load.
* Bookings: Parquet partitioned by ``arrival_date`` (one folder per date, NULL
  dates under Spark's default-partition folder), replaced on each load.
* Quarantine: the raw text of rejected feed lines, one ``raw_record`` column.
* Reports: CSV with a header, replaced on each run.

Every read passes a declared schema, so an empty table reads back with its
columns, and filters on ``arrival_date`` prune whole partition folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolens.schemas import (
    CURATED_AIRPORT_SCHEMA,
    CURATED_BOOKING_SCHEMA,
    QUARANTINE_SCHEMA,
    REPORT_SCHEMA,
)


def parse_iso_date(value, name: str) -> dt.date:
    """A ``yyyy-MM-dd`` text (or a date) as a date; raises ValueError otherwise."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"{name} must be a date, got a date-time")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or len(value) != 10:
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real calendar date: {value!r}") from exc


def validate_date_range(start_date, end_date) -> tuple[dt.date, dt.date]:
    """Both bounds valid dates with start <= end, or ValueError."""
    start = parse_iso_date(start_date, "start_date")
    end = parse_iso_date(end_date, "end_date")
    if start > end:
        raise ValueError(f"start_date {start} is after end_date {end}")
    return start, end


def read_curated_airports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURATED_AIRPORT_SCHEMA).parquet(path)


def read_curated_bookings(spark: SparkSession, path: str, start_date=None, end_date=None) -> DataFrame:
    """Curated bookings, limited to ``arrival_date`` in [start, end] when a range is given.

    The range is a predicate on the bare partition column, so only the folders
    of that range are listed and read; rows with a NULL date are never returned
    by a ranged read.
    """
    # Spark lists partition columns last; restore the declared column order.
    df = spark.read.schema(CURATED_BOOKING_SCHEMA).parquet(path).select(*CURATED_BOOKING_SCHEMA.fieldNames())
    if start_date is None and end_date is None:
        return df
    start, end = validate_date_range(start_date, end_date)
    return df.where(F.col("arrival_date").between(F.lit(start), F.lit(end)))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def read_report(spark: SparkSession, path: str, schema=REPORT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def _observed_write(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_snapshot(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written.

    Meant for dimensions such as the airport snapshot.  Each task writes its own rows, so a
    small table fills one file and a large one is written, and read later, by many tasks.
    The row count is observed during the write, so the input is read once.
    """
    observed, obs = _observed_write(df, "snapshot")
    observed.write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def write_partitioned(df: DataFrame, path: str, column: str = "arrival_date",
                      max_records_per_file: int = 5_000_000) -> int:
    """Replace the table at ``path``, one folder per value of ``column``; returns the rows written.

    Rows are range-partitioned on (column, row hash): each task writes a
    contiguous run of dates, so files stay few, and a date too large for one task
    is split across several instead of being funnelled into one writer.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c != column])
    # Observed after the exchange: the range sampler's pass does not count rows.
    return write_folders(df.repartitionByRange(F.col(column).asc_nulls_first(), spread), path, column, max_records_per_file)


def write_folders(df: DataFrame, path: str, column: str = "arrival_date", max_records_per_file: int = 5_000_000) -> int:
    """Replace the table at ``path`` like ``write_partitioned``, from rows that already lie in ranges of ``column``."""
    observed, obs = _observed_write(df, "partitioned")
    (observed.write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(column)
     .parquet(path))
    return int(obs.get["rows"])


def write_quarantine(raw_lines: DataFrame, path: str) -> int:
    """Replace the quarantine with the given raw lines (column ``raw_record``), even when empty."""
    observed, obs = _observed_write(raw_lines.select("raw_record"), "quarantine")
    observed.write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def write_report_csv(df: DataFrame, path: str) -> None:
    """Replace the report folder with one CSV file with a header, text kept exactly.

    Reports are small aggregates (bounded by their group keys), so one file is
    written; leading and trailing spaces are preserved.
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
