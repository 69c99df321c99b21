"""Single steps of the load and report, runnable on their own over an input folder.

Each ``run_<step>(spark, input_dir)`` applies one building block to the whole
input (or to the curated tables derived from it) and returns its result, so
every step of the pipeline can be inspected and tested in isolation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens import config
from aerolens.functions.calendar import iso_instant, local_arrival_date, partition_date, season, utc_wall_clock, \
    weekday_name
from aerolens.functions.zones import valid_zone
from aerolens.operators.clean import audit_stamp, drop_exact_duplicates, null_placeholders
from aerolens.operators.joins import destination_left_join, origin_country_semi_join
from aerolens.operators.ranking import order_report
from aerolens.plans import ingest
from aerolens.plans.jobs import curated_airports, curated_tables, run_top_destinations
from aerolens.plans.state import booking_current_state
from aerolens.schemas import AIRPORT_COLUMNS, AIRPORT_STRING_COLUMNS, BOOKING_VALUE_COLUMNS
from aerolens.sources import curated, raw
from aerolens.sources.airports_csv import scan_airport_lines
from aerolens.sources.bookings_json import BLANK, classify_lines
from aerolens.workspace import new_run_dir


def _current(spark: SparkSession, input_dir: str) -> DataFrame:
    return booking_current_state(curated_tables(spark, input_dir).bookings(spark))


def run_parquet_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """The curated bookings read back with their partition column discovered from folder names."""
    return curated_tables(spark, input_dir).bookings(spark)


def run_parquet_snapshot_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated airports written as a snapshot to a fresh folder and read back."""
    path = os.path.join(new_run_dir(spark, "snapshot"), "airports")
    curated.write_snapshot(curated_airports(spark, input_dir), path)
    return curated.read_curated_airports(spark, path)


def run_partitioned_parquet_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated bookings written partitioned by arrival date to a fresh folder and read back."""
    path = os.path.join(new_run_dir(spark, "partitioned"), "bookings")
    curated.write_partitioned(curated_tables(spark, input_dir).bookings(spark), path)
    return curated.read_curated_bookings(spark, path)


def run_quarantine_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bad feed lines written as the one-column quarantine and read back verbatim."""
    path = os.path.join(new_run_dir(spark, "quarantine_sink"), "quarantine")
    bad = ingest.quarantine_rows(classify_lines(raw.read_booking_lines(spark, input_dir)))
    curated.write_quarantine(bad, path)
    return curated.read_quarantine(spark, path)


def run_corrupt_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every non-blank feed line with its side of the split: good or bad."""
    c = classify_lines(raw.read_booking_lines(spark, input_dir))
    return c.where(F.col("line_kind") != BLANK).select("line_id", "line_kind")


def run_nested_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten projected value columns of every passenger-by-product row, before deduplication."""
    return ingest.flatten_good_lines(classify_lines(raw.read_booking_lines(spark, input_dir)))


def run_null_placeholders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parsed airport rows with the ``\\N`` placeholder turned into NULL, duplicates kept."""
    parsed = scan_airport_lines(raw.read_airport_lines(spark, input_dir))
    return null_placeholders(parsed, AIRPORT_STRING_COLUMNS)


def run_audit_stamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parsed airport rows stamped with the load time."""
    parsed = scan_airport_lines(raw.read_airport_lines(spark, input_dir)).select(*AIRPORT_COLUMNS)
    return audit_stamp(parsed, config.DEFAULT_RUN_TIME)


def run_drop_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flat booking rows with exact duplicates (ten value columns) collapsed."""
    flat = ingest.flatten_good_lines(classify_lines(raw.read_booking_lines(spark, input_dir)))
    return drop_exact_duplicates(flat.select(*BOOKING_VALUE_COLUMNS))


def run_status_carrier_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current rows with status CONFIRMED on carrier KL, exact text."""
    return _current(spark, input_dir).where((F.col("booking_status") == config.DEFAULT_STATUS)
                                            & (F.col("operating_airline") == config.DEFAULT_CARRIER))


def run_origin_country_semi_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current rows whose origin is an airport of the Netherlands."""
    t = curated_tables(spark, input_dir)
    return origin_country_semi_join(_current(spark, input_dir), t.airports(spark), config.DEFAULT_HOME_COUNTRY)


def run_destination_left_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current rows with destination country and zone; unknown codes keep NULLs, shared codes repeat."""
    t = curated_tables(spark, input_dir)
    return destination_left_join(_current(spark, input_dir), t.airports(spark))


def run_order_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The destination report with its 1-based position in report order."""
    report = run_top_destinations(spark, input_dir)
    w = Window.orderBy(F.desc("no_of_passengers"), F.asc_nulls_last("season"), F.asc_nulls_last("day_of_week"))
    return order_report(report.withColumn("position", F.row_number().over(w).cast("int")))


def _dated(spark: SparkSession, input_dir: str) -> DataFrame:
    t = curated_tables(spark, input_dir)
    legs = destination_left_join(t.bookings(spark), t.airports(spark))
    return legs.select("arrival_datetime", "arrival_date", "timezone_tz").distinct()


def run_partition_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct arrival text with its partition date (first ten characters, NULL when not a date)."""
    t = curated_tables(spark, input_dir)
    return (t.bookings(spark).select("arrival_datetime").distinct()
            .withColumn("partition_date", partition_date(F.col("arrival_datetime"))))


def run_utc_to_local(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct (arrival text, destination zone) with the arrival's wall-clock time in that zone."""
    d = _dated(spark, input_dir)
    zone = F.when(valid_zone(F.col("timezone_tz")), F.col("timezone_tz"))
    local = F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(iso_instant(F.col("arrival_datetime"))))
    return d.select("arrival_datetime", "timezone_tz", local.alias("local_arrival_time"))


def run_local_date_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct (arrival text, zone) with its local date, or the partition date when there is no zone."""
    d = _dated(spark, input_dir)
    return d.select("arrival_datetime", "timezone_tz", local_arrival_date(
        F.col("arrival_datetime"), F.col("timezone_tz"), F.col("arrival_date")).alias("local_arrival_date"))


def run_weekday_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct local arrival date with its English weekday name."""
    d = run_local_date_fallback(spark, input_dir).select("local_arrival_date").distinct()
    return d.withColumn("day_of_week", weekday_name(F.col("local_arrival_date")))


def run_season(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct local arrival date with its northern-hemisphere season."""
    d = run_local_date_fallback(spark, input_dir).select("local_arrival_date").distinct()
    return d.withColumn("season", season(F.col("local_arrival_date")))
