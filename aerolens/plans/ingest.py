"""Load jobs: raw airport and booking lines to curated Parquet tables.

``curate_airports`` and ``curate_bookings`` are pure DataFrame transformations;
``ingest_airports`` and ``ingest_bookings`` add the writes and return the row
counts a load reports.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerolens.functions.calendar import partition_date
from aerolens.operators.clean import audit_stamp, drop_exact_duplicates, null_placeholders
from aerolens.operators.flatten import explode_passenger_legs
from aerolens.schemas import AIRPORT_COLUMNS, AIRPORT_STRING_COLUMNS, BOOKING_VALUE_COLUMNS
from aerolens.sources import curated
from aerolens.sources.airports_csv import scan_airport_lines
from aerolens.sources.bookings_json import BAD, BLANK, GOOD, classify_lines, passengers_of, products_of
from aerolens.workspace import stored

ROWS_PER_TASK = 500_000  # flat rows that one task of the load deduplicates and writes


# --------------------------------------------------------------------------- airports

def curate_airports(airport_lines: DataFrame, run_time: dt.datetime, csv_options: dict | None = None) -> DataFrame:
    """Parse, null out ``\\N`` placeholders, drop exact duplicates and stamp the load time.

    Placeholders are replaced before deduplicating, so rows that differ only as
    ``\\N`` versus an empty field collapse into one.  IATA is not made unique.
    """
    parsed = scan_airport_lines(airport_lines, csv_options).select(*AIRPORT_COLUMNS)
    cleaned = null_placeholders(parsed, AIRPORT_STRING_COLUMNS)
    return audit_stamp(drop_exact_duplicates(cleaned), run_time)


def ingest_airports(airport_lines: DataFrame, output_path: str, run_time: dt.datetime,
                    csv_options: dict | None = None) -> int:
    """Replace the curated airport snapshot at ``output_path``; returns the rows written."""
    return curated.write_snapshot(curate_airports(airport_lines, run_time, csv_options), output_path)


# --------------------------------------------------------------------------- bookings

def flatten_good_lines(classified: DataFrame, keep: tuple[str, ...] = (), positions: bool = False) -> DataFrame:
    """Passenger-by-product rows of the good lines of a classified feed."""
    return explode_passenger_legs(classified.where(F.col("line_kind") == GOOD), keep=keep, positions=positions)


def curate_bookings(flat: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Deduplicate flat rows on the ten value columns, derive ``arrival_date``, stamp the load time."""
    unique = drop_exact_duplicates(flat.select(*BOOKING_VALUE_COLUMNS))
    dated = unique.withColumn("arrival_date", partition_date(F.col("arrival_datetime")))
    return audit_stamp(dated, run_time)


def bookings_from_lines(booking_lines: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Curated booking rows of a feed, as a lazy plan (no writes)."""
    return curate_bookings(flatten_good_lines(classify_lines(booking_lines)), run_time)


def parse_feed(booking_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What a load needs of each line: its kind, its text if it is bad, and the event's time, passengers and products.

    The lines' own columns named by ``keep`` stay.
    """
    # The event comes out of a one-element generator, so that filters on its lists do not build it again.
    event = F.explode(F.array("event")).alias("event")
    bad = F.when(F.col("line_kind") == BAD, F.col("line")).alias("raw_record")
    ev = F.col("event")
    return classify_lines(booking_lines).select(*keep, "line_kind", bad, event).select(
        *keep, "line_kind", "raw_record", ev["timestamp"].alias("event_timestamp"), passengers_of(ev).alias("passengers"),
        products_of(ev).alias("products"))


def store_parsed(parsed: DataFrame) -> DataFrame:
    """Write a parsed feed to a fresh work folder and read it back, so that several steps can use one parse."""
    return stored(parsed, "feed")


def flights_of(parsed: DataFrame, repeats: bool = False) -> DataFrame:
    """The flights of a parsed feed's events, each with its arrival date and the event's list of passengers.

    Equal events count once, which takes a shuffle, unless ``repeats`` is set.
    """
    events = parsed.where(F.col("line_kind") == GOOD).select("event_timestamp", "passengers", "products")
    events = events if repeats else events.distinct()
    flight = F.col("__q")["flight"]
    return events.select("event_timestamp", "passengers", F.explode("products").alias("__q")).select(
        "event_timestamp", "passengers", F.col("__q")["bookingStatus"].alias("booking_status"),
        flight["operatingAirline"].alias("operating_airline"), flight["originAirport"].alias("origin_airport"),
        flight["destinationAirport"].alias("destination_airport"), flight["departureDate"].alias("departure_datetime"),
        flight["arrivalDate"].alias("arrival_datetime")).withColumn("arrival_date", partition_date(F.col("arrival_datetime")))


def rows_of_flights(flights: DataFrame) -> DataFrame:
    """One row for each passenger of each flight; all other columns stay."""
    own = [c for c in flights.columns if c != "passengers"]
    passenger = F.col("__p")
    return flights.select(*own, F.explode("passengers").alias("__p")).select(
        *own, passenger["uci"].alias("passenger_uci"), passenger["age"].alias("passenger_age"),
        passenger["passengerType"].alias("passenger_type"))


def arrival_dates(parsed: DataFrame) -> DataFrame:
    """The distinct arrival dates of the rows that a parsed feed gives, NULL included."""
    flights = (parsed.where((F.col("line_kind") == GOOD) & (F.size("passengers") > 0))
               .select(F.explode(F.col("products")).alias("__q")))
    return flights.select(partition_date(F.col("__q")["flight"]["arrivalDate"]).alias("arrival_date")).distinct()


def bookings_by_date(parsed: DataFrame, run_time: dt.datetime, tasks: int) -> DataFrame:
    """The rows of ``curate_bookings`` for a parsed feed, dealt to ``tasks`` ranges of arrival dates.

    Passengers stay in the list of their event until its flights have reached their
    range, so the shuffles move an event's texts once for each flight and not once for each
    row.  Repeated events collapse before the first shuffle.  Equal rows have equal flights and
    meet in one range, where they collapse without another shuffle.  A busy
    date may span several ranges.
    """
    flights = flights_of(parsed)
    own = [c for c in flights.columns if c not in ("passengers", "arrival_date")]
    dealt = (flights.withColumn("__spread", F.xxhash64(*own))
             .repartitionByRange(tasks, F.col("arrival_date").asc_nulls_first(), F.col("__spread")))
    rows = drop_exact_duplicates(rows_of_flights(dealt))
    return audit_stamp(rows.select(*BOOKING_VALUE_COLUMNS, "arrival_date"), run_time)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Bad lines, verbatim, located by landing file and line number."""
    return classified.where(F.col("line_kind") == BAD).select(
        "line_id", "file_name", "line_no", F.col("line").alias("raw_record"))


@dataclasses.dataclass(frozen=True)
class BookingLoad:
    """Row counts reported by one booking load."""

    curated_rows: int
    quarantined_lines: int
    blank_lines: int
    good_lines: int


def ingest_bookings(booking_lines: DataFrame, bookings_path: str, quarantine_path: str,
                    run_time: dt.datetime) -> BookingLoad:
    """Replace the curated bookings and the quarantine from the feed; returns the load's counts.

    The feed is parsed once, into a table in the session's work folder that both writes
    read.  Lines, and the rows they will give, are counted on the way.
    """
    spark = booking_lines.sparkSession
    counts = Observation("feed_lines")
    observed = parse_feed(booking_lines).observe(
        counts,
        F.count(F.when(F.col("line_kind") == BLANK, 1)).alias("blank"),
        F.count(F.when(F.col("line_kind") == GOOD, 1)).alias("good"),
        F.sum(F.size("passengers").cast("long") * F.size("products")).alias("flat"),
    )
    parsed = store_parsed(observed)
    quarantined = curated.write_quarantine(parsed.where(F.col("line_kind") == BAD), quarantine_path)
    tasks = max(spark.sparkContext.defaultParallelism, -(-(counts.get["flat"] or 0) // ROWS_PER_TASK))
    rows = curated.write_folders(bookings_by_date(parsed, run_time, tasks), bookings_path)
    return BookingLoad(rows, quarantined, int(counts.get["blank"]), int(counts.get["good"]))
