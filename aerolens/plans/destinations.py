"""Destination reports over current confirmed legs.

The flagship question: for each season and destination-local weekday, which
destination country received the most distinct passengers holding a currently
confirmed booking on a carrier from an airport in the home country, among
bookings arriving within a date range?

Plan shape (one lazy DataFrame plan):

1. read only the ``arrival_date`` partitions of the range;
2. keep the carrier and home-country origins -- both are identity columns, so
   filtering before the current-state reduction cannot change which row is
   current, and it shrinks the shuffle;
3. reduce to the current row per identity, then keep the wanted status (a
   confirmation followed by a cancellation must count for nothing);
4. join the destination airport (broadcast after a size check) and derive the
   local arrival date, season and weekday;
5. count distinct passengers per group, rank within (season, weekday).
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens import config
from aerolens.functions.calendar import local_arrival_date, season, weekday_name
from aerolens.operators.joins import destination_left_join, origin_country_semi_join, sized_broadcast
from aerolens.operators.ranking import order_report, passenger_order, top_per_group
from aerolens.plans.state import booking_current_state, events_up_to
from aerolens.sources.curated import validate_date_range

REPORT_COLUMNS = ["destination_country", "season", "day_of_week", "no_of_passengers"]
BUCKET = ["season", "day_of_week"]
ENRICHED_COLUMNS = [
    "passenger_uci", "origin_airport", "destination_airport", "departure_datetime", "arrival_datetime",
    "destination_country", "timezone_tz", "local_arrival_date", "season", "day_of_week",
]


@dataclasses.dataclass(frozen=True)
class ReportParams:
    """Parameters of a destination report; defaults are those of the original report."""

    start_date: str | dt.date = config.DEFAULT_START_DATE
    end_date: str | dt.date = config.DEFAULT_END_DATE
    carrier: str = config.DEFAULT_CARRIER
    status: str = config.DEFAULT_STATUS
    home_country: str = config.DEFAULT_HOME_COUNTRY

    def validated(self) -> "ReportParams":
        start, end = validate_date_range(self.start_date, self.end_date)
        return dataclasses.replace(self, start_date=start, end_date=end)


def _distinct_passengers(df: DataFrame, keys: list[str], alias: str = "no_of_passengers") -> DataFrame:
    """Exact count of distinct non-NULL passenger ids per group (a group of only NULL ids counts 0)."""
    return df.groupBy(*keys).agg(F.count_distinct("passenger_uci").alias(alias))


def enrich_legs(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Destination country and zone, local arrival date, season and weekday of each leg."""
    joined = destination_left_join(legs, airports)
    local = local_arrival_date(F.col("arrival_datetime"), F.col("timezone_tz"), F.col("arrival_date"))
    return (joined.withColumn("local_arrival_date", local)
            .withColumn("season", season(F.col("local_arrival_date")))
            .withColumn("day_of_week", weekday_name(F.col("local_arrival_date"))))


def current_home_legs(bookings: DataFrame, airports: DataFrame, params: ReportParams) -> DataFrame:
    """Current rows of identities on the carrier from home-country airports, in range, with the wanted status."""
    p = params.validated()
    ranged = bookings.where(F.col("arrival_date").between(F.lit(p.start_date), F.lit(p.end_date)))
    carrier_legs = ranged.where(F.col("operating_airline") == F.lit(p.carrier))
    home_legs = origin_country_semi_join(carrier_legs, airports, p.home_country)
    current = booking_current_state(home_legs)
    return current.where(F.col("booking_status") == F.lit(p.status))


def booking_legs_enriched(bookings: DataFrame, airports: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Current confirmed carrier legs from home-country airports, with destination and calendar columns."""
    return enrich_legs(current_home_legs(bookings, airports, params), airports).select(*ENRICHED_COLUMNS)


def destination_passenger_counts(legs: DataFrame) -> DataFrame:
    """Distinct passengers per (destination country, season, weekday); a NULL country is a group."""
    return _distinct_passengers(legs, ["destination_country", *BUCKET]).select(*REPORT_COLUMNS)


def top_k_destinations(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k leading countries per (season, weekday), ranked 1..k without shared ranks."""
    ranked = top_per_group(counts, BUCKET, passenger_order(), k, rank_col="dest_rank")
    return ranked.select(*REPORT_COLUMNS, F.col("dest_rank").cast("int").alias("dest_rank"))


def top_destinations_from_counts(counts: DataFrame) -> DataFrame:
    return order_report(top_per_group(counts, BUCKET, passenger_order(), 1).select(*REPORT_COLUMNS))


def top_destinations(bookings: DataFrame, airports: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """The flagship report: one leading destination country per (season, weekday), ordered."""
    legs = booking_legs_enriched(bookings, airports, params)
    return top_destinations_from_counts(destination_passenger_counts(legs))


def season_weekday_totals(legs: DataFrame) -> DataFrame:
    """Distinct passengers per (season, weekday) over all destinations, unknown ones included."""
    return _distinct_passengers(legs, BUCKET)


def top_destinations_rollup(legs: DataFrame) -> DataFrame:
    """Distinct passengers at four levels: country x season x weekday, country x season, country, all.

    A grouping-sets aggregate: one pass over the legs.  ``grouping_id`` tells a
    rolled-up NULL from a real NULL country.
    """
    agg = (legs.rollup("destination_country", "season", "day_of_week")
           .agg(F.count_distinct("passenger_uci").alias("no_of_passengers"),
                F.grouping_id("destination_country", "season", "day_of_week").alias("__gid")))
    level = (F.when(F.col("__gid") == 0, "country_season_weekday")
             .when(F.col("__gid") == 1, "country_season")
             .when(F.col("__gid") == 3, "country")
             .when(F.col("__gid") == 7, "all"))
    return agg.select(level.alias("level"), *REPORT_COLUMNS)


def monthly_destination_trend(legs: DataFrame) -> DataFrame:
    """Distinct passengers per destination country and local arrival month (yyyy-MM), years apart."""
    month = F.substring(F.col("local_arrival_date").cast("string"), 1, 7)
    return _distinct_passengers(legs.withColumn("arrival_month", month), ["destination_country", "arrival_month"])


def top_destinations_by_year(legs: DataFrame) -> DataFrame:
    """Leading destination per (calendar year of the local date, season, weekday)."""
    with_year = legs.withColumn("arrival_year", F.year("local_arrival_date").cast("int"))
    counts = _distinct_passengers(with_year, ["arrival_year", "destination_country", *BUCKET])
    top = top_per_group(counts, ["arrival_year", *BUCKET], passenger_order(), 1)
    return top.select("arrival_year", *REPORT_COLUMNS)


def top_destinations_by_origin_airport(legs: DataFrame) -> DataFrame:
    """Leading destination per (home-country origin airport, season, weekday)."""
    counts = _distinct_passengers(legs, ["origin_airport", "destination_country", *BUCKET])
    top = top_per_group(counts, ["origin_airport", *BUCKET], passenger_order(), 1)
    return top.select("origin_airport", *REPORT_COLUMNS)


def daily_arrivals_by_country(legs: DataFrame) -> DataFrame:
    """Distinct passengers per destination country and local arrival date; empty days absent."""
    return _distinct_passengers(legs, ["destination_country", "local_arrival_date"])


def top_destinations_as_of(bookings: DataFrame, airports: DataFrame, as_of: dt.datetime,
                           params: ReportParams = ReportParams()) -> DataFrame:
    """The report as it would have looked at ``as_of``, from the events that had happened by then."""
    return top_destinations(events_up_to(bookings, as_of), airports, params)


def top_destinations_all_home_countries(bookings: DataFrame, airports: DataFrame,
                                        params: ReportParams = ReportParams()) -> DataFrame:
    """The report for every airport country as the home market, in one pass.

    Each current confirmed carrier leg is tagged with every country owning its
    origin code (distinct (code, country) pairs, so a leg counts once per home
    country), then counted and ranked per home country.
    """
    p = params.validated()
    ranged = bookings.where(F.col("arrival_date").between(F.lit(p.start_date), F.lit(p.end_date)))
    carrier_legs = ranged.where(F.col("operating_airline") == F.lit(p.carrier))
    current = booking_current_state(carrier_legs).where(F.col("booking_status") == F.lit(p.status))
    homes = (airports.where(F.col("IATA").isNotNull() & F.col("country").isNotNull())
             .select(F.col("IATA").alias("__o_iata"), F.col("country").alias("home_country")).distinct())
    tagged = current.join(sized_broadcast(homes), F.col("origin_airport") == F.col("__o_iata"), "inner")
    legs = enrich_legs(tagged.drop("__o_iata"), airports)
    counts = _distinct_passengers(legs, ["home_country", "destination_country", *BUCKET])
    top = top_per_group(counts, ["home_country", *BUCKET], passenger_order(), 1)
    return top.select("home_country", *REPORT_COLUMNS)
