"""Network-wide demand reports over the current booking state (every carrier and origin)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens import config
from aerolens.functions.calendar import iso_instant, partition_date
from aerolens.operators.joins import destination_left_join
from aerolens.operators.quantiles import kth_smallest_by_group
from aerolens.plans.state import current_and_earliest, event_instant, utc_day
from aerolens.schemas import IDENTITY_COLUMNS
from aerolens.workspace import stored

FLIGHT = ["operating_airline", "origin_airport", "destination_airport", "departure_datetime"]
CURVE_DAYS = (180, 90, 60, 30, 14, 7, 3, 1, 0)


def confirmed(current: DataFrame, status: str = config.DEFAULT_STATUS) -> DataFrame:
    return current.where(F.col("booking_status") == F.lit(status))


def flight_passenger_counts(current: DataFrame) -> DataFrame:
    """Confirmed passengers and identities per flight departure, for load and manifest planning."""
    return (confirmed(current).groupBy(*FLIGHT)
            .agg(F.count_distinct("passenger_uci").alias("confirmed_passengers"),
                 F.count(F.lit(1)).alias("confirmed_legs")))


def route_demand_monthly(current: DataFrame) -> DataFrame:
    """Distinct passengers and identities per route, carrier and departure month (yyyy-MM)."""
    dep = F.col("departure_datetime")
    month = F.when(partition_date(dep).isNotNull(), F.substring(dep, 1, 7))
    rows = confirmed(current).withColumn("departure_month", month).where(F.col("departure_month").isNotNull())
    return (rows.groupBy("origin_airport", "destination_airport", "operating_airline", "departure_month")
            .agg(F.count_distinct("passenger_uci").alias("no_of_passengers"),
                 F.count(F.lit(1)).alias("leg_count")))


def cancellation_rate_by_destination(current: DataFrame, airports: DataFrame,
                                     cancelled: str = config.CANCELLED_STATUS) -> DataFrame:
    """Share of identities currently cancelled per destination country (NULL country a group)."""
    paired = destination_left_join(current, airports, columns=("country",))
    agg = paired.groupBy("destination_country").agg(
        F.count(F.lit(1)).alias("identity_count"),
        F.count(F.when(F.col("booking_status") == F.lit(cancelled), 1)).alias("cancelled_count"))
    return agg.withColumn("cancel_rate", F.col("cancelled_count") / F.col("identity_count"))


def carrier_share_by_destination(current: DataFrame, airports: DataFrame) -> DataFrame:
    """Each carrier's share of a destination country's distinct confirmed passengers."""
    paired = destination_left_join(confirmed(current), airports, columns=("country",))
    per_carrier = paired.groupBy("destination_country", "operating_airline").agg(
        F.count_distinct("passenger_uci").alias("no_of_passengers"))
    per_country = paired.groupBy(F.col("destination_country").alias("__c")).agg(
        F.count_distinct("passenger_uci").alias("country_passengers"))
    joined = per_carrier.join(per_country, per_carrier["destination_country"].eqNullSafe(F.col("__c")), "left")
    share = F.when(F.col("country_passengers") > 0, F.col("no_of_passengers") / F.col("country_passengers"))
    return joined.select("destination_country", "operating_airline", "no_of_passengers", "country_passengers",
                         share.alias("share"))


def booking_curve_by_destination(bookings: DataFrame, airports: DataFrame,
                                 days_before: tuple[int, ...] = CURVE_DAYS) -> DataFrame:
    """Confirmed legs on hand per destination country at set numbers of days before departure.

    Only flights departed by the newest event count.  The status at each moment is
    that of the identity's last row until then, all moments being found in one
    aggregate over the rows.  Every country with such a flight has a row per moment.
    """
    departs, time = F.unix_micros(iso_instant("departure_datetime")), F.unix_micros(event_instant())
    last = F.lit(bookings.agg(F.max(time)).first()[0]).cast("long")
    newest = F.struct((-time).alias("t"), F.col("booking_status").isNull().alias("none"), F.col("booking_status").alias("s"))
    rows = bookings.where(time.isNotNull() & (departs <= last))
    at = rows.groupBy(*IDENTITY_COLUMNS).agg(
        *[F.min(F.when(time <= departs - d * 86_400_000_000, newest))["s"].alias(f"d{d}") for d in days_before])
    counts = destination_left_join(at, airports, columns=("country",)).groupBy("destination_country").agg(
        *[F.count(F.when(F.col(f"d{d}") == config.DEFAULT_STATUS, 1)).alias(f"d{d}") for d in days_before])
    moments = F.array(*[F.struct(F.lit(d).alias("days_before"), F.col(f"d{d}").alias("confirmed_legs")) for d in days_before])
    return counts.select("destination_country", F.inline(moments))


def lead_time_legs(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Current confirmed identities with ``lead_days`` from their first event to departure, per country.

    The first event is the earliest readable event time among all rows of the
    identity, computed in the same aggregate as the current state.
    """
    state = current_and_earliest(bookings, [])
    dep = iso_instant(F.col("departure_datetime"))
    lead = (F.unix_micros(dep) - F.unix_micros(F.col("first_event"))) / F.lit(86_400_000_000.0)
    legs = (confirmed(state).withColumn("lead_days", lead).where(F.col("lead_days").isNotNull()))
    return destination_left_join(legs, airports, columns=("country",))


def lead_time_by_country(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Identity count and lower median lead time (value at position ceil(n/2)) per destination country.

    An exact order statistic found with aggregates and a narrow bracket (see
    :mod:`aerolens.operators.quantiles`), so a country holding a large share
    of the identities is never sorted in one task.
    """
    # The median reads the lead times three times.
    legs = stored(lead_time_legs(bookings, airports).select("destination_country", "lead_days"), "lead_times")
    med = kth_smallest_by_group(legs, ["destination_country"], "lead_days", 0.5)
    return med.select("destination_country", F.col("n").alias("identity_count"),
                      F.col("kth").alias("median_lead_days"))


def lead_time_quantiles_approx(bookings: DataFrame, airports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact identity count and approximate p50 / p90 lead time per destination country.

    ``percentile_approx`` keeps a bounded summary per group with rank error
    1 / ``accuracy`` (0.0001 by default) and returns values of the data.
    """
    legs = lead_time_legs(bookings, airports)
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return (legs.groupBy("destination_country")
            .agg(F.count(F.lit(1)).alias("identity_count"), q.alias("__q"))
            .select("destination_country", "identity_count",
                    F.col("__q")[0].alias("p50_lead_days"), F.col("__q")[1].alias("p90_lead_days")))


def passenger_journeys(current: DataFrame, max_connection_hours: int = 24) -> DataFrame:
    """Stitch each passenger's current confirmed legs into journeys of connecting flights.

    A leg continues the previous one when it departs from the airport the
    previous leg arrived at, no earlier than that arrival and at most
    ``max_connection_hours`` after it.  Only the previous leg matters, so a
    passenger's legs are cut into chunks by UTC day of departure, which every
    leg carries itself; journeys are numbered inside each chunk with ``lag`` and
    a running sum, and a small per-chunk table carries the last leg of each
    chunk to the next one to join journeys across the cut.
    """
    dep_i = iso_instant(F.col("departure_datetime"))
    arr_i = iso_instant(F.col("arrival_datetime"))
    legs = (confirmed(current).where(F.col("passenger_uci").isNotNull())
            .select("passenger_uci", "origin_airport", "destination_airport", "operating_airline",
                    "departure_datetime", "arrival_datetime",
                    F.unix_micros(dep_i).alias("__dep"), F.unix_micros(arr_i).alias("__arr"))
            .where(F.col("__dep").isNotNull() & F.col("__arr").isNotNull()))
    order = [F.col("__dep").asc(), F.col("__arr").asc(), F.col("destination_airport").asc_nulls_last(),
             F.col("operating_airline").asc_nulls_last(), F.col("origin_airport").asc_nulls_last()]
    gap_max = max_connection_hours * 3_600_000_000
    chunked = legs.withColumn("__day", utc_day(F.col("__dep")))
    w = Window.partitionBy("passenger_uci", "__day").orderBy(*order)
    gap = F.col("__dep") - F.lag("__arr").over(w)
    continues = ((F.col("origin_airport") == F.lag("destination_airport").over(w))
                 & (gap >= 0) & (gap <= gap_max))
    local = (chunked.withColumn("__rn", F.row_number().over(w))
             .withColumn("__start", F.when((F.col("__rn") > 1) & continues, 0).otherwise(1))
             .withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("__size", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                                          Window.unboundedFollowing))))
    first = F.struct(F.col("origin_airport").alias("o"), F.col("__dep").alias("d"))
    last = F.struct(F.col("destination_airport").alias("a"), F.col("__arr").alias("t"))
    chunks = (local.groupBy("passenger_uci", "__day")
              .agg(F.max(F.when(F.col("__rn") == 1, first)).alias("__first"),
                   F.max(F.when(F.col("__rn") == F.col("__size"), last)).alias("__last"),
                   F.max("__run").alias("__runs")))
    # Per passenger there are at most as many chunks as days.
    cw = Window.partitionBy("passenger_uci").orderBy("__day")
    prev_last = F.lag("__last").over(cw)
    cross_gap = F.col("__first")["d"] - prev_last["t"]
    cont = F.coalesce((F.col("__first")["o"] == prev_last["a"]) & (cross_gap >= 0) & (cross_gap <= gap_max),
                      F.lit(False)).cast("int")
    chunks = (chunks.withColumn("__cont", cont)
              .withColumn("__offset", F.coalesce(F.sum(F.col("__runs") - F.col("__cont")).over(
                  cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    ck = chunks.select(F.col("passenger_uci").alias("__c_uci"), F.col("__day").alias("__c_day"),
                       "__offset", "__cont")
    joined = local.join(ck, (F.col("passenger_uci") == F.col("__c_uci")) & (F.col("__day") == F.col("__c_day")))
    numbered = joined.withColumn("journey_no", F.col("__offset") + F.col("__run") - F.col("__cont"))
    key = F.struct("__dep", "__arr", F.col("destination_airport").isNull(), "destination_airport",
                   F.col("operating_airline").isNull(), "operating_airline",
                   F.col("origin_airport").isNull(), "origin_airport")
    return (numbered.groupBy("passenger_uci", "journey_no")
            .agg(F.min(F.struct(key.alias("k"), "origin_airport", "departure_datetime")).alias("__first"),
                 F.max(F.struct(key.alias("k"), "destination_airport", "arrival_datetime")).alias("__last"),
                 F.count(F.lit(1)).alias("leg_count"))
            .select("passenger_uci", F.col("journey_no").cast("int").alias("journey_no"),
                    F.col("__first.origin_airport").alias("first_origin"),
                    F.col("__last.destination_airport").alias("final_destination"),
                    F.col("leg_count").cast("int").alias("leg_count"),
                    F.col("__first.departure_datetime").alias("departure_datetime"),
                    F.col("__last.arrival_datetime").alias("arrival_datetime")))
