"""What travel records still hold, and reports that need it.

A feed event repeats the whole content of one travel record.  A moved departure
makes a new booking identity, while the old one keeps its last status, which may
be confirmed for ever.  Only the newest event of the record shows that it is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.calendar import iso_instant, utc_wall_clock
from aerolens.plans.demand import confirmed
from aerolens.plans.state import event_instant, match_null_safe, utc_day
from aerolens.schemas import IDENTITY_COLUMNS
from aerolens.sources.bookings_json import GOOD, passengers_of, products_of


def listed_bookings(classified: DataFrame) -> DataFrame:
    """Booking identities that the newest event of some travel record lists, whatever their status.

    A record is its locator and creation date; an event without one of them is a
    record of its own.  All events with a record's greatest time are its newest ones.
    """
    event = F.col("event")
    record = event["event"]["DataElement"]["travelrecord"]

    def identity(p: Column, q: Column) -> Column:
        f = q["flight"]
        values = (p["uci"], f["operatingAirline"], f["originAirport"], f["destinationAirport"], f["departureDate"])
        return F.struct(*[v.alias(c) for v, c in zip(values, IDENTITY_COLUMNS, strict=True)])

    legs = F.flatten(F.transform(passengers_of(event), lambda p: F.transform(products_of(event), lambda q: identity(p, q))))
    # A null leg stands for the event itself, as the newest event may list nothing.
    seen = (classified.where(F.col("line_kind") == GOOD)
            .select(record["recordLocator"].alias("locator"), record["creationDate"].alias("created"),
                    F.unix_micros(iso_instant(event["timestamp"])).alias("time"),
                    F.explode(F.concat(F.array(F.lit(None)), F.coalesce(legs, F.array()))).alias("leg"))
            .groupBy("locator", "created", "leg").agg(F.max("time").alias("time")))
    alone = F.col("locator").isNull() | F.col("created").isNull()
    of_record = Window.partitionBy("locator", "created", F.when(alone, F.xxhash64("leg")))
    newest = seen.withColumn("newest", F.max("time").over(of_record))
    return newest.where(F.col("leg").isNotNull() & (alone | F.col("time").eqNullSafe(F.col("newest")))).select("leg.*")


def superseded_bookings(classified: DataFrame, current: DataFrame) -> DataFrame:
    """Confirmed identities of the current state that no travel record lists any more."""
    held = listed_bookings(classified).toDF(*[f"__h_{c}" for c in IDENTITY_COLUMNS])
    legs = confirmed(current)
    return legs.join(held, match_null_safe(legs, held, IDENTITY_COLUMNS, "__h_"), "left_anti")


def held_legs(classified: DataFrame, current: DataFrame) -> DataFrame:
    """Confirmed identities with a passenger that some travel record still lists."""
    held = listed_bookings(classified).toDF(*[f"__h_{c}" for c in IDENTITY_COLUMNS])
    legs = confirmed(current).where(F.col("passenger_uci").isNotNull())
    return legs.join(held, match_null_safe(legs, held, IDENTITY_COLUMNS, "__h_"), "left_semi")


def itinerary_conflicts(legs: DataFrame) -> DataFrame:
    """Pairs of a passenger's legs that overlap in time, the one that departs first named first.

    Legs meet on the UTC day on which the later one departs, so a passenger with
    many legs is spread over days.  Legs without a readable departure and a later
    arrival take no part.
    """
    texts = ["operating_airline", "origin_airport", "destination_airport", "departure_datetime"]
    names = ["airline", "origin", "destination", "departure"]
    timed = (legs.select("passenger_uci", *[F.col(t).alias(n) for t, n in zip(texts, names, strict=True)],
                         F.unix_micros(iso_instant("departure_datetime")).alias("departs"),
                         F.unix_micros(iso_instant("arrival_datetime")).alias("arrives"))
             .where("arrives > departs")
             .withColumn("place", F.struct("departs", *[f for n in names for f in (F.col(n).isNull().alias(f"no_{n}"), n)])))
    days = F.sequence(utc_day(F.col("departs")), utc_day(F.col("arrives") - 1))
    first = timed.select("*", F.explode(days).alias("day")).alias("a")
    second = timed.withColumn("day", utc_day(F.col("departs"))).alias("b")
    met = first.join(second, (F.col("a.passenger_uci") == F.col("b.passenger_uci")) & (F.col("a.day") == F.col("b.day"))
                     & (F.col("a.place") < F.col("b.place")) & (F.col("b.departs") < F.col("a.arrives")))
    connects = (F.col("a.destination") == F.col("b.origin")), (F.col("b.destination") == F.col("a.origin"))
    return met.select("a.passenger_uci", *[F.col(f"a.{n}").alias(f"first_{n}") for n in names],
                      *[F.col(f"b.{n}").alias(f"second_{n}") for n in names],
                      (F.coalesce(connects[0], F.lit(False)) | F.coalesce(connects[1], F.lit(False))).alias("is_connection"))


def newest_event_time(bookings: DataFrame) -> Column:
    """The greatest readable event time of the bookings in microseconds, as a literal."""
    return F.lit(bookings.agg(F.max(F.unix_micros(event_instant()))).first()[0]).cast("long")


def passenger_return_cohorts(legs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Passengers flying again, by the month of their first flight and the months since then.

    Only flights departed by the newest event of the bookings count.
    """
    departs = iso_instant("departure_datetime")
    day = utc_wall_clock(departs).cast("date")
    months = (legs.where(F.unix_micros(departs) <= newest_event_time(bookings))
              .select("passenger_uci", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
              .withColumn("first", F.min("month").over(Window.partitionBy("passenger_uci"))))
    counts = months.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count("*").alias("active_passengers"))
    # Every passenger of a cohort is active in its first month, the largest count.
    size = F.max("active_passengers").over(Window.partitionBy("first"))
    year, month = F.floor(F.col("first") / 12), F.col("first") % 12 + 1
    return counts.select(F.format_string("%04d-%02d", year, month).alias("cohort_month"), "months_later",
                         "active_passengers", size.alias("cohort_size"))
