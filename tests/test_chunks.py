"""Jobs that cut a key's rows into chunks must equal a plain window per key at sizes with many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolens.plans.demand import passenger_journeys
from aerolens.plans.state import booking_status_history

ROWS = 240_000


def _iso(seconds):
    return F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_journeys_equal_a_plain_window(spark, exchange_reuse):
    n = F.col("id")
    start = 1_560_000_000 + F.pmod(F.xxhash64(n), F.lit(40 * 86_400))
    airport = F.concat(F.lit("A"), F.pmod(F.xxhash64(n, F.lit(1)), F.lit(3)).cast("string"))
    # Passenger 0 holds a fifth of the legs.
    legs = spark.range(ROWS).select(
        F.when(n % 5 == 0, "P0").otherwise(F.concat(F.lit("P"), (n % 20_011).cast("string"))).alias("passenger_uci"),
        F.lit("KL").alias("operating_airline"), airport.alias("origin_airport"),
        F.concat(F.lit("A"), F.pmod(F.xxhash64(n, F.lit(2)), F.lit(3)).cast("string")).alias("destination_airport"),
        _iso(start).alias("departure_datetime"), _iso(start + 3600).alias("arrival_datetime"),
        F.lit("CONFIRMED").alias("booking_status")).distinct()
    got = passenger_journeys(legs).agg(F.count("*"), F.sum("leg_count")).first()
    w = Window.partitionBy("passenger_uci").orderBy("departure_datetime", "arrival_datetime", "destination_airport",
                                                    "operating_airline", "origin_airport")
    gap = F.unix_timestamp(F.col("departure_datetime").cast("timestamp")) - F.unix_timestamp(
        F.lag("arrival_datetime").over(w).cast("timestamp"))
    joined = (F.col("origin_airport") == F.lag("destination_airport").over(w)) & gap.between(0, 86_400)
    want = legs.select(F.coalesce(joined, F.lit(False)).alias("joined")).agg(
        F.count_if(~F.col("joined")), F.count("*")).first()
    assert tuple(got) == tuple(want)


def test_status_history_equals_a_plain_window(spark, exchange_reuse):
    n = F.col("id")
    status = F.element_at(F.array(F.lit("CONFIRMED"), F.lit("CANCELLED")), (F.pmod(F.xxhash64(n), F.lit(2)) + 1).cast("int"))
    rows = spark.range(ROWS).select(
        F.when(n % 5 == 0, "P0").otherwise(F.concat(F.lit("P"), (n % 20_011).cast("string"))).alias("passenger_uci"),
        F.lit("KL").alias("operating_airline"), F.lit("AMS").alias("origin_airport"),
        F.lit("CDG").alias("destination_airport"), F.lit("2020-01-01T00:00:00Z").alias("departure_datetime"),
        _iso(1_560_000_000 + n * 13).alias("event_timestamp"), status.alias("booking_status"))
    got = booking_status_history(rows).agg(F.count("*"), F.count_if("is_current")).first()
    w = Window.partitionBy("passenger_uci").orderBy("event_timestamp")
    before = F.lag("booking_status").over(w)
    want = rows.select("passenger_uci", (before.isNull() | (before != F.col("booking_status"))).alias("new")).agg(
        F.count_if("new"), F.countDistinct("passenger_uci")).first()
    assert tuple(got) == tuple(want)
