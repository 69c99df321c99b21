"""Hand-built edge cases for the current-state and report rules (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolens.functions.calendar import local_arrival_date, partition_date, season, weekday_name
from aerolens.operators.state import ordered_row
from aerolens.plans import destinations as dest
from aerolens.plans.demand import lead_time_by_country
from aerolens.plans.state import (
    booking_current_state, booking_status_history, current_state_order, status_transition_counts)
from aerolens.schemas import CURATED_AIRPORT_SCHEMA, CURATED_BOOKING_SCHEMA

RUN = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def airport(spark, rows):
    full = [(i, f"A{i}", "C", country, iata, None, 0.0, 0.0, 0, 0.0, "E", tz, "airport", "test", RUN)
            for i, (country, iata, tz) in enumerate(rows)]
    return spark.createDataFrame(full, CURATED_AIRPORT_SCHEMA)


def booking(spark, rows):
    """rows: (event_ts, uci, status, airline, origin, dest, dep, arr)."""
    full = [(e, u, 30, "ADT", s, a, o, d, dep, arr, dt.date.fromisoformat(arr[:10]) if arr and arr[:4].isdigit()
             and arr[5:7] <= "12" else None, RUN) for e, u, s, a, o, d, dep, arr in rows]
    return spark.createDataFrame(full, CURATED_BOOKING_SCHEMA)


@pytest.fixture()
def airports(spark):
    return airport(spark, [("Netherlands", "AMS", "Europe/Amsterdam"), ("Japan", "NRT", "Asia/Tokyo"),
                           ("Nowhere", "BAD", "Mars/Olympus"), ("Brazil", "DUP", "America/Sao_Paulo"),
                           ("Chile", "DUP", "America/Santiago")])


def run_report(spark, bookings, airports, start="2020-01-01", end="2020-12-31"):
    p = dest.ReportParams(start_date=start, end_date=end)
    return dest.destination_passenger_counts(dest.booking_legs_enriched(bookings, airports, p))


def test_latest_then_status(spark, airports):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-02T00:00:00Z", "P1", "CANCELLED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-01T00:00:00Z", "P2", "CANCELLED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-02T00:00:00+01:00", "P2", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z",
         "2020-03-01T20:00:00Z"),
    ])
    got = run_report(spark, b, airports).collect()
    assert [(r.destination_country, r.no_of_passengers) for r in got] == [("Japan", 1)]


def test_range_before_latest(spark, airports):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-02-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2021-03-01T20:00:00Z"),
    ])
    assert run_report(spark, b, airports).count() == 1


def test_equal_times_prefer_cancelled(spark):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-01T00:00:00.000Z", "P1", "CANCELLED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z",
         "2020-03-01T20:00:00Z"),
        ("not a time", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
    ])
    rows = booking_current_state(b).collect()
    assert len(rows) == 1 and rows[0].booking_status == "CANCELLED"


def test_local_date_zone_and_fallback(spark, airports):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-02-29T09:30:00Z", "2020-02-29T20:30:00Z"),
        ("2020-01-01T00:00:00Z", "P2", "CONFIRMED", "KL", "AMS", "BAD", "2020-02-29T09:30:00Z", "2020-02-29T20:30:00Z"),
    ])
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        legs = {r.passenger_uci: r for r in dest.booking_legs_enriched(
            b, airports, dest.ReportParams(start_date="2020-01-01", end_date="2020-02-29")).collect()}
        assert (legs["P1"].local_arrival_date, legs["P1"].season, legs["P1"].day_of_week) == (
            dt.date(2020, 3, 1), "Spring", "Sunday")
        assert (legs["P2"].local_arrival_date, legs["P2"].season, legs["P2"].day_of_week) == (
            dt.date(2020, 2, 29), "Winter", "Saturday")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shared_code_counts_for_both_and_null_uci(spark, airports):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "DUP", "2020-06-01T09:30:00Z", "2020-06-01T20:30:00Z"),
        ("2020-01-01T00:00:00Z", None, "CONFIRMED", "KL", "AMS", "XXX", "2020-06-01T09:30:00Z", "2020-06-01T20:30:00Z"),
    ])
    got = {r.destination_country: r.no_of_passengers for r in run_report(spark, b, airports).collect()}
    assert got == {"Brazil": 1, "Chile": 1, None: 0}


def test_moved_departure_is_new_identity_and_history(spark):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-02T00:00:00Z", "P1", "CANCELLED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-03T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-04T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"),
        ("2020-01-02T00:00:00Z", "P1", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-02T10:00:00Z", "2020-03-02T20:00:00Z"),
    ])
    assert booking_current_state(b).count() == 2
    hist = booking_status_history(b).where(F.col("departure_datetime") == "2020-03-01T10:00:00Z") \
        .orderBy("period_no").collect()
    assert [(h.period_no, h.booking_status, h.is_current) for h in hist] == [
        (1, "CONFIRMED", False), (2, "CANCELLED", False), (3, "CONFIRMED", True)]
    assert hist[0].valid_to == hist[1].valid_from
    trans = {(r.from_status, r.to_status): r.transition_count for r in status_transition_counts(
        booking_status_history(b)).collect()}
    assert trans == {("CONFIRMED", "CANCELLED"): 1, ("CANCELLED", "CONFIRMED"): 1}


def test_state_row_holds_each_text_once(spark):
    b = booking(spark, [("2020-01-01T00:00:00Z", "P1", None, "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", None)])
    row = b.select(ordered_row(current_state_order(), ["event_timestamp", "booking_status", "arrival_date"]).alias("r"))
    texts = [f.name for f in row.schema["r"].dataType if f.dataType.simpleString() == "string"]
    assert texts == ["booking_status", "arrival_datetime", "event_timestamp"]
    assert row.select("r.event_timestamp", "r.booking_status", "r.arrival_date").first() == ("2020-01-01T00:00:00Z", None, None)


def test_median_lead_time_reads_the_bookings_once(spark, airports):
    b = booking(spark, [
        ("2020-01-01T00:00:00Z", p, "CONFIRMED", "KL", "AMS", "NRT", f"2020-01-{day}T00:00:00Z", "2020-03-01T20:00:00Z")
        for p, day in (("P1", "11"), ("P2", "13"), ("P3", "31"))])
    report = lead_time_by_country(b, airports)
    assert "passenger_uci" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in report.collect()] == [("Japan", 3, 12.0)]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([("2019-12-31T23:00:00Z", "Asia/Tokyo"), ("2019-13-45T10:00:00Z", "Asia/Tokyo"),
                                ("2019-06-15T10:00:00Z", None), ("2019-06-15T10:00:00Z", "europe/amsterdam")],
                               "t string, z string")
    rows = df.select(partition_date("t").alias("p"),
                     local_arrival_date(F.col("t"), F.col("z"), partition_date("t")).alias("l")).collect()
    assert [r.p for r in rows] == [dt.date(2019, 12, 31), None, dt.date(2019, 6, 15), dt.date(2019, 6, 15)]
    assert [r.l for r in rows] == [dt.date(2020, 1, 1), None, dt.date(2019, 6, 15), dt.date(2019, 6, 15)]
    names = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 4, 1),), (None,)], "d date").select(
        season("d").alias("s"), weekday_name("d").alias("w")).collect()
    assert [(r.s, r.w) for r in names] == [("Winter", "Sunday"), ("Spring", "Monday"), (None, None)]


def test_invalid_range_fails(spark, airports):
    b = booking(spark, [])
    with pytest.raises(ValueError):
        dest.top_destinations(b, airports, dest.ReportParams(start_date="2020-03-01", end_date="2020-02-01"))
    with pytest.raises(ValueError):
        dest.top_destinations(b, airports, dest.ReportParams(start_date="2019-02-30", end_date="2020-02-01"))
    assert dest.top_destinations(b, airports, dest.ReportParams()).columns == [
        "destination_country", "season", "day_of_week", "no_of_passengers"]


def test_history_of_a_hot_identity_spans_chunks(spark):
    import random

    rnd = random.Random(11)
    statuses = ["CONFIRMED", "CANCELLED", None, "WAITLISTED"]
    rows, expect_status = [], []
    t0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    current = "CONFIRMED"
    for i in range(3000):
        if rnd.random() < 0.05:
            current = rnd.choice([s for s in statuses if s != current])
        ts = (t0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((ts, "HOT", current, "KL", "AMS", "NRT", "2020-03-01T10:00:00Z", "2020-03-01T20:00:00Z"))
        if not expect_status or expect_status[-1][1] != current:
            expect_status.append((ts, current))
    rows += [("2019-01-01T00:00:00Z", f"P{i}", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z",
              "2020-03-01T20:00:00Z") for i in range(200)]
    hist = booking_status_history(booking(spark, rows).repartition(8)).where(F.col("passenger_uci") == "HOT") \
        .orderBy("period_no").collect()
    assert [(h.booking_status) for h in hist] == [s for _, s in expect_status]
    assert [h.period_no for h in hist] == list(range(1, len(expect_status) + 1))
    assert [h.is_current for h in hist] == [False] * (len(hist) - 1) + [True]
    assert all(a.valid_to == b.valid_from for a, b in zip(hist, hist[1:]))


def test_journeys_of_a_hot_passenger_span_chunks(spark):
    from aerolens.plans.demand import passenger_journeys

    t0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    rows = []
    for i in range(2000):
        dep = t0 + dt.timedelta(hours=3 * i)
        origin = f"X{i}" if i % 100 else f"Y{i}"  # every 100th leg breaks the chain
        rows.append(("2018-12-01T00:00:00Z", "HOT", "CONFIRMED", "KL", origin, f"X{i + 1}",
                     dep.strftime(fmt), (dep + dt.timedelta(hours=1)).strftime(fmt)))
    rows += [("2018-12-01T00:00:00Z", f"P{i}", "CONFIRMED", "KL", "AMS", "NRT", "2020-03-01T10:00:00Z",
              "2020-03-01T20:00:00Z") for i in range(300)]
    current = booking_current_state(booking(spark, rows).repartition(8))
    got = passenger_journeys(current).where(F.col("passenger_uci") == "HOT").orderBy("journey_no").collect()
    assert [j.journey_no for j in got] == list(range(1, 21))
    assert all(j.leg_count == 100 for j in got)
    assert got[0].first_origin == "Y0" and got[0].final_destination == "X100"
    assert got[-1].final_destination == "X2000"
