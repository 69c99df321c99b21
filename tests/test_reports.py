"""Destination and demand reports against the single-process model."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from aerolens import config
from aerolens.plans import jobs
from aerolens.plans.jobs import DEFAULT_AS_OF
from aerolens.sources import curated, raw
from tests import model

UCI, ORIGIN, COUNTRY, LOCAL, SEASON, DAY = 0, 1, 5, 7, 8, 9


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def dates():
    return curated.validate_date_range(config.DEFAULT_START_DATE, config.DEFAULT_END_DATE)


@pytest.fixture(scope="module")
def bookings(spark, folder):
    return model.curated_bookings([r.line for r in raw.read_booking_lines(spark, folder).collect()])


@pytest.fixture(scope="module")
def airports(spark, folder):
    names = model.AIRPORT_NAMES
    return [tuple(r) for r in jobs.run_ingest_airports(spark, folder).select(*names).collect()]


@pytest.fixture(scope="module")
def legs(bookings, airports, dates):
    return model.enriched_legs(bookings, airports, *dates)


@pytest.fixture(scope="module")
def current(bookings):
    """Rows (uci, airline, origin, destination, departure, event time, status, arrival, date)."""
    return [k + v for k, v in model.current_state(bookings).items()]


@pytest.fixture(scope="module")
def countries(airports):
    """The countries that hold a code; a leg to a code without an airport has none."""
    found = defaultdict(list)
    for a in airports:
        if a[4] is not None:
            found[a[4]].append(a[3])
    return lambda code: found.get(code) or [None]


def passengers(rows, key):
    """Distinct passengers for each value of ``key``."""
    groups = defaultdict(set)
    for r in rows:
        groups[key(r)].add(r[0])
    return {k: len(v - {None}) for k, v in groups.items()}


def leaders(counts):
    """The leading country of each group: keys are (group..., country)."""
    best = {}
    for key, n in counts.items():
        rank = (-n, key[-1] is None, key[-1] or "")
        best[key[:-1]] = min(best.get(key[:-1], rank), rank)
    return {(*group, None if missing else country, -n) for group, (n, missing, country) in best.items()}


def rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def flat(counts):
    return {(*k, n) for k, n in counts.items()}


def test_season_weekday_totals(spark, folder, legs):
    got = rows(jobs.run_season_weekday_totals(spark, folder), "season", "day_of_week", "no_of_passengers")
    assert got == flat(passengers(legs, lambda r: (r[SEASON], r[DAY])))


def test_daily_arrivals_by_country(spark, folder, legs):
    got = rows(jobs.run_daily_arrivals_by_country(spark, folder), "destination_country", "local_arrival_date",
               "no_of_passengers")
    assert got == flat(passengers(legs, lambda r: (r[COUNTRY], r[LOCAL])))


def test_monthly_destination_trend(spark, folder, legs):
    got = rows(jobs.run_monthly_destination_trend(spark, folder), "destination_country", "arrival_month",
               "no_of_passengers")
    assert got == flat(passengers(legs, lambda r: (r[COUNTRY], r[LOCAL] and r[LOCAL].isoformat()[:7])))


def test_leaders_by_year(spark, folder, legs):
    got = rows(jobs.run_top_destinations_by_year(spark, folder), "arrival_year", "season", "day_of_week",
               "destination_country", "no_of_passengers")
    assert got == leaders(passengers(legs, lambda r: (r[LOCAL] and r[LOCAL].year, r[SEASON], r[DAY], r[COUNTRY])))


def test_leaders_by_origin_airport(spark, folder, legs):
    got = rows(jobs.run_top_destinations_by_origin_airport(spark, folder), "origin_airport", "season", "day_of_week",
               "destination_country", "no_of_passengers")
    assert got == leaders(passengers(legs, lambda r: (r[ORIGIN], r[SEASON], r[DAY], r[COUNTRY])))


def _known_by(bookings, as_of):
    limit = as_of if as_of.tzinfo else as_of.replace(tzinfo=model.dt.timezone.utc)
    return [r for r in bookings if model.instant(r[0]) is not None and model.instant(r[0]) <= limit]


def test_report_as_of(spark, folder, bookings, airports, dates):
    known = model.enriched_legs(_known_by(bookings, DEFAULT_AS_OF), airports, *dates)
    got = rows(jobs.run_top_destinations_as_of(spark, folder), "destination_country", "season", "day_of_week",
               "no_of_passengers")
    assert got == model.top_destinations(model.destination_counts(known))


def test_state_as_of(spark, folder, bookings):
    expected = {k + v for k, v in model.current_state(_known_by(bookings, DEFAULT_AS_OF)).items()}
    df = jobs.run_booking_state_as_of(spark, folder)
    got = rows(df, "passenger_uci", "operating_airline", "origin_airport", "destination_airport", "departure_datetime",
               "event_timestamp", "booking_status", "arrival_datetime", "arrival_date")
    assert got == expected


def test_whole_flow_gives_the_report(spark, folder, legs):
    got = rows(jobs.run_raw_to_report(spark, folder), "destination_country", "season", "day_of_week", "no_of_passengers")
    assert got == model.top_destinations(model.destination_counts(legs))


def test_flight_passenger_counts(spark, folder, current):
    confirmed = [r for r in current if r[6] == "CONFIRMED"]
    legs_of = Counter(r[1:5] for r in confirmed)
    got = rows(jobs.run_flight_passenger_counts(spark, folder), "operating_airline", "origin_airport",
               "destination_airport", "departure_datetime", "confirmed_passengers", "confirmed_legs")
    assert got == {(*k, n, legs_of[k]) for k, n in passengers(confirmed, lambda r: r[1:5]).items()}


def test_route_demand_monthly(spark, folder, current):
    confirmed = [r for r in current if r[6] == "CONFIRMED" and model.text_date(r[4])]

    def route(r):
        return r[2], r[3], r[1], r[4][:7]

    legs_of = Counter(map(route, confirmed))
    got = rows(jobs.run_route_demand_monthly(spark, folder), "origin_airport", "destination_airport",
               "operating_airline", "departure_month", "no_of_passengers", "leg_count")
    assert got == {(*k, n, legs_of[k]) for k, n in passengers(confirmed, route).items()}


def test_cancellation_rate(spark, folder, current, countries):
    total, cancelled = Counter(), Counter()
    for r in current:
        for c in countries(r[3]):
            total[c] += 1
            cancelled[c] += r[6] == "CANCELLED"
    got = rows(jobs.run_cancellation_rate_by_destination(spark, folder), "destination_country", "identity_count",
               "cancelled_count", "cancel_rate")
    assert got == {(c, n, cancelled[c], cancelled[c] / n) for c, n in total.items()}


def test_carrier_share(spark, folder, current, countries):
    paired = [(r[0], c, r[1]) for r in current if r[6] == "CONFIRMED" for c in countries(r[3])]
    whole = passengers(paired, lambda r: r[1])
    got = rows(jobs.run_carrier_share_by_destination(spark, folder), "destination_country", "operating_airline",
               "no_of_passengers", "country_passengers", "share")
    assert got == {(c, a, n, whole[c], n / whole[c] if whole[c] else None)
                   for (c, a), n in passengers(paired, lambda r: r[1:]).items()}


def test_duplicate_codes_are_held_by_several_airports(spark, folder, airports):
    held = Counter(a[4] for a in airports if a[4] is not None)
    got = {r[0] for r in jobs.run_duplicate_iata_codes(spark, folder).select("IATA").collect()}
    assert got == {code for code, n in held.items() if n > 1}
