"""The core jobs against the brute-force model, on the smallest tables and on the odd copy."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerolens import config
from aerolens.plans import destinations as dest
from aerolens.plans import ingest
from aerolens.plans.state import booking_current_state
from aerolens.sources import curated, raw
from tests import model

START, END = dt.date(2017, 12, 9), dt.date(2020, 3, 10)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, request.param)
    out = str(tmp_path_factory.mktemp(f"load-{request.param}"))
    air_lines = raw.read_airport_lines(spark, folder)
    book_lines = raw.read_booking_lines(spark, folder)
    n_air = ingest.ingest_airports(air_lines, out + "/airports", config.DEFAULT_RUN_TIME)
    load = ingest.ingest_bookings(book_lines, out + "/bookings", out + "/quarantine", config.DEFAULT_RUN_TIME)
    a_lines = [r.line for r in air_lines.collect()]
    b_lines = [r.line for r in book_lines.collect()]
    return {
        "folder": folder, "out": out, "n_air": n_air, "load": load,
        "airports": curated.read_curated_airports(spark, out + "/airports"),
        "bookings": curated.read_curated_bookings(spark, out + "/bookings"),
        "a_lines": a_lines, "b_lines": b_lines,
    }


def test_airports_match_model(loaded):
    clean = [l for l in loaded["a_lines"] if not model.has_doubled_quote(l)]
    expected = model.curated_airports(clean)
    got = {tuple(r)[:14] for r in loaded["airports"].collect()}
    dirty = {r for r in got if any(isinstance(v, str) and '"' in v for v in r)}
    assert expected <= got | dirty
    assert not (got - dirty - expected)
    assert loaded["n_air"] == loaded["airports"].count()


def test_bookings_match_model(loaded):
    expected = model.curated_bookings(loaded["b_lines"])
    rows = loaded["bookings"].drop("execution_datetime").collect()
    got = [tuple(r) for r in rows]
    assert len(got) == len(set(got)), "curated rows must be distinct"
    assert set(got) == expected
    assert loaded["load"].curated_rows == len(got)


def test_line_counts_match_model(loaded):
    kinds = [model.classify(l)[0] for l in loaded["b_lines"]]
    assert loaded["load"].blank_lines == kinds.count("blank")
    assert loaded["load"].quarantined_lines == kinds.count("bad")
    assert loaded["load"].good_lines == kinds.count("good")


def test_current_state_matches_model(loaded):
    rows = model.curated_bookings(loaded["b_lines"])
    expected = model.current_state(rows)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in booking_current_state(loaded["bookings"]).collect()}
    assert got == expected


def test_report_family_matches_model(loaded, spark):
    rows = model.curated_bookings(loaded["b_lines"])
    airports = [tuple(r)[:14] for r in loaded["airports"].collect()]
    legs = model.enriched_legs(rows, airports, START, END)
    params = dest.ReportParams()
    bookings = curated.read_curated_bookings(spark, loaded["out"] + "/bookings", START, END)
    got_legs = dest.booking_legs_enriched(bookings, loaded["airports"], params).collect()
    assert sorted(map(tuple, got_legs), key=repr) == sorted(legs, key=repr)
    counts = model.destination_counts(legs)
    got_counts = {tuple(r)[:3]: r[3] for r in dest.destination_passenger_counts(
        dest.booking_legs_enriched(bookings, loaded["airports"], params)).collect()}
    assert got_counts == counts
    got_top = dest.top_destinations(bookings, loaded["airports"], params).collect()
    assert {tuple(r) for r in got_top} == model.top_destinations(counts)
    assert [r.no_of_passengers for r in got_top] == sorted((r.no_of_passengers for r in got_top), reverse=True)
