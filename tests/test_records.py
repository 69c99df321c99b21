"""Jobs on travel records, changes, curves, schema, repair and erasure against plain Python models."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from aerolens import config
from aerolens.plans import demand, feedschema, ingest, privacy, records, state
from aerolens.sources import curated, raw
from aerolens.sources.bookings_json import classify_lines
from tests import model

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(spark, data_root, request):
    """The folder's feed as a DataFrame and as rows, with curated rows of both kinds."""
    folder = os.path.join(data_root, request.param)
    lines = raw.read_booking_lines(spark, folder)
    held = lines.collect()
    bookings = ingest.bookings_from_lines(lines, config.DEFAULT_RUN_TIME).checkpoint()
    return folder, lines, held, bookings, model.curated_bookings([r.line for r in held])


def identity(row):
    return (row[1], row[5], row[6], row[7], row[8])


def superseded(held, rows):
    """Confirmed identities that the newest event of no record lists."""
    by_record = defaultdict(list)
    for n, r in enumerate(held):
        kind, event = model.classify(r.line)
        if kind == "good":
            record = event
            for key in ("event", "DataElement", "travelrecord"):
                record = record.get(key) or {}
            key = (model._text(record.get("recordLocator")), model._text(record.get("creationDate")))
            by_record[key if None not in key else n].append(event)
    alive = set()
    for events in by_record.values():
        times = [model.instant(model._text(e.get("timestamp"))) for e in events]
        newest = max((t for t in times if t), default=None)
        alive |= {identity(r) for e, t in zip(events, times) if t == newest for r in model.flat_rows(e)}
    confirmed = {k: v for k, v in model.current_state(rows).items() if v[1] == "CONFIRMED"}
    return {k for k in confirmed if k not in alive}, {k: v for k, v in confirmed.items() if k in alive}


def test_superseded_bookings_conflicts_and_cohorts(spark, feed):
    _, lines, held, bookings, rows = feed
    gone, kept = superseded(held, rows)
    current = state.booking_current_state(bookings)
    got = records.superseded_bookings(classify_lines(lines), current).collect()
    assert {tuple(r)[:5] for r in got} == gone and len(got) == len(gone) > 0

    legs = records.held_legs(classify_lines(lines), current).checkpoint()
    by_passenger = defaultdict(list)
    for k, v in kept.items():
        start, end = model.instant(k[4]), model.instant(v[2])
        if k[0] is not None and start and end and end > start:
            order = (start, *[model._key_nulls_last(x) for x in k[1:]])
            by_passenger[k[0]].append((order, start, end, k[1:]))
    expected = set()
    for uci, flights in by_passenger.items():
        for a, b in itertools.combinations(sorted(flights), 2):
            if b[1] < a[2]:
                joined = (a[3][2] is not None and a[3][2] == b[3][1]) or (b[3][2] is not None and b[3][2] == a[3][1])
                expected.add((uci, *a[3], *b[3], joined))
    got = records.itinerary_conflicts(legs).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)

    last = max(t for t in (model.instant(r[0]) for r in rows) if t)
    months = defaultdict(set)
    for k in kept:
        start = model.instant(k[4])
        if k[0] is not None and start and start <= last:
            start = start.astimezone(UTC)
            months[k[0]].add(start.year * 12 + start.month - 1)
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    expected = {(f"{first // 12:04d}-{first % 12 + 1:02d}", later, n, active[first, 0]) for (first, later), n in active.items()}
    assert {tuple(r) for r in records.passenger_return_cohorts(legs, bookings).collect()} == expected


def test_booking_curve(spark, feed):
    folder, _, _, bookings, rows = feed
    airports = raw.read_airport_lines(spark, folder)
    countries = defaultdict(list)
    for a in model.curated_airports([r.line for r in airports.collect()]):
        if a[4] is not None:
            countries[a[4]].append(a[3])
    last = max(t for t in (model.instant(r[0]) for r in rows) if t)
    history = defaultdict(list)
    for r in rows:
        if model.instant(r[0]):
            history[identity(r)].append((model.instant(r[0]), r[4]))
    expected = Counter()
    for k, events in history.items():
        departs = model.instant(k[4])
        if departs is None or departs > last:
            continue
        for days in demand.CURVE_DAYS:
            past = [e for e in events if e[0] <= departs - dt.timedelta(days=days)]
            newest = min(past, key=lambda e: (-e[0].timestamp(), model._key_nulls_last(e[1])), default=(None, None))
            for country in countries.get(k[3]) or [None]:
                expected[country, days] += newest[1] == "CONFIRMED"
    got = demand.booking_curve_by_destination(bookings, ingest.curate_airports(airports, config.DEFAULT_RUN_TIME))
    assert {(r[0], r[1]): r[2] for r in got.collect()} == dict(expected)


def test_changes_between_two_moments(spark, feed):
    _, lines, held, _, _ = feed
    flat = ingest.flatten_good_lines(classify_lines(lines), keep=("received_at",)).checkpoint()
    received = sorted(r.received_at for r in held)
    since, until = received[len(received) // 2], received[len(received) * 4 // 5]
    states = [model.current_state(model.curated_bookings([r.line for r in held if r.received_at < t])) for t in (since, until)]
    expected = set()
    for k, new in states[1].items():
        old = states[0].get(k)
        if old is None or (old[1], old[2]) != (new[1], new[2]):
            old_values = (old[1], old[2]) if old else (None, None)
            expected.add((*k, "changed" if old else "new", old_values[0], new[1], old_values[1], new[2]))
    got = state.booking_changes(flat, since.astimezone(), until.astimezone()).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
    assert state.booking_changes(flat, since.astimezone(), since.astimezone()).isEmpty()


# --------------------------------------------------------------------------- schema

def merged_schema(lines):
    kinds = defaultdict(set)

    def walk(path, v):
        if path:
            kinds[path].add(None if v is None else {bool: "boolean", str: "string", int: "bigint", float: "double",
                                                     dict: "struct", list: "array"}[type(v)])
        for key, value in v.items() if isinstance(v, dict) else []:
            walk(f"{path}.{key}" if path else key, value)
        for value in v if isinstance(v, list) else []:
            walk(f"{path}[]", value)

    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        for document in value if isinstance(value, list) else [value]:
            if isinstance(document, dict):
                walk("", document)
    out = {}
    for path, found in sorted(kinds.items()):
        found.discard(None)
        above = re.sub(r"(\.[^.\[]+|\[\])$", "", path)
        if above != path and out.get(above) in ("string", None):
            continue
        out[path] = found.pop() if len(found) == 1 else "double" if found == {"bigint", "double"} else "string"
    return out


def test_schema_of_the_feed(spark, feed):
    _, lines, held, _, _ = feed
    got = {r.path: r.inferred_type for r in feedschema.infer_feed_schema(lines).collect()}
    assert got == merged_schema([r.line for r in held])


def test_schema_of_odd_lines(spark):
    """Lines made up for the test."""
    lines = ['{"a": 1, "b": [1, 2.5], "c": {"x": 1}, "d": null, "OBJECT<": {"e f": true}}', '[{"a": 2.0}, 5, {"g": [[{"h": "1"}]]}]',
             '{"c": 5, "g": [[]]}', '{"z": 1} {"z": 2}', '{"z": 1', "17", "", "[]"]
    got = feedschema.infer_feed_schema(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {tuple(r) for r in got} == {
        ("a", "double"), ("b", "array"), ("b[]", "double"), ("c", "string"), ("d", "string"), ("OBJECT<", "struct"),
        ("OBJECT<.e f", "boolean"), ("g", "array"), ("g[]", "array"), ("g[][]", "struct"), ("g[][].h", "string")}
    assert feedschema.infer_feed_schema(spark.createDataFrame([], "line string")).isEmpty()


# --------------------------------------------------------------------------- repair and erasure

def write_feed(spark, lines, scratch):
    held = spark.createDataFrame([(x,) for x in lines], "line string")
    ingest.ingest_bookings(held, f"{scratch}/bookings", f"{scratch}/quarantine", config.DEFAULT_RUN_TIME)
    return f"{scratch}/bookings", f"{scratch}/quarantine"


def event(uci, age=34, arrival="2020-01-02T10:00:00Z", status="CONFIRMED"):
    """An event made up for the test."""
    return json.dumps({"timestamp": "2019-12-01T00:00:00Z", "event": {"DataElement": {"travelrecord": {
        "passengersList": [{"uci": uci, "age": age}],
        "productsList": [{"bookingStatus": status, "flight": {"arrivalDate": arrival}}]}}}})


def test_erasure_rewrites_only_dates_that_lose_rows(spark, scratch):
    lines = [event("Ab1"), event("aB1", status="CANCELLED"), event("B2"), event("AB1 ", arrival="2020-01-03T00:00:00Z"),
             event("ab1", arrival="2020-02-01T00:00:00Z"), event("Ab1", arrival=None), event(None, arrival=None),
             event("AB1", "x"), "{no id", "{ab-1"]
    bookings, quarantine = write_feed(spark, lines, scratch)

    def files():
        return {f.split("/bookings/")[1] for f in curated.read_curated_bookings(spark, bookings).inputFiles()}

    before = files()
    assert privacy.erase_passengers(spark, bookings, quarantine, ["never", ""]) == 0 and files() == before
    assert privacy.erase_passengers(spark, bookings, quarantine, ["never", "aB1"]) == 3
    left = curated.read_curated_bookings(spark, bookings).collect()
    assert Counter(r.passenger_uci for r in left) == Counter(["B2", "AB1 ", None])
    assert {r.execution_datetime.astimezone(UTC) for r in left} == {config.DEFAULT_RUN_TIME}
    assert {f for f in files() if "2020-01-03" in f} == {f for f in before if "2020-01-03" in f}
    assert sorted(r[0] for r in curated.read_quarantine(spark, quarantine).collect()) == ["{ab-1", "{no id"]
    assert privacy.erase_passengers(spark, bookings, quarantine, ["AB1"]) == 0
