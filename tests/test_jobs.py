"""Jobs over the smallest input folder, checked against brute-force computations and laws."""

from __future__ import annotations

import collections
import datetime as dt
import functools
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.plans import jobs
from aerolens.sources import raw
from tests import model


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return [tuple(r) for r in raw.read_booking_lines(spark, folder).collect()]


@pytest.fixture(scope="module")
def current(spark, folder):
    return [r.asDict() for r in jobs.run_booking_current_state(spark, folder).collect()]


def test_reconciliation_law_and_counts(spark, folder, lines):
    got = {r.file_name: r for r in jobs.run_ingest_reconciliation(spark, folder).collect()}
    expect = collections.defaultdict(lambda: collections.Counter())
    for _, file_name, _, _, line in lines:
        kind, ev = model.classify(line)
        c = expect[file_name]
        c["line"] += 1
        c[kind] += 1
        if kind == "good":
            c["flat"] += len(model.flat_rows(ev))
    assert set(got) == set(expect)
    for f, c in expect.items():
        r = got[f]
        assert (r.line_count, r.blank_count, r.bad_count, r.good_count, r.flat_row_count) == (
            c["line"], c["blank"], c["bad"], c["good"], c["flat"])
        assert r.line_count == r.blank_count + r.bad_count + r.good_count


def test_duplicate_delivery_brute_force(spark, folder, lines):
    seen, expect = set(), collections.defaultdict(lambda: [0, 0])
    for line_id, file_name, _, received, line in sorted(lines, key=lambda x: (x[3], x[0])):
        if model.is_blank(line):
            continue
        expect[file_name][0] += 1
        if line in seen:
            expect[file_name][1] += 1
        seen.add(line)
    got = {r.file_name: [r.line_count, r.repeat_count] for r in jobs.run_duplicate_delivery_report(spark, folder).collect()}
    assert got == dict(expect)


def test_group_size_histogram_brute_force(spark, folder, lines):
    expect = collections.Counter()
    for line in {l[4] for l in lines}:
        kind, ev = model.classify(line)
        if kind == "good":
            tr = ev["event"]["DataElement"]["travelrecord"] if isinstance(ev.get("event"), dict) else {}
            expect[(len(tr.get("passengersList") or []), len(tr.get("productsList") or []))] += 1
    got = {(r.passenger_count, r.product_count): r.event_count for r in jobs.run_group_size_histogram(spark, folder).collect()}
    assert got == dict(expect)


def test_flatten_law(spark, folder, lines):
    flat = jobs.run_flatten_bookings(spark, folder)
    per_line = {r.line_id: r["count"] for r in flat.groupBy("line_id").count().collect()}
    for line_id, _, _, _, line in lines:
        kind, ev = model.classify(line)
        n = len(model.flat_rows(ev)) if kind == "good" else 0
        assert per_line.get(line_id, 0) == n
    assert flat.select("line_id", "passenger_pos", "product_pos").distinct().count() == flat.count()


def test_quarantine_and_scan_agree(spark, folder, lines):
    bad = {r.line_id: r.raw_record for r in jobs.run_quarantine_bad_lines(spark, folder).collect()}
    scan = {r.line_id: r.is_corrupt for r in jobs.run_booking_json_scan(spark, folder).collect()}
    for line_id, _, _, _, line in lines:
        kind, _ = model.classify(line)
        assert (line_id in bad) == (kind == "bad")
        if kind == "bad":
            assert bad[line_id] == line
        assert (line_id in scan) == (kind != "blank")


def test_profiles_and_layout(spark, folder):
    bookings = jobs.run_ingest_bookings(spark, folder)
    total = bookings.count()
    layout = jobs.run_arrival_partition_layout(spark, folder).collect()
    assert sum(r.row_count for r in layout) == total
    prof = {r.column_name: r for r in jobs.run_booking_field_null_profile(spark, folder).collect()}
    rows = bookings.collect()
    for col in ["passenger_uci", "arrival_date", "passenger_age"]:
        vals = [r[col] for r in rows]
        assert prof[col].null_count == sum(v is None for v in vals)
        assert prof[col].distinct_count == len({v for v in vals if v is not None})
        assert prof[col].row_count == total


def test_hot_keys_and_heavy_hitters(spark, folder):
    rows = jobs.run_ingest_bookings(spark, folder).select("passenger_uci").collect()
    counts = collections.Counter(r[0] for r in rows if r[0] is not None)
    top = jobs.run_hot_passenger_keys(spark, folder).collect()
    expect = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.passenger_uci, r.row_count) for r in top] == expect
    assert [r.position for r in top] == list(range(1, len(top) + 1))
    assert abs(top[0].share - expect[0][1] / len(rows)) < 1e-12
    hits = {r.passenger_uci: r.est_rows for r in jobs.run_heavy_hitter_passengers_approx(spark, folder).collect()}
    assert hits == {k: v for k, v in counts.items() if v > 0.001 * len(rows)}


def test_approx_distinct_bounds(spark, folder):
    exact = {tuple(r)[:3]: r[3] for r in jobs.run_destination_passenger_counts(spark, folder).collect()}
    approx = {tuple(r)[:3]: r[3] for r in jobs.run_destination_passengers_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert approx[k] == n if n <= 100 else abs(approx[k] - n) <= 0.05 * n


def _network(current):
    edges = collections.Counter()
    for r in current:
        if r["booking_status"] == "CONFIRMED" and r["origin_airport"] and r["destination_airport"]:
            edges[(r["origin_airport"], r["destination_airport"])] += 1
    return edges


def test_components_union_find(spark, folder, current):
    edges = _network(current)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    expect = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.airport_code: (r.component_id, r.component_size)
           for r in jobs.run_airport_network_components(spark, folder).collect()}
    assert got == expect


def test_pagerank_fixed_point(spark, folder, current):
    edges = _network(current)
    got = {r.airport_code: r.rank for r in jobs.run_airport_flow_rank(spark, folder).collect()}
    nodes = sorted({n for e in edges for n in e})
    assert sorted(got) == nodes
    n = len(nodes)
    out = collections.Counter()
    for (o, _), w in edges.items():
        out[o] += w
    dangling = sum(got[v] for v in nodes if out[v] == 0)
    for v in nodes:
        inflow = sum(got[o] * w / out[o] for (o, d), w in edges.items() if d == v)
        assert abs(got[v] - (0.15 / n + 0.85 * (inflow + dangling / n))) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_reachable_countries_bfs(spark, folder, current):
    edges = _network(current)
    airports = jobs.run_ingest_airports(spark, folder).collect()
    dist = {a.IATA: 0 for a in airports if a.country == "Netherlands" and a.IATA}
    frontier = set(dist)
    for hop in range(1, 4):
        nxt = {d for (o, d) in edges if o in frontier and d not in dist}
        for d in nxt:
            dist[d] = hop
        frontier = nxt
    expect = {}
    for a in airports:
        if a.IATA in dist and a.country is not None:
            expect[a.country] = min(expect.get(a.country, 9), dist[a.IATA])
    got = {r.country: r.min_legs for r in jobs.run_reachable_countries_from_home(spark, folder).collect()}
    assert got == expect


def test_requests_checked(spark, folder):
    checked = {r.request_id: r for r in jobs.run_validate_run_requests(spark, folder).collect()}
    assert checked[101].is_valid and checked[101].operating_airline == "KL" and checked[101].top_n == 1
    for bad_id in (2626, 2727, 2828, 2929, 3030, 3131, 3232, 3636):
        assert not checked[bad_id].is_valid and checked[bad_id].error
        assert checked[bad_id].start_date is None
    assert checked[3333].is_valid and checked[3333].operating_airline == "kl"
    assert checked[808].top_n == 2
    a, b = checked[404], checked[3535]
    assert (a.start_date, a.end_date, a.top_n) == (b.start_date, b.end_date, b.top_n)


def test_requests_answer_matches_single_report(spark, folder):
    per_request = jobs.run_top_destinations_for_requests(spark, folder)
    r101 = {tuple(r)[1:5] for r in per_request.where(F.col("request_id") == 101).collect()}
    single = {tuple(r) for r in jobs.run_top_destinations(spark, folder).collect()}
    assert r101 == single


def test_report_family_consistent(spark, folder):
    counts = {tuple(r)[:3]: r[3] for r in jobs.run_destination_passenger_counts(spark, folder).collect()}
    top_k = jobs.run_top_k_destinations(spark, folder).collect()
    top1 = {tuple(r) for r in jobs.run_top_destinations(spark, folder).collect()}
    assert {tuple(r)[:4] for r in top_k if r.dest_rank == 1} == top1
    for r in top_k:
        assert counts[(r.destination_country, r.season, r.day_of_week)] == r.no_of_passengers
    roll = jobs.run_top_destinations_rollup(spark, folder).collect()
    lvl = {r.level for r in roll}
    assert lvl == {"country_season_weekday", "country_season", "country", "all"}
    assert {(r.destination_country, r.season, r.day_of_week): r.no_of_passengers
            for r in roll if r.level == "country_season_weekday"} == counts
    homes = jobs.run_top_destinations_all_home_countries(spark, folder)
    assert {tuple(r)[1:] for r in homes.where(F.col("home_country") == "Netherlands").collect()} == top1


def test_sql_report_equals_dataframe_report(spark, folder):
    assert {tuple(r) for r in jobs.run_sql_report_over_views(spark, folder).collect()} == \
        {tuple(r) for r in jobs.run_top_destinations(spark, folder).collect()}


def test_field_count_audit_brute_force(spark, folder):
    rows = raw.read_airport_lines(spark, folder).collect()

    def count(line):
        line = line[:-1] if line.endswith("\r") else line
        n, inq = 1, False
        for ch in line:
            if ch == '"':
                inq = not inq
            elif ch == "," and not inq:
                n += 1
        return n

    expect = {r.line_no: count(r.line) for r in rows if r.line.rstrip("\r") != "" and count(r.line) != 14}
    got = {r.line_no: r.field_count for r in jobs.run_airport_field_count_audit(spark, folder).collect()}
    assert got == expect


def test_zone_audit(spark, folder):
    audit = {(r.airport_id, r.problem) for r in jobs.run_airport_zone_audit(spark, folder).collect()}
    airports = jobs.run_ingest_airports(spark, folder).collect()
    expect = {(a.airport_id, "missing" if a.timezone_tz is None else "invalid") for a in airports
              if a.timezone_tz is None or a.timezone_tz not in model.VALID_ZONES}
    assert audit == expect


def test_digest_is_sha256(spark):
    df = spark.createDataFrame([("abc",)], "s string")
    assert df.select(F.sha2("s", 256)).first()[0] == hashlib.sha256(b"abc").hexdigest()


def test_forecast_backtest(spark, folder):
    fc = jobs.run_arrival_volume_forecast(spark, folder)
    assert fc.where(F.col("forecast_passengers") < 0).count() == 0
    assert fc.select("destination_country", "forecast_date").distinct().count() == fc.count()
    assert np.isfinite([r.forecast_passengers for r in fc.collect()]).all()


def test_lead_time_median_brute_force(spark, folder):
    from aerolens.plans import demand
    t = jobs.curated_tables(spark, folder)
    legs = demand.lead_time_legs(t.bookings(spark), t.airports(spark)).select(
        "destination_country", "lead_days").collect()
    groups = collections.defaultdict(list)
    for r in legs:
        groups[r.destination_country].append(r.lead_days)
    expect = {c: (len(v), sorted(v)[(len(v) + 1) // 2 - 1]) for c, v in groups.items()}
    got = {r.destination_country: (r.identity_count, r.median_lead_days)
           for r in jobs.run_lead_time_by_country(spark, folder).collect()}
    assert got == expect


def test_kth_smallest_with_ties_and_null_groups(spark):
    import random

    from aerolens.operators.quantiles import kth_smallest_by_group
    rnd = random.Random(5)
    rows = [("a", float(rnd.randint(0, 3))) for _ in range(5000)] + [(None, float(i % 7)) for i in range(301)] \
        + [("b", float(x)) for x in range(1, 2)] + [("c", None), ("c", 2.0), ("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for frac in (0.5, 0.9, 0.01, 1.0):
        got = {r.g: (r.n, r.kth) for r in kth_smallest_by_group(df, ["g"], "v", frac, accuracy=50).collect()}
        groups = collections.defaultdict(list)
        for g, v in rows:
            if v is not None:
                groups[g].append(v)
        import math
        expect = {g: (len(v), sorted(v)[max(1, math.ceil(frac * len(v))) - 1]) for g, v in groups.items()}
        assert got == expect


def test_requests_answer_each_request_alone(spark, folder):
    from aerolens.plans import destinations as dest
    t = jobs.curated_tables(spark, folder)
    combined = {tuple(r) for r in jobs.run_top_destinations_for_requests(spark, folder).collect()}
    expect = set()
    for r in jobs.run_validate_run_requests(spark, folder).where("is_valid").collect():
        p = dest.ReportParams(r.start_date, r.end_date, r.operating_airline, "CONFIRMED", r.home_country)
        counts = dest.destination_passenger_counts(dest.booking_legs_enriched(t.bookings(spark), t.airports(spark), p))
        expect |= {(r.request_id, *tuple(x)) for x in dest.top_k_destinations(counts, r.top_n).collect()}
    assert combined == expect


def test_status_history_brute_force(spark, folder):
    rows = jobs.run_ingest_bookings(spark, folder).collect()
    groups = collections.defaultdict(set)
    for r in rows:
        t = model.instant(r.event_timestamp)
        if t is not None:
            groups[(r.passenger_uci, r.operating_airline, r.origin_airport, r.destination_airport,
                    r.departure_datetime)].add((t, r.booking_status))
    expect = set()
    for k, evs in groups.items():
        ordered = sorted(evs, key=functools.cmp_to_key(_history_cmp))
        periods = []
        for t, s in ordered:
            if not periods or periods[-1][1] != s:
                periods.append([t, s])
        for i, (t, s) in enumerate(periods):
            nxt = periods[i + 1][0] if i + 1 < len(periods) else None
            expect.add(k + (i + 1, s, t.timestamp(), nxt.timestamp() if nxt else None, nxt is None))
    got = {tuple(r)[:7] + (r.valid_from.timestamp(), r.valid_to.timestamp() if r.valid_to else None, r.is_current)
           for r in jobs.run_booking_status_history(spark, folder).collect()}
    assert got == expect


def _history_cmp(a, b):
    """Time ascending; among equal times status descending with NULL first."""
    if a[0] != b[0]:
        return -1 if a[0] < b[0] else 1
    if a[1] == b[1]:
        return 0
    if a[1] is None or b[1] is None:
        return -1 if a[1] is None else 1
    return -1 if a[1] > b[1] else 1


def test_journeys_brute_force(spark, folder, current):
    legs = collections.defaultdict(list)
    for r in current:
        dep, arr = model.instant(r["departure_datetime"]), model.instant(r["arrival_datetime"])
        if r["booking_status"] == "CONFIRMED" and r["passenger_uci"] is not None and dep and arr:
            legs[r["passenger_uci"]].append((dep, arr, r["destination_airport"] or "\uffff",
                                             r["operating_airline"] or "\uffff", r["origin_airport"] or "\uffff", r))
    expect = set()
    for uci, ls in legs.items():
        ls.sort(key=lambda x: x[:5])
        journeys = []
        for leg in ls:
            r = leg[5]
            prev = journeys[-1][-1] if journeys else None
            if prev is not None and r["origin_airport"] == prev[5]["destination_airport"] \
                    and dt.timedelta(0) <= leg[0] - prev[1] <= dt.timedelta(hours=24):
                journeys[-1].append(leg)
            else:
                journeys.append([leg])
        for i, j in enumerate(journeys):
            expect.add((uci, i + 1, j[0][5]["origin_airport"], j[-1][5]["destination_airport"], len(j),
                        j[0][5]["departure_datetime"], j[-1][5]["arrival_datetime"]))
    got = {tuple(r) for r in jobs.run_passenger_journeys(spark, folder).collect()}
    assert got == expect
