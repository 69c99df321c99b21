"""Queries compared with SQL statements of their results, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from aerolens.plans import audits
from aerolens.sources import raw


def duck(folder: str, sql: str) -> set[tuple]:
    con = duckdb.connect()
    for t in ("airport_lines", "booking_lines", "run_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return {tuple(r) for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repeated_deliveries(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in audits.duplicate_delivery_report(raw.read_booking_lines(spark, folder)).collect()}
    assert got == duck(folder, audits.REPEATED_DELIVERIES_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_airport_field_counts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in audits.airport_field_count_audit(raw.read_airport_lines(spark, folder)).collect()}
    assert got == duck(folder, audits.AIRPORT_FIELD_COUNT_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_request_validation(spark, data_root, name):
    from aerolens.plans import requests

    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in requests.validate_run_requests(raw.read_run_requests(spark, folder)).collect()}
    assert got == duck(folder, requests.REQUEST_VALIDATION_SQL)


def test_request_validation_made_up_documents(spark, tmp_path):
    from aerolens.plans import requests
    from tests.test_requests import DOCS

    df = spark.createDataFrame(DOCS, "request_id bigint, params string")
    df.write.parquet(str(tmp_path / "run_requests.parquet"))
    for t in ("airport_lines", "booking_lines"):
        spark.createDataFrame([], "line string").write.parquet(str(tmp_path / f"{t}.parquet"))
    got = {tuple(r) for r in requests.validate_run_requests(df).collect()}
    assert got == duck(str(tmp_path), requests.REQUEST_VALIDATION_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ingest_reconciliation(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in audits.ingest_reconciliation(raw.read_booking_lines(spark, folder)).collect()}
    assert got == duck(folder, audits.INGEST_RECONCILIATION_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_group_size_histogram(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in audits.group_size_histogram(raw.read_booking_lines(spark, folder)).collect()}
    assert got == duck(folder, audits.GROUP_SIZE_HISTOGRAM_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bad_lines(spark, data_root, name):
    from aerolens.plans import ingest
    from aerolens.sources.bookings_json import classify_lines

    folder = os.path.join(data_root, name)
    got = {tuple(r) for r in ingest.quarantine_rows(classify_lines(raw.read_booking_lines(spark, folder))).collect()}
    assert got == duck(folder, audits.BAD_LINES_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_flat_rows(spark, data_root, name):
    from aerolens.plans import ingest
    from aerolens.sources.bookings_json import classify_lines

    folder = os.path.join(data_root, name)
    flat = ingest.flatten_good_lines(classify_lines(raw.read_booking_lines(spark, folder)), keep=("line_id",),
                                     positions=True)
    got = {tuple(r) for r in flat.collect()}
    assert got == duck(folder, audits.FLAT_ROWS_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_arrival_layout(spark, data_root, name):
    from aerolens import config
    from aerolens.plans import ingest

    folder = os.path.join(data_root, name)
    bookings = ingest.bookings_from_lines(raw.read_booking_lines(spark, folder), config.DEFAULT_RUN_TIME)
    got = {tuple(r) for r in audits.arrival_partition_layout(bookings).collect()}
    assert got == duck(folder, audits.ARRIVAL_LAYOUT_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hot_passengers_and_heavy_hitters(spark, data_root, name):
    from aerolens import config
    from aerolens.operators.sketches import heavy_hitters
    from aerolens.plans import ingest

    folder = os.path.join(data_root, name)
    bookings = ingest.bookings_from_lines(raw.read_booking_lines(spark, folder), config.DEFAULT_RUN_TIME).cache()
    hot = [tuple(r) for r in audits.hot_passenger_keys(bookings).collect()]
    expect = duck(folder, audits.HOT_PASSENGERS_SQL)
    assert {h[:3] for h in hot} == {e[:3] for e in expect}
    shares = {e[1]: e[3] for e in expect}
    assert all(abs(h[3] - shares[h[1]]) < 1e-12 for h in hot)
    hits = {tuple(r) for r in heavy_hitters(bookings.select("passenger_uci"), "passenger_uci", 0.001)
            .withColumnRenamed("__rows", "est_rows").collect()}
    assert hits == duck(folder, audits.HEAVY_HITTERS_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_booking_profile(spark, data_root, name):
    from aerolens import config
    from aerolens.plans import ingest

    folder = os.path.join(data_root, name)
    bookings = ingest.bookings_from_lines(raw.read_booking_lines(spark, folder), config.DEFAULT_RUN_TIME)
    got = {tuple(r) for r in audits.booking_field_null_profile(bookings).collect()}
    assert got == duck(folder, audits.BOOKING_PROFILE_SQL)
