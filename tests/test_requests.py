"""Run-request validation on made-up parameter documents."""

from __future__ import annotations

import datetime as dt

from aerolens.plans.requests import validate_run_requests

DOCS = [
    (1, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01"}'),
    (2, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01", "top_n": 3,'
        ' "operating_airline": "AF", "home_country": "France", "extra": [1]}'),
    (3, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01", "top_n": 1.0}'),
    (4, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01", "top_n": "2"}'),
    (5, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01", "top_n": 0}'),
    (6, '{"source_bookings_data_path": "", "start_date": "2019-01-01", "end_date": "2019-02-01"}'),
    (7, '{"source_bookings_data_path": "p/", "start_date": "2019-1-01", "end_date": "2019-02-01"}'),
    (8, '{"source_bookings_data_path": "p/", "start_date": 20190101, "end_date": "2019-02-01"}'),
    (9, '[{"source_bookings_data_path": "p/"}]'),
    (10, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01", "top_n": null}'),
    (11, '{"source_bookings_data_path": "p/", "start_date": "2019-02-02", "end_date": "2019-02-01"}'),
    (13, '{"source_bookings_data_path": "p/", "start_date": "2019-01-01", "end_date": "2019-02-01", "top_n": 1.0,'
         ' "extra": {"top_n": 4}}'),
    (12, '{"source_bookings_data_path": "p/", "start_date": "2020-02-29", "end_date": "2021-02-29"}'),
]


def test_validation(spark):
    df = spark.createDataFrame(DOCS, "request_id bigint, params string")
    got = {r.request_id: r for r in validate_run_requests(df).collect()}
    assert got[1].is_valid and (got[1].operating_airline, got[1].home_country, got[1].top_n) == ("KL", "Netherlands", 1)
    assert got[1].start_date == dt.date(2019, 1, 1) and got[1].error is None
    assert got[2].is_valid and (got[2].operating_airline, got[2].home_country, got[2].top_n) == ("AF", "France", 3)
    for bad in (3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13):
        r = got[bad]
        assert not r.is_valid and r.error
        assert (r.start_date, r.end_date, r.operating_airline, r.home_country, r.top_n) == (None,) * 5
