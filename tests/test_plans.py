"""Physical-plan properties: partition pruning, broadcast joins, no Python in the hot path."""

from __future__ import annotations

import os

from aerolens import config
from aerolens.plans import destinations as dest
from aerolens.plans import ingest, jobs
from aerolens.sources import curated, raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path)
    ingest.ingest_airports(raw.read_airport_lines(spark, folder), out + "/airports", config.DEFAULT_RUN_TIME)
    ingest.ingest_bookings(raw.read_booking_lines(spark, folder), out + "/bookings", out + "/q", config.DEFAULT_RUN_TIME)
    bookings = curated.read_curated_bookings(spark, out + "/bookings", "2018-01-01", "2018-03-31")
    airports = curated.read_curated_airports(spark, out + "/airports")
    report = dest.top_destinations(bookings, airports, dest.ReportParams("2018-01-01", "2018-03-31"))
    text = plan_text(report)
    assert "PartitionFilters: [isnotnull(arrival_date" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # Only the projected columns are read from the booking files.
    assert "passenger_age" not in text.split("ReadSchema")[1].split("\n")[0]
    rows = bookings.collect()
    assert rows and all(r.arrival_date.isoformat() < "2018-04-01" for r in rows)


def test_load_plan_has_no_python(spark, data_root):
    lines = raw.read_booking_lines(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(ingest.bookings_from_lines(lines, config.DEFAULT_RUN_TIME))
    assert "Python" not in text
    assert "JsonToStructs" in text or "from_json" in text


def test_json_kinds_look_each_value_up_once(spark, data_root):
    text = plan_text(jobs.run_json_type_drift(spark, os.path.join(data_root, "sf0.001")))
    physical = text.split("== Physical Plan ==")[-1]
    assert physical.count("$.event.DataElement.travelrecord") == 1
    assert physical.count("$.uci") == physical.count("$.arrivalDate") == 1
