"""The load moves whole events, and each curated table is loaded only for the jobs that read it."""

from __future__ import annotations

import datetime as dt
import json
import os

from aerolens import config
from aerolens.plans import ingest, jobs, partitions
from aerolens.sources import curated
from aerolens.sources.bookings_json import classify_lines

RUN_TIME = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def made_up_line(time, passengers, products) -> str:
    record = {"passengersList": passengers, "productsList": products}
    return json.dumps({"timestamp": time, "event": {"DataElement": {"travelrecord": record}}})


def made_up_feed(spark):
    """Made-up events with repeated lines, passengers and flights, nulls, empty lists and unreadable dates."""
    def leg(status, arrival):
        return {"bookingStatus": status, "flight": {"operatingAirline": "KL", "originAirport": "AMS", "arrivalDate": arrival}}

    a, b = {"uci": "A", "age": 30, "passengerType": "ADT"}, {"uci": "B"}
    legs = [leg("CONFIRMED", "2019-05-01T10:00:00Z"), leg("CONFIRMED", "2019-05-02T10:00:00Z")]
    lines = [made_up_line("t1", [a, b, a], legs), made_up_line("t1", [a, b, a], legs), made_up_line("t1", [b], legs[:1] * 2),
             made_up_line(None, [a, None], [None, leg(None, "soon"), {"bookingStatus": "X"}]), made_up_line(None, [a], [None]),
             made_up_line("t2", [], legs), made_up_line("t2", None, legs), made_up_line("t2", [a], []), "", " ", "{broken"]
    lines += [made_up_line(f"t{i}", [a, b], legs[:1]) for i in range(3, 60)]
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rows_by_date_equal_flat_rows(spark, scratch):
    lines = made_up_feed(spark)
    flat = ingest.flatten_good_lines(classify_lines(lines)).distinct().count()
    expected = ingest.bookings_from_lines(lines, RUN_TIME)
    load = ingest.ingest_bookings(lines, scratch + "/bookings", scratch + "/quarantine", RUN_TIME)
    assert rows(curated.read_curated_bookings(spark, scratch + "/bookings")) == rows(expected)
    assert (load.curated_rows, load.quarantined_lines, load.blank_lines, load.good_lines) == (flat, 1, 2, 65)
    assert [r[0] for r in curated.read_quarantine(spark, scratch + "/quarantine").collect()] == ["{broken"]


def test_passengers_are_listed_until_the_last_shuffle(spark, capsys):
    ingest.bookings_by_date(ingest.parse_feed(made_up_feed(spark)), RUN_TIME, 4).explain()
    above, _, below = capsys.readouterr().out.partition("Exchange rangepartitioning(arrival_date")
    assert "explode(passengers" in above and "Exchange" not in above
    assert "explode(passengers" not in below and below.count("Exchange") == 1


def test_airport_jobs_need_no_bookings(spark, scratch):
    # A made-up airport; the folder has no booking lines.
    line = '1,"Nowhere","Town","Land","XXA","XXXA",1.0,2.0,3,0,"E","Nowhere/Town","airport","made up"'
    spark.createDataFrame([(1, line)], "line_no long, line string").write.parquet(os.path.join(scratch, "airport_lines.parquet"))
    assert [tuple(r) for r in jobs.run_airport_zone_audit(spark, scratch).collect()] == [
        (1, "XXA", "Land", "Nowhere/Town", "invalid")]
    assert {r["row_count"] for r in jobs.run_airport_column_profile(spark, scratch).collect()} == {1}
    assert jobs.run_ingest_airports(spark, scratch).first()["execution_datetime"].timestamp() == config.DEFAULT_RUN_TIME.timestamp()


def test_large_snapshots_are_written_by_many_tasks(spark, scratch):
    assert curated.write_snapshot(spark.range(0, 1000, 1, 4), scratch + "/table") == 1000
    assert len(spark.read.parquet(scratch + "/table").inputFiles()) == 4


def test_rewrite_reads_new_lines_from_a_table_and_not_from_the_cache(spark, scratch, monkeypatch):
    lines = made_up_feed(spark)
    expected = rows(ingest.bookings_from_lines(lines, RUN_TIME))
    ingest.ingest_bookings(lines.where("line_id < 4"), scratch + "/bookings", scratch + "/quarantine", RUN_TIME)

    def refuse(*_):
        raise AssertionError("whole lines must not be cached")

    monkeypatch.setattr(type(lines), "persist", refuse)
    written = partitions.rewrite_arrival_partitions(
        spark, lines.where("line_id > 1"), scratch + "/bookings", scratch + "/quarantine", RUN_TIME)
    assert rows(curated.read_curated_bookings(spark, scratch + "/bookings")) == expected
    assert written == len(expected) - 2  # the later lines have no flight on the second of May
    assert [r[0] for r in curated.read_quarantine(spark, scratch + "/quarantine").collect()] == ["{broken"]
