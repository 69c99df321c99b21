"""Replaying a batch changes nothing: the per-batch writes of the streaming jobs are idempotent."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolens import config
from aerolens.plans import ingest
from aerolens.plans.state import booking_current_state
from aerolens.schemas import BOOKING_LINES_SCHEMA
from aerolens.sources import curated, raw
from aerolens.streaming import jobs as stream
from aerolens.streaming.feed import read_landing_stream
from aerolens.streaming.state import merge_state, read_state


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_batch_replay(spark, data_root, tmp_path):
    lines = raw.read_booking_lines(spark, os.path.join(data_root, "sf0.001"))
    bookings, quarantine = str(tmp_path / "b"), str(tmp_path / "q")
    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    stream.apply_feed_batch(spark, lines, 0, bookings, quarantine, t)
    first = rows(curated.read_curated_bookings(spark, bookings))
    stream.apply_feed_batch(spark, lines, 0, bookings, quarantine, t)
    assert rows(curated.read_curated_bookings(spark, bookings)) == first
    expected = ingest.bookings_from_lines(lines, t)
    assert first == rows(expected)
    q = stream.read_incremental_quarantine(spark, quarantine)
    assert q.count() == q.select("line_id").distinct().count()


def test_state_merge_replay(spark, data_root, tmp_path):
    lines = raw.read_booking_lines(spark, os.path.join(data_root, "sf0.001"))
    rows_df = ingest.bookings_from_lines(lines, config.DEFAULT_RUN_TIME)
    state = str(tmp_path / "s")
    halves = rows_df.randomSplit([0.5, 0.5], seed=3)
    for part in (halves[1], halves[0], halves[1]):
        merge_state(spark, state, part)
    assert rows(read_state(spark, state)) == rows(booking_current_state(rows_df))


def test_a_merge_that_stops_leaves_the_state_as_it_was(spark, data_root, tmp_path):
    lines = raw.read_booking_lines(spark, os.path.join(data_root, "sf0.001"))
    rows_df = ingest.bookings_from_lines(lines, config.DEFAULT_RUN_TIME)
    state = str(tmp_path / "s")
    assert read_state(spark, state).isEmpty()
    # Made up for the test: departures without a month are kept as well.
    odd = rows_df.limit(2).withColumn("departure_datetime", F.lit(None).cast("string"))
    merge_state(spark, state, odd)
    merge_state(spark, state, rows_df.where("event_timestamp is not null").limit(500))
    before = rows(read_state(spark, state))
    failing = F.when(F.col("booking_status").isNotNull(), F.raise_error(F.lit("stopped"))).cast("string")
    with pytest.raises(PySparkException):
        merge_state(spark, state, rows_df.withColumn("booking_status", failing))
    assert rows(read_state(spark, state)) == before
    merge_state(spark, state, rows_df)
    assert rows(read_state(spark, state)) == rows(booking_current_state(rows_df.unionByName(odd)))


def test_each_batch_of_the_feed_is_read_once(spark, data_root, tmp_path):
    landing = str(tmp_path / "landing")
    raw.read_booking_lines(spark, os.path.join(data_root, "sf0.001")).coalesce(1).write.parquet(landing)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = read_landing_stream(spark, landing).mapInArrow(counted, BOOKING_LINES_SCHEMA)
    stream.booking_state_upsert(spark, lines, str(tmp_path / "state"), str(tmp_path / "merges"))
    once = spark.read.parquet(landing).count()
    assert read.value == once
    stream.ingest_bookings_incremental(spark, lines, str(tmp_path / "bookings"), str(tmp_path / "bad"), str(tmp_path / "loads"))
    assert read.value == 2 * once
