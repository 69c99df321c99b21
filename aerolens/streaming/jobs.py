"""The streaming jobs.

* :func:`event_volume_by_hour` -- distinct events per event-time hour; every
  event counts, however late; redeliveries count once.
* :func:`late_event_drop` -- hourly event counts with an event-time watermark;
  events arriving after the watermark has passed their hour are dropped.
* :func:`ingest_bookings_incremental` -- the booking ingest applied file by file.
* :func:`booking_state_upsert` -- a current-state table merged batch by batch.
* :func:`top_destinations_stream` -- the destination report republished after
  every batch.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.joins import origin_country_semi_join
from aerolens.plans import destinations as dest
from aerolens.plans import ingest
from aerolens.schemas import BOOKING_VALUE_COLUMNS
from aerolens.sources import curated
from aerolens.sources.bookings_json import BAD, GOOD, classify_lines
from aerolens.streaming.feed import event_time, run_to_end, utc_hour
from aerolens.streaming.state import merge_state, read_state


def _read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist yet; every other error is raised."""
    try:
        df = read()
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# --------------------------------------------------------------------------- event counts


def hourly_events(lines: DataFrame) -> DataFrame:
    """Good lines with an event id and a readable event time: (eventId, event_time, hour_start)."""
    good = classify_lines(lines).where(F.col("line_kind") == GOOD)
    ev = F.col("event")
    return (good.select(ev["eventId"].alias("eventId"), event_time(ev).alias("event_time"))
            .where(F.col("eventId").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("hour_start", utc_hour(F.col("event_time"))))


def event_volume_by_hour(lines: DataFrame, output_path: str, checkpoint: str) -> None:
    """Maintain distinct event ids per UTC event hour at ``output_path``.

    Deduplication is keyed by (eventId, hour) with no watermark, so a
    redelivery weeks later still meets its first copy in the state store and
    no event is dropped for lateness.  The complete hourly table is rewritten
    after every batch, so a replayed batch rewrites the same table.
    """
    counts = (hourly_events(lines).dropDuplicates(["eventId", "hour_start"])
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("event_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def late_event_drop(lines: DataFrame, output_path: str, checkpoint: str, lateness: str = "6 hours") -> None:
    """Append final hourly event counts once the watermark passes each hour; later events are dropped.

    Each batch's finished hours go to their own folder, replaced if the batch is
    replayed, so every hour is published exactly once.
    """
    counts = (hourly_events(lines).withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("event_count"))
              .select(F.col("w.start").alias("hour_start"), "event_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_path, f"batch={batch_id:08d}"))

    q = (counts.writeStream.outputMode("append").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


# --------------------------------------------------------------------------- incremental ingest


def _touched_dates_filter(new_rows: DataFrame, column: str = "arrival_date"):
    """A predicate on ``column`` matching the dates present in ``new_rows`` (NULL included).

    The dates of one batch are bounded by the calendar (a few thousand at
    most), so they are gathered as literals and the read prunes partitions.
    """
    dates = [r[0] for r in new_rows.select(column).distinct().collect()]
    known = [d for d in dates if d is not None]
    cond = F.col(column).isin(*known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond, bool(dates)


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    cond = None
    for c in columns:
        x = left[c].eqNullSafe(right[c])
        cond = x if cond is None else cond & x
    return cond


def apply_feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, bookings_path: str,
                     quarantine_path: str, run_time: dt.datetime) -> None:
    """Apply one batch of feed lines to the curated bookings and the quarantine, idempotently.

    The lines are parsed once, into a table in the session's work folder.
    Bad lines go to the batch's own quarantine folder (replaced on replay).
    Curated rows are deduplicated within the batch and against the existing
    rows of the partitions they touch, then appended; a replayed batch finds
    its rows already present and appends nothing.
    """
    parsed = ingest.store_parsed(ingest.parse_feed(batch, keep=("line_id",)))
    bad = parsed.where(F.col("line_kind") == BAD).select("raw_record", "line_id")
    bad.write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id:08d}"))
    cond, any_rows = _touched_dates_filter(ingest.arrival_dates(parsed))
    if not any_rows:
        return
    new = ingest.curate_bookings(ingest.rows_of_flights(ingest.flights_of(parsed, repeats=True)), run_time)
    existing = _read_if_there(lambda: curated.read_curated_bookings(spark, bookings_path))
    if existing is not None:
        existing = existing.where(cond).select(*BOOKING_VALUE_COLUMNS)
        new = new.join(existing, _null_safe_match(new, existing, BOOKING_VALUE_COLUMNS), "left_anti")
    # Dealt out by date, so that each date gets few files.
    (new.repartitionByRange("arrival_date", F.xxhash64(*BOOKING_VALUE_COLUMNS))
     .write.mode("append").partitionBy("arrival_date").parquet(bookings_path))


def ingest_bookings_incremental(spark: SparkSession, lines: DataFrame, bookings_path: str, quarantine_path: str,
                                checkpoint: str) -> None:
    """Apply landing files to the curated bookings as they arrive; restart-safe through ``checkpoint``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(spark, batch, batch_id, bookings_path, quarantine_path,
                         dt.datetime.now(dt.timezone.utc))

    q = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(q)


def read_incremental_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("line_id", "raw_record")


# --------------------------------------------------------------------------- current-state upsert


def _rows_to_merge(batch: DataFrame) -> DataFrame:
    """The flat rows of a batch, which is parsed once, into a table in the session's work folder.

    Rows may repeat, as a merge keeps one for each identity anyway.
    """
    parsed = ingest.store_parsed(ingest.parse_feed(batch))
    return ingest.rows_of_flights(ingest.flights_of(parsed, repeats=True))


def booking_state_upsert(spark: SparkSession, lines: DataFrame, state_path: str, checkpoint: str) -> None:
    """Keep the current-state table up to date as landing files arrive."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_state(spark, state_path, _rows_to_merge(batch))

    q = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(q)


# --------------------------------------------------------------------------- live report


def top_destinations_stream(spark: SparkSession, lines: DataFrame, airports: DataFrame, report_path: str,
                            state_path: str, checkpoint: str,
                            params: dest.ReportParams = dest.ReportParams()) -> None:
    """Republish the destination report after every batch of landing files.

    Only rows the report can use are kept in state: arrivals in range, on the
    carrier, from home-country airports -- all fixed per identity or per row,
    so filtering before the merge cannot change which row is current.  After
    each merge the report is recomputed from that state table (status filter,
    destination join, counts, ranking) and the published CSV is replaced.
    """
    p = params.validated()

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _rows_to_merge(batch)
        rows = rows.where(F.col("arrival_date").between(F.lit(p.start_date), F.lit(p.end_date))
                          & (F.col("operating_airline") == F.lit(p.carrier)))
        rows = origin_country_semi_join(rows, airports, p.home_country)
        merge_state(spark, state_path, rows)
        legs = dest.enrich_legs(read_state(spark, state_path).where(F.col("booking_status") == F.lit(p.status)), airports)
        report = dest.top_destinations_from_counts(dest.destination_passenger_counts(legs))
        curated.write_report_csv(report, report_path)

    q = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(q)
