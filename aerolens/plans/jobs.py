"""Runnable jobs over an input folder, one per report or load.

Each ``run_*`` function takes a Spark session and the folder holding the raw
tables (``airport_lines``, ``booking_lines``, ``run_requests``), runs with the
default parameters and returns its result as a DataFrame.  Outputs are written
under the session's shared work folder (see :mod:`aerolens.workspace`).

Reports read the curated tables, as they would in production: the first job of
a session that needs a table runs its ingest into a fresh folder, and later jobs
of the same session over the same input read that table back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import threading

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens import config
from aerolens.operators.ranking import order_report
from aerolens.operators.sketches import heavy_hitters, hybrid_distinct_count
from aerolens.plans import (
    audits, demand, feedschema, ingest, models, network, partitions, pipeline, privacy, publishing, records, recovery,
    requests, sqlreport, state)
from aerolens.plans import destinations as dest
from aerolens.plans.destinations import ReportParams
from aerolens.plans.state import booking_current_state
from aerolens.sources import curated, raw
from aerolens.sources.airports_csv import scan_airport_lines
from aerolens.sources.bookings_json import classify_lines, scan_booking_lines
from aerolens.sources.versions import current_version, publish
from aerolens.workspace import new_run_dir

# Receipt time separating the existing load from newly landed files.
DEFAULT_CUT_OFF = dt.datetime(2019, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Moment at which the as-of jobs reconstruct the past when not told otherwise.
DEFAULT_AS_OF = dt.datetime(2019, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# End of the first of the rehearsed loads, and the moment of the last export of changes.
DEFAULT_FIRST_LOAD = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_LAST_EXPORT = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

BROKEN_OFF = "load broken off"


@dataclasses.dataclass(frozen=True)
class CuratedTables:
    """Paths of one load's curated outputs and the counts it reported."""

    airports_path: str
    bookings_path: str
    quarantine_path: str
    airport_rows: int
    booking_load: ingest.BookingLoad

    def airports(self, spark: SparkSession) -> DataFrame:
        return _relation(spark, self.airports_path, curated.read_curated_airports)

    def bookings(self, spark: SparkSession, start_date=None, end_date=None) -> DataFrame:
        """The curated bookings, pruned to an arrival-date range when one is given.

        The table is written once per load, so its relation (and the listing of
        its date folders) is built once per session and shared by every job.
        """
        base = _relation(spark, self.bookings_path, curated.read_curated_bookings)
        if start_date is None and end_date is None:
            return base
        start, end = curated.validate_date_range(start_date, end_date)
        return base.where(F.col("arrival_date").between(F.lit(start), F.lit(end)))


_relations: dict[tuple, DataFrame] = {}


def _relation(spark: SparkSession, path: str, read) -> DataFrame:
    key = (spark.sparkContext.applicationId, path)
    with _lock:
        if key not in _relations:
            _relations[key] = read(spark, path)
        return _relations[key]


_loads: dict[tuple, tuple] = {}
_lock = threading.Lock()


def load_curated(spark: SparkSession, input_dir: str, run_time: dt.datetime = config.DEFAULT_RUN_TIME,
                 out_dir: str | None = None) -> CuratedTables:
    """Run both ingests from ``input_dir`` into ``out_dir`` (a fresh work folder by default)."""
    out = out_dir or new_run_dir(spark, "load")
    airports_path = os.path.join(out, "airports")
    bookings_path = os.path.join(out, "bookings")
    quarantine_path = os.path.join(out, "quarantine")
    n_airports = ingest.ingest_airports(raw.read_airport_lines(spark, input_dir), airports_path, run_time)
    load = ingest.ingest_bookings(raw.read_booking_lines(spark, input_dir), bookings_path, quarantine_path, run_time)
    return CuratedTables(airports_path, bookings_path, quarantine_path, n_airports, load)


def _load_once(spark: SparkSession, input_dir: str, name: str, run_time: dt.datetime, load):
    """What ``load`` returned for a raw table in this session; it runs on first use and when files have landed."""
    files = sorted(spark.read.parquet(raw.table_path(input_dir, name)).inputFiles())
    key = (spark.sparkContext.applicationId, name, tuple(files), run_time)
    with _lock:
        if key not in _loads:
            _loads[key] = load()
        return _loads[key]


def _airport_load(spark: SparkSession, input_dir: str, run_time: dt.datetime) -> tuple[str, int]:
    def load() -> tuple[str, int]:
        path = os.path.join(new_run_dir(spark, "load"), "airports")
        return path, ingest.ingest_airports(raw.read_airport_lines(spark, input_dir), path, run_time)

    return _load_once(spark, input_dir, "airport_lines", run_time, load)


def curated_airports(spark: SparkSession, input_dir: str, run_time: dt.datetime = config.DEFAULT_RUN_TIME) -> DataFrame:
    """The curated airports of ``input_dir``, for jobs that need no bookings."""
    return _relation(spark, _airport_load(spark, input_dir, run_time)[0], curated.read_curated_airports)


def curated_tables(spark: SparkSession, input_dir: str, run_time: dt.datetime = config.DEFAULT_RUN_TIME) -> CuratedTables:
    """The curated tables of ``input_dir`` for this session, each loaded on first use and when files have landed."""
    def load() -> tuple[str, str, ingest.BookingLoad]:
        out = new_run_dir(spark, "load")
        paths = os.path.join(out, "bookings"), os.path.join(out, "quarantine")
        return *paths, ingest.ingest_bookings(raw.read_booking_lines(spark, input_dir), *paths, run_time)

    airports_path, n_airports = _airport_load(spark, input_dir, run_time)
    bookings_path, quarantine_path, booking_load = _load_once(spark, input_dir, "booking_lines", run_time, load)
    return CuratedTables(airports_path, bookings_path, quarantine_path, n_airports, booking_load)


# --------------------------------------------------------------------------- loads

def run_ingest_airports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated airport snapshot (written, then read back)."""
    return curated_airports(spark, input_dir)


def run_ingest_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated bookings, partitioned by arrival date (written, then read back)."""
    return curated_tables(spark, input_dir).bookings(spark)


def run_top_destinations(spark: SparkSession, input_dir: str, params: ReportParams = ReportParams()) -> DataFrame:
    """The destination report, written as CSV and read back in report order."""
    params = params.validated()
    t = curated_tables(spark, input_dir)
    report = dest.top_destinations(t.bookings(spark, params.start_date, params.end_date), t.airports(spark), params)
    path = os.path.join(new_run_dir(spark, "top_destinations"), "report")
    curated.write_report_csv(report, path)
    return order_report(curated.read_report(spark, path))


def _legs(spark: SparkSession, input_dir: str, params: ReportParams = ReportParams()) -> DataFrame:
    params = params.validated()
    t = curated_tables(spark, input_dir)
    return dest.booking_legs_enriched(t.bookings(spark, params.start_date, params.end_date), t.airports(spark), params)


def _current(spark: SparkSession, input_dir: str) -> DataFrame:
    return booking_current_state(curated_tables(spark, input_dir).bookings(spark))


# --------------------------------------------------------------------------- scans and loads

def run_airport_csv_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_airport_lines(raw.read_airport_lines(spark, input_dir))


def run_booking_json_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    return scan_booking_lines(raw.read_booking_lines(spark, input_dir))


def run_quarantine_bad_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bad feed lines with their location; the raw lines are also written as the quarantine."""
    bad = ingest.quarantine_rows(classify_lines(raw.read_booking_lines(spark, input_dir)))
    path = os.path.join(new_run_dir(spark, "quarantine"), "quarantine")
    curated.write_quarantine(bad, path)
    return bad


def run_flatten_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    classified = classify_lines(raw.read_booking_lines(spark, input_dir))
    return ingest.flatten_good_lines(classified, keep=("line_id",), positions=True)


def run_bookings_in_range(spark: SparkSession, input_dir: str, start_date=config.DEFAULT_START_DATE,
                          end_date=config.DEFAULT_END_DATE) -> DataFrame:
    return curated_tables(spark, input_dir).bookings(spark, start_date, end_date).drop("execution_datetime")


def run_arrival_partition_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.arrival_partition_layout(curated_tables(spark, input_dir).bookings(spark))


def run_load_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts of the load, as observed while it wrote its outputs."""
    t = curated_tables(spark, input_dir)
    rows = [("curated_airports", t.airport_rows), ("curated_bookings", t.booking_load.curated_rows),
            ("quarantined_lines", t.booking_load.quarantined_lines), ("blank_lines", t.booking_load.blank_lines)]
    return spark.createDataFrame(rows, "metric string, value bigint")


def run_raw_to_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw lines to curated tables, quarantine and report CSV in one job; returns the report."""
    out = new_run_dir(spark, "raw_to_report")
    result = pipeline.raw_to_report(spark, raw.read_airport_lines(spark, input_dir),
                                    raw.read_booking_lines(spark, input_dir), out)
    return result.report(spark)


def run_rewrite_arrival_partitions(spark: SparkSession, input_dir: str,
                                   cut_off: dt.datetime = DEFAULT_CUT_OFF) -> DataFrame:
    """Load the lines received before ``cut_off``, then apply the rest by rewriting touched partitions."""
    out = new_run_dir(spark, "rewrite_partitions")
    return partitions.load_then_rewrite(spark, raw.read_booking_lines(spark, input_dir),
                                        os.path.join(out, "bookings"), os.path.join(out, "quarantine"),
                                        cut_off, config.DEFAULT_RUN_TIME)


def run_publish_load_versions(spark: SparkSession, input_dir: str, cut_off: dt.datetime = DEFAULT_FIRST_LOAD) -> DataFrame:
    """Rehearse loads that replace each other: what readers find after each of four runs.

    The first load takes the lines received before ``cut_off``.  The second fails on
    the first later line, with part of its tables written.  The third takes all
    lines, and the last run restores the tables of the first.
    """
    root = new_run_dir(spark, "published")
    airports, lines = raw.read_airport_lines(spark, input_dir), raw.read_booking_lines(spark, input_dir)
    early = F.col("received_at") < F.lit(cut_off).cast("timestamp")
    found: list[tuple[str, str, int]] = []

    def read(run: str) -> None:
        tables = current_version(spark, root)
        for name in ("airports", "bookings", "quarantine"):
            found.append((run, name, getattr(tables, name)(spark).count()))

    first = publishing.publish_load(spark, airports, lines.where(early), root)
    read("first_load")
    failing = lines.withColumn("line", F.when(early, F.col("line")).otherwise(F.raise_error(F.lit(BROKEN_OFF)).cast("string")))
    try:
        publishing.publish_load(spark, airports, failing, root)
    except (Py4JJavaError, PySparkException) as error:
        if BROKEN_OFF not in str(error):
            raise
    read("stopped_load")
    publishing.publish_load(spark, airports, lines, root)
    read("full_load")
    publish(spark, first.tables)
    read("restore")
    return spark.createDataFrame(found, "run string, table_name string, row_count long")


def run_recover_quarantined_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the feed, then repair its quarantine; returns the rows gained."""
    load = load_curated(spark, input_dir)
    return recovery.recover_quarantined_events(spark, load.bookings_path, load.quarantine_path,
                                               config.DEFAULT_RUN_TIME).drop("execution_datetime")


def run_erase_passengers(spark: SparkSession, input_dir: str,
                         passenger_ids: tuple[str, ...] = (config.PLACEHOLDER_PASSENGER,)) -> DataFrame:
    """Load the feed, then erase passengers from it; returns the curated rows that stay."""
    load = load_curated(spark, input_dir)
    privacy.erase_passengers(spark, load.bookings_path, load.quarantine_path, list(passenger_ids))
    return curated.read_curated_bookings(spark, load.bookings_path).drop("execution_datetime")


# --------------------------------------------------------------------------- current state

def run_booking_current_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return _current(spark, input_dir)


def run_booking_state_as_of(spark: SparkSession, input_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return state.booking_state_as_of(curated_tables(spark, input_dir).bookings(spark), as_of)


def run_booking_status_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return state.booking_status_history(curated_tables(spark, input_dir).bookings(spark))


def run_status_transition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return state.status_transition_counts(run_booking_status_history(spark, input_dir))


def run_booking_changes_export(spark: SparkSession, input_dir: str, since: dt.datetime = DEFAULT_LAST_EXPORT,
                               until: dt.datetime | None = None) -> DataFrame:
    classified = classify_lines(raw.read_booking_lines(spark, input_dir))
    return state.booking_changes(ingest.flatten_good_lines(classified, keep=("received_at",)), since, until)


# --------------------------------------------------------------------------- travel records

def run_superseded_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    return records.superseded_bookings(classify_lines(raw.read_booking_lines(spark, input_dir)), _current(spark, input_dir))


def _held_legs(spark: SparkSession, input_dir: str) -> DataFrame:
    return records.held_legs(classify_lines(raw.read_booking_lines(spark, input_dir)), _current(spark, input_dir))


def run_itinerary_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    # Both sides of the join read the legs: checkpointed once.
    return records.itinerary_conflicts(_held_legs(spark, input_dir).checkpoint())


def run_passenger_return_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    return records.passenger_return_cohorts(_held_legs(spark, input_dir), curated_tables(spark, input_dir).bookings(spark))


# --------------------------------------------------------------------------- destination reports

def run_booking_legs_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    return _legs(spark, input_dir)


def run_destination_passenger_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.destination_passenger_counts(_legs(spark, input_dir))


def run_top_k_destinations(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    return dest.top_k_destinations(dest.destination_passenger_counts(_legs(spark, input_dir)), k)


def run_season_weekday_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.season_weekday_totals(_legs(spark, input_dir))


def run_top_destinations_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.top_destinations_rollup(_legs(spark, input_dir))


def run_monthly_destination_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.monthly_destination_trend(_legs(spark, input_dir))


def run_top_destinations_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.top_destinations_by_year(_legs(spark, input_dir))


def run_top_destinations_by_origin_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.top_destinations_by_origin_airport(_legs(spark, input_dir))


def run_daily_arrivals_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    return dest.daily_arrivals_by_country(_legs(spark, input_dir))


def run_top_destinations_as_of(spark: SparkSession, input_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                               params: ReportParams = ReportParams()) -> DataFrame:
    params = params.validated()
    t = curated_tables(spark, input_dir)
    return dest.top_destinations_as_of(t.bookings(spark, params.start_date, params.end_date), t.airports(spark),
                                       as_of, params)


def run_top_destinations_all_home_countries(spark: SparkSession, input_dir: str,
                                            params: ReportParams = ReportParams()) -> DataFrame:
    params = params.validated()
    t = curated_tables(spark, input_dir)
    return dest.top_destinations_all_home_countries(t.bookings(spark, params.start_date, params.end_date),
                                                    t.airports(spark), params)


def run_destination_passengers_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    # The legs feed both the sketch pass and the exact pass: checkpointed once.
    legs = _legs(spark, input_dir).checkpoint()
    return hybrid_distinct_count(legs, ["destination_country", "season", "day_of_week"], "passenger_uci",
                                 alias="approx_passengers")


# --------------------------------------------------------------------------- network-wide demand

def run_flight_passenger_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.flight_passenger_counts(_current(spark, input_dir))


def run_route_demand_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.route_demand_monthly(_current(spark, input_dir))


def run_cancellation_rate_by_destination(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.cancellation_rate_by_destination(_current(spark, input_dir),
                                                   curated_tables(spark, input_dir).airports(spark))


def run_booking_curve_by_destination(spark: SparkSession, input_dir: str) -> DataFrame:
    t = curated_tables(spark, input_dir)
    return demand.booking_curve_by_destination(t.bookings(spark), t.airports(spark))


def run_carrier_share_by_destination(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.carrier_share_by_destination(_current(spark, input_dir),
                                               curated_tables(spark, input_dir).airports(spark))


def run_lead_time_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    t = curated_tables(spark, input_dir)
    return demand.lead_time_by_country(t.bookings(spark), t.airports(spark))


def run_lead_time_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    t = curated_tables(spark, input_dir)
    return demand.lead_time_quantiles_approx(t.bookings(spark), t.airports(spark))


def run_passenger_journeys(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.passenger_journeys(_current(spark, input_dir))


# --------------------------------------------------------------------------- network

def run_airport_network_components(spark: SparkSession, input_dir: str) -> DataFrame:
    return network.airport_network_components(_current(spark, input_dir))


def run_airport_flow_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    return network.airport_flow_rank(_current(spark, input_dir))


def run_reachable_countries_from_home(spark: SparkSession, input_dir: str) -> DataFrame:
    return network.reachable_countries_from_home(_current(spark, input_dir),
                                                 curated_tables(spark, input_dir).airports(spark))


# --------------------------------------------------------------------------- audits and profiles

def run_airport_field_count_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.airport_field_count_audit(raw.read_airport_lines(spark, input_dir))


def run_airport_zone_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.airport_zone_audit(curated_airports(spark, input_dir))


def run_duplicate_iata_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.duplicate_iata_codes(curated_airports(spark, input_dir))


def run_airport_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.airport_column_profile(curated_airports(spark, input_dir))


def run_booking_field_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.booking_field_null_profile(curated_tables(spark, input_dir).bookings(spark))


def run_unknown_airport_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    t = curated_tables(spark, input_dir)
    return audits.unknown_airport_codes(t.bookings(spark), t.airports(spark))


def run_hot_passenger_keys(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    t = curated_tables(spark, input_dir)
    return audits.hot_passenger_keys(t.bookings(spark), n, total_rows=t.booking_load.curated_rows)


def run_heavy_hitter_passengers_approx(spark: SparkSession, input_dir: str, phi: float = 0.001) -> DataFrame:
    t = curated_tables(spark, input_dir)
    hits = heavy_hitters(t.bookings(spark).select("passenger_uci"), "passenger_uci", phi,
                         total_rows=t.booking_load.curated_rows)
    return hits.select("passenger_uci", F.col("__rows").alias("est_rows"))


def run_group_size_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.group_size_histogram(raw.read_booking_lines(spark, input_dir))


def run_duplicate_delivery_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.duplicate_delivery_report(raw.read_booking_lines(spark, input_dir))


def run_ingest_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.ingest_reconciliation(raw.read_booking_lines(spark, input_dir))


def run_late_event_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.late_event_report(raw.read_booking_lines(spark, input_dir))


def run_json_type_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.json_type_drift(raw.read_booking_lines(spark, input_dir))


def run_infer_feed_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    return feedschema.infer_feed_schema(raw.read_booking_lines(spark, input_dir))


# --------------------------------------------------------------------------- requests

def run_validate_run_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return requests.validate_run_requests(raw.read_run_requests(spark, input_dir))


def run_top_destinations_for_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every valid request answered in one job; only the partitions of the requests' ranges are read."""
    checked = requests.validate_run_requests(raw.read_run_requests(spark, input_dir)).cache()
    lo, hi = checked.where(F.col("is_valid")).agg(F.min("start_date"), F.max("end_date")).first()
    t = curated_tables(spark, input_dir)
    if lo is None:
        return spark.createDataFrame([], requests.REQUEST_REPORT_SCHEMA)
    return requests.top_destinations_for_requests(t.bookings(spark, lo, hi), t.airports(spark), checked)


# --------------------------------------------------------------------------- models

def run_cancellation_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    t = curated_tables(spark, input_dir)
    scores, _ = models.cancellation_classifier(t.bookings(spark), t.airports(spark))
    return scores.drop("label")


def run_cancellation_classifier_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out quality of the cancellation model: scored identities, cancel share and ROC AUC."""
    t = curated_tables(spark, input_dir)
    scores, _ = models.cancellation_classifier(t.bookings(spark), t.airports(spark))
    scores = scores.cache()
    n, pos = scores.agg(F.count(F.lit(1)), F.sum("label")).first()
    auc = models.roc_auc(scores) if n and pos and pos < n else None
    rows = [("scored_identities", float(n or 0)), ("cancelled_share", float(pos or 0) / n if n else None),
            ("roc_auc", auc)]
    return spark.createDataFrame(rows, "metric string, value double")


def run_arrival_volume_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Next four weeks of daily distinct arriving passengers per destination country."""
    legs = _legs(spark, input_dir)
    daily = dest.daily_arrivals_by_country(legs)
    return models.daily_series_forecast(daily, "destination_country", "local_arrival_date", "no_of_passengers")


def run_sql_report_over_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """The destination report as SQL over the views ``airports`` and ``bookings``, written as CSV."""
    t = curated_tables(spark, input_dir)
    out = os.path.join(new_run_dir(spark, "sql_report"), "report")
    return sqlreport.run_sql_report(spark, t.airports(spark), t.bookings(spark), sqlreport.DESTINATION_REPORT_SQL,
                                    out, sqlreport.default_report_args())
