"""The whole flow as one job: raw airport and booking lines to curated tables, quarantine and report."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolens import config
from aerolens.operators.ranking import order_report
from aerolens.plans.destinations import ReportParams, top_destinations
from aerolens.plans.publishing import PublishedLoad, write_load
from aerolens.sources import curated
from aerolens.sources.versions import publish


@dataclasses.dataclass(frozen=True)
class PipelineResult:
    load: PublishedLoad
    report_path: str

    def report(self, spark: SparkSession) -> DataFrame:
        return order_report(curated.read_report(spark, self.report_path))


def raw_to_report(spark: SparkSession, airport_lines: DataFrame, booking_lines: DataFrame, root: str,
                  params: ReportParams = ReportParams(),
                  run_time: dt.datetime = config.DEFAULT_RUN_TIME) -> PipelineResult:
    """Ingest airports and bookings, write the destination report, then publish all of it under ``root`` at once.

    The date range is validated before anything is written, and a run that fails
    later leaves the published tables and report as they were.  The report reads the
    freshly written tables, so it touches only the partitions of its range.
    """
    params = params.validated()
    load = write_load(airport_lines, booking_lines, root, run_time)
    bookings = load.tables.bookings(spark, params.start_date, params.end_date)
    report_path = load.tables.path("report")
    curated.write_report_csv(top_destinations(bookings, load.tables.airports(spark), params), report_path)
    publish(spark, load.tables)
    return PipelineResult(load, report_path)
