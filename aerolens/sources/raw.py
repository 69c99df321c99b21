"""The raw inputs as they land: tables of text lines.

An input folder holds three Parquet tables:

* ``airport_lines``  (line_no, line): the airport master file, one CSV line per row.
* ``booking_lines``  (line_id, file_name, line_no, received_at, line): the booking
  feed, one JSON Lines line per row, with the landing file and receipt time.
* ``run_requests``   (request_id, params): submitted run-parameter documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(input_dir: str, name: str) -> str:
    return os.path.join(input_dir, f"{name}.parquet")


def read_airport_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "airport_lines")).select("line_no", "line")


def read_booking_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "booking_lines")).select(
        "line_id", "file_name", "line_no", "received_at", "line"
    )


def read_run_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "run_requests")).select("request_id", "params")
