"""The current-state table of the streaming jobs: merged batch by batch, never overwritten.

Rows are kept by departure month, which is fixed for a booking identity, so a batch
rewrites only the months that its flights leave in.  Each merge writes those months
into a folder of its own and then adds one file to a log that names them.  A merge
that stops half-way leaves a folder that nobody reads, and readers go on with the
months as they were.  Folders of replaced months stay until they are deleted by hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.state import first_per_key
from aerolens.plans.state import current_state_order
from aerolens.schemas import CURRENT_STATE_COLUMNS, IDENTITY_COLUMNS
from aerolens.sources.curated import CURATED_BOOKING_SCHEMA

LOG_SCHEMA = "position long, month string, folder string"
NO_MONTH = "none"


def departure_month():
    """Year and month of the departure text; one value for departures without them."""
    month = F.regexp_extract("departure_datetime", r"^(\d{4}-\d{2})", 1)
    return F.when(month != "", month).otherwise(NO_MONTH)


def _current_months(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the next merge, and the folder that holds each month now."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(os.path.join(path, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = log.groupBy("month").agg(F.max(F.struct("position", "folder")).alias("at")).select("month", "at.*").collect()
    return max((r["position"] for r in newest), default=-1) + 1, {r["month"]: r["folder"] for r in newest}


def _read_months(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    schema = spark.createDataFrame([], CURATED_BOOKING_SCHEMA).select(*CURRENT_STATE_COLUMNS).schema
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *(os.path.join(path, "merges", folder, f"month={month}") for month, folder in sorted(folders.items())))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every booking identity merged so far; no rows before the first merge."""
    return _read_months(spark, path, _current_months(spark, path)[1])


def merge_state(spark: SparkSession, path: str, batch_rows: DataFrame) -> None:
    """Merge curated rows into the table at ``path``; the preferred row of each identity wins.

    Merging the same rows twice changes nothing, so a batch can be replayed.  Only
    one job may merge into a table at a time.
    """
    months = [r[0] for r in batch_rows.select(departure_month()).distinct().collect()]
    if not months:
        return
    position, current = _current_months(spark, path)
    before = _read_months(spark, path, {m: current[m] for m in months if m in current})
    payload = [c for c in CURRENT_STATE_COLUMNS if c not in IDENTITY_COLUMNS]
    merged = first_per_key(batch_rows.select(*CURRENT_STATE_COLUMNS).unionByName(before), IDENTITY_COLUMNS,
                           current_state_order(), payload)
    folder = uuid.uuid4().hex[:12]
    # A month is dealt out by ranges, so it fills few files and may span several tasks.
    (merged.select(*CURRENT_STATE_COLUMNS, departure_month().alias("month"))
     .repartitionByRange("month", F.xxhash64(*IDENTITY_COLUMNS))
     .write.partitionBy("month").parquet(os.path.join(path, "merges", folder)))
    (spark.createDataFrame([(position, m, folder) for m in months], LOG_SCHEMA).coalesce(1)
     .write.mode("append").json(os.path.join(path, "log")))
