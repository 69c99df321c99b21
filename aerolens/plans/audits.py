"""Data-quality audits and profiles of the raw feeds and the curated tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.calendar import iso_instant, utc_wall_clock
from aerolens.functions.zones import valid_zone
from aerolens.operators.joins import sized_broadcast
from aerolens.schemas import AIRPORT_COLUMNS, BOOKING_VALUE_COLUMNS
from aerolens.sources.airports_csv import csv_field_count, strip_line_ending
from aerolens.sources.bookings_json import BAD, BLANK, GOOD, classify_lines, is_blank, passengers_of, products_of
from aerolens.sources.variants import is_array, is_object, json_kind

# --------------------------------------------------------------------------- results stated in SQL

# Repeated deliveries per landing file, stated in DuckDB SQL over the raw
# ``booking_lines`` table: a line repeats when an earlier one (by receipt time,
# then line id) has the same text; blank lines are left out.
REPEATED_DELIVERIES_SQL = r"""
WITH lines AS (
  SELECT file_name, line_id, received_at, line FROM booking_lines
  WHERE NOT regexp_matches(line, '^\s*$')
), ranked AS (
  SELECT file_name, row_number() OVER (PARTITION BY line ORDER BY received_at, line_id) AS k FROM lines
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE k > 1) AS repeat_count
FROM ranked GROUP BY file_name
"""

# Airport lines whose field count differs from 14, stated in DuckDB SQL over the
# raw ``airport_lines`` table: quoted sections (doubled quotes inside them) are
# removed, then the remaining commas are counted.
AIRPORT_FIELD_COUNT_SQL = r"""
WITH stripped AS (
  SELECT line_no, line, regexp_replace(line, '
$', '') AS body FROM airport_lines
), unquoted AS (
  SELECT line_no, line,
         regexp_replace(regexp_replace(body, '"(?:[^"]|"")*"', '', 'g'), '"[^"]*$', '') AS bare
  FROM stripped WHERE body <> ''
)
SELECT line_no, CAST(length(bare) - length(replace(bare, ',', '')) + 1 AS INTEGER) AS field_count, line
FROM unquoted
WHERE length(bare) - length(replace(bare, ',', '')) + 1 <> 14
"""


# How feed lines are judged: ``blank``, or ``good`` if one JSON object with every projected path of its kind.
_JUDGED = r"""
lines AS (
  SELECT line_id, file_name, line_no, line, regexp_matches(line, '^\s*$') AS blank FROM booking_lines
), objs AS (
  SELECT line_id, file_name, line_no, line, blank,
         CASE WHEN NOT blank AND json_valid(line) THEN (CASE WHEN json_type(line) = 'OBJECT' THEN line END) END AS obj
  FROM lines
), typed AS (
  SELECT line_id, file_name, line_no, line, blank, obj,
         json_type(obj, '$.event') AS ev_t,
         json_type(obj, '$.event.DataElement') AS de_t,
         json_type(obj, '$.event.DataElement.travelrecord') AS tr_t,
         json_type(obj, '$.event.DataElement.travelrecord.passengersList') AS pl_t,
         json_type(obj, '$.event.DataElement.travelrecord.productsList') AS ql_t,
         json_extract(obj, '$.event.DataElement.travelrecord.passengersList[*]') AS pl,
         json_extract(obj, '$.event.DataElement.travelrecord.productsList[*]') AS ql
  FROM objs
), judged AS (
  SELECT line_id, file_name, line_no, line, blank, obj, pl, ql,
         obj IS NOT NULL
         AND coalesce(ev_t IN ('OBJECT', 'NULL'), true)
         AND coalesce(de_t IN ('OBJECT', 'NULL'), true)
         AND coalesce(tr_t IN ('OBJECT', 'NULL'), true)
         AND coalesce(pl_t IN ('ARRAY', 'NULL'), true)
         AND coalesce(ql_t IN ('ARRAY', 'NULL'), true)
         AND coalesce(list_bool_and(list_transform(pl, lambda x: json_type(x) IN ('OBJECT', 'NULL')
               AND coalesce(json_type(x, '$.age') IN ('BIGINT', 'UBIGINT', 'NULL'), true))), true)
         AND coalesce(list_bool_and(list_transform(ql, lambda x: json_type(x) IN ('OBJECT', 'NULL')
               AND coalesce(json_type(x, '$.flight') IN ('OBJECT', 'NULL'), true))), true) AS good,
         CASE WHEN pl_t = 'ARRAY' THEN json_array_length(obj, '$.event.DataElement.travelrecord.passengersList')
              ELSE 0 END AS np,
         CASE WHEN ql_t = 'ARRAY' THEN json_array_length(obj, '$.event.DataElement.travelrecord.productsList')
              ELSE 0 END AS nq
  FROM typed
)"""

# The (passenger, product) pairs of good lines with their 1-based positions.
_PAIRS = _JUDGED + r""", passengers AS (
  SELECT line_id, obj, ql, unnest(pl) AS p, unnest(generate_series(1, len(pl))) AS passenger_pos
  FROM judged WHERE good AND pl IS NOT NULL AND len(pl) > 0
), pairs AS (
  SELECT line_id, obj, p, passenger_pos, unnest(ql) AS q, unnest(generate_series(1, len(ql))) AS product_pos
  FROM passengers WHERE ql IS NOT NULL AND len(ql) > 0
)"""

_FLAT_ROWS = r"""
SELECT line_id,
       CAST(passenger_pos AS INTEGER) AS passenger_pos,
       CAST(product_pos AS INTEGER) AS product_pos,
       json_extract_string(obj, '$.timestamp') AS event_timestamp,
       json_extract_string(p, '$.uci') AS passenger_uci,
       CAST(json_extract_string(p, '$.age') AS BIGINT) AS passenger_age,
       json_extract_string(p, '$.passengerType') AS passenger_type,
       json_extract_string(q, '$.bookingStatus') AS booking_status,
       json_extract_string(q, '$.flight.operatingAirline') AS operating_airline,
       json_extract_string(q, '$.flight.originAirport') AS origin_airport,
       json_extract_string(q, '$.flight.destinationAirport') AS destination_airport,
       json_extract_string(q, '$.flight.departureDate') AS departure_datetime,
       json_extract_string(q, '$.flight.arrivalDate') AS arrival_datetime
FROM pairs
"""

# The curated rows: distinct value columns of the flat rows.
_CURATED = "WITH" + _PAIRS + ", flat AS (" + _FLAT_ROWS + r"""), curated AS (
  SELECT DISTINCT event_timestamp, passenger_uci, passenger_age, passenger_type, booking_status, operating_airline,
         origin_airport, destination_airport, departure_datetime, arrival_datetime
  FROM flat
)"""

# Per-file reconciliation stated in DuckDB SQL over the raw ``booking_lines``
# table: blank lines, bad lines (not one JSON object, or a projected path of
# the wrong JSON kind), good lines, and the passengers x products rows of the
# good ones.
INGEST_RECONCILIATION_SQL = "WITH" + _JUDGED + r"""
SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (WHERE blank) AS blank_count,
       count(*) FILTER (WHERE NOT blank AND NOT good) AS bad_count,
       count(*) FILTER (WHERE good) AS good_count,
       CAST(coalesce(sum(CASE WHEN good THEN np * nq END), 0) AS BIGINT) AS flat_row_count
FROM judged GROUP BY file_name
"""

# Good events per (passengers, products), exact repeats of a line counted once,
# stated in DuckDB SQL with the same line judgement.
GROUP_SIZE_HISTOGRAM_SQL = "WITH" + _JUDGED + r"""
SELECT CAST(np AS INTEGER) AS passenger_count, CAST(nq AS INTEGER) AS product_count,
       count(DISTINCT line) AS event_count
FROM judged WHERE good GROUP BY np, nq
"""

# Bad feed lines, verbatim with their location, stated in DuckDB SQL with the
# same line judgement.
BAD_LINES_SQL = "WITH" + _JUDGED + r"""
SELECT line_id, file_name, line_no, line AS raw_record
FROM judged WHERE NOT blank AND NOT good
"""

# Passenger-by-product rows of the good lines with their 1-based positions,
# stated in DuckDB SQL with the same line judgement.
FLAT_ROWS_SQL = "WITH" + _PAIRS + _FLAT_ROWS

# Curated rows per arrival date (NULL included), stated in DuckDB SQL: the
# distinct value columns of the flat rows, dated by their first ten characters.
ARRIVAL_LAYOUT_SQL = _CURATED + r"""
SELECT CASE WHEN regexp_full_match(substr(arrival_datetime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(arrival_datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS arrival_date,
       count(*) AS row_count
FROM curated GROUP BY 1
"""

# The ten passenger ids holding the most curated rows, with their share of all
# rows, stated in DuckDB SQL over the same curated rows.
HOT_PASSENGERS_SQL = _CURATED + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, passenger_uci) AS INTEGER) AS position,
       passenger_uci, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM curated) AS share
FROM curated WHERE passenger_uci IS NOT NULL
GROUP BY passenger_uci
ORDER BY row_count DESC, passenger_uci
LIMIT 10
"""

# Passenger ids holding more than 0.1 % of the curated rows, with exact counts.
HEAVY_HITTERS_SQL = _CURATED + r"""
SELECT passenger_uci, count(*) AS est_rows
FROM curated WHERE passenger_uci IS NOT NULL
GROUP BY passenger_uci
HAVING count(*) > 0.001 * (SELECT count(*) FROM curated)
"""

# Nulls and distinct values per curated booking column, stated in DuckDB SQL
# over the same curated rows.
BOOKING_PROFILE_SQL = _CURATED + r"""
, dated AS (
  SELECT *, CASE WHEN regexp_full_match(substr(arrival_datetime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(arrival_datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS arrival_date
  FROM curated
)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM dated" for c in [*BOOKING_VALUE_COLUMNS, "arrival_date"])


# --------------------------------------------------------------------------- airports


def airport_field_count_audit(airport_lines: DataFrame, expected: int = 14) -> DataFrame:
    """Non-empty airport lines whose field count differs from ``expected``, with the raw line."""
    text = strip_line_ending(F.col("line"))
    counted = airport_lines.where(text != "").select(
        F.col("line_no").cast("bigint").alias("line_no"), csv_field_count(text).alias("field_count"), "line")
    return counted.where(F.col("field_count") != expected)


def airport_zone_audit(airports: DataFrame) -> DataFrame:
    """Curated airports whose time-zone ID is missing or not a valid IANA region ID."""
    problem = (F.when(F.col("timezone_tz").isNull(), F.lit("missing"))
               .when(~valid_zone(F.col("timezone_tz")), F.lit("invalid")))
    return (airports.select("airport_id", "IATA", "country", "timezone_tz", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def duplicate_iata_codes(airports: DataFrame) -> DataFrame:
    """IATA codes held by two or more curated rows, with the sorted distinct countries among them."""
    return (airports.where(F.col("IATA").isNotNull())
            .groupBy("IATA")
            .agg(F.count(F.lit(1)).alias("airport_count"),
                 F.sort_array(F.collect_set("country")).alias("countries"))
            .where(F.col("airport_count") >= 2))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: all rows, NULL values and distinct non-NULL values (compared by value).

    One aggregate computes every figure; the single result row is unpivoted
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"__n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"__d{i}"))
    one = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', __n{i}, __d{i}" for i, c in enumerate(columns))
    return one.selectExpr(
        "__rows", f"stack({len(columns)}, {stacked}) as (column_name, present, distinct_count)"
    ).select(
        "column_name",
        F.col("__rows").alias("row_count"),
        (F.col("__rows") - F.col("present")).alias("null_count"),
        "distinct_count",
    )


def airport_column_profile(airports: DataFrame) -> DataFrame:
    return column_profile(airports, AIRPORT_COLUMNS)


# --------------------------------------------------------------------------- curated bookings


def booking_field_null_profile(bookings: DataFrame) -> DataFrame:
    return column_profile(bookings, BOOKING_VALUE_COLUMNS + ["arrival_date"])


def arrival_partition_layout(bookings: DataFrame) -> DataFrame:
    """Rows per arrival date, the partition of unknown (NULL) dates included."""
    return bookings.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("row_count"))


def unknown_airport_codes(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination codes matching no airport IATA exactly, with their row counts.

    Rows are counted per (code, role) first, so only the small per-code table
    meets the airport codes.
    """
    roles = bookings.select(F.explode(F.array(
        F.struct(F.col("origin_airport").alias("airport_code"), F.lit("origin").alias("role")),
        F.struct(F.col("destination_airport").alias("airport_code"), F.lit("destination").alias("role")),
    )).alias("r")).select("r.*").where(F.col("airport_code").isNotNull())
    counts = roles.groupBy("airport_code", "role").agg(F.count(F.lit(1)).alias("row_count"))
    known = airports.where(F.col("IATA").isNotNull()).select(F.col("IATA").alias("__iata")).distinct()
    return counts.join(sized_broadcast(known), F.col("airport_code") == F.col("__iata"), "left_anti")


def hot_passenger_keys(bookings: DataFrame, n: int = 10, total_rows: int | None = None) -> DataFrame:
    """The ``n`` passenger ids holding the most curated rows, with their share of all rows.

    Counting is an aggregate with map-side combine, so a placeholder id that
    holds a large share of the table is reduced in every task; the top ``n`` are
    then taken per task and merged.  ``total_rows`` (all rows, NULL ids
    included) may be passed when the load already counted them.
    """
    total = bookings.count() if total_rows is None else total_rows
    counts = (bookings.where(F.col("passenger_uci").isNotNull())
              .groupBy("passenger_uci").agg(F.count(F.lit(1)).alias("row_count")))
    top = counts.orderBy(F.desc("row_count"), F.asc("passenger_uci")).limit(n)
    w = Window.orderBy(F.desc("row_count"), F.asc("passenger_uci"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "passenger_uci", "row_count",
        (F.col("row_count") / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("share"),
    )


# --------------------------------------------------------------------------- raw feed


def _list_size(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def group_size_histogram(booking_lines: DataFrame) -> DataFrame:
    """Good events per (passenger count, product count), exact repeats of a line counted once.

    Repeats are recognised by the SHA-256 digest of the line text, so the
    deduplicating shuffle moves 64 characters per line instead of the text.
    """
    good = classify_lines(booking_lines).where(F.col("line_kind") == GOOD)
    sized = good.select(
        F.sha2(F.col("line"), 256).alias("__digest"),
        _list_size(passengers_of(F.col("event"))).alias("passenger_count"),
        _list_size(products_of(F.col("event"))).alias("product_count"),
    ).distinct()
    return sized.groupBy("passenger_count", "product_count").agg(F.count(F.lit(1)).alias("event_count"))


def duplicate_delivery_report(booking_lines: DataFrame) -> DataFrame:
    """Per landing file: non-blank lines and lines repeating a text that arrived earlier.

    The first arrival of each text (earliest receipt, then lowest line id) is
    found by an aggregate on the text digest; a file's repeats are its lines
    minus the first arrivals it holds.  Both steps are aggregates, so a text
    delivered very many times (an error page) is combined map-side.
    """
    lines = booking_lines.where(~is_blank(F.col("line"))).select(
        "file_name", "line_id", "received_at", F.sha2(F.col("line"), 256).alias("__digest"))
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    firsts = (lines.groupBy("__digest")
              .agg(F.min(F.struct("received_at", "line_id", "file_name")).alias("__first"))
              .groupBy(F.col("__first.file_name").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("__firsts")))
    return (per_file.join(firsts, "file_name", "left")
            .select("file_name", "line_count",
                    (F.col("line_count") - F.coalesce(F.col("__firsts"), F.lit(0))).alias("repeat_count")))


def ingest_reconciliation(booking_lines: DataFrame) -> DataFrame:
    """Per landing file: lines received, blank, bad and good, and the flat rows the good ones give."""
    c = classify_lines(booking_lines)
    ev = F.col("event")
    flat = _list_size(passengers_of(ev)).cast("bigint") * _list_size(products_of(ev)).cast("bigint")
    kind = F.col("line_kind")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(kind == BLANK, 1)).alias("blank_count"),
        F.count(F.when(kind == BAD, 1)).alias("bad_count"),
        F.count(F.when(kind == GOOD, 1)).alias("good_count"),
        F.coalesce(F.sum(F.when(kind == GOOD, flat)), F.lit(0)).cast("bigint").alias("flat_row_count"),
    )


def late_event_report(booking_lines: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per UTC receipt date: good lines, lines later than ``threshold`` after their event time, worst delay."""
    good = classify_lines(booking_lines).where(F.col("line_kind") == GOOD)
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(iso_instant(F.col("event")["timestamp"]))
    limit_us = int(threshold.total_seconds() * 1_000_000)
    return (good.select(utc_wall_clock(F.col("received_at")).cast("date").alias("received_date"),
                        delay_us.alias("__delay"))
            .groupBy("received_date")
            .agg(F.count(F.lit(1)).alias("good_count"),
                 F.count(F.when(F.col("__delay") > limit_us, 1)).alias("late_count"),
                 F.max("__delay").alias("__max"))
            .select("received_date", "good_count", "late_count",
                    F.floor(F.col("__max") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


# --------------------------------------------------------------------------- JSON kinds

# Paths profiled by json_type_drift, relative to the line, a travel record, a
# passenger element, a product element and a flight object.
_TRAVELRECORD = "$.event.DataElement.travelrecord"


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def json_type_drift(booking_lines: DataFrame) -> DataFrame:
    """Occurrences of each JSON kind at each projected field path of the feed.

    Lines are parsed once into Spark's VARIANT type, which keeps every value's
    JSON kind; lines that are not one JSON object are skipped.  All (path, kind)
    pairs of a line -- its own fields and those of every list element -- are
    built in one projection with higher-order functions and exploded once.
    Every value is looked up once and then passed to a function as an element, as
    an expression is worked out again wherever it is used.  Top-level and list
    paths count lines, element paths count list elements.
    """
    empty = F.expr("cast(array() as array<struct<path:string,kind:string>>)")

    def kinds(parent: Column, keys: list[str], prefix: str) -> Column:
        values = F.array(*[F.struct(F.lit(prefix + k).alias("path"), _field(parent, k).alias("value")) for k in keys])
        pairs = F.transform(values, lambda x: F.struct(x["path"].alias("path"), json_kind(x["value"]).alias("kind")))
        return F.when(is_object(parent), pairs).otherwise(empty)

    def elements(tr: Column, list_key: str) -> Column:
        lst = _field(tr, list_key)
        arr = F.variant_get(tr, f"$.{list_key}", "array<variant>")
        return F.when(is_array(lst), arr).otherwise(F.expr("cast(array() as array<variant>)"))

    # One-element generator: the parse is not copied into the pushed-down filter.
    objs = (booking_lines.select(F.explode(F.array(F.try_parse_json(F.col("line")))).alias("v"))
            .where(is_object(F.col("v")))
            .select("v", F.explode(F.array(F.variant_get(F.col("v"), _TRAVELRECORD, "variant"))).alias("tr")))
    v, tr = F.col("v"), F.col("tr")
    passenger_kinds = F.flatten(F.transform(
        elements(tr, "passengersList"), lambda e: kinds(e, ["uci", "age", "passengerType"], "passengersList[].")))
    product_kinds = F.flatten(F.transform(
        elements(tr, "productsList"),
        lambda e: F.concat(
            kinds(e, ["bookingStatus", "flight"], "productsList[]."),
            F.flatten(F.transform(F.array(_field(e, "flight")), lambda flight: kinds(
                flight, ["operatingAirline", "originAirport", "destinationAirport", "departureDate", "arrivalDate"],
                "productsList[].flight."))))))
    all_kinds = F.concat(kinds(v, ["timestamp"], ""), kinds(tr, ["passengersList", "productsList"], ""),
                         passenger_kinds, product_kinds)
    return (objs.select(F.explode(all_kinds).alias("k"))
            .groupBy(F.col("k.path").alias("path"), F.col("k.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("occurrences")))
