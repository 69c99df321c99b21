"""Run requests: validating submitted parameter documents and answering them in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens import config
from aerolens.functions.calendar import local_arrival_date, season, weekday_name
from aerolens.operators.joins import destination_left_join, sized_broadcast
from aerolens.operators.ranking import passenger_order
from aerolens.plans.audits import json_kind
from aerolens.operators.state import first_per_key
from aerolens.plans.state import current_state_order
from aerolens.schemas import IDENTITY_COLUMNS

# Request validation stated in DuckDB SQL over the raw ``run_requests`` table:
# the same rules, defaults and reasons as :func:`validate_run_requests`.
REQUEST_VALIDATION_SQL = r"""
WITH parsed AS (
  SELECT request_id, params,
         coalesce(json_valid(params), false) AND json_type(CASE WHEN json_valid(params) THEN params END) = 'OBJECT'
           AS is_obj
  FROM run_requests
), fields AS (
  SELECT request_id, is_obj,
         CASE WHEN is_obj THEN json_type(params, '$.source_bookings_data_path') END AS path_t,
         CASE WHEN is_obj THEN json_extract_string(params, '$.source_bookings_data_path') END AS path_v,
         CASE WHEN is_obj THEN json_type(params, '$.start_date') END AS start_t,
         CASE WHEN is_obj THEN json_extract_string(params, '$.start_date') END AS start_v,
         CASE WHEN is_obj THEN json_type(params, '$.end_date') END AS end_t,
         CASE WHEN is_obj THEN json_extract_string(params, '$.end_date') END AS end_v,
         CASE WHEN is_obj THEN json_type(params, '$.top_n') END AS top_t,
         CASE WHEN is_obj THEN json_extract_string(params, '$.top_n') END AS top_v,
         CASE WHEN is_obj THEN json_type(params, '$.operating_airline') END AS airline_t,
         CASE WHEN is_obj THEN json_extract_string(params, '$.operating_airline') END AS airline_v,
         CASE WHEN is_obj THEN json_type(params, '$.home_country') END AS home_t,
         CASE WHEN is_obj THEN json_extract_string(params, '$.home_country') END AS home_v
  FROM parsed
), dated AS (
  SELECT *,
         CASE WHEN start_t = 'VARCHAR' AND regexp_full_match(start_v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(start_v, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN end_t = 'VARCHAR' AND regexp_full_match(end_v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(end_v, '%Y-%m-%d') AS DATE) END AS e
  FROM fields
), judged AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'params is not one JSON object'
              WHEN path_t IS DISTINCT FROM 'VARCHAR' OR length(path_v) = 0
                THEN 'source_bookings_data_path missing or empty'
              WHEN s IS NULL THEN 'start_date missing or not a yyyy-MM-dd date'
              WHEN e IS NULL THEN 'end_date missing or not a yyyy-MM-dd date'
              WHEN s > e THEN 'start_date is after end_date'
              WHEN top_t IS NOT NULL
                   AND NOT coalesce(top_t IN ('BIGINT', 'UBIGINT')
                                    AND TRY_CAST(top_v AS HUGEINT) BETWEEN 1 AND 2147483647, false)
                THEN 'top_n is not an integer of at least 1'
         END AS error
  FROM dated
)
SELECT request_id,
       error IS NULL AS is_valid,
       CASE WHEN error IS NULL THEN s END AS start_date,
       CASE WHEN error IS NULL THEN e END AS end_date,
       CASE WHEN error IS NULL THEN CASE WHEN airline_t IS NULL OR airline_t = 'NULL' THEN 'KL' ELSE airline_v END
       END AS operating_airline,
       CASE WHEN error IS NULL THEN CASE WHEN home_t IS NULL OR home_t = 'NULL' THEN 'Netherlands' ELSE home_v END
       END AS home_country,
       CASE WHEN error IS NULL THEN CAST(coalesce(TRY_CAST(CASE WHEN top_t IN ('BIGINT', 'UBIGINT') THEN top_v END
                                                           AS HUGEINT), 1) AS INTEGER) END AS top_n,
       error
FROM judged
"""

REQUEST_REPORT_SCHEMA = ("request_id bigint, destination_country string, season string, day_of_week string, "
                         "no_of_passengers bigint, dest_rank int")
REQUEST_COLUMNS = ["request_id", "is_valid", "start_date", "end_date", "operating_airline", "home_country",
                   "top_n", "error"]


STATE_COLUMNS = ["event_timestamp", "booking_status", "arrival_datetime", "arrival_date"]


def _get(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _is_kind(v: Column, *kinds: str) -> Column:
    return json_kind(v).isin(*kinds)


def _strict_date(v: Column) -> tuple[Column, Column]:
    """(is valid, date) for a JSON value that must be a yyyy-MM-dd string naming a real date."""
    text = F.variant_get(v, "$", "string")
    ok_form = _is_kind(v, "string") & text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    d = F.when(ok_form, F.try_to_date(text, "yyyy-MM-dd"))
    return d.isNotNull(), d


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Check each request: valid or not, with its effective parameters or a short reason.

    A request is valid when ``params`` is one JSON object with a non-empty text
    ``source_bookings_data_path``, ``start_date`` and ``end_date`` written exactly
    as yyyy-MM-dd real dates with start <= end, and an optional integer
    ``top_n`` of at least 1 (a null is no integer).  ``operating_airline`` and ``home_country`` are taken
    as written, defaulting to KL and Netherlands; ``top_n`` defaults to 1.
    """
    v = F.try_parse_json(F.col("params"))
    is_obj = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    path = _get(v, "source_bookings_data_path")
    path_ok = _is_kind(path, "string") & (F.length(F.variant_get(path, "$", "string")) > 0)
    start_ok, start = _strict_date(_get(v, "start_date"))
    end_ok, end = _strict_date(_get(v, "end_date"))
    top = _get(v, "top_n")
    # An integer is a JSON number without fraction or exponent.  The parsed value
    # turns 1.0 into 1, so the text at the field's own path is checked too.
    integer_token = F.get_json_object("params", "$.top_n").rlike(r"^-?[0-9]+$")
    top_value = F.when(_is_kind(top, "integer") & integer_token, F.variant_get(top, "$", "decimal(38,0)"))
    top_ok = top.isNull() | F.coalesce((top_value >= 1) & (top_value <= 2147483647), F.lit(False))

    def text_or_default(key: str, default: str) -> Column:
        x = _get(v, key)
        return F.when(x.isNull() | _is_kind(x, "null"), F.lit(default)).otherwise(F.variant_get(x, "$", "string"))

    error = (F.when(~is_obj, F.lit("params is not one JSON object"))
             .when(~path_ok, F.lit("source_bookings_data_path missing or empty"))
             .when(~start_ok, F.lit("start_date missing or not a yyyy-MM-dd date"))
             .when(~end_ok, F.lit("end_date missing or not a yyyy-MM-dd date"))
             .when(start > end, F.lit("start_date is after end_date"))
             .when(~top_ok, F.lit("top_n is not an integer of at least 1")))
    valid = error.isNull()
    return requests.select(
        "request_id",
        valid.alias("is_valid"),
        F.when(valid, start).alias("start_date"),
        F.when(valid, end).alias("end_date"),
        F.when(valid, text_or_default("operating_airline", config.DEFAULT_CARRIER)).alias("operating_airline"),
        F.when(valid, text_or_default("home_country", config.DEFAULT_HOME_COUNTRY)).alias("home_country"),
        F.when(valid, F.coalesce(top_value, F.lit(1)).cast("int")).alias("top_n"),
        error.alias("error"),
    )


def top_destinations_for_requests(bookings: DataFrame, airports: DataFrame, checked: DataFrame,
                                  status: str = config.DEFAULT_STATUS) -> DataFrame:
    """Every valid request's destination report in one job, with its own range, carrier, home and top_n.

    Requests are first reduced to their distinct parameter sets (range,
    carrier, home country), so requests asking the same question share one
    computation.  The ranges of a carrier cut the calendar into periods that
    each range holds whole or not at all.  Booking rows are reduced to the newest
    one per period before they are paired with parameter sets, so many overlapping
    requests copy no event history.  The report is then computed per parameter set up to the largest
    top_n asked for it, and each request keeps its own top_n ranks.  The request
    tables are small and size-checked before they are broadcast.
    """
    valid = (checked.where(F.col("is_valid"))
             .select("request_id", F.col("start_date").alias("__start"), F.col("end_date").alias("__end"),
                     F.col("operating_airline").alias("__carrier"), F.col("home_country").alias("__home"),
                     F.col("top_n").alias("__top")))
    param_cols = ["__start", "__end", "__carrier", "__home"]
    params = (valid.groupBy(*param_cols).agg(F.max("__top").alias("__max_top"))
              .withColumn("__pid", F.xxhash64(*param_cols)))
    homes = (airports.where(F.col("IATA").isNotNull() & F.col("country").isNotNull())
             .select(F.col("IATA").alias("__h_iata"), F.col("country").alias("__h_country")).distinct())
    origins = params.join(sized_broadcast(homes), F.col("__home") == F.col("__h_country")).select("__carrier", "__h_iata").distinct()
    asked_for = bookings.join(sized_broadcast(origins), (F.col("operating_airline") == F.col("__carrier"))
                              & (F.col("origin_airport") == F.col("__h_iata")), "left_semi")
    periods = request_periods(params)
    dated = asked_for.join(sized_broadcast(periods.select("__carrier", "__from", "__to").distinct()),
                           (F.col("operating_airline") == F.col("__carrier"))
                           & F.col("arrival_date").between(F.col("__from"), F.col("__to")))
    newest = first_per_key(dated, ["__from", *IDENTITY_COLUMNS], current_state_order(), STATE_COLUMNS)
    paired = newest.join(sized_broadcast(periods.select(F.col("__from").alias("__p_from"), "__carrier", "__home", "__pid", "__max_top")),
                         (F.col("operating_airline") == F.col("__carrier")) & (F.col("__from") == F.col("__p_from")))
    home_legs = paired.join(sized_broadcast(homes),
                            (F.col("origin_airport") == F.col("__h_iata")) & (F.col("__home") == F.col("__h_country")),
                            "left_semi")
    current = first_per_key(home_legs, ["__pid", "__max_top", *IDENTITY_COLUMNS], current_state_order(), STATE_COLUMNS)
    legs = current.where(F.col("booking_status") == F.lit(status))
    enriched = destination_left_join(legs, airports)
    enriched = (enriched
                .withColumn("__local", local_arrival_date(F.col("arrival_datetime"), F.col("timezone_tz"),
                                                          F.col("arrival_date")))
                .withColumn("season", season(F.col("__local")))
                .withColumn("day_of_week", weekday_name(F.col("__local"))))
    counts = (enriched.groupBy("__pid", "__max_top", "destination_country", "season", "day_of_week")
              .agg(F.count_distinct("passenger_uci").alias("no_of_passengers")))
    w = Window.partitionBy("__pid", "season", "day_of_week").orderBy(*passenger_order())
    ranked = counts.withColumn("dest_rank", F.row_number().over(w)).where(F.col("dest_rank") <= F.col("__max_top"))
    asked = valid.join(params.select(*param_cols, "__pid"), param_cols).select("request_id", "__pid", "__top")
    answered = ranked.join(sized_broadcast(asked), "__pid").where(F.col("dest_rank") <= F.col("__top"))
    return answered.select("request_id", "destination_country", "season", "day_of_week", "no_of_passengers",
                           F.col("dest_rank").cast("int").alias("dest_rank"))


def request_periods(params: DataFrame) -> DataFrame:
    """The periods (__from, __to) that make up the range of each parameter set.

    The periods of one carrier do not overlap; a range is the union of its own.
    """
    cuts = params.select("__carrier", F.explode(F.array("__start", F.date_add("__end", 1))).alias("__from")).distinct()
    periods = cuts.withColumn("__to", F.date_sub(F.lead("__from").over(Window.partitionBy("__carrier").orderBy("__from")), 1))
    return params.join(periods, "__carrier").where((F.col("__from") >= F.col("__start")) & (F.col("__to") <= F.col("__end")))
