"""SQL reports over the curated tables.

The curated airport and booking tables are exposed as the views ``airports``
and ``bookings`` (plus ``valid_time_zones``, the accepted zone IDs), a SQL text
with named parameters runs over them, and the result is written as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens import config
from aerolens.functions.zones import valid_zone_ids
from aerolens.sources import curated

# The destination report in SQL: latest event per booking identity within the
# range, confirmed carrier legs from home-country airports, destination-local
# calendar, distinct passengers per bucket and the leading country per bucket.
DESTINATION_REPORT_SQL = """
WITH ranged AS (
  SELECT * FROM bookings
  WHERE arrival_date BETWEEN CAST(:start_date AS DATE) AND CAST(:end_date AS DATE)
    AND operating_airline = :carrier
    AND origin_airport IN (SELECT IATA FROM airports WHERE country = :home_country)
),
latest AS (
  SELECT *, row_number() OVER (
      PARTITION BY passenger_uci, operating_airline, origin_airport, destination_airport, departure_datetime
      ORDER BY try_to_timestamp(event_timestamp, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX") DESC NULLS LAST,
               booking_status ASC NULLS LAST, arrival_datetime ASC NULLS LAST, event_timestamp ASC NULLS LAST
    ) AS pick
  FROM ranged
),
legs AS (
  SELECT l.passenger_uci, a.country AS destination_country,
         coalesce(
           CAST(convert_timezone('UTC',
                  CASE WHEN a.timezone_tz IN (SELECT zone_id FROM valid_time_zones) THEN a.timezone_tz END,
                  timestampadd(MICROSECOND,
                    unix_micros(try_to_timestamp(l.arrival_datetime, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
                    TIMESTAMP_NTZ'1970-01-01 00:00:00')) AS DATE),
           l.arrival_date) AS local_date
  FROM latest l
  LEFT JOIN (SELECT * FROM airports WHERE IATA IS NOT NULL) a ON l.destination_airport = a.IATA
  WHERE l.pick = 1 AND l.booking_status = :status
),
bucketed AS (
  SELECT passenger_uci, destination_country,
         CASE WHEN month(local_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(local_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(local_date) IN (6, 7, 8) THEN 'Summer'
              WHEN month(local_date) IN (9, 10, 11) THEN 'Autumn' END AS season,
         element_at(array('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'),
                    dayofweek(local_date)) AS day_of_week
  FROM legs
),
counted AS (
  SELECT destination_country, season, day_of_week, count(DISTINCT passenger_uci) AS no_of_passengers
  FROM bucketed GROUP BY destination_country, season, day_of_week
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, day_of_week
                               ORDER BY no_of_passengers DESC, destination_country ASC NULLS LAST) AS dest_rank
  FROM counted
)
SELECT destination_country, season, day_of_week, no_of_passengers
FROM ranked WHERE dest_rank = 1
ORDER BY no_of_passengers DESC, season, day_of_week
"""


def default_report_args() -> dict:
    return {
        "start_date": config.DEFAULT_START_DATE,
        "end_date": config.DEFAULT_END_DATE,
        "carrier": config.DEFAULT_CARRIER,
        "status": config.DEFAULT_STATUS,
        "home_country": config.DEFAULT_HOME_COUNTRY,
    }


def register_views(spark: SparkSession, airports: DataFrame, bookings: DataFrame) -> None:
    airports.createOrReplaceTempView("airports")
    bookings.createOrReplaceTempView("bookings")
    spark.createDataFrame([(z,) for z in valid_zone_ids()], "zone_id string").createOrReplaceTempView(
        "valid_time_zones")


def run_sql_report(spark: SparkSession, airports: DataFrame, bookings: DataFrame, sql: str, output_path: str,
                   args: dict | None = None) -> DataFrame:
    """Run ``sql`` (named parameters from ``args``) over the views, write CSV, return the written rows."""
    register_views(spark, airports, bookings)
    result = spark.sql(sql, args=args or {})
    curated.write_report_csv(result, output_path)
    return spark.read.schema(result.schema).option("header", True).csv(output_path)
