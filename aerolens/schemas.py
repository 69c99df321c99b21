"""Schemas of the raw inputs, the parsed events and the curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of an airport line, in file order, with their declared types.
AIRPORT_FIELDS = [
    ("airport_id", T.IntegerType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("IATA", T.StringType()),
    ("ICAO", T.StringType()),
    ("lat", T.FloatType()),
    ("lon", T.FloatType()),
    ("alt", T.IntegerType()),
    ("timezone", T.FloatType()),
    ("DST", T.StringType()),
    ("timezone_tz", T.StringType()),
    ("type", T.StringType()),
    ("source", T.StringType()),
]
AIRPORT_COLUMNS = [name for name, _ in AIRPORT_FIELDS]
AIRPORT_STRING_COLUMNS = [name for name, t in AIRPORT_FIELDS if isinstance(t, T.StringType)]
AIRPORT_CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AIRPORT_FIELDS])

CURATED_AIRPORT_SCHEMA = T.StructType(
    AIRPORT_CSV_SCHEMA.fields + [T.StructField("execution_datetime", T.TimestampType(), True)]
)

# Element types of the two lists of a travel record, limited to the fields the
# jobs project.  Fields outside these paths are never read, so they can never
# make a line unreadable.
PASSENGER_TYPE = T.StructType([
    T.StructField("uci", T.StringType(), True),
    T.StructField("age", T.LongType(), True),
    T.StructField("passengerType", T.StringType(), True),
])
FLIGHT_TYPE = T.StructType([
    T.StructField("operatingAirline", T.StringType(), True),
    T.StructField("originAirport", T.StringType(), True),
    T.StructField("destinationAirport", T.StringType(), True),
    T.StructField("departureDate", T.StringType(), True),
    T.StructField("arrivalDate", T.StringType(), True),
])
PRODUCT_TYPE = T.StructType([
    T.StructField("bookingStatus", T.StringType(), True),
    T.StructField("flight", FLIGHT_TYPE, True),
])
CORRUPT_COLUMN = "_corrupt_record"

# Declared schema of one feed line.  ``eventId`` is a text field, so any JSON
# value is accepted there and kept as its JSON text.
BOOKING_EVENT_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("event", T.StructType([
        T.StructField("DataElement", T.StructType([
            T.StructField("travelrecord", T.StructType([
                T.StructField("passengersList", T.ArrayType(PASSENGER_TYPE, True), True),
                T.StructField("productsList", T.ArrayType(PRODUCT_TYPE, True), True),
                T.StructField("recordLocator", T.StringType(), True),
                T.StructField("creationDate", T.StringType(), True),
            ]), True),
        ]), True),
    ]), True),
    T.StructField(CORRUPT_COLUMN, T.StringType(), True),
])

# The ten value columns of a flattened booking row, in curated order.
BOOKING_VALUE_COLUMNS = [
    "event_timestamp",
    "passenger_uci",
    "passenger_age",
    "passenger_type",
    "booking_status",
    "operating_airline",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
    "arrival_datetime",
]

CURATED_BOOKING_SCHEMA = T.StructType([
    T.StructField("event_timestamp", T.StringType(), True),
    T.StructField("passenger_uci", T.StringType(), True),
    T.StructField("passenger_age", T.LongType(), True),
    T.StructField("passenger_type", T.StringType(), True),
    T.StructField("booking_status", T.StringType(), True),
    T.StructField("operating_airline", T.StringType(), True),
    T.StructField("origin_airport", T.StringType(), True),
    T.StructField("destination_airport", T.StringType(), True),
    T.StructField("departure_datetime", T.StringType(), True),
    T.StructField("arrival_datetime", T.StringType(), True),
    T.StructField("arrival_date", T.DateType(), True),
    T.StructField("execution_datetime", T.TimestampType(), True),
])

# A booking identity: one passenger on one flight departure.  There is no
# booking id in the feed; a moved departure time makes a new identity.
IDENTITY_COLUMNS = [
    "passenger_uci",
    "operating_airline",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
]

CURRENT_STATE_COLUMNS = IDENTITY_COLUMNS + [
    "event_timestamp",
    "booking_status",
    "arrival_datetime",
    "arrival_date",
]

REPORT_SCHEMA = T.StructType([
    T.StructField("destination_country", T.StringType(), True),
    T.StructField("season", T.StringType(), True),
    T.StructField("day_of_week", T.StringType(), True),
    T.StructField("no_of_passengers", T.LongType(), True),
])

QUARANTINE_SCHEMA = T.StructType([T.StructField("raw_record", T.StringType(), True)])

BOOKING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])
