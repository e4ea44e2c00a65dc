"""Fixed schemas of every table the engine reads or writes.

Reading with an explicit schema avoids inference passes over large inputs and
makes an empty input produce an empty frame with the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("departure", T.StringType()),
        T.StructField("arrival", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("stops", T.StringType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)

ATTEMPT = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("flights", T.ArrayType(FLIGHT)),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("days_ahead", T.IntegerType()),
        T.StructField("attempts", T.ArrayType(ATTEMPT)),
    ]
)

FARES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("days_ahead", T.IntegerType()),
        T.StructField("airline", T.StringType()),
        T.StructField("price_total", T.DoubleType()),
        T.StructField("price_base", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("stops", T.IntegerType()),
        T.StructField("raw_offer", T.StringType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("days_ahead", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_records", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_order", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("distance_km", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("list_order", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

LOAD_FACTORS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("load_factor", T.DoubleType()),
    ]
)

FX_QUOTES = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("quote_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
    ]
)

# Name of each table as landed or stored, mapped to its schema.
TABLE_SCHEMAS = {
    "search_responses": SEARCH_RESPONSES,
    "fares": FARES,
    "fetch_log": FETCH_LOG,
    "routes": ROUTES,
    "watchlist": WATCHLIST,
    "load_factors": LOAD_FACTORS,
    "fx_quotes": FX_QUOTES,
}

FARE_COLUMNS = [f.name for f in FARES.fields]
FETCH_LOG_COLUMNS = [f.name for f in FETCH_LOG.fields]
