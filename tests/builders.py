"""Small hand-built inputs for edge-case tests.

All airports, carriers and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from farelens.sources.schemas import FARES, FETCH_LOG, FX_QUOTES, ROUTES, SEARCH_RESPONSES

RUN = dt.date(2025, 3, 1)
STAMP = dt.datetime(2025, 3, 1, 5, 0, 0)


def flight(price, name="Testair", stops="0", is_best=False, duration="2 hr", departure="9:00 AM", arrival="11:00 AM"):
    return (name, price, departure, arrival, duration, stops, is_best)


def attempt(mode, flights=None, error=None):
    return (mode, error, flights)


def request(request_id, attempts, origin="AAA", destination="BBB", days_ahead=30, run_date=RUN,
            fetched_at=STAMP, completed_at=None):
    completed = completed_at if completed_at is not None else fetched_at + dt.timedelta(seconds=3)
    return (request_id, run_date, fetched_at, completed, origin, destination,
            run_date + dt.timedelta(days=days_ahead), days_ahead, attempts)


def responses(spark, rows):
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def quotes(spark, rows):
    return spark.createDataFrame(rows, FX_QUOTES)


def no_quotes(spark):
    return spark.createDataFrame([], FX_QUOTES)


def fare(id_, price, origin="AAA", destination="BBB", days_ahead=30, fetched_at=STAMP, airline="Testair", raw=None, stops=0):
    return (id_, fetched_at, origin, destination, (fetched_at + dt.timedelta(days=days_ahead)).date(), days_ahead,
            airline, price, price, "USD", "2 hr", stops, raw)


def fares(spark, rows):
    return spark.createDataFrame(rows, FARES)


def log_row(id_, status, route="AAA-BBB", days_ahead=30, fetched_at=STAMP, n_records=1, message="mode=local"):
    return (id_, fetched_at, route, days_ahead, status, n_records, message)


def fetch_log(spark, rows):
    return spark.createDataFrame(rows, FETCH_LOG)


def routes(spark, rows):
    return spark.createDataFrame(rows, ROUTES)
