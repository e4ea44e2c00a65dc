"""Repricing, cleanup, medians, the search plan and the forecast on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

import builders as B
from farelens.operators import cleanup, forecast, planning, repricing, trends

HOUR = dt.timedelta(hours=1)


def _quote(at, close, ticker="TRYUSD=X", run=B.RUN):
    return (run, at, ticker, close)


def test_a_fare_takes_the_last_valid_rate_before_it(spark):
    """A tie, a late quote, bad closes, and a rate that is carried over days without quotes."""
    quotes = [
        _quote(B.STAMP - 100 * HOUR, 0.02), _quote(B.STAMP - 100 * HOUR, 0.03), _quote(B.STAMP - 2 * HOUR, float("nan")),
        _quote(B.STAMP - HOUR, None), _quote(B.STAMP, 0.04), _quote(B.STAMP, 0.04), _quote(B.STAMP + HOUR / 60, 0.05),
        _quote(B.STAMP, 9.0, "USDTRY=X"), _quote(B.STAMP + HOUR, 2.0, "EURUSD=X"),
    ]
    raw = lambda price: f'{{"price_raw": {price}, "price_usd": NaN}}'
    lira = raw('"TRY 1,000"')
    rows = [
        B.fare(1, 5.0, raw=lira, fetched_at=B.STAMP - HOUR), B.fare(2, None, raw=lira), B.fare(3, 5.0, raw=lira, fetched_at=B.STAMP + HOUR),
        B.fare(4, 5.0, raw=lira, fetched_at=B.STAMP - 200 * HOUR), B.fare(5, 5.0, raw=raw('"EUR 10"')), B.fare(6, 5.0, raw=raw('"JPY 10"')),
        B.fare(7, 5.0, raw=raw("10")), B.fare(8, 5.0, raw=None), B.fare(9, 5.0, raw=raw('"soon"')), B.fare(10, None, raw="{broken"),
    ]
    fares = B.fares(spark, rows)
    found = repricing.repriced_fares(fares, B.quotes(spark, quotes)).collect()
    assert {r.id: (r.src_currency, r.rate, r.price_total) for r in found} == {
        1: ("TRY", 0.03, 30.0), 2: ("TRY", 0.04, 40.0), 3: ("TRY", 0.05, 50.0), 4: ("TRY", 0.0274, 27.4), 5: ("EUR", 1.08, 10.8),
        6: ("JPY", 1.0, 10.0), 7: (None, None, 5.0), 8: (None, None, 5.0), 9: (None, None, 5.0), 10: (None, None, None),
    }
    assert len(found) == len(rows) and all(r.price_base == r.price_total for r in found)


def test_verdicts_and_a_second_run(spark):
    good, later = '{"name": "Testair", "price_usd": 10.0}', B.STAMP + HOUR
    # Days ahead are counted from the fetch, so all these searches have the same departure.
    rows = [
        B.fare(1, 10.0, raw=good), B.fare(2, 10.0, raw=good), B.fare(3, None, raw=good, airline=None), B.fare(4, None, raw=good, airline=None),
        B.fare(5, 11.0, raw=good, fetched_at=later), B.fare(6, 10.0, raw=good, days_ahead=7), B.fare(7, 10.0, raw=good, days_ahead=7, fetched_at=later),
        B.fare(8, 12.0, raw=None, days_ahead=7, fetched_at=later), B.fare(9, 12.0, raw="{broken", days_ahead=90),
    ]
    fares = B.fares(spark, rows)
    found = {r.id: r.verdict for r in cleanup.fare_verdicts(fares).collect()}
    assert found == {1: "kept", 2: "repeat", 3: "unpriced", 4: "repeat", 5: "price_mismatch", 6: "superseded", 7: "kept", 8: "kept", 9: "kept"}
    kept = fares.where(fares.id.isin([i for i, v in found.items() if v == "kept"]))
    assert {r.verdict for r in cleanup.fare_verdicts(kept).collect()} == {"kept"}


def test_a_stray_run_date_adds_only_its_own_searches(spark):
    routes = B.routes(spark, [(1, "AAA", "BBB", "AAA→B", "Europe", 100)])
    dates = spark.createDataFrame([(dt.date(1, 1, 1),), (B.RUN,), (B.RUN,)], "run_date date")
    plan = planning.search_plan(routes, dates)
    assert sorted((r.run_date.year, r.request_seq) for r in plan.collect()) == [(1, 0), (1, 1), (1, 2), (2025, 0), (2025, 1), (2025, 2)]


def test_record_lows_name_the_first_offer_at_the_price(spark):
    day = lambda n: B.STAMP + 24 * n * HOUR
    rows = [B.fare(9, 50.0), B.fare(8, 40.0, fetched_at=day(1)), B.fare(3, 40.0, fetched_at=day(1), airline=None), B.fare(2, 45.0, fetched_at=day(1)),
            B.fare(1, 40.0, fetched_at=day(2)), B.fare(5, None, fetched_at=day(3)), B.fare(6, 39.5, fetched_at=day(4))]
    found = trends.record_low_fares(B.fares(spark, rows)).collect()
    assert sorted((r.id, r.airline, r.min_fare, r.prev_low, r.drop) for r in found) == [(3, None, 40.0, 50.0, 10.0), (6, "Testair", 39.5, 40.0, 0.5)]


def test_forecast_learns_from_past_trips_only(spark):
    """Fares double in the last month. What is collected in the forecast period, at a hundred times the price, changes nothing."""
    rng = random.Random(5)

    def rows(late_price):
        for i, day in enumerate(range(200)):
            departure = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
            base = rng.uniform(80, 120)
            for ahead, price in ((90, base), (30, base), (7, 2 * base if day < 176 else late_price)):
                if day - ahead <= 184:
                    yield B.fare(10 * i + ahead % 10, round(price, 2), days_ahead=ahead, fetched_at=departure - dt.timedelta(days=ahead))

    results = []
    for late_price in (200.0, 20_000.0):
        rng.seed(5)
        found = forecast.fare_forecast(B.fares(spark, list(rows(late_price)))).collect()
        results.append({r.departure_date: r.forecast_t7 for r in found})
        assert all(1.7 < r.forecast_t7 / r.avg_t30 < 2.3 for r in found)
        assert len(found) > 20 and any(r.actual_t7 is None for r in found) and any(r.actual_t7 for r in found)
    assert results[0] == results[1]
