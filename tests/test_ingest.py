"""Offer cap, mode fallback, exchange rates and fare rows on hand-built requests."""

from __future__ import annotations

import datetime as dt
import json

import builders as B
from farelens.operators import fx, ingest, planning


def _decide(spark, rows, quotes=None):
    requests = ingest.distinct_requests(B.responses(spark, rows))
    q = quotes if quotes is not None else B.no_quotes(spark)
    rates = fx.fx_rates(q, requests.select("run_date"))
    return requests, rates


def test_bad_first_ten_fall_through_to_fallback(spark):
    local = [B.flight("Price unavailable")] * 10 + [B.flight("$100")]
    rows = [B.request(1, [B.attempt("local", local), B.attempt("fallback", [B.flight("$90")])])]
    requests, rates = _decide(spark, rows)
    won = ingest.mode_fallback(requests).collect()[0]
    assert (won.mode, won.mode_rank, won.n_records) == ("fallback", 1, 1)
    fares = ingest.fare_records(requests, rates).collect()
    assert [f.price_total for f in fares] == [90.0]


def test_empty_or_failed_attempts(spark):
    rows = [
        B.request(1, [B.attempt("local", []), B.attempt("fallback", [B.flight("$5")])]),
        B.request(2, [B.attempt("local", None, error="timeout"), B.attempt("fallback", None)]),
        B.request(3, None),
        B.request(4, []),
    ]
    requests, _ = _decide(spark, rows)
    won = {r.request_id: r for r in ingest.mode_fallback(requests).collect()}
    assert won[1].mode == "fallback" and won[1].n_records == 1
    for rid in (2, 3, 4):
        assert won[rid].mode is None and won[rid].mode_rank is None and won[rid].n_records == 0
    log = {r.id: r for r in ingest.fetch_log_build(requests).collect()}
    assert log[2].status == "error" and log[2].message == "All modes failed" and log[2].n_records == 0
    assert log[1].message == "mode=fallback"


def test_cap_keeps_source_order_and_bad_offers_use_slots(spark):
    flights = [B.flight(f"${p}") for p in (50, 40, 30)] + [B.flight(None)] * 7 + [B.flight("$1")]
    rows = [B.request(1, [B.attempt("local", flights)])]
    requests, rates = _decide(spark, rows)
    capped = ingest.offer_cap(requests).orderBy("pos").collect()
    assert [c.pos for c in capped] == list(range(10))
    fares = ingest.fare_records(requests, rates).orderBy("pos").collect()
    assert [(f.pos, f.price_total) for f in fares] == [(0, 50.0), (1, 40.0), (2, 30.0)]


def test_repeated_landing_counts_once(spark):
    row = B.request(7, [B.attempt("local", [B.flight("$10"), B.flight("$20")])])
    requests, rates = _decide(spark, [row, row, row])
    assert requests.count() == 1
    assert ingest.fare_records(requests, rates).count() == 2
    assert ingest.run_totals(requests).collect()[0].total_saved == 2


def test_fare_defaults_and_audit_json(spark):
    odd = ("Çelik Hava", "TRY 100", None, None, None, " 2 ", None)  # made-up carrier
    blank_stops = B.flight("$10", stops="Unknown", name=None)
    rows = [B.request(1, [B.attempt("local", [odd, blank_stops, B.flight("$3", stops=None)])])]
    requests, rates = _decide(spark, rows)
    fares = {f.pos: f for f in ingest.fare_rows(requests, rates).collect()}
    assert fares[0].airline == "Çelik Hava" and fares[0].duration == "" and fares[0].stops == 2
    assert fares[1].airline == "" and fares[1].stops is None
    assert fares[2].stops == 0
    assert fares[0].id == 1000 and fares[2].id == 1002
    audit = json.loads(fares[0].raw_offer)
    assert set(audit) == {"name", "price_raw", "price_usd", "departure", "arrival", "duration", "stops", "is_best"}
    assert audit["name"] == "Çelik Hava" and audit["price_raw"] == "TRY 100"
    assert audit["price_usd"] == fares[0].price_total == 2.74
    assert audit["departure"] == "" and audit["is_best"] is False and audit["stops"] == 2
    assert json.loads(fares[1].raw_offer)["stops"] is None


def test_rates_take_latest_valid_close_or_fallback(spark):
    day = B.RUN
    t1, t2 = dt.datetime(2025, 2, 28, 21), dt.datetime(2025, 2, 28, 22)
    q = B.quotes(spark, [
        (day, t1, "TRYUSD=X", 0.03),      # earlier valid close is never used
        (day, t2, "TRYUSD=X", -1.0),
        (day, t1, "EURUSD=X", 1.1),
        (day, t2, "EURUSD=X", float("nan")),
        (day, t2, "GBPUSD=X", 1.2),
        (day, t2, "GBPUSD=X", 1.3),       # ties at the latest time: the largest valid
        (day, t2, "gbpusd=x", 9.0),       # wrong case is ignored
        (day, t2, "USDTRY=X", 30.0),
    ])
    rows = [B.request(1, [B.attempt("local", [B.flight("$1")])])]
    _, rates = _decide(spark, rows, q)
    got = {r.currency: (r.rate, r.source) for r in rates.collect()}
    assert got == {
        "TRY": (0.0274, "fallback"),
        "EUR": (1.08, "fallback"),
        "GBP": (1.3, "live"),
        "USD": (1.0, "fixed"),
    }


def test_search_plan_numbers_route_major(spark):
    catalog = B.routes(spark, [
        (0, "AAA", "BBB", "AAA→B", "Europe", 100),
        (1, "AAA", "CCC", "AAA→C ", "Europe", 200),
        (2, "AAA", "BBB", "AAA→B2", "Africa", 150),  # supersedes row 0
    ])
    days = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 3),)], "run_date date")
    plan = planning.search_plan(catalog, days).collect()
    assert len(plan) == 2 * 2 * 3
    first_day = sorted((p.request_seq, p.destination, p.days_ahead, p.label) for p in plan if p.run_date == dt.date(2025, 1, 1))
    assert first_day[0] == (0, "CCC", 7, "AAA→C ")
    assert first_day[3] == (3, "BBB", 7, "AAA→B2")
    assert all(p.departure_date == p.run_date + dt.timedelta(days=p.days_ahead) for p in plan)
