"""Carrier reports, the audit and price limits with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import builders as B
from pyspark.sql import functions as F

from farelens.functions.prices import whole_number
from farelens.operators import competition, quality, reports, trends

ROWS = [
    # One search: A and B tie at 10, a repeated save adds an offer but no win.
    ("A", 10.0, 0), ("A", 10.0, 0), ("B", 10.0, 0), ("C", 30.0, 0), (None, 1.0, 0), ("", 1.0, 0),
    # Another: only C has a price.
    ("A", None, 1), ("C", 5.0, 1),
]


def _fares(spark):
    hour = dt.timedelta(hours=1)
    return B.fares(spark, [B.fare(i, p, fetched_at=B.STAMP + h * hour, airline=a) for i, (a, p, h) in enumerate(ROWS)])


def test_carrier_share(spark):
    got = {r.airline: (r.n_offers, r.offer_share, r.n_wins, r.win_share) for r in competition.carrier_share(_fares(spark)).collect()}
    assert got == {"A": (3, 0.5, 1, 1 / 3), "B": (1, 1 / 6, 1, 1 / 3), "C": (2, 1 / 3, 1, 1 / 3)}


def test_route_horizon_spread(spark):
    row = competition.route_horizon_spread(_fares(spark)).first()
    assert (row.n_carriers, row.cheapest, row.min_avg, row.dearest, row.max_avg, row.gap) == (3, "A", 10.0, "C", 17.5, 7.5)


def test_cheapest_offers_keeps_the_latest_day(spark):
    later = B.STAMP + dt.timedelta(days=1)
    fares = [B.fare(1, 1.0), B.fare(2, 9.0, fetched_at=later), B.fare(3, None, fetched_at=later), B.fare(4, 7.0, fetched_at=later)]
    assert [(r.rank, r.id) for r in trends.cheapest_offers(B.fares(spark, fares)).orderBy("rank").collect()] == [(1, 4), (2, 2)]


def test_record_low_fares(spark):
    day = lambda n: B.STAMP + dt.timedelta(days=n)
    prices = [(0, 50.0), (1, 60.0), (2, 50.0), (3, 40.0), (3, 40.0), (3, None), (4, 30.5)]
    # The rows of later days come first: the order of appending does not matter.
    fares = [B.fare(i, p, fetched_at=day(n)) for i, (n, p) in enumerate(reversed(prices))]
    rows = trends.record_low_fares(B.fares(spark, fares)).orderBy("fetch_date").collect()
    assert [(r.fetch_date, r.min_fare, r.prev_low, r["drop"], r.id) for r in rows] == [
        (day(3).date(), 40.0, 50.0, 10.0, 2), (day(4).date(), 30.5, 40.0, 9.5, 0)
    ]


def test_nonstop_premium(spark):
    offers = [(0, 150.0), (0, 90.0), (1, 100.0), (2, 60.0), (None, 1.0), (0, None)]
    row = trends.nonstop_premium(B.fares(spark, [B.fare(i, p, stops=s) for i, (s, p) in enumerate(offers)])).first()
    assert (row.n_nonstop, row.n_connecting, row.avg_nonstop, row.avg_connecting, row.premium_pct) == (2, 2, 120.0, 80.0, 50.0)
    only = trends.nonstop_premium(B.fares(spark, [B.fare(1, 10.0, stops=0)])).first()
    assert only.avg_connecting is None and only.premium_pct is None


def test_large_prices_and_stops_count(spark):
    row = reports.route_horizon_stats(B.fares(spark, [B.fare(1, 100.0), B.fare(2, 2e16)]), B.routes(spark, [])).first().asDict()
    assert 10_000_000_000_000_050 in row.values() and 2 in row.values()
    texts = spark.createDataFrame([("1000000000",), ("0000000002",), ("two",)], "t string")
    assert [r[0] for r in texts.select(whole_number(F.col("t"))).collect()] == [1_000_000_000, 2, None]


def test_audit_reads_json_strictly(spark):
    # Made-up audit copies, some damaged on purpose.
    copies = {
        1: ('{"name":"X","price_usd":10.0} trailing', ["invalid"]),
        2: ('{"name":"X","price_usd":Infinity}', ["invalid"]),
        3: ('{"name":"X","price_usd":-NaN}', ["invalid"]),
        4: ('{"name":"X","price_usd":10.0,"more":[1,NaN]}', []),
        5: ('{"name":"A: NaN, B","price_usd":10.0}', []),
        6: ('{"name":"X","name":"X","price_usd":10.0}', []),
        7: ('{"name":"X","price_usd":NaN}', ["price_mismatch"]),
        8: ('[1]', ["invalid"]),
        9: ('{"name":"X","price_usd":"10.0"}', ["price_mismatch"]),
    }
    fares = B.fares(spark, [B.fare(i, 10.0, airline="A: NaN, B" if i == 5 else "X", raw=c[0]) for i, c in copies.items()])
    got = {i: [] for i in copies}
    for r in quality.raw_offer_audit(fares).collect():
        got[r.id].append(r.issue)
    assert got == {i: c[1] for i, c in copies.items()}
