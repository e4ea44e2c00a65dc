"""Quarterly percentiles from stored monthly summaries, held against all prices they cover."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

import builders as B
from farelens.operators.sketches import monthly_price_summaries, quarter_percentiles
from farelens.plans import storage
from farelens.sources.tables import read_table


def _check(found, fares):
    prices = defaultdict(list)
    for r in fares.where("price_total is not null").collect():
        prices[r.origin, r.destination, r.days_ahead, r.fetched_at.year * 12 + r.fetched_at.month].append(r.price_total)
    rows = found.collect()
    assert {(r.origin, r.destination, r.days_ahead, r.month.year * 12 + r.month.month) for r in rows} == set(prices)
    assert len(rows) == len(prices)
    for r in rows:
        month = r.month.year * 12 + r.month.month
        covered = sorted(x for back in range(3) for x in prices.get((r.origin, r.destination, r.days_ahead, month - back), []))
        assert r.n == len(covered) and r.month.day == 1
        assert covered[0] <= r.p10 <= r.p50 <= r.p90 <= covered[-1]
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert bisect_left(covered, value) <= (q + 0.02) * r.n and bisect_right(covered, value) >= (q - 0.02) * r.n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_percentiles_keep_their_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    _check(storage.monthly_fare_sketches(spark, folder), read_table(spark, folder, "fares"))


def test_sorted_prices_of_a_hot_route_and_gaps_between_months(spark):
    """Made-up fares: one month with many prices in rising order, a month without prices, and a quarter over New Year."""
    at = lambda month, year=2025: dt.datetime(year, month, 15, 5)
    rows = [B.fare(i, float(i), fetched_at=at(1)) for i in range(60_000)]
    rows += [B.fare(70_000, 5.0, fetched_at=at(12, 2024)), B.fare(70_001, None, fetched_at=at(2)), B.fare(70_002, 9.0, fetched_at=at(4))]
    fares = B.fares(spark, rows)
    _check(quarter_percentiles(monthly_price_summaries(fares)), fares)
