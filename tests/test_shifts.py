"""Shift days against trying every split, on stored fares and on planted series."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest

import builders as B
from farelens.operators import trends
from farelens.sources.tables import read_table


def _best_split(levels: list[float]) -> tuple[int, float]:
    """First position of the second part, and the share of the variance that the split explains."""
    around = lambda part: sum((x - statistics.fmean(part)) ** 2 for x in part)
    left = {i: around(levels[:i]) + around(levels[i:]) for i in range(7, len(levels) - 6)}
    best = min(left, key=lambda i: (round(left[i] / around(levels), 12), i))
    return best, 1 - left[best] / around(levels)


def test_matches_trying_every_split(spark, mid_dir):
    fares = read_table(spark, mid_dir, "fares")
    series = defaultdict(list)
    for r in sorted(trends.daily_means(fares).where("avg_fare is not null").collect(), key=lambda r: r.fetch_date):
        series[r.origin, r.destination, r.days_ahead].append((r.fetch_date, r.avg_fare))
    long = {key: days for key, days in series.items() if len(days) >= 14 and max(x for _, x in days) - min(x for _, x in days) > 0.001}
    found = {(r.origin, r.destination, r.days_ahead): r for r in trends.fare_shift_days(fares).collect()}
    assert set(found) == set(long) and found
    for key, days in long.items():
        levels, r = [x for _, x in days], found[key]
        at, explained = _best_split(levels)
        assert (r.n_days, r.shift_day) == (len(days), days[at][0])
        assert (r.avg_before, r.avg_after) == pytest.approx((statistics.fmean(levels[:at]), statistics.fmean(levels[at:])))
        assert r.explained == pytest.approx(explained, abs=1e-9)


def test_a_planted_shift_is_found_and_noise_is_not(spark):
    at = lambda day: B.STAMP + dt.timedelta(days=day)
    noise = lambda day: day * 7 % 5
    rows = [B.fare(day, 100.0 + noise(day) + 50 * (day >= 12), fetched_at=at(day)) for day in range(30)]
    rows += [B.fare(100 + day, 100.0 + noise(day), origin="CCC", fetched_at=at(day)) for day in range(30)]
    rows += [B.fare(200 + day, 80.0, origin="FLT", fetched_at=at(day)) for day in range(30)]
    rows += [B.fare(300 + day, 80.0 + day, origin="NEW", fetched_at=at(day)) for day in range(13)] + [B.fare(400, None, origin="NEW", fetched_at=at(13))]
    found = {r.origin: r for r in trends.fare_shift_days(B.fares(spark, rows)).collect()}
    assert set(found) == {"AAA", "CCC"}
    assert found["AAA"].shifted and found["AAA"].shift_day == at(12).date() and not found["CCC"].shifted
