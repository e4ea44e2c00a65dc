"""Audits checked against brute-force Python over hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import builders as B
from farelens.operators import quality, sketches


def _brute_streaks(rows):
    out = {}
    for key in {(r[2], r[3]) for r in rows}:
        seq = sorted((r for r in rows if (r[2], r[3]) == key), key=lambda r: r[0])
        longest = run = 0
        last_ok = None
        for r in seq:
            if r[4] == "success":
                run = 0
                last_ok = r[1]
            else:
                run += 1
                longest = max(longest, run)
        out[key] = (len(seq), run, longest, last_ok)
    return out


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1 << 20])
def test_failure_streaks_match_brute_force(spark, chunk):
    rng = random.Random(chunk)
    rows = []
    for i in range(400):
        route = rng.choice(["AAA-BBB", "AAA-CCC", "HOT-HOT", "HOT-HOT", "HOT-HOT"])
        status = rng.choice(["success", "error", "error", None, "Success"])
        rows.append(B.log_row(i * 3 + rng.randint(0, 2), status, route=route, days_ahead=rng.choice([7, 30]),
                              fetched_at=B.STAMP + dt.timedelta(minutes=i)))
    rows.append(B.log_row(5000, "error", route="ALL-FAIL"))
    rows.append(B.log_row(5001, "error", route="ALL-FAIL"))
    got = {(r.route, r.days_ahead): (r.n_rows, r.current_streak, r.longest_streak, r.last_success_at)
           for r in quality.failure_streaks(B.fetch_log(spark, rows), chunk=chunk).collect()}
    assert got == _brute_streaks(rows)


def test_raw_offer_audit_issues(spark):
    rows = [
        B.fare(1, 10.0, raw=None),
        B.fare(2, 10.0, raw="{not json"),
        B.fare(3, 10.0, raw="[1, 2]"),
        B.fare(4, None, raw='{"name": "Testair", "price_usd": NaN}'),
        B.fare(5, 10.0, raw='{"name": "Testair", "price_usd": NaN}'),
        B.fare(6, 10.0, raw='{"name": "Testair", "price_usd": 10.5}'),
        B.fare(7, 10.0, raw='{"name": "Other", "price_usd": 10.0}'),
        B.fare(8, 10.0, raw='{"name": "Testair", "price_usd": "10.0"}'),
        B.fare(9, 10.0, airline=None, raw='{"name": "", "price_usd": 10}'),
        B.fare(10, 10.0, raw='{"name": 5, "price_usd": 10.0}'),
        B.fare(11, None, raw='{"name": "Testair", "price_usd": 3.0}'),
        B.fare(12, 10.0, raw='{"name": "Testair", "price_usd": 10.0},"b":{}'),
        B.fare(13, 10.0, raw='{"name": "Testair", "price_usd": 10.0},{}'),
        B.fare(14, 10.0, raw='{"more": {"a": 1}, "name": "Testair", "price_usd": 10.0}'),
    ]
    got = sorted((r.id, r.issue) for r in quality.raw_offer_audit(B.fares(spark, rows)).collect())
    assert got == [
        (1, "missing"), (2, "invalid"), (3, "invalid"), (5, "price_mismatch"), (6, "price_mismatch"),
        (7, "name_mismatch"), (8, "price_mismatch"), (10, "name_mismatch"), (11, "price_mismatch"),
        (12, "invalid"), (13, "invalid"),
    ]


def test_repeated_saves_treat_nulls_as_equal(spark):
    rows = [B.fare(1, 10.0, airline=None), B.fare(2, 10.0, airline=None), B.fare(3, 10.0), B.fare(4, None), B.fare(5, None)]
    got = sorted((r.min_id, r.n_copies) for r in quality.repeated_saves(B.fares(spark, rows)).collect())
    assert got == [(1, 2), (4, 2)]


def test_approximate_statistics_stay_within_bounds(spark, mid_dir):
    from farelens.sources.tables import read_table
    import math

    fares = read_table(spark, mid_dir, "fares")
    pdf = fares.select("origin", "destination", "days_ahead", "airline", "price_total").toPandas()
    pct = sketches.approx_route_fare_percentiles(fares).toPandas()
    for r in pct.itertuples():
        prices = sorted(pdf[(pdf.origin == r.origin) & (pdf.destination == r.destination)
                            & (pdf.days_ahead == r.days_ahead)].price_total.dropna())
        assert r.n == len(prices)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * len(prices))
            ranks = [i + 1 for i, p in enumerate(prices) if p == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(prices)
    carriers = sketches.approx_distinct_carriers(fares).toPandas()
    for r in carriers.itertuples():
        names = pdf[(pdf.origin == r.origin) & (pdf.destination == r.destination)].airline
        exact = names[names.notna() & (names != "")].nunique()
        assert abs(r.n_carriers - exact) <= math.ceil(0.05 * exact)
