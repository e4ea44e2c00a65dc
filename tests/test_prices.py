"""Price texts: currency, amount, verdict and USD conversion at fallback rates."""

from __future__ import annotations

import pytest

import builders as B
from farelens.operators import fx, ingest

NBSP = " "

# (price text, currency, USD at the fallback rates or a verdict)
CASES = [
    (f"TRY{NBSP}32,351", "TRY", 886.42),
    ("$1,250", "USD", 1250.00),
    ("$850", "USD", 850.00),
    ("EUR 99.50", "EUR", 107.46),
    ("GBP 100", "GBP", 127.00),
    ("TRY 25", "TRY", 0.69),
    ("TRY 175", "TRY", 4.79),
    ("€100", "USD", 100.00),
    ("100 EUR", "USD", 100.00),
    ("JPY 5,000", "JPY", 5000.00),
    ("EUR 1.234,56", "EUR", 1.33),
    ("-$50", "USD", 50.00),
    ("$0", "USD", 0.00),
    (f"{NBSP} $12", "USD", 12.00),
    ("eur 5", "USD", 5.00),
    ("Price unavailable", "USD", "unparseable"),
    ("1.2.3", "USD", "unparseable"),
    (None, None, "missing"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    flights = [B.flight(p) for p, _, _ in CASES]
    # One request per case keeps every offer within the cap of ten.
    rows = [B.request(i, [B.attempt("local", [f])]) for i, f in enumerate(flights)]
    requests = ingest.distinct_requests(B.responses(spark, rows))
    rates = fx.fx_rates(B.no_quotes(spark), requests.select("run_date"))
    detect = {r.request_id: r for r in ingest.currency_detect(requests).collect()}
    validate = {r.request_id: r for r in ingest.offer_validate(requests).collect()}
    usd = {r.request_id: r for r in ingest.usd_convert(requests, rates).collect()}
    return detect, validate, usd


@pytest.mark.parametrize("i", range(len(CASES)))
def test_price_case(parsed, i):
    detect, validate, usd = parsed
    text, currency, expected = CASES[i]
    assert detect[i].src_currency == currency
    if isinstance(expected, str):
        assert validate[i].verdict == expected
        assert i not in usd
    else:
        assert validate[i].verdict == "ok"
        assert usd[i].price_usd == expected


def test_unknown_currency_flags_rate(parsed):
    _, _, usd = parsed
    jpy = [r for r in usd.values() if r.src_currency == "JPY"][0]
    assert jpy.rate == 1.0 and jpy.rate_known is False
    assert all(r.rate_known for r in usd.values() if r.src_currency != "JPY")


def test_cents_rounding_matches_python(spark):
    """Rounding to cents follows Python's round() on the exact double."""
    import random

    from pyspark.sql import functions as F

    from farelens.functions.money import round_cents

    rng = random.Random(7)
    values = [rng.randint(1, 200_000) * 0.0274 for _ in range(3000)] + [175 * 0.0274, 25 * 0.0274, 2.675, 1.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]
