"""Landed inputs: search responses and exchange-rate closes.

A landed search response holds one whole request: its attempts in priority
order, each with an error text or a list of flights. Keeping the request in
one row lets the offer cap and the mode fallback run as array expressions
inside each row, with no shuffle and no streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Currencies the collector converts; each is quoted by the ticker <CCY>USD=X.
CONVERTED_CURRENCIES = ["TRY", "EUR", "GBP"]


def converted_tickers(currencies: list[str] = CONVERTED_CURRENCIES) -> list[str]:
    """Tickers quoting USD per unit of each converted currency."""
    return [f"{c}USD=X" for c in currencies]


def scan_search_attempts(requests: DataFrame) -> DataFrame:
    """One row per search attempt of each distinct request.

    ``requests`` is the output of ``operators.ingest.distinct_requests``. A
    request with NULL or empty attempts gives one row with NULL
    ``mode_rank``, ``mode`` and ``error`` and ``n_flights`` 0.
    """
    exploded = requests.select(
        "request_id",
        "run_date",
        "origin",
        "destination",
        "days_ahead",
        F.posexplode_outer("attempts").alias("mode_rank", "a"),
    )
    return exploded.select(
        "request_id",
        "run_date",
        "origin",
        "destination",
        "days_ahead",
        F.col("mode_rank").cast("int").alias("mode_rank"),
        F.col("a.mode").alias("mode"),
        F.col("a.error").alias("error"),
        F.coalesce(F.col("a.n_flights"), F.lit(0)).cast("int").alias("n_flights"),
    )


def scan_fx_quotes(quotes: DataFrame, currencies: list[str] = CONVERTED_CURRENCIES) -> DataFrame:
    """Closes of the converted currencies' ``<CCY>USD=X`` tickers.

    Tickers match exactly (case matters); inverse and other tickers are
    dropped. ``close`` is copied as landed, NULL and NaN included.
    """
    return quotes.where(F.col("ticker").isin(converted_tickers(currencies))).select(
        "run_date",
        "quote_ts",
        F.substring("ticker", 1, 3).alias("currency"),
        "close",
    )
