"""Exchange rates: one USD rate per run date and converted currency.

For a run date and currency the rate comes from that run's quotes of the
``<CCY>USD=X`` ticker: among the quotes with the latest ``quote_ts`` the
largest valid close (not NULL, not NaN, above 0). Without one the fixed
fallback applies; an earlier valid close is never used. USD is always 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.sources.landed import CONVERTED_CURRENCIES, scan_fx_quotes

# Fallback USD value of one unit of each converted currency.
FALLBACK_RATES = {"TRY": 0.0274, "EUR": 1.08, "GBP": 1.27}


def valid_close(close):
    """The close when it can serve as a rate, else NULL."""
    return F.when(close.isNotNull() & ~F.isnan(close) & (close > 0), close)


def latest_valid_closes(quotes: DataFrame, currencies: list[str] = CONVERTED_CURRENCIES) -> DataFrame:
    """Per (run_date, currency): the largest valid close at the latest quote time.

    NULL ``live_rate`` when no quote at that time is valid. Two hash
    aggregations: first per quote time, then the latest time per pair.
    """
    per_time = (
        scan_fx_quotes(quotes, currencies)
        .groupBy("run_date", "currency", "quote_ts")
        .agg(F.max(valid_close(F.col("close"))).alias("best"))
    )
    return per_time.groupBy("run_date", "currency").agg(F.max_by("best", "quote_ts").alias("live_rate"))


def fx_rates(
    quotes: DataFrame,
    run_dates: DataFrame,
    fallback_rates: dict[str, float] = FALLBACK_RATES,
) -> DataFrame:
    """Rate per run date and currency, with ``source`` live, fallback or fixed.

    ``run_dates`` is a frame with a ``run_date`` column (repeats allowed).
    The result has at most ``len(fallback_rates) + 1`` rows per run date.
    """
    currencies = list(fallback_rates)
    fallback = F.create_map(*[x for c in currencies for x in (F.lit(c), F.lit(float(fallback_rates[c])))])
    dates = run_dates.select("run_date").distinct()
    wanted = dates.select("run_date", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"))
    # Only the quotes of the wanted run dates are aggregated.
    live = latest_valid_closes(quotes.join(dates, "run_date", "left_semi"), currencies)
    converted = wanted.join(live, ["run_date", "currency"], "left").select(
        "run_date",
        "currency",
        F.coalesce("live_rate", F.element_at(fallback, F.col("currency"))).alias("rate"),
        F.when(F.col("live_rate").isNotNull(), F.lit("live")).otherwise(F.lit("fallback")).alias("source"),
    )
    usd = dates.select("run_date", F.lit("USD").alias("currency"), F.lit(1.0).alias("rate"), F.lit("fixed").alias("source"))
    return converted.unionByName(usd)
