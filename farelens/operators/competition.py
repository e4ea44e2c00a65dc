"""How carriers compete on a route: their shares, and how far their fares lie apart.

Fares without an airline are left out. Airline texts compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.money import exact_mean
from farelens.operators.enrich import fetch_date


def _with_airline(fares: DataFrame) -> DataFrame:
    return fares.where(F.col("airline") != "")


def carrier_share(fares: DataFrame) -> DataFrame:
    """Each carrier's share of offers and of lowest-fare wins per route and month.

    All offers of one search share their time, route and horizon. The carriers
    with its lowest price win it once each, however often the offers were saved.
    """
    search = ["fetched_at", "origin", "destination", "days_ahead"]
    offers = _with_airline(fares).groupBy(*search, "airline").agg(
        F.count("*").alias("n"), F.min("price_total").alias("lowest")
    )
    won = F.col("lowest") == F.min("lowest").over(Window.partitionBy(*search))
    market = ["origin", "destination", "month"]
    carriers = (
        offers.withColumn("won", F.coalesce(won, F.lit(False)).cast("long"))
        .groupBy("origin", "destination", F.to_date(F.trunc("fetched_at", "month")).alias("month"), "airline")
        .agg(F.sum("n").alias("n_offers"), F.sum("won").alias("n_wins"))
    )
    whole = Window.partitionBy(*market)
    return carriers.select(
        *market,
        "airline",
        "n_offers",
        (F.col("n_offers") / F.sum("n_offers").over(whole)).alias("offer_share"),
        "n_wins",
        F.try_divide("n_wins", F.sum("n_wins").over(whole)).alias("win_share"),
    )


def route_horizon_spread(fares: DataFrame) -> DataFrame:
    """Gap between the cheapest and the dearest carrier's mean fare per route, day and horizon."""
    group = ["fetch_date", "origin", "destination", "days_ahead"]
    means = (
        _with_airline(fares)
        .where("price_total is not null")
        .groupBy(fetch_date().alias("fetch_date"), *group[1:], "airline")
        .agg(exact_mean(F.col("price_total")).alias("mean"))
    )
    # On ties the first airline text counts, so the dearest is the least by negated mean.
    ends = means.groupBy(*group).agg(
        F.count("*").alias("n_carriers"),
        F.min(F.struct("mean", "airline")).alias("low"),
        F.min(F.struct((-F.col("mean")).alias("negated"), "airline", "mean")).alias("high"),
    )
    return ends.select(
        *group,
        "n_carriers",
        F.col("low.airline").alias("cheapest"),
        F.col("low.mean").alias("min_avg"),
        F.col("high.airline").alias("dearest"),
        F.col("high.mean").alias("max_avg"),
        (F.col("high.mean") - F.col("low.mean")).alias("gap"),
    )
