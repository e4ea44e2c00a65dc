"""Revenue metrics: yield per kilometre and revenue per available seat-km.

Yield is the mean fare over the catalog's great-circle distance; RASK is
yield times the month's seat load factor. Both dimensions are small, and
Spark broadcasts them by their size; fares are aggregated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.money import exact_mean
from farelens.sources.catalog import current_routes


def _distances(routes: DataFrame) -> DataFrame:
    return current_routes(routes).select("origin", "destination", "distance_km")


def _yield(avg: F.Column, distance: F.Column) -> F.Column:
    return F.when(distance > 0, F.try_divide(avg, distance))


def route_yield(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean fare over catalog distance, per route and horizon."""
    means = fares.groupBy("origin", "destination", "days_ahead").agg(exact_mean(F.col("price_total")).alias("avg_fare"))
    joined = means.join(_distances(routes), ["origin", "destination"], "left")
    return joined.select(
        "origin",
        "destination",
        "days_ahead",
        "avg_fare",
        "distance_km",
        _yield(F.col("avg_fare"), F.col("distance_km")).alias("yield_per_km"),
    )


def rask_estimate(fares: DataFrame, routes: DataFrame, load_factors: DataFrame) -> DataFrame:
    """Yield times the departure month's load factor, per route, horizon and month."""
    means = fares.groupBy(
        "origin", "destination", "days_ahead", F.trunc("departure_date", "month").alias("month")
    ).agg(exact_mean(F.col("price_total")).alias("avg_fare"))
    factors = load_factors.select(
        "month",
        F.when(~F.isnan("load_factor"), F.col("load_factor")).alias("load_factor"),
    )
    joined = means.join(_distances(routes), ["origin", "destination"], "left").join(factors, "month", "left")
    yield_per_km = _yield(F.col("avg_fare"), F.col("distance_km"))
    return joined.select(
        "origin",
        "destination",
        "days_ahead",
        "month",
        "avg_fare",
        "distance_km",
        yield_per_km.alias("yield_per_km"),
        "load_factor",
        (yield_per_km * F.col("load_factor")).alias("rask"),
    )
