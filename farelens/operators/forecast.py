"""Forecast what a trip will cost a week before departure from what it costs a month before.

A linear model learns, from departures long past, how the fare of a trip moves
between 30 and 7 days ahead: by how far the trip's fare lies off what its route
usually costs a week ahead, and by how it moved since 90 days ahead. It works on
logarithms, so a dear and a cheap route count alike. The executors sum up the
model's equations; only their few coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.money import mean_when

TRIP = ["origin", "destination", "departure_date"]
ROUTE = ["origin", "destination"]
# A trip departs within so many days of the latest run: its fares a week ahead may still change what is known.
OPEN_DAYS = 16
# Trips of the whole network that a route's own history is weighed against.
PRIOR_TRIPS = 5
FEATURES = ["off_usual", "known_route", "since_t90", "known_t90"]
_LEAST = 0.01


def trips(fares: DataFrame) -> DataFrame:
    """Mean fare of every trip at 90, 30 and 7 days ahead, for trips priced 30 days ahead."""
    means = [mean_when(F.col("days_ahead") == h, F.col("price_total")).alias(f"avg_t{h}") for h in (90, 30, 7)]
    return fares.where(F.col("days_ahead").isin(90, 30, 7)).groupBy(*TRIP).agg(*means).where("avg_t30 is not null")


def _log(name: str):
    return F.log(F.greatest(F.col(name), F.lit(_LEAST)))


def with_features(rows: DataFrame, past: DataFrame) -> DataFrame:
    """Adds FEATURES to trips; a route's usual fare comes from the ``past`` trips alone. Unknown ones are 0."""
    usual = past.where("avg_t7 is not null").groupBy(*ROUTE).agg(F.avg(_log("avg_t7")).alias("usual"), F.count("*").alias("n"))
    weight = F.col("n") / (F.col("n") + PRIOR_TRIPS)
    return (
        rows.join(usual, ROUTE, "left")
        .withColumn("off_usual", F.coalesce(weight * (F.col("usual") - _log("avg_t30")), F.lit(0.0)))
        .withColumn("known_route", F.coalesce(weight, F.lit(0.0)))
        .withColumn("since_t90", F.coalesce(_log("avg_t30") - _log("avg_t90"), F.lit(0.0)))
        .withColumn("known_t90", F.col("avg_t90").isNotNull().cast("double"))
        .drop("usual", "n")
    )


def fare_forecast(fares: DataFrame) -> DataFrame:
    """Forecast and, where known, actual mean fare 7 days ahead of the trips that depart after the latest run less OPEN_DAYS.

    The model sees no fare that was collected in the time it forecasts. Without
    any past trip the fare is forecast to stay as it is.
    """
    latest = fares.select(F.max(F.date_sub("departure_date", F.col("days_ahead")))).first()[0]
    every = trips(fares)
    # Without fares, any day will do.
    since = F.lit((latest or dt.date(2000, 1, 31)) - dt.timedelta(OPEN_DAYS))
    past = every.where(F.col("departure_date") <= since)
    open_trips = with_features(every.where(F.col("departure_date") > since), past)
    known = with_features(past.where("avg_t7 is not null"), past).withColumn("change", _log("avg_t7") - _log("avg_t30"))
    change = F.lit(0.0)
    if known.take(1):
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        model = LinearRegression(labelCol="change", regParam=1e-3, solver="normal").fit(assembled)
        change = F.lit(float(model.intercept)) + sum(F.col(f) * float(c) for f, c in zip(FEATURES, model.coefficients, strict=True))
    forecast = F.greatest(F.col("avg_t30"), F.lit(_LEAST)) * F.exp(F.least(F.greatest(change, F.lit(-5.0)), F.lit(5.0)))
    return open_trips.select(*TRIP, "avg_t30", forecast.alias("forecast_t7"), F.col("avg_t7").alias("actual_t7"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast, and of the 30-day fare taken as one, over the trips whose fare is known."""
    off = lambda column: F.avg(F.abs(F.col(column) - F.col("actual_t7")))
    return forecasts.where("actual_t7 is not null").agg(
        F.count("*").alias("n_trips"), off("forecast_t7").alias("forecast_error"), off("avg_t30").alias("unchanged_error")
    )
