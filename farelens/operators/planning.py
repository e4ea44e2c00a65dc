"""The search plan of each collection run and the searches that never landed.

A run searches every current catalog route at every horizon. The plan is
built without a cross join: each catalog row is expanded over the list of run
dates, so the work is proportional to the plan itself, however far apart the
dates lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.sources.catalog import current_routes

# Booking horizons searched by every run, in request order.
SEARCH_HORIZONS = (7, 30, 90)


def search_plan(routes: DataFrame, run_dates: DataFrame, horizons: tuple[int, ...] = SEARCH_HORIZONS) -> DataFrame:
    """Every current catalog route at every horizon for each run date.

    ``request_seq`` numbers a run route-major: routes by ``route_order``
    (0, 1, ...), then horizons in the given order. The numbering window has
    no partition; its input is the catalog, a bounded dimension. The run dates
    are put in one list, which has an entry per day at most.
    """
    catalog = current_routes(routes).select(
        "origin",
        "destination",
        "label",
        (F.row_number().over(Window.orderBy("route_order")) - 1).alias("route_number"),
    )
    days = run_dates.select("run_date").distinct().select(F.collect_list("run_date")).scalar()
    planned = catalog.select("*", F.explode(days).alias("run_date"))
    steps = F.posexplode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_index", "days_ahead")
    return planned.select("*", steps).select(
        "run_date",
        (F.col("route_number") * len(horizons) + F.col("horizon_index")).cast("int").alias("request_seq"),
        "origin",
        "destination",
        "label",
        F.col("days_ahead").cast("int").alias("days_ahead"),
        F.date_add("run_date", F.col("days_ahead")).alias("departure_date"),
    )


def collection_coverage(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned searches with no landed response of equal run date, route and horizon."""
    keys = ["run_date", "origin", "destination", "days_ahead"]
    landed = responses.select(*keys).distinct()
    return plan.join(landed, keys, "left_anti").select(*keys, "request_seq")
