"""The route catalog: one current row per (origin, destination).

The catalog may list a route more than once; the row with the largest
``route_order`` is the current one and supplies every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["route_order", "origin", "destination", "label", "region", "distance_km"]


def current_routes(routes: DataFrame) -> DataFrame:
    """Current catalog rows, unique on (origin, destination).

    The newest ``route_order`` per route is a hash aggregate; a semi join
    keeps the matching rows, so only the columns a caller uses are read.
    ``route_order`` is unique in the catalog, so one row per route remains.
    """
    newest = routes.groupBy("origin", "destination").agg(F.max("route_order").alias("route_order"))
    return routes.join(newest, ["origin", "destination", "route_order"], "left_semi").select(*CATALOG_COLUMNS)


def catalog_regions(catalog: DataFrame) -> DataFrame:
    """Distinct regions of the current catalog rows."""
    return catalog.select("region").distinct()
