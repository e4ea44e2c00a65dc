"""Enrichment of stored fares: observation date, route name and region.

The region comes from the current catalog row of (origin, destination); a
route the catalog does not know is kept with region ``Unknown``. The catalog
is a small dimension that Spark broadcasts by its size, so attaching the region
then shuffles no fares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.sources.catalog import catalog_regions, current_routes

UNKNOWN_REGION = "Unknown"
ALL_REGIONS = "All regions"
# Route names join the codes with a right arrow (U+2192).
ROUTE_ARROW = "→"
DEFAULT_HORIZON = 30
DEFAULT_ROUTE_COUNT = 4


def fetch_date(ts: str = "fetched_at") -> Column:
    """The date part of a UTC timestamp without time zone."""
    return F.to_date(ts)


def route_name(origin: str = "origin", destination: str = "destination") -> Column:
    """``ORIGIN→DESTINATION`` from two code columns."""
    return F.concat(F.col(origin), F.lit(ROUTE_ARROW), F.col(destination))


def route_regions(routes: DataFrame) -> DataFrame:
    """(origin, destination, region) of the current catalog."""
    return current_routes(routes).select("origin", "destination", "region")


def catalog_region_names(routes: DataFrame) -> DataFrame:
    """Distinct regions of the current catalog."""
    return catalog_regions(current_routes(routes))


def with_region(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds ``region`` by (origin, destination); ``Unknown`` off the catalog."""
    joined = df.join(route_regions(routes), ["origin", "destination"], "left")
    return joined.withColumn("region", F.coalesce("region", F.lit(UNKNOWN_REGION)))


def region_lookup(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """id, origin, destination and region of every fare."""
    return with_region(fares.select("id", "origin", "destination"), routes).select(
        "id", "origin", "destination", "region"
    )


def fare_keys(fares: DataFrame) -> DataFrame:
    """id, observation date and route name of every fare."""
    return fares.select("id", fetch_date().alias("fetch_date"), route_name().alias("route"))


def fares_enriched(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """All fare columns plus ``fetch_date``, ``region`` and ``route``."""
    columns = fares.columns
    enriched = with_region(fares, routes)
    return enriched.select(
        *columns,
        fetch_date().alias("fetch_date"),
        "region",
        route_name().alias("route"),
    )


def fares_filter(
    enriched: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    region: str = ALL_REGIONS,
    routes: list[str] | None = None,
) -> DataFrame:
    """Enriched fares at one horizon, optionally one region and a route list.

    ``region = 'All regions'`` and an empty or missing route list mean no
    filter on that field.
    """
    out = enriched.where(F.col("days_ahead") == horizon)
    if region != ALL_REGIONS:
        out = out.where(F.col("region") == region)
    if routes:
        out = out.where(F.col("route").isin(list(routes)))
    return out


def region_list(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Region choices: ``catalog`` regions and ``observed`` regions of the fares.

    Fares are reduced to their distinct routes before the lookup, so only one
    row per route meets the catalog.
    """
    catalog = current_routes(routes).select(F.lit("catalog").alias("source"), "region").distinct()
    observed_routes = fares.select("origin", "destination").distinct()
    observed = with_region(observed_routes, routes).select(F.lit("observed").alias("source"), "region").distinct()
    return catalog.unionByName(observed).orderBy("source", "region")


def route_options(enriched: DataFrame, region: str = ALL_REGIONS, n_default: int = DEFAULT_ROUTE_COUNT) -> DataFrame:
    """Observed routes offered for selection; the first ``n_default`` are chosen.

    Order is by code point (Spark compares strings by their UTF-8 bytes).
    The defaults come from a top-k (``orderBy`` + ``limit``), which Spark runs
    as a per-partition top-k merged on one task, never a global sort.
    """
    if region != ALL_REGIONS:
        enriched = enriched.where(F.col("region") == region)
    observed = enriched.select("route").distinct()
    defaults = observed.orderBy("route").limit(n_default).select("route", F.lit(True).alias("is_default"))
    return (
        observed.join(F.broadcast(defaults), "route", "left")
        .select("route", F.coalesce("is_default", F.lit(False)).alias("is_default"))
        .orderBy("route")
    )


def default_routes(enriched: DataFrame, n_default: int = DEFAULT_ROUTE_COUNT) -> DataFrame:
    """The routes selected by default: the first ``n_default`` observed routes."""
    return enriched.select("route").distinct().orderBy("route").limit(n_default)
