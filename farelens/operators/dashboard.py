"""Dashboard and console views computed from one shared rollup of the fares.

A dashboard refresh (or a console report) shows many views of the same fares: KPIs, trends, a
snapshot, regional tables. Instead of scanning and shuffling the fares once
per view, the fares are rolled up once per (day, region, route, horizon)
into exact partial sums (decimal cents, counts, minimum, latest fetch), and
every view aggregates that small rollup. Means stay exact: a sum of exact
decimal sums over a sum of counts is the same mean. Within one query Spark
reuses the rollup's shuffle for every view that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.demand import change_kpi, change_nonzero, demand_label, direction
from farelens.functions.money import as_cents
from farelens.operators.enrich import (
    ALL_REGIONS,
    DEFAULT_HORIZON,
    DEFAULT_ROUTE_COUNT,
    catalog_region_names,
    route_options,
)

HORIZONS = (7, 30, 90)
ROLLUP_KEYS = ["fetch_date", "region", "route", "origin", "destination", "days_ahead"]


def fare_rollup(enriched: DataFrame) -> DataFrame:
    """Exact partial sums per day, region, route and horizon."""
    cents = as_cents(F.col("price_total"))
    return enriched.groupBy(*ROLLUP_KEYS).agg(
        F.sum(cents).alias("cents"),
        F.count(cents).alias("n"),
        F.count("*").alias("n_rows"),
        F.min("price_total").alias("low"),
        F.max("fetched_at").alias("last_fetch"),
    )


def _mean(condition: Column | None = None) -> Column:
    cents, n = F.col("cents"), F.col("n")
    if condition is not None:
        cents, n = F.when(condition, cents), F.when(condition, n)
    return F.try_divide(F.sum(cents).cast("double"), F.sum(n))


def _horizon_means() -> list[Column]:
    return [_mean(F.col("days_ahead") == h).alias(f"avg_t{h}") for h in HORIZONS]


def _horizon_mins() -> list[Column]:
    return [F.min(F.when(F.col("days_ahead") == h, F.col("low"))).alias(f"min_t{h}") for h in HORIZONS]


def overview(rollup: DataFrame) -> DataFrame:
    """Rows, routes, observation days and the latest fetch."""
    return rollup.agg(
        F.sum("n_rows").cast("long").alias("n_records"),
        F.count_distinct("origin", "destination").alias("n_routes"),
        F.count_distinct("fetch_date").alias("n_obs_days"),
        F.max("last_fetch").alias("last_fetch"),
    )


def kpis(rollup: DataFrame) -> DataFrame:
    """Network mean per horizon with the demand signal."""
    delta = change_kpi(F.col("avg_t7"), F.col("avg_t30"))
    return rollup.agg(*_horizon_means()).select("avg_t7", "avg_t30", "avg_t90", delta.alias("delta_pct")).select(
        "*", demand_label(F.col("delta_pct")).alias("demand"), direction(F.col("delta_pct")).alias("direction")
    )


def _filtered(rollup: DataFrame, horizon: int, region: str) -> DataFrame:
    rows = rollup.where(F.col("days_ahead") == horizon)
    return rows if region == ALL_REGIONS else rows.where(F.col("region") == region)


def default_routes(rollup: DataFrame, region: str = ALL_REGIONS, n_default: int = DEFAULT_ROUTE_COUNT) -> DataFrame:
    """The routes that ``route_options`` marks as chosen: the region's first ones at any horizon."""
    return route_options(rollup, region, n_default).where("is_default").select("route")


def route_trend(rollup: DataFrame, selected: DataFrame | list[str], horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Daily mean of the selected routes at one horizon."""
    rows = rollup.where(F.col("days_ahead") == horizon)
    if isinstance(selected, DataFrame):
        rows = rows.join(F.broadcast(selected.select("route")), "route", "left_semi")
    else:
        rows = rows.where(F.col("route").isin(list(selected)))
    return rows.groupBy("fetch_date", "route", "region").agg(_mean().alias("avg_fare"))


def region_trend(rollup: DataFrame, horizon: int = DEFAULT_HORIZON, region: str = ALL_REGIONS) -> DataFrame:
    """Daily mean per region at one horizon."""
    return _filtered(rollup, horizon, region).groupBy("fetch_date", "region").agg(_mean().alias("avg_fare"))


def latest_snapshot(rollup: DataFrame, region: str = ALL_REGIONS) -> DataFrame:
    """Mean per region and horizon on the latest date of all fares."""
    latest = rollup.select(F.max("fetch_date")).scalar()
    rows = rollup.where(F.col("fetch_date") == latest)
    if region != ALL_REGIONS:
        rows = rows.where(F.col("region") == region)
    snap = rows.groupBy("fetch_date", "region", "days_ahead").agg(_mean().alias("avg_fare"))
    return snap.select(
        "fetch_date", "region", "days_ahead",
        F.concat(F.lit("T+"), F.col("days_ahead").cast("string")).alias("horizon"), "avg_fare",
    )


def region_summary(rollup: DataFrame, routes: DataFrame) -> DataFrame:
    """Per catalog region, empty ones included: means, mins, change, routes seen."""
    regions = catalog_region_names(routes)
    listed = rollup.join(regions, "region", "left_semi").select(
        "region", "origin", "destination", "days_ahead", "cents", "n", "low"
    )
    placeholders = regions.select(
        "region",
        *[F.lit(None).cast(t).alias(c) for c, t in (("origin", "string"), ("destination", "string"), ("days_ahead", "int"),
                                                     ("cents", "decimal(38,2)"), ("n", "long"), ("low", "double"))],
    )
    stats = listed.unionByName(placeholders).groupBy("region").agg(
        *_horizon_means(), *_horizon_mins(), F.count_distinct("origin", "destination").alias("n_routes")
    )
    return stats.select(
        "region",
        *[f"avg_t{h}" for h in HORIZONS],
        *[f"min_t{h}" for h in HORIZONS],
        change_nonzero(F.col("avg_t7"), F.col("avg_t30")).alias("delta_pct"),
        F.col("n_routes").cast("long").alias("n_routes"),
    )


def route_detail(rollup: DataFrame, routes: DataFrame, region: str = ALL_REGIONS) -> DataFrame:
    """Per catalog region and observed route: means, mins, change and label."""
    rows = rollup.join(catalog_region_names(routes), "region", "left_semi")
    if region != ALL_REGIONS:
        rows = rows.where(F.col("region") == region)
    stats = rows.groupBy("region", "route").agg(*_horizon_means(), *_horizon_mins())
    delta = change_nonzero(F.col("avg_t7"), F.col("avg_t30"))
    return stats.select(
        "region", "route",
        *[f"avg_t{h}" for h in HORIZONS],
        *[f"min_t{h}" for h in HORIZONS],
        demand_label(delta, null_as_neutral=False).alias("demand"),
        delta.alias("delta_pct"),
    ).orderBy("region", "route")


def route_summary(rollup: DataFrame) -> DataFrame:
    """Whole-dollar mean at 7, 30 and 90 days per route and the rounded change."""
    from farelens.functions.demand import change_rounded
    from farelens.functions.money import whole_dollars

    means = rollup.groupBy("region", "origin", "destination").agg(*_horizon_means())
    rounded = means.select(
        "region", "origin", "destination", *[whole_dollars(F.col(f"avg_t{h}")).alias(f"avg_t{h}") for h in HORIZONS]
    ).where(F.coalesce(*[F.col(f"avg_t{h}") for h in HORIZONS]).isNotNull())
    return rounded.select(
        "*", change_rounded(F.col("avg_t7"), F.col("avg_t30")).alias("delta_pct")
    ).orderBy("region", "origin", "destination")


def regional_prices(rollup: DataFrame) -> DataFrame:
    """Per observed region: offer-weighted means and mins per horizon, routes, rows."""
    return rollup.groupBy("region").agg(
        *_horizon_means(),
        *_horizon_mins(),
        F.count_distinct("origin", "destination").alias("n_routes"),
        F.sum("n_rows").cast("long").alias("n_obs"),
    )


def price_trend(rollup: DataFrame, watchlist: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Daily whole-dollar mean and min at one horizon for each watch-list route."""
    from farelens.functions.money import whole_dollars

    listed = watchlist.select("list_order", "origin", "destination", "name")
    watched = rollup.where(F.col("days_ahead") == horizon).join(listed, ["origin", "destination"])
    daily = watched.groupBy("list_order", "origin", "destination", "name", "fetch_date").agg(
        _mean().alias("avg_fare"), F.min("low").alias("min_fare")
    )
    return daily.select(
        "list_order", "origin", "destination", "name", "fetch_date",
        whole_dollars(F.col("avg_fare")).alias("avg_fare"), whole_dollars(F.col("min_fare")).alias("min_fare"),
    ).orderBy("list_order", "fetch_date")
