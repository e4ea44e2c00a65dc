"""Fare reports by route, region and booking horizon.

Every report is one aggregation over enriched fares. Several horizons are
computed in the same pass with conditional aggregates (``mean_when``), so the
fares are scanned and shuffled once per report, not once per horizon. The
heavily collected routes are no problem for these aggregations: Spark
combines each group inside every map task before the shuffle, so a hot route
sends one partial row per task.

Means are exact (decimal sum over count) and each report keeps its own rule
for a missing or zero mean; see ``functions.demand``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.demand import change_kpi, change_nonzero, change_rounded, demand_label, direction
from farelens.functions.money import exact_mean, mean_when, whole_dollars
from farelens.operators.enrich import (
    ALL_REGIONS,
    DEFAULT_HORIZON,
    catalog_region_names,
    fetch_date,
    with_region,
)

HORIZONS = (7, 30, 90)


def _horizon_means(horizons=HORIZONS) -> list[Column]:
    return [mean_when(F.col("days_ahead") == h, F.col("price_total")).alias(f"avg_t{h}") for h in horizons]


def _horizon_mins(horizons=HORIZONS) -> list[Column]:
    return [F.min(F.when(F.col("days_ahead") == h, F.col("price_total"))).alias(f"min_t{h}") for h in horizons]


def dataset_overview(fares: DataFrame) -> DataFrame:
    """One row: rows, distinct routes, observation days and the latest fetch."""
    return fares.agg(
        F.count("*").alias("n_records"),
        F.count_distinct("origin", "destination").alias("n_routes"),
        F.count_distinct(fetch_date()).alias("n_obs_days"),
        F.max("fetched_at").alias("last_fetch"),
    )


def network_kpis(fares: DataFrame) -> DataFrame:
    """Network mean per horizon over all history with the demand signal."""
    means = fares.agg(*_horizon_means())
    delta = change_kpi(F.col("avg_t7"), F.col("avg_t30"))
    return means.select(
        "avg_t7", "avg_t30", "avg_t90", delta.alias("delta_pct")
    ).select("*", demand_label(F.col("delta_pct")).alias("demand"), direction(F.col("delta_pct")).alias("direction"))


def route_horizon_stats(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Whole-dollar mean, min and max and the priced count per route and horizon."""
    stats = fares.groupBy("origin", "destination", "days_ahead").agg(
        exact_mean(F.col("price_total")).alias("avg_fare"),
        F.min("price_total").alias("min_fare"),
        F.max("price_total").alias("max_fare"),
        F.count("price_total").alias("n"),
    )
    return with_region(stats, routes).select(
        "region",
        "origin",
        "destination",
        "days_ahead",
        whole_dollars(F.col("avg_fare")).alias("avg_fare"),
        whole_dollars(F.col("min_fare")).alias("min_fare"),
        whole_dollars(F.col("max_fare")).alias("max_fare"),
        "n",
    )


def route_summary(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Flagship: whole-dollar mean at 7, 30 and 90 days per route and the change.

    The change is computed on the rounded means and rounded to one decimal.
    Routes without a mean at any of the three horizons are dropped. The
    region is attached after aggregating, so only one row per route meets
    the catalog.
    """
    means = fares.groupBy("origin", "destination").agg(*_horizon_means())
    rounded = means.select(
        "origin", "destination", *[whole_dollars(F.col(f"avg_t{h}")).alias(f"avg_t{h}") for h in HORIZONS]
    ).where(F.coalesce(*[F.col(f"avg_t{h}") for h in HORIZONS]).isNotNull())
    return (
        with_region(rounded, routes)
        .select(
            "region",
            "origin",
            "destination",
            "avg_t7",
            "avg_t30",
            "avg_t90",
            change_rounded(F.col("avg_t7"), F.col("avg_t30")).alias("delta_pct"),
        )
        .orderBy("region", "origin", "destination")
    )


def regional_prices(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Per observed region: offer-weighted mean and min per horizon, routes, rows.

    Every fare row weighs the same (never an average of route means).
    Regions are attached before aggregating since the region is the key;
    the catalog side is broadcast.
    """
    regional = with_region(fares.select("origin", "destination", "days_ahead", "price_total"), routes)
    return regional.groupBy("region").agg(
        *_horizon_means(),
        *_horizon_mins(),
        F.count_distinct("origin", "destination").alias("n_routes"),
        F.count("*").alias("n_obs"),
    )


def price_trend(fares: DataFrame, watchlist: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Daily whole-dollar mean and min at one horizon for each watch-list route."""
    listed = watchlist.select("list_order", "origin", "destination", "name")
    watched = fares.where(F.col("days_ahead") == horizon).join(listed, ["origin", "destination"])
    daily = watched.groupBy("list_order", "origin", "destination", "name", fetch_date().alias("fetch_date")).agg(
        exact_mean(F.col("price_total")).alias("avg_fare"),
        F.min("price_total").alias("min_fare"),
    )
    return daily.select(
        "list_order",
        "origin",
        "destination",
        "name",
        "fetch_date",
        whole_dollars(F.col("avg_fare")).alias("avg_fare"),
        whole_dollars(F.col("min_fare")).alias("min_fare"),
    ).orderBy("list_order", "fetch_date")


def route_daily_avg(
    enriched: DataFrame,
    selected_routes: DataFrame | list[str] | None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Unrounded daily mean of the selected routes at one horizon.

    ``selected_routes`` is a list of route names or a frame with a ``route``
    column (such as ``enrich.default_routes``); an empty selection gives no
    rows.
    """
    rows = enriched.where(F.col("days_ahead") == horizon)
    if isinstance(selected_routes, DataFrame):
        rows = rows.join(F.broadcast(selected_routes.select("route")), "route", "left_semi")
    else:
        rows = rows.where(F.col("route").isin(list(selected_routes or [])))
    return rows.groupBy("fetch_date", "route", "region").agg(exact_mean(F.col("price_total")).alias("avg_fare"))


def region_daily_avg(enriched: DataFrame, horizon: int = DEFAULT_HORIZON, region: str = ALL_REGIONS) -> DataFrame:
    """Unrounded daily mean per region at one horizon; route selection ignored."""
    rows = enriched.where(F.col("days_ahead") == horizon)
    if region != ALL_REGIONS:
        rows = rows.where(F.col("region") == region)
    return rows.groupBy("fetch_date", "region").agg(exact_mean(F.col("price_total")).alias("avg_fare"))


def latest_snapshot(enriched: DataFrame, region: str = ALL_REGIONS) -> DataFrame:
    """Mean per (region, horizon) on the latest observation date.

    The latest date is taken over all fares before the region filter, as a
    scalar subquery; a region with no rows that day gives no rows.
    """
    latest = enriched.select(F.max("fetch_date")).scalar()
    rows = enriched.where(F.col("fetch_date") == latest)
    if region != ALL_REGIONS:
        rows = rows.where(F.col("region") == region)
    snap = rows.groupBy("fetch_date", "region", "days_ahead").agg(exact_mean(F.col("price_total")).alias("avg_fare"))
    return snap.select(
        "fetch_date",
        "region",
        "days_ahead",
        F.concat(F.lit("T+"), F.col("days_ahead").cast("string")).alias("horizon"),
        "avg_fare",
    )


def region_summary(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Per catalog region (empty ones included): means, mins, change, routes seen.

    Fares outside the catalog's regions are dropped with a broadcast semi
    join, and one placeholder row per catalog region (no route, no price) is
    added before the single aggregation, so a region without fares still
    gets its row - no outer join against the aggregated fares is needed.
    """
    regions = catalog_region_names(routes)
    regional = with_region(fares.select("origin", "destination", "days_ahead", "price_total"), routes)
    listed = regional.join(regions, "region", "left_semi")
    placeholders = regions.select(
        "region",
        F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("string").alias("destination"),
        F.lit(None).cast("int").alias("days_ahead"),
        F.lit(None).cast("double").alias("price_total"),
    )
    stats = listed.unionByName(placeholders).groupBy("region").agg(
        *_horizon_means(),
        *_horizon_mins(),
        F.count_distinct("origin", "destination").alias("n_routes"),
    )
    return stats.select(
        "region",
        *[f"avg_t{h}" for h in HORIZONS],
        *[f"min_t{h}" for h in HORIZONS],
        change_nonzero(F.col("avg_t7"), F.col("avg_t30")).alias("delta_pct"),
        F.col("n_routes").cast("long").alias("n_routes"),
    )


def demand_ranking(summary: DataFrame) -> DataFrame:
    """Catalog regions ranked by change (NULL as 0), with the demand class.

    The ranking window has no partition: its input is one row per catalog
    region, bounded by the catalog.
    """
    ranked = summary.select("region", F.coalesce("delta_pct", F.lit(0.0)).alias("delta_pct"))
    order = Window.orderBy(F.col("delta_pct").asc(), F.col("region").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "region",
        "delta_pct",
        demand_label(F.col("delta_pct")).alias("demand"),
    )


def route_detail(enriched: DataFrame, routes: DataFrame) -> DataFrame:
    """Per catalog region and observed route: means, mins, change and label."""
    rows = enriched.join(catalog_region_names(routes), "region", "left_semi")
    stats = rows.groupBy("region", "route").agg(*_horizon_means(), *_horizon_mins())
    delta = change_nonzero(F.col("avg_t7"), F.col("avg_t30"))
    return stats.select(
        "region",
        "route",
        *[f"avg_t{h}" for h in HORIZONS],
        *[f"min_t{h}" for h in HORIZONS],
        demand_label(delta, null_as_neutral=False).alias("demand"),
        delta.alias("delta_pct"),
    ).orderBy("region", "route")


def recent_fetch_log(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest log rows (largest id), newest first.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k, not a sort.
    """
    return log.orderBy(F.col("id").desc()).limit(k)


def fetch_health(log: DataFrame, latest: int = 100) -> DataFrame:
    """Requests, successes and errors among the ``latest`` newest log rows."""
    recent = recent_fetch_log(log.select("id", "status"), latest)
    return recent.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "success").alias("successful"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )


# Shown instead of a missing value (U+2013, en dash).
MISSING_MARK = "–"


# Money patterns: the console prints whole dollars bare, the dashboard groups thousands.
MONEY_PATTERNS = {"console": "0", "dashboard": "#,##0"}


def _dollars(x: Column, style: str = "console") -> Column:
    pattern = MONEY_PATTERNS[style]
    return F.when(x.isNull(), F.lit(MISSING_MARK)).otherwise(
        F.concat(F.lit("$"), F.call_function("format_number", x, F.lit(pattern)))
    )


def _signed_percent(x: Column) -> Column:
    return F.when(x.isNull(), F.lit(MISSING_MARK)).otherwise(
        F.concat(F.call_function("format_number", x, F.lit("+0.0;-0.0")), F.lit("%"))
    )


def fetch_time_label(ts: Column) -> Column:
    """A fetch time as shown in reports, such as ``Jan 05 08:07``."""
    return F.date_format(ts, "MMM dd HH:mm")


def report_format(summary: DataFrame, style: str = "console") -> DataFrame:
    """Route summary as text: ``$1234`` (``$1,234`` for the dashboard style),
    ``+3.2%``, and ``–`` when a value is missing."""
    return summary.select(
        "region",
        "origin",
        "destination",
        _dollars(F.col("avg_t7"), style).alias("t7"),
        _dollars(F.col("avg_t30"), style).alias("t30"),
        _dollars(F.col("avg_t90"), style).alias("t90"),
        _signed_percent(F.col("delta_pct")).alias("change"),
    )
