"""Report jobs over the stored fares, fetch log and dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.operators import competition, dashboard, enrich, forecast, reports, revenue, sketches, trends
from farelens.sources.catalog import current_routes
from farelens.sources.tables import read_table
from farelens.sources.workspace import fresh_folder, shared_root


log = logging.getLogger("farelens.reporting")


def _fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fares")


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.fares_enriched(_fares(spark, data_dir), _routes(spark, data_dir))


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route dimension, one current row per (origin, destination)."""
    return current_routes(_routes(spark, data_dir))


def fares_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fares with their fixed schema."""
    return _fares(spark, data_dir)


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare's region, Unknown off the catalog."""
    return enrich.region_lookup(_fares(spark, data_dir), _routes(spark, data_dir))


def fare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare's observation date and route name."""
    return enrich.fare_keys(_fares(spark, data_dir))


def fares_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fares with fetch_date, region and route."""
    return _enriched(spark, data_dir)


def fares_filter(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 30,
    region: str = "Europe",
    routes: list[str] | None = None,
) -> DataFrame:
    """Enriched fares at one horizon and region (30 days, Europe by default)."""
    chosen = enrich.fares_filter(_enriched(spark, data_dir), horizon, region, routes)
    return chosen.select("id", "fetch_date", "route", "region", "days_ahead", "price_total")


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog and observed regions."""
    return enrich.region_list(_fares(spark, data_dir), _routes(spark, data_dir))


def route_options(spark: SparkSession, data_dir: str, region: str = enrich.ALL_REGIONS) -> DataFrame:
    """Observed routes with the four default choices marked."""
    return enrich.route_options(_enriched(spark, data_dir), region)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, routes, observation days and latest fetch of the fares."""
    return reports.dataset_overview(_fares(spark, data_dir))


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network mean per horizon with the demand signal."""
    return reports.network_kpis(_fares(spark, data_dir))


def route_horizon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-dollar stats per route and horizon."""
    return reports.route_horizon_stats(_fares(spark, data_dir), _routes(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship route summary: means at 7, 30 and 90 days and the change."""
    return reports.route_summary(_fares(spark, data_dir), _routes(spark, data_dir))


def regional_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer-weighted prices per observed region."""
    return reports.regional_prices(_fares(spark, data_dir), _routes(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 30-day-out fares of the watch-list routes."""
    return reports.price_trend(_fares(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def route_daily_avg(spark: SparkSession, data_dir: str, horizon: int = 30, selected: list[str] | None = None) -> DataFrame:
    """Daily mean of the selected routes (the four defaults unless given)."""
    enriched = _enriched(spark, data_dir)
    chosen = enrich.default_routes(enriched) if selected is None else selected
    return reports.route_daily_avg(enriched, chosen, horizon)


def region_daily_avg(spark: SparkSession, data_dir: str, horizon: int = 30, region: str = enrich.ALL_REGIONS) -> DataFrame:
    """Daily mean per region at one horizon."""
    return reports.region_daily_avg(_enriched(spark, data_dir), horizon, region)


def latest_snapshot(spark: SparkSession, data_dir: str, region: str = enrich.ALL_REGIONS) -> DataFrame:
    """Mean per region and horizon on the latest date."""
    return reports.latest_snapshot(_enriched(spark, data_dir), region)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog region: means, mins, change and routes observed."""
    return reports.region_summary(_fares(spark, data_dir), _routes(spark, data_dir))


def demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog regions ranked by the 7-versus-30 change."""
    return reports.demand_ranking(reports.region_summary(_fares(spark, data_dir), _routes(spark, data_dir)))


def route_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog region and observed route: means, mins, change, label."""
    return reports.route_detail(_enriched(spark, data_dir), _routes(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the latest hundred fetches."""
    return reports.fetch_health(read_table(spark, data_dir, "fetch_log"))


def recent_fetch_log(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The newest fetch log rows, newest first."""
    return reports.recent_fetch_log(read_table(spark, data_dir, "fetch_log"), k)


def report_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route summary rendered as console text."""
    return reports.report_format(route_summary(spark, data_dir))


def route_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per kilometre, per route and horizon."""
    return revenue.route_yield(_fares(spark, data_dir), _routes(spark, data_dir))


def rask_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield times the monthly load factor."""
    return revenue.rask_estimate(_fares(spark, data_dir), _routes(spark, data_dir), read_table(spark, data_dir, "load_factors"))


def daily_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each route and horizon's mean."""
    return trends.daily_price_change(_fares(spark, data_dir))


def latest_route_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lowest fare per route and horizon on its latest day."""
    return trends.latest_route_board(_fares(spark, data_dir), _routes(spark, data_dir))


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cheapest offers per route and horizon on its latest day."""
    return trends.cheapest_offers(_fares(spark, data_dir))


def network_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network demand signal per day."""
    return trends.network_kpis_daily(_fares(spark, data_dir))


def route_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day: 7-day against 30-day mean."""
    return trends.route_daily_demand(_fares(spark, data_dir), _routes(spark, data_dir))


def region_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and day: 7-day against 30-day mean."""
    return trends.region_daily_demand(_fares(spark, data_dir), _routes(spark, data_dir))


def departure_booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare 90, 30 and 7 days before each departure, per route."""
    return trends.departure_booking_curve(_fares(spark, data_dir))


def approx_route_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fare per route and horizon."""
    return sketches.approx_route_fare_percentiles(_fares(spark, data_dir))


def approx_distinct_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct carriers per route."""
    return sketches.approx_distinct_carriers(_fares(spark, data_dir))


def _text_rows(section: str, order: int, df: DataFrame, columns: list[str], sort: list[str]) -> DataFrame:
    """A report as numbered text lines (``section``, ``line``, ``text``)."""
    text = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit(reports.MISSING_MARK)) for c in columns])
    numbered = df.select(text.alias("text"), *sort).withColumn("line", F.row_number().over(Window.orderBy(*sort)))
    return numbered.select(F.lit(order).alias("part"), F.lit(section).alias("section"), F.col("line").cast("int"), "text")


def console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The console report as numbered text lines, section by section.

    Sections: overview, route summary, regional prices, watch-list trend and
    the 20 newest log rows (without id). Each section is an aggregate (one
    row per route, region or watch-list day), so numbering its lines in one
    window is bounded by the report's own size, not by the fares. All fare
    sections read one checkpointed rollup, so the fares are scanned once.
    """
    routes = _routes(spark, data_dir)
    shared_root(spark)
    # One checkpointed rollup feeds every fare section (see dashboard_refresh).
    rollup = dashboard.fare_rollup(enrich.fares_enriched(_fares(spark, data_dir), routes)).checkpoint()
    overview = dashboard.overview(rollup).withColumns(
        {"k": F.lit(1), "last_fetch": reports.fetch_time_label(F.col("last_fetch"))}
    )
    summary = reports.report_format(dashboard.route_summary(rollup))
    regional = dashboard.regional_prices(rollup)
    trend = dashboard.price_trend(rollup, read_table(spark, data_dir, "watchlist"))
    recent = reports.recent_fetch_log(read_table(spark, data_dir, "fetch_log"), 20).withColumns(
        {"newest_first": -F.col("id"), "fetched_at": reports.fetch_time_label(F.col("fetched_at"))}
    )
    parts = [
        _text_rows("overview", 0, overview, ["n_records", "n_routes", "n_obs_days", "last_fetch"], ["k"]),
        _text_rows(
            "route_summary", 1, summary,
            ["region", "origin", "destination", "t7", "t30", "t90", "change"],
            ["region", "origin", "destination"],
        ),
        _text_rows("regional_prices", 2, regional, [c for c in regional.columns], ["region"]),
        _text_rows("price_trend", 3, trend, ["name", "fetch_date", "avg_fare", "min_fare"], ["list_order", "fetch_date"]),
        _text_rows(
            "recent_fetch_log", 4, recent,
            ["fetched_at", "route", "days_ahead", "status", "n_records", "message"],
            ["newest_first"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("part", "line")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 30,
    region: str = enrich.ALL_REGIONS,
    selected: list[str] | None = None,
) -> DataFrame:
    """One dashboard refresh for the chosen horizon, region and routes.

    Returns every view as rows of ``(view, payload)`` with the view's row as
    JSON: overview, KPIs, route and region trends, latest snapshot, region
    summary, demand ranking, route detail of the chosen region and fetch
    health. All fare views read one shared daily rollup (see
    ``operators.dashboard``), checkpointed once, so the fares are scanned
    and shuffled once per refresh.
    """
    routes = _routes(spark, data_dir)
    shared_root(spark)
    # Materialised once in the shared folder: otherwise Catalyst pushes each
    # view's filters below the rollup and every view scans the fares again.
    rollup = dashboard.fare_rollup(enrich.fares_enriched(_fares(spark, data_dir), routes)).checkpoint()
    chosen = dashboard.default_routes(rollup, region) if selected is None else selected
    summary = dashboard.region_summary(rollup, routes)
    views = {
        "overview": dashboard.overview(rollup),
        "kpis": dashboard.kpis(rollup),
        "route_trend": dashboard.route_trend(rollup, chosen, horizon),
        "region_trend": dashboard.region_trend(rollup, horizon, region),
        "latest_snapshot": dashboard.latest_snapshot(rollup, region),
        "region_summary": summary,
        "demand_ranking": reports.demand_ranking(summary),
        "route_detail": dashboard.route_detail(rollup, routes, region),
        "fetch_health": reports.fetch_health(read_table(spark, data_dir, "fetch_log")),
    }
    out = None
    for name, view in views.items():
        rows = view.select(F.lit(name).alias("view"), F.to_json(F.struct(*view.columns)).alias("payload"))
        out = rows if out is None else out.unionByName(rows)
    return out


def carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of offers and of lowest-fare wins, per route and month."""
    return competition.carrier_share(read_table(spark, data_dir, "fares"))


def route_horizon_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between the cheapest and the dearest carrier's mean fare, per route, day and horizon."""
    return competition.route_horizon_spread(read_table(spark, data_dir, "fares"))


def record_low_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a route's fare fell below everything seen before."""
    return trends.record_low_fares(read_table(spark, data_dir, "fares"))


def nonstop_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nonstop against mean connecting fare per route and horizon."""
    return trends.nonstop_premium(read_table(spark, data_dir, "fares"))


def fare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trips will cost a week before departure; the errors so far are logged."""
    folder = fresh_folder(spark, "forecast")
    found = forecast.fare_forecast(_fares(spark, data_dir))
    found.write.parquet(folder)
    stored = spark.read.schema(found.schema).parquet(folder)
    log.info("fare forecast: %s", forecast.forecast_errors(stored).first().asDict())
    return stored


def fare_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day on which a route's fare level moved, and whether that is a real shift."""
    return trends.fare_shift_days(_fares(spark, data_dir))
