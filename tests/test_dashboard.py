"""Dashboard views from the shared rollup equal the stand-alone reports."""

from __future__ import annotations

import pytest

from comparing import multiset
from farelens.operators import dashboard, enrich, reports
from farelens.sources.tables import read_table


def _same(a, b):
    assert a.columns == b.columns
    assert multiset([tuple(r) for r in a.collect()]) == multiset([tuple(r) for r in b.collect()])


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_views_equal_reports(spark, mid_dir, odd_dir, which):
    folder = mid_dir if which == "mid" else odd_dir
    fares, routes = read_table(spark, folder, "fares"), read_table(spark, folder, "routes")
    enriched = enrich.fares_enriched(fares, routes)
    rollup = dashboard.fare_rollup(enriched)
    _same(dashboard.overview(rollup), reports.dataset_overview(fares))
    _same(dashboard.kpis(rollup), reports.network_kpis(fares))
    _same(dashboard.route_trend(rollup, dashboard.default_routes(rollup)),
          reports.route_daily_avg(enriched, enrich.default_routes(enriched)))
    _same(dashboard.region_trend(rollup, 7, "Europe"), reports.region_daily_avg(enriched, 7, "Europe"))
    _same(dashboard.latest_snapshot(rollup), reports.latest_snapshot(enriched))
    _same(dashboard.region_summary(rollup, routes), reports.region_summary(fares, routes))
    _same(dashboard.route_detail(rollup, routes), reports.route_detail(enriched, routes))
    _same(dashboard.route_summary(rollup), reports.route_summary(fares, routes))
    _same(dashboard.regional_prices(rollup), reports.regional_prices(fares, routes))
    watchlist = read_table(spark, folder, "watchlist")
    _same(dashboard.price_trend(rollup, watchlist), reports.price_trend(fares, watchlist))
