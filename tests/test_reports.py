"""Report rules on hand-built fares: demand variants, weighting and empty regions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from farelens.functions.demand import change_kpi, change_nonzero, change_rounded, demand_label
from farelens.operators import enrich, reports, trends

CATALOG = [
    (0, "AAA", "BBB", "AAA→Bee", "Europe", 1000),
    (1, "AAA", "CCC", "AAA→Cee", "Europe", 0),
    (2, "AAA", "DDD", "AAA→Dee", "Africa", None),
]


@pytest.mark.parametrize(
    "t7,t30,kpi,nonzero,rounded",
    [
        (103.4, 99.6, (103.4 - 99.6) / 99.6 * 100, (103.4 - 99.6) / 99.6 * 100, None),
        (0.0, 100.0, -100.0, None, -100.0),
        (100.0, 0.0, 0.0, None, None),
        (None, 100.0, None, None, None),
        (None, 0.0, 0.0, None, None),
    ],
)
def test_change_variants(spark, t7, t30, kpi, nonzero, rounded):
    df = spark.createDataFrame([(t7, t30)], "t7 double, t30 double")
    row = df.select(
        change_kpi(F.col("t7"), F.col("t30")).alias("kpi"),
        change_nonzero(F.col("t7"), F.col("t30")).alias("nonzero"),
        change_rounded(F.rint("t7"), F.rint("t30")).alias("rounded"),
    ).collect()[0]
    assert row.kpi == pytest.approx(kpi) if kpi is not None else row.kpi is None
    assert row.nonzero == pytest.approx(nonzero) if nonzero is not None else row.nonzero is None
    if t7 == 103.4:
        assert row.rounded == 3.0
    else:
        assert row.rounded == rounded


def test_demand_labels_at_the_threshold(spark):
    df = spark.createDataFrame([(3.0,), (-3.0,), (3.0001,), (-3.5,), (None,)], "d double")
    got = [r[0] for r in df.select(demand_label(F.col("d"))).collect()]
    assert got == ["Neutral", "Neutral", "Strong", "Weak", "Neutral"]
    got = [r[0] for r in df.select(demand_label(F.col("d"), null_as_neutral=False)).collect()]
    assert got[-1] is None


def test_region_means_weight_each_offer(spark):
    rows = [B.fare(1, 100.0), B.fare(2, 100.0), B.fare(3, 100.0), B.fare(4, 500.0, destination="CCC"),
            B.fare(5, None, destination="CCC"), B.fare(6, 80.0, origin="ZZZ")]
    fares, catalog = B.fares(spark, rows), B.routes(spark, CATALOG)
    regional = {r.region: r for r in reports.regional_prices(fares, catalog).collect()}
    assert regional["Europe"].avg_t30 == 200.0
    assert regional["Europe"].n_obs == 5 and regional["Europe"].n_routes == 2
    assert regional["Unknown"].avg_t30 == 80.0
    summary = {r.region: r for r in reports.region_summary(fares, catalog).collect()}
    assert set(summary) == {"Europe", "Africa"}
    assert summary["Africa"].avg_t30 is None and summary["Africa"].n_routes == 0
    ranking = reports.demand_ranking(reports.region_summary(fares, catalog)).collect()
    assert [(r.rank, r.region, r.delta_pct) for r in ranking] == [(1, "Africa", 0.0), (2, "Europe", 0.0)]


def test_whole_dollars_round_half_to_even(spark):
    rows = [B.fare(1, 100.5), B.fare(2, 101.5, fetched_at=B.STAMP + dt.timedelta(days=1))]
    stats = reports.route_horizon_stats(B.fares(spark, rows), B.routes(spark, CATALOG)).collect()[0]
    assert (stats.min_fare, stats.max_fare, stats.avg_fare) == (100.0, 102.0, 101.0)


def test_latest_snapshot_of_a_stale_region_is_empty(spark):
    rows = [B.fare(1, 100.0), B.fare(2, 90.0, destination="DDD", fetched_at=B.STAMP - dt.timedelta(days=2))]
    enriched = enrich.fares_enriched(B.fares(spark, rows), B.routes(spark, CATALOG))
    assert reports.latest_snapshot(enriched, "Africa").count() == 0
    snap = reports.latest_snapshot(enriched).collect()
    assert [(r.region, r.horizon, r.avg_fare) for r in snap] == [("Europe", "T+30", 100.0)]


def test_route_selection_and_defaults(spark):
    rows = [B.fare(i, 10.0 * i, destination=d) for i, d in enumerate(["EEE", "BBB", "DDD", "CCC", "FFF", "AAB"])]
    enriched = enrich.fares_enriched(B.fares(spark, rows), B.routes(spark, CATALOG))
    options = enrich.route_options(enriched).collect()
    assert [o.route for o in options if o.is_default] == ["AAA→AAB", "AAA→BBB", "AAA→CCC", "AAA→DDD"]
    assert reports.route_daily_avg(enriched, []).count() == 0
    assert reports.route_daily_avg(enriched, enrich.default_routes(enriched)).count() == 4


def test_cheapest_offers_break_ties_by_id(spark):
    rows = [B.fare(5, 50.0), B.fare(3, 50.0), B.fare(9, 40.0), B.fare(1, 60.0), B.fare(2, None),
            B.fare(7, 10.0, fetched_at=B.STAMP - dt.timedelta(days=1))]
    got = trends.cheapest_offers(B.fares(spark, rows)).orderBy("rank").collect()
    assert [(r.rank, r.id) for r in got] == [(1, 9), (2, 3), (3, 5)]


def test_report_format(spark):
    df = spark.createDataFrame(
        [("Europe", "AAA", "BBB", 1234.0, None, 99.0, 3.2), ("Europe", "AAA", "CCC", 5.0, 5.0, None, -12.0),
         ("Europe", "AAA", "DDD", 5.0, 5.0, None, 0.0), ("Europe", "AAA", "EEE", None, None, None, None)],
        "region string, origin string, destination string, avg_t7 double, avg_t30 double, avg_t90 double, delta_pct double",
    )
    got = [(r.t7, r.t30, r.t90, r.change) for r in reports.report_format(df).collect()]
    assert got == [("$1234", "–", "$99", "+3.2%"), ("$5", "$5", "–", "-12.0%"), ("$5", "$5", "–", "+0.0%"), ("–", "–", "–", "–")]


def test_dashboard_money_and_time_labels(spark):
    df = spark.createDataFrame([("Europe", "AAA", "BBB", 1234.0, 99.0, None, None)],
                               "region string, origin string, destination string, avg_t7 double, avg_t30 double, avg_t90 double, delta_pct double")
    row = reports.report_format(df, style="dashboard").collect()[0]
    assert (row.t7, row.t30, row.t90, row.change) == ("$1,234", "$99", "–", "–")
    stamp = spark.createDataFrame([(dt.datetime(2025, 1, 5, 8, 7, 9),)], "t timestamp_ntz")
    assert stamp.select(reports.fetch_time_label(F.col("t"))).collect()[0][0] == "Jan 05 08:07"
