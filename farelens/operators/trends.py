"""How fares move: day-by-day signals, booking curves and current boards.

Daily figures are aggregated first (one partial row per group and map task),
and windows run only over those daily rows, partitioned by route and
horizon, so a heavily collected route never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.demand import change_kpi, change_nonzero, demand_label, direction
from farelens.functions.money import exact_mean, exact_sum, mean_from_parts, mean_when
from farelens.operators.enrich import fetch_date, with_region

ROUTE_HORIZON = ["origin", "destination", "days_ahead"]


def daily_means(fares: DataFrame) -> DataFrame:
    """Mean of non-NULL prices per route, horizon and observation date."""
    return fares.groupBy(*ROUTE_HORIZON, fetch_date().alias("fetch_date")).agg(
        exact_mean(F.col("price_total")).alias("avg_fare")
    )


def daily_price_change(fares: DataFrame) -> DataFrame:
    """Each day's mean against the previous observed day of the same route and horizon."""
    daily = daily_means(fares)
    by_day = Window.partitionBy(*ROUTE_HORIZON).orderBy("fetch_date")
    with_prev = daily.select(
        *ROUTE_HORIZON,
        "fetch_date",
        "avg_fare",
        F.lag("fetch_date").over(by_day).alias("prev_date"),
        F.lag("avg_fare").over(by_day).alias("prev_avg"),
    )
    change = F.when(F.col("prev_avg") != 0, F.try_divide(F.col("avg_fare") - F.col("prev_avg"), F.col("prev_avg")) * 100)
    return with_prev.withColumn("change_pct", change)


def network_kpis_daily(fares: DataFrame) -> DataFrame:
    """The network demand signal per observation date."""
    means = fares.groupBy(fetch_date().alias("fetch_date")).agg(
        *[mean_when(F.col("days_ahead") == h, F.col("price_total")).alias(f"avg_t{h}") for h in (7, 30, 90)]
    )
    delta = change_kpi(F.col("avg_t7"), F.col("avg_t30"))
    return means.select("fetch_date", "avg_t7", "avg_t30", "avg_t90", delta.alias("delta_pct")).select(
        "*", demand_label(F.col("delta_pct")).alias("demand"), direction(F.col("delta_pct")).alias("direction")
    )


def _short_vs_month(grouped) -> DataFrame:
    return grouped.agg(
        mean_when(F.col("days_ahead") == 7, F.col("price_total")).alias("avg_t7"),
        mean_when(F.col("days_ahead") == 30, F.col("price_total")).alias("avg_t30"),
    )


def route_daily_demand(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and day: mean 7-day and 30-day fare, change and label."""
    rows = fares.where(F.col("days_ahead").isin(7, 30))
    daily = _short_vs_month(rows.groupBy(fetch_date().alias("fetch_date"), "origin", "destination"))
    delta = change_nonzero(F.col("avg_t7"), F.col("avg_t30"))
    return with_region(daily, routes).select(
        "fetch_date",
        "origin",
        "destination",
        "region",
        "avg_t7",
        "avg_t30",
        delta.alias("delta_pct"),
        demand_label(delta, null_as_neutral=False).alias("demand"),
    )


def region_daily_demand(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Per region and day: offer-weighted mean 7-day and 30-day fare, change, label."""
    rows = with_region(fares.where(F.col("days_ahead").isin(7, 30)).select(
        "origin", "destination", "days_ahead", "price_total", fetch_date().alias("fetch_date")), routes)
    daily = _short_vs_month(rows.groupBy("fetch_date", "region"))
    delta = change_nonzero(F.col("avg_t7"), F.col("avg_t30"))
    return daily.select(
        "fetch_date",
        "region",
        "avg_t7",
        "avg_t30",
        delta.alias("delta_pct"),
        demand_label(delta, null_as_neutral=False).alias("demand"),
    )


def departure_booking_curve(fares: DataFrame) -> DataFrame:
    """Mean fare seen 90, 30 and 7 days before each departure date, per route."""
    return fares.groupBy("origin", "destination", "departure_date").agg(
        *[mean_when(F.col("days_ahead") == h, F.col("price_total")).alias(f"avg_t{h}") for h in (90, 30, 7)],
        F.count("*").alias("n_obs"),
    )


def latest_route_board(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean and lowest fare per route and horizon on its own latest day.

    Two small aggregations: daily parts per (route, horizon, day), then the
    latest day's parts per (route, horizon) with ``max_by``.
    """
    daily = fares.groupBy(*ROUTE_HORIZON, fetch_date().alias("fetch_date")).agg(
        exact_sum(F.col("price_total")).alias("total"),
        F.count("price_total").alias("n"),
        F.min("price_total").alias("min_fare"),
    )
    latest = daily.groupBy(*ROUTE_HORIZON).agg(
        F.max("fetch_date").alias("latest_date"),
        F.max_by("total", "fetch_date").alias("total"),
        F.max_by("n", "fetch_date").alias("n"),
        F.max_by("min_fare", "fetch_date").alias("min_fare"),
    )
    return with_region(latest, routes).select(
        *ROUTE_HORIZON,
        "region",
        "latest_date",
        mean_from_parts(F.col("total"), F.col("n")).alias("avg_fare"),
        "min_fare",
        F.col("n").cast("long").alias("n"),
    )


def cheapest_offers(fares: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cheapest priced offers per route and horizon on its latest day.

    One window orders each group by day, newest first, then by price. Spark
    keeps only the first ``k`` rows per group in each task before the shuffle,
    so a hot route moves at most ``k`` rows per task. Rows of older days and
    without a price are dropped from those ``k``.
    """
    dated = fares.select("id", *ROUTE_HORIZON, fetch_date().alias("fetch_date"), "airline", "price_total")
    order = Window.partitionBy(*ROUTE_HORIZON).orderBy(
        F.col("fetch_date").desc(), F.col("price_total").asc_nulls_last(), F.col("id").asc()
    )
    first = dated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    latest = F.max("fetch_date").over(Window.partitionBy(*ROUTE_HORIZON))
    ranked = first.withColumn("latest", latest).where((F.col("fetch_date") == F.col("latest")) & F.col("price_total").isNotNull())
    return ranked.select(
        *ROUTE_HORIZON,
        F.col("rank").cast("int").alias("rank"),
        "fetch_date",
        "id",
        "airline",
        "price_total",
    )


def below_earlier_days(daily: DataFrame) -> DataFrame:
    """The days whose ``min_fare`` is below that of all earlier days of the route and horizon, with ``prev_low`` and ``drop``."""
    earlier = Window.partitionBy(*ROUTE_HORIZON).orderBy("fetch_date").rowsBetween(Window.unboundedPreceding, -1)
    lows = daily.withColumn("prev_low", F.min("min_fare").over(earlier)).where("min_fare < prev_low")
    return lows.withColumn("drop", F.col("prev_low") - F.col("min_fare"))


def record_low_fares(fares: DataFrame) -> DataFrame:
    """Days on which a route's fare at a horizon fell below all earlier days', with the offer to book.

    Days are compared by their lowest prices alone. Only the offers of record
    days are looked at again, to name the first one at that price. The first
    day of a series has nothing to beat.
    """
    keys = [*ROUTE_HORIZON, "fetch_date"]
    priced = fares.where("price_total is not null").withColumn("fetch_date", fetch_date())
    records = below_earlier_days(priced.groupBy(*keys).agg(F.min("price_total").alias("min_fare")))
    offers = priced.select(*keys, F.col("price_total").alias("min_fare"), "id", "airline", "departure_date")
    first = F.min(F.struct("id", "airline", "departure_date")).alias("best")
    return (
        records.join(offers, [*keys, "min_fare"])
        .groupBy(*keys, "min_fare", "prev_low", "drop")
        .agg(first)
        .select(*keys, "min_fare", "prev_low", "drop", "best.id", "best.airline", "best.departure_date")
    )


def fare_shift_days(fares: DataFrame, least_days: int = 7, least_f: float = 25.0) -> DataFrame:
    """The day on which the level of a route's fares at a horizon moved, and whether it is more than daily noise.

    A series of daily means is split where the two parts lie closest to their
    own means; each has ``least_days`` days or more. ``explained`` is the share
    of the series' variance that the split accounts for. The shift is real if
    that is over ``least_f`` times what is left per day. Series that are too
    short, or flat, are left out. Windows run over one row per day.

    With ``ahead``, the sum of deviations from the series' mean before a day,
    the split explains ``ahead**2 * n / (k * (n - k))`` for k earlier days. Nearly
    equal splits count as ties, of which the earliest is taken.
    """
    series = Window.partitionBy(*ROUTE_HORIZON)
    before = series.orderBy("fetch_date").rowsBetween(Window.unboundedPreceding, -1)
    k, n, left = F.col("k"), F.col("n_days"), F.col("n_days") - F.col("k")
    splits = (
        daily_means(fares).where("avg_fare is not null")
        .withColumn("n_days", F.count("*").over(series))
        .withColumn("range", F.max("avg_fare").over(series) - F.min("avg_fare").over(series))
        .where((n >= 2 * least_days) & (F.col("range") > 0.001))
        .withColumn("mean", F.avg("avg_fare").over(series))
        .withColumn("off", F.col("avg_fare") - F.col("mean"))
        .withColumn("total", F.sum(F.col("off") * F.col("off")).over(series))
        .withColumn("ahead", F.sum("off").over(before))
        .withColumn("k", F.count("*").over(before))
        .where((k >= least_days) & (left >= least_days))
        .withColumn("explained", F.least(F.lit(1.0), F.col("ahead") * F.col("ahead") * n / (k * left) / F.col("total")))
    )
    best = series.orderBy(F.round("explained", 12).desc(), "fetch_date")
    return splits.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        *ROUTE_HORIZON,
        "n_days",
        F.col("fetch_date").alias("shift_day"),
        (F.col("mean") + F.col("ahead") / k).alias("avg_before"),
        (F.col("mean") - F.col("ahead") / left).alias("avg_after"),
        "explained",
        (F.col("explained") * (n - 2) > least_f * (1 - F.col("explained"))).alias("shifted"),
    )


def nonstop_premium(fares: DataFrame) -> DataFrame:
    """What flying direct costs: mean nonstop against mean connecting fare per route and horizon, in percent."""
    price = F.col("price_total")
    nonstop, connecting = F.col("stops") == 0, F.col("stops") > 0
    return (
        fares.groupBy(*ROUTE_HORIZON)
        .agg(
            F.count(F.when(nonstop, price)).alias("n_nonstop"),
            F.count(F.when(connecting, price)).alias("n_connecting"),
            mean_when(nonstop, price).alias("avg_nonstop"),
            mean_when(connecting, price).alias("avg_connecting"),
        )
        .withColumn(
            "premium_pct", F.try_divide(F.col("avg_nonstop") - F.col("avg_connecting"), F.col("avg_connecting")) * 100
        )
    )
