"""Approximate route statistics from mergeable sketches.

Both aggregates build a sketch per group inside each task and merge sketches
after the shuffle, so memory per group is bounded however many rows a route
has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
# Size parameter of stored price summaries: rank errors stay under half a percent in 99 of 100 cases, far under two percent in all.
SUMMARY_SIZE = 1000


def approx_route_fare_percentiles(
    fares: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate price percentiles per route and horizon (priced rows only).

    ``percentile_approx`` returns one of the group's values whose rank is
    within ``n / accuracy`` of ``ceil(q * n)``; small groups are exact.
    """
    priced = fares.where(F.col("price_total").isNotNull())
    stats = priced.groupBy("origin", "destination", "days_ahead").agg(
        F.count("*").alias("n"),
        F.percentile_approx("price_total", list(quantiles), accuracy).alias("q"),
    )
    return stats.select(
        "origin",
        "destination",
        "days_ahead",
        "n",
        *[F.col("q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)],
    )


def approx_distinct_carriers(fares: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct airline texts per route (NULL and '' excluded)."""
    carrier = F.when(F.col("airline") != "", F.col("airline"))
    return fares.groupBy("origin", "destination").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(carrier, rsd).alias("n_carriers"),
    )


def monthly_price_summaries(fares: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One mergeable price summary per route, horizon and month (priced rows only).

    A summary (a KLL sketch) keeps a few times ``size`` prices however many it covers.
    """
    return (
        fares.where("price_total is not null")
        .groupBy("origin", "destination", "days_ahead", F.to_date(F.date_trunc("month", "fetched_at")).alias("month"))
        .agg(F.kll_sketch_agg_double("price_total", size).alias("summary"))
    )


def quarter_percentiles(summaries: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Price percentiles of each month together with the two before it, from stored monthly summaries alone.

    Every summary is handed to its own month and the next two. Months without
    a summary of their own give no row.
    """
    keys = ["origin", "destination", "days_ahead"]
    later = F.explode(F.array(*[F.struct(F.add_months("month", i).alias("month"), F.lit(i == 0).alias("own")) for i in range(3)]))
    quarters = (
        summaries.select(*keys, "summary", later.alias("for"))
        .groupBy(*keys, "for.month")
        .agg(F.bool_or("for.own").alias("own"), F.kll_merge_agg_double("summary", size).alias("summary"))
        .where("own")
    )
    at = lambda q: F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(f"p{round(q * 100)}")
    return quarters.select(*keys, "month", F.kll_sketch_get_n_double("summary").alias("n"), at(0.1), at(0.5), at(0.9))
