"""Restate stored fares: price each one again from its original text, at the rate known when it was fetched.

The rate of a fare is the last valid close before it, an as-of join. Only the
distinct moments at which fares were fetched are matched with quotes. Within
each hour, quotes and moments are put in order; what an hour ends with is
carried to the next ones over one row per hour. So no currency is sorted as a
whole, however many quotes it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.audit_copy import is_object, parsed_copy, text_field
from farelens.functions.money import round_cents
from farelens.functions.prices import parsed_amount, source_currency
from farelens.operators.fx import FALLBACK_RATES, valid_close
from farelens.sources.landed import scan_fx_quotes


def rates_as_of(moments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Adds ``close`` to rows of (``currency``, ``at``): the currency's last valid close not after ``at``, NULL without one.

    Quotes may have landed late and out of order: only their own time counts.
    Of several closes at one time the largest is taken.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    closes = (
        scan_fx_quotes(quotes, list(FALLBACK_RATES))
        .groupBy("currency", F.col("quote_ts").alias("at")).agg(F.max(valid_close(F.col("close"))).alias("close"))
        .where("close is not null")
    )
    both = closes.withColumn("asked", F.lit(False)).unionByName(
        moments.distinct().select("currency", "at", F.lit(None).cast("double").alias("close"), F.lit(True).alias("asked"))
    ).select("*", hour)
    ends = both.groupBy("currency", "hour").agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("at"))).alias("end"))
    earlier = Window.partitionBy("currency").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("currency", "hour", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    # A quote at the very moment counts, so it comes first.
    so_far = Window.partitionBy("currency", "hour").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("last", F.last("close", ignorenulls=True).over(so_far)).where("asked")
        .join(carried, ["currency", "hour"])
        .select("currency", "at", F.coalesce("last", "carried").alias("close"))
    )


def repriced_fares(fares: DataFrame, quotes: DataFrame) -> DataFrame:
    """The fares with restated ``price_total`` and ``price_base``, and where the price comes from.

    Adds ``price_raw``, ``src_currency``, ``rate`` and ``old_price``. A fare
    whose audit copy holds no readable price keeps its old one; the first three
    are then NULL. Currencies that are not converted have rate 1.
    """
    raw = F.col("price_raw")
    read = (
        fares.withColumn("_copy", parsed_copy(F.col("raw_offer"), "price_raw"))
        .withColumn("price_raw", F.when(is_object(F.col("_copy"), F.col("raw_offer")), text_field(F.col("_copy"), "price_raw")))
        .withColumn("_amount", parsed_amount(raw))
        .withColumn("price_raw", F.when(F.col("_amount").isNotNull(), raw))
        .withColumn("src_currency", source_currency(raw))
        .drop("_copy")
    )
    # No filter on the currency here: Spark would push it down and parse every copy once more for it.
    moments = read.select(F.coalesce("src_currency", F.lit("")).alias("currency"), F.col("fetched_at").alias("at"))
    known = rates_as_of(moments, quotes).select(F.col("currency").alias("src_currency"), F.col("at").alias("fetched_at"), "close")
    fallback = F.create_map(*[x for pair in FALLBACK_RATES.items() for x in map(F.lit, pair)])
    rate = F.coalesce("close", F.try_element_at(fallback, F.col("src_currency")), F.lit(1.0))
    price = F.when(F.col("_amount").isNotNull(), round_cents(F.col("_amount") * F.col("rate"))).otherwise(F.col("old_price"))
    # Fares without a price text are matched by their time like all others, so that they don't gather in one task.
    return (
        read.withColumn("src_currency", F.coalesce("src_currency", F.lit("")))
        .join(known, ["src_currency", "fetched_at"], "left")
        .withColumn("src_currency", F.nullif("src_currency", F.lit("")))
        .withColumn("rate", F.when(F.col("_amount").isNotNull(), rate))
        .withColumn("old_price", F.col("price_total"))
        .withColumn("price_total", price)
        .withColumn("price_base", F.col("price_total"))
        .select(*fares.columns, "price_raw", "src_currency", "rate", "old_price")
    )
