"""Jobs that write the stored tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.cleanup import KEPT, fare_verdicts
from farelens.operators.repricing import repriced_fares
from farelens.operators.sketches import monthly_price_summaries, quarter_percentiles
from farelens.sources.store import FareStore
from farelens.sources.tables import read_table
from farelens.sources.workspace import fresh_folder


def fares_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all fares as one batch to new, empty tables; return the table."""
    store = FareStore(fresh_folder(spark, "fares-append")).init_tables(spark)
    store.append_fares(read_table(spark, data_dir, "fares"))
    return store.read_fares(spark)


def fetch_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all fetch log rows to new, empty tables; return the table."""
    store = FareStore(fresh_folder(spark, "log-append")).init_tables(spark)
    store.append_fetch_log(read_table(spark, data_dir, "fetch_log"))
    return store.read_fetch_log(spark)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, append the given fares and log, create them again.

    Creating tables that already exist leaves their rows alone, so the
    counts returned (``table``, ``n_rows``) equal the rows appended.
    """
    store = FareStore(fresh_folder(spark, "init-tables")).init_tables(spark)
    store.append_fares(read_table(spark, data_dir, "fares"))
    store.append_fetch_log(read_table(spark, data_dir, "fetch_log"))
    store.init_tables(spark)
    fares = store.read_fares(spark).groupBy().count().select(F.lit("fares").alias("table"), F.col("count").alias("n_rows"))
    log = store.read_fetch_log(spark).groupBy().count().select(F.lit("fetch_log").alias("table"), F.col("count").alias("n_rows"))
    return fares.unionByName(log)


def fares_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fares at the rates known when they were fetched; return old and new prices."""
    restated = repriced_fares(read_table(spark, data_dir, "fares"), read_table(spark, data_dir, "fx_quotes"))
    folder = fresh_folder(spark, "fares-restated")
    restated.write.parquet(folder)
    return spark.read.schema(restated.schema).parquet(folder).select(
        "id", "price_raw", "src_currency", "rate", "old_price", F.col("price_total").alias("new_price")
    )


def fares_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted fares as one table and the others, with reasons, as another; return the verdicts.

    Both tables are parts of one folder, ``trusted=true`` and ``trusted=false``.
    One write fills them, so after a failure either both are there or none.
    """
    fares = read_table(spark, data_dir, "fares")
    folder = fresh_folder(spark, "fares-cleaned")
    sorted_out = fares.join(fare_verdicts(fares), "id").withColumn("trusted", F.col("verdict") == KEPT)
    sorted_out.write.partitionBy("trusted").parquet(folder)
    return spark.read.schema(sorted_out.schema).parquet(folder).select("id", "verdict")


def monthly_fare_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a price summary per route, horizon and month as a table; return rolling quarters' percentiles read from it."""
    summaries = monthly_price_summaries(read_table(spark, data_dir, "fares"))
    folder = fresh_folder(spark, "price-summaries")
    summaries.write.partitionBy("month").parquet(folder)
    return quarter_percentiles(spark.read.schema(summaries.schema).parquet(folder))
