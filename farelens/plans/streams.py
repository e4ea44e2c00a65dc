"""Streaming jobs run over a folder of tables until all landed input is processed.

A table's own files are the landing area. Tables and stream progress go to a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.plans.collection import with_request_keys
from farelens.sources.store import FareStore
from farelens.sources.tables import landing, read_table
from farelens.sources.workspace import fresh_folder
from farelens.streaming import alerts, ingest, rollups


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed search responses into fresh tables; return the fares."""
    work = fresh_folder(spark, "incremental-ingest")
    store = FareStore(f"{work}/tables")
    folder, pattern = landing(spark, data_dir, "search_responses")
    query = ingest.start_incremental_ingest(
        spark,
        folder,
        read_table(spark, data_dir, "fx_quotes"),
        store,
        f"{work}/progress",
        file_pattern=pattern,
    )
    query.awaitTermination()
    return with_request_keys(store.read_fares(spark, with_layout=True))


def daily_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fares into a daily rollup table; return the table."""
    work = fresh_folder(spark, "daily-rollup")
    table = f"{work}/rollup"
    folder, pattern = landing(spark, data_dir, "fares")
    query = rollups.start_daily_rollup(spark, folder, table, f"{work}/progress", file_pattern=pattern)
    query.awaitTermination()
    return rollups.read_rollup(spark, table, rollups.FARE_ROLLUP)


def fetch_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log into a daily health table per route; return it."""
    work = fresh_folder(spark, "health-rollup")
    table = f"{work}/rollup"
    folder, pattern = landing(spark, data_dir, "fetch_log")
    query = rollups.start_health_rollup(spark, folder, table, f"{work}/progress", file_pattern=pattern)
    query.awaitTermination()
    return rollups.read_rollup(spark, table, rollups.HEALTH_ROLLUP)


def record_low_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fares into a table of record-low days; return the table."""
    work = fresh_folder(spark, "record-lows")
    table = f"{work}/alerts"
    folder, pattern = landing(spark, data_dir, "fares")
    query = alerts.start_record_lows(spark, folder, table, f"{work}/progress", file_pattern=pattern)
    query.awaitTermination()
    return alerts.read_alerts(spark, table)
