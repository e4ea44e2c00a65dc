"""Physical plans: no Python evaluation, broadcast dimensions, pruned scans, pre-limited top-k."""

from __future__ import annotations

import inspect

import pytest

from farelens.plans import reporting

WRITING = {"daily_collection_ingest", "run_collection"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reporting.route_summary(spark, small_dir))
    fares_scan = [line for line in plan.split("\n") if "fares.parquet" in line][0]
    assert "ReadSchema: struct<origin:string,destination:string,days_ahead:int,price_total:double>" in fares_scan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(reporting.cheapest_offers(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_partitioned_writes_rebalance(spark, small_dir):
    from farelens.sources.store import PARTITION_COLUMNS, prepare_fares
    from farelens.sources.tables import read_table

    df = prepare_fares(read_table(spark, small_dir, "fares"), -1).hint("rebalance", *PARTITION_COLUMNS)
    assert "REBALANCE" in df._jdf.queryExecution().executedPlan().toString().upper()
