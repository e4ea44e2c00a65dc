"""The stream of record-low days against the batch job, whatever order fares arrive in. All fares are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import builders as B
from farelens.operators.trends import record_low_fares
from farelens.plans import streams
from farelens.sources.tables import read_table
from farelens.sources.workspace import fresh_folder
from farelens.streaming import alerts


def _rows(df):
    return sorted((tuple(r) for r in df.select(*alerts.KEYS, *alerts.VALUES).collect()), key=str)


def _run(spark, work):
    alerts.start_record_lows(spark, f"{work}/landing", f"{work}/alerts", f"{work}/progress", max_files_per_trigger=1).awaitTermination()
    return alerts.read_alerts(spark, f"{work}/alerts")


def _land(spark, work, rows):
    B.fares(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/landing")


def _fare(id_, price, day, origin="AAA"):
    return B.fare(id_, price, origin=origin, fetched_at=B.STAMP + dt.timedelta(days=day))


def test_late_fares_add_change_and_withdraw_alerts(spark):
    work = fresh_folder(spark, "test-alerts")
    _land(spark, work, [_fare(1, 100.0, 0), _fare(2, 90.0, 2), _fare(3, 80.0, 4), _fare(4, None, 5)])
    assert [(r[7], r[5]) for r in _rows(_run(spark, work))] == [(2, 100.0), (3, 90.0)]
    # The late fare beats day 2 and becomes what day 4 is compared with.
    _land(spark, work, [_fare(5, 85.0, 1)])
    assert [(r[7], r[5]) for r in _rows(_run(spark, work))] == [(5, 100.0), (3, 85.0)]
    # A lower first day leaves no record at all.
    _land(spark, work, [_fare(6, 70.0, 0)])
    assert _rows(_run(spark, work)) == []


def test_a_repeated_batch_changes_nothing(spark):
    table = fresh_folder(spark, "test-alerts-again")
    spark.createDataFrame([], alerts.CHANGES).write.parquet(table)
    days = alerts.cheapest_by_day(B.fares(spark, [_fare(i, 100.0 - i, i) for i in range(5)]))
    alerts.append_changes(days, 0, table)
    once = _rows(alerts.read_alerts(spark, table))
    alerts.append_changes(days, 0, table)
    assert _rows(alerts.read_alerts(spark, table)) == once and spark.read.parquet(table).count() == len(once) == 4


def test_equals_the_batch_job_for_a_random_order(spark):
    rng = random.Random(3)
    rows = [_fare(i, float(rng.randrange(50, 90)), rng.randrange(20), rng.choice(["AAA", "CCC"])) for i in range(120)]
    work = fresh_folder(spark, "test-alerts-order")
    for i in range(0, 120, 40):
        _land(spark, work, rows[i: i + 40])
    assert _rows(_run(spark, work)) == _rows(record_low_fares(B.fares(spark, rows))) != []


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_equals_the_batch_job_on_stored_fares(spark, request, which):
    folder = request.getfixturevalue(which)
    assert _rows(streams.record_low_stream(spark, folder)) == _rows(record_low_fares(read_table(spark, folder, "fares")))
