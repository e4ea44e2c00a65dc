"""Streams equal the batch jobs across micro-batches, restarts and re-landings."""

from __future__ import annotations

import datetime as dt

import builders as B
from farelens.plans.collection import ingest_batch
from farelens.sources.store import FareStore
from farelens.sources.workspace import fresh_folder
from farelens.streaming import ingest, rollups


def _requests(first, n):
    rows = []
    for rid in range(first, first + n):
        flights = [B.flight(f"TRY {100 + rid}"), B.flight(None), B.flight(f"${rid}")]
        attempts = [B.attempt("local", flights)] if rid % 5 else [B.attempt("local", None, error="timeout")]
        rows.append(B.request(rid, attempts, days_ahead=(7, 30, 90)[rid % 3],
                              fetched_at=B.STAMP + dt.timedelta(hours=rid)))
    return rows


def _land(spark, folder, rows):
    """Add one landed file to the landing folder."""
    B.responses(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_with_restart_and_relanding(spark):
    work = fresh_folder(spark, "test-stream")
    landing = f"{work}/landing"
    quotes = B.quotes(spark, [(B.RUN, dt.datetime(2025, 2, 28, 22), "TRYUSD=X", 0.03)])
    store = FareStore(f"{work}/stream")
    progress = f"{work}/progress"

    _land(spark, landing, _requests(1, 6))
    _land(spark, landing, _requests(7, 6) + _requests(3, 1))  # request 3 lands again
    ingest.run_incremental_ingest(spark, landing, quotes, store, progress, max_files_per_trigger=1)
    # A restart with new files picks up only those.
    _land(spark, landing, _requests(13, 5) + _requests(7, 2))
    ingest.run_incremental_ingest(spark, landing, quotes, store, progress, max_files_per_trigger=1)

    batch_store = FareStore(f"{work}/batch")
    everything = B.responses(spark, _requests(1, 17) + _requests(3, 1))
    ingest_batch(spark, everything, quotes, batch_store)
    assert _sorted(store.read_fares(spark)) == _sorted(batch_store.read_fares(spark))
    assert _sorted(store.read_fetch_log(spark)) == _sorted(batch_store.read_fetch_log(spark))
    assert store.read_fetch_log(spark).count() == 17


def test_batch_rerun_changes_nothing(spark):
    work = fresh_folder(spark, "test-rerun")
    store = FareStore(f"{work}/tables")
    quotes = B.no_quotes(spark)
    rows = B.responses(spark, _requests(1, 8))
    first = ingest_batch(spark, rows, quotes, store)
    before = _sorted(store.read_fares(spark))
    second = ingest_batch(spark, rows, quotes, store)
    assert first.batch_id == 1 and second.batch_id is None
    assert _sorted(store.read_fares(spark)) == before
    assert first.counts["offers_missing"] == 7


def test_rollup_stream_updates_late_days_and_restarts(spark):
    work = fresh_folder(spark, "test-rollup")
    landing, table, progress = f"{work}/landing", f"{work}/rollup", f"{work}/progress"
    day1, day2 = B.STAMP, B.STAMP + dt.timedelta(days=1)
    parts = [
        [B.fare(1, 10.0, fetched_at=day1), B.fare(2, 20.0, fetched_at=day1)],
        [B.fare(3, 30.0, fetched_at=day2), B.fare(4, None, fetched_at=day2)],
        [B.fare(5, 5.0, fetched_at=day1), B.fare(6, 10.0, fetched_at=day1)],  # late rows for day 1
    ]
    for i, p in enumerate(parts[:2]):
        B.fares(spark, p).coalesce(1).write.mode("append").parquet(landing)
    rollups.start_daily_rollup(spark, landing, table, progress, max_files_per_trigger=1).awaitTermination()
    B.fares(spark, parts[2]).coalesce(1).write.mode("append").parquet(landing)
    rollups.start_daily_rollup(spark, landing, table, progress, max_files_per_trigger=1).awaitTermination()

    streamed = _sorted(rollups.read_rollup(spark, table, rollups.FARE_ROLLUP))
    batch = _sorted(rollups.daily_fare_rollup(B.fares(spark, [r for p in parts for r in p])))
    assert streamed == batch
    by_day = {r[0]: r for r in streamed}
    assert by_day[day1.date()][4:] == (45.0, 4, 4, 5.0, 20.0)
    assert by_day[day2.date()][4:] == (30.0, 1, 2, 30.0, 30.0)


def test_health_stream_equals_batch(spark):
    work = fresh_folder(spark, "test-health")
    landing, table, progress = f"{work}/landing", f"{work}/rollup", f"{work}/progress"
    rows = [B.log_row(i, "success" if i % 3 else "error", route=("A-B", "A-C")[i % 2], n_records=(None, 2)[i % 2],
                      fetched_at=B.STAMP + dt.timedelta(hours=7 * i)) for i in range(12)]
    for i in range(2):
        B.fetch_log(spark, rows[i * 4:(i + 1) * 4]).coalesce(1).write.mode("append").parquet(landing)
    rollups.start_health_rollup(spark, landing, table, progress, max_files_per_trigger=1).awaitTermination()
    # Stop, land more rows (some for days already rolled up), restart from the saved progress.
    B.fetch_log(spark, rows[8:] + [B.log_row(99, "success", fetched_at=B.STAMP)]).coalesce(1).write.mode("append").parquet(landing)
    rows = rows + [B.log_row(99, "success", fetched_at=B.STAMP)]
    rollups.start_health_rollup(spark, landing, table, progress, max_files_per_trigger=1).awaitTermination()
    streamed = _sorted(rollups.read_rollup(spark, table, rollups.HEALTH_ROLLUP))
    assert streamed == _sorted(rollups.daily_route_health(B.fetch_log(spark, rows)))
    assert sum(r[2] for r in streamed) == 13


def test_half_written_batch_is_replaced_on_replay(spark):
    from farelens.operators import fx
    from farelens.operators import ingest as ops
    from farelens.plans import collection

    work = fresh_folder(spark, "test-replay")
    store = FareStore(f"{work}/tables").init_tables(spark)
    quotes = B.no_quotes(spark)
    rows = B.responses(spark, _requests(1, 9))
    # An earlier attempt committed request 1 whole and parts of the other fares, then failed.
    requests = ops.distinct_requests(rows)
    fares = ops.fare_rows(requests, fx.fx_rates(quotes, requests.select("run_date")))
    store.append_fares(fares.where("request_id = 1 or id % 3 <> 0"), 1)
    store.append_offer_counts(collection._offer_counts(requests).where("id < 6"), 1)
    store.append_fetch_log(ops.fetch_log_build(requests).where("id = 1"), 1)
    # Before the rerun, more requests landed, one of them with a lower id.
    result = ingest_batch(spark, B.responses(spark, _requests(0, 12)), quotes, store)
    whole = FareStore(f"{work}/whole")
    ingest_batch(spark, B.responses(spark, _requests(0, 12)), quotes, whole)
    assert result.batch_id == 0
    assert _sorted(store.read_fares(spark)) == _sorted(whole.read_fares(spark))
    assert _sorted(store.read_fetch_log(spark)) == _sorted(whole.read_fetch_log(spark))
    counts = _sorted(store.read_offer_counts(spark).select("id", "offers_ok", "offers_missing"))
    assert counts == [(i, 2 if i % 5 else 0, 1 if i % 5 else 0) for i in range(12)]
    again = ingest_batch(spark, B.responses(spark, _requests(0, 12)), quotes, store)
    assert again.batch_id is None and store.read_offer_counts(spark).count() == 12


def test_large_request_ids_are_recovered(spark):
    from farelens.plans.collection import with_request_keys

    ids = [10**15 + i for i in range(50)]
    fares = spark.createDataFrame([(i * 1000 + 999,) for i in ids], "id long")
    assert sorted((r.request_id, r.pos) for r in with_request_keys(fares).collect()) == [(i, 999) for i in ids]


def test_streams_read_tables_of_several_part_files(spark, small_dir):
    from farelens.plans import collection, streams
    from farelens.sources.tables import read_table

    folder = fresh_folder(spark, "test-parts")
    for name in ("fares", "fetch_log", "search_responses", "fx_quotes"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert _sorted(streams.daily_rollup_stream(spark, folder)) == _sorted(
        rollups.daily_fare_rollup(read_table(spark, folder, "fares"))
    )
    assert _sorted(streams.fetch_health_stream(spark, folder)) == _sorted(
        rollups.daily_route_health(read_table(spark, folder, "fetch_log"))
    )
    streamed = streams.incremental_ingest(spark, folder)
    assert streamed.count() == collection.fare_records(spark, folder).count() > 0


def test_init_tables_keeps_rows(spark, small_dir):
    from farelens.plans import storage
    from farelens.sources.tables import read_table

    got = {r.table: r.n_rows for r in storage.init_tables(spark, small_dir).collect()}
    assert got == {"fares": read_table(spark, small_dir, "fares").count(),
                   "fetch_log": read_table(spark, small_dir, "fetch_log").count()}


def test_stream_equals_batch_for_a_random_split(spark):
    import random

    rng = random.Random(11)
    requests = _requests(1, 30)
    files = [[] for _ in range(4)]
    for row in requests:
        files[rng.randrange(4)].append(row)
        if rng.random() < 0.2:  # the same request landed again, possibly in a later file
            files[rng.randrange(4)].append(row)
    work = fresh_folder(spark, "test-split")
    landing = f"{work}/landing"
    quotes = B.no_quotes(spark)
    for rows in files:
        if rows:
            _land(spark, landing, rows)
    store = FareStore(f"{work}/stream")
    ingest.run_incremental_ingest(spark, landing, quotes, store, f"{work}/progress", max_files_per_trigger=1)
    batch_store = FareStore(f"{work}/batch")
    ingest_batch(spark, B.responses(spark, requests), quotes, batch_store)
    assert _sorted(store.read_fares(spark)) == _sorted(batch_store.read_fares(spark))
    assert _sorted(store.read_fetch_log(spark)) == _sorted(batch_store.read_fetch_log(spark))
