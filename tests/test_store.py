"""The stored tables: create, append, defaults, required columns and read back."""

from __future__ import annotations

import uuid

import pytest

import builders as B
from farelens.sources.store import FareStore
from farelens.sources.workspace import fresh_folder


@pytest.fixture()
def store(spark):
    return FareStore(fresh_folder(spark, f"test-{uuid.uuid4().hex[:6]}")).init_tables(spark)


def test_init_is_idempotent_and_empty(spark, store):
    store.init_tables(spark)
    assert store.read_fares(spark).count() == 0
    assert store.read_fetch_log(spark).count() == 0
    assert store.read_fares(spark).columns[0] == "id"


def test_append_keeps_repeats_and_empty_is_noop(spark, store):
    batch = B.fares(spark, [B.fare(1, 10.0), B.fare(2, None)])
    store.append_fares(batch)
    store.append_fares(batch)
    store.append_fares(B.fares(spark, []))
    store.init_tables(spark)
    rows = sorted((r.id, r.price_total) for r in store.read_fares(spark).collect())
    assert rows == [(1, 10.0), (1, 10.0), (2, None), (2, None)]


def test_null_required_column_fails_the_whole_batch(spark, store):
    good = B.fare(1, 10.0)
    bad = (2, B.STAMP, None, "BBB", good[4], 30, "x", 1.0, 1.0, "USD", "", 0, None)  # NULL origin
    with pytest.raises(Exception):
        store.append_fares(B.fares(spark, [good, bad]))
    assert store.read_fares(spark).count() == 0


def test_log_defaults(spark, store):
    store.append_fetch_log(B.fetch_log(spark, [B.log_row(1, "success", n_records=None, message=None)]))
    row = store.read_fetch_log(spark).collect()[0]
    assert (row.n_records, row.message) == (0, "")
    with pytest.raises(Exception):
        store.append_fetch_log(B.fetch_log(spark, [B.log_row(2, None)]))
    assert store.read_fetch_log(spark).count() == 1
