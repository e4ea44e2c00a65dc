"""Collection jobs: landed search responses and FX quotes to fares and a log.

``run_collection`` is the whole daily job: it normalises the landed
requests, converts prices at each run's rates, chooses the winning search
mode, and writes fare rows and one log row per request into the stored
tables. It is idempotent: only rows whose ids are not stored yet are written,
whatever an earlier run left behind. The other
functions expose each step over a folder of tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.prices import MISSING, OK, UNPARSEABLE
from farelens.operators import fx, ingest, planning, quality
from farelens.sources import landed
from farelens.sources.store import OFFER_COUNTS, FareStore
from farelens.sources.tables import read_table
from farelens.sources.workspace import fresh_folder, shared_root

log = logging.getLogger("farelens.collection")


def _requests(spark: SparkSession, data_dir: str, **needed: list[str]) -> DataFrame:
    return ingest.distinct_requests(read_table(spark, data_dir, "search_responses"), **needed)


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with the prices of their offers only."""
    return _requests(spark, data_dir, fields=["price"])


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "search_responses")
    return fx.fx_rates(read_table(spark, data_dir, "fx_quotes"), responses.select("run_date"))


def search_responses_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per search attempt of each distinct landed request."""
    return landed.scan_search_attempts(_priced(spark, data_dir))


def fx_quotes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed closes of the converted currencies' tickers."""
    return landed.scan_fx_quotes(read_table(spark, data_dir, "fx_quotes"))


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches each run must make: catalog routes x horizons per run date."""
    responses = read_table(spark, data_dir, "search_responses")
    return planning.search_plan(read_table(spark, data_dir, "routes"), responses.select("run_date"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned searches that never landed."""
    responses = read_table(spark, data_dir, "search_responses")
    plan = planning.search_plan(read_table(spark, data_dir, "routes"), responses.select("run_date"))
    return planning.collection_coverage(plan, responses)


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD rate per run date and currency, live or fallback."""
    return _rates(spark, data_dir)


def offer_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten offers of every search attempt."""
    return ingest.offer_cap(_requests(spark, data_dir))


def currency_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source currency of every capped offer."""
    return ingest.currency_detect(_priced(spark, data_dir))


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric amount of every capped offer."""
    return ingest.amount_parse(_priced(spark, data_dir))


def usd_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped offers with an amount, converted to USD."""
    return ingest.usd_convert(_priced(spark, data_dir), _rates(spark, data_dir))


def offer_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every capped offer of error-free attempts."""
    return ingest.offer_validate(_priced(spark, data_dir))


def mode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning search mode of every request."""
    return ingest.mode_fallback(_priced(spark, data_dir))


def fare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows of every request's winning attempt."""
    return ingest.fare_records(_requests(spark, data_dir), _rates(spark, data_dir))


def raw_offer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON audit copy of every fare row."""
    return ingest.raw_offer_json(_requests(spark, data_dir), _rates(spark, data_dir))


def fetch_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetch log row per request."""
    return ingest.fetch_log_build(_priced(spark, data_dir))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes, requests and saved offers per run."""
    return ingest.run_totals(_priced(spark, data_dir))


def offer_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers returned, capped and rejected per run and mode."""
    return quality.offer_quality_daily(_priced(spark, data_dir))


def mode_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests won by each mode or failed, per run."""
    return quality.mode_outcomes_daily(_priced(spark, data_dir))


def price_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source currencies of quoted prices per route."""
    return quality.price_currency_mix(_priced(spark, data_dir))


def request_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request durations and incomplete requests per run."""
    return quality.request_duration_stats(
        _requests(spark, data_dir, keys=["request_id", "run_date", "fetched_at", "completed_at"], fields=[])
    )


def fx_quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad, repeated and last quotes per run date and ticker."""
    return quality.fx_quote_quality(read_table(spark, data_dir, "fx_quotes"))


@dataclass
class CollectionResult:
    """What one collection run wrote, and its counts."""

    batch_id: int | None
    fares: DataFrame
    fetch_log: DataFrame
    counts: dict = field(default_factory=dict)


def _offer_counts(requests: DataFrame) -> DataFrame:
    """Offers by verdict of each request's error-free attempts."""
    clean = F.filter("attempts", lambda a: a["error"].isNull())
    verdicts = F.flatten(F.transform(clean, lambda a: F.coalesce(a["offers"]["verdict"], F.array().cast("array<string>"))))
    count = lambda verdict: F.coalesce(F.array_size(F.filter(verdicts, lambda v: v == verdict)), F.lit(0)).cast("long")
    return requests.select(
        F.col("request_id").alias("id"),
        count(OK).alias("offers_ok"),
        count(MISSING).alias("offers_missing"),
        count(UNPARSEABLE).alias("offers_unparseable"),
        F.to_date("fetched_at").alias("fetch_date"),
    )


def _unknown(responses: DataFrame, log: DataFrame) -> DataFrame:
    """The responses of requests that are not in the fetch log yet.

    Ids alone are compared with the log. The range of new ids then keeps the
    offers of older requests from being read, and nothing is read without any.
    """
    log_day = F.to_date(F.coalesce("completed_at", "fetched_at"))
    new = _not_stored(responses.select("request_id").distinct(), "request_id", log, _days(responses, log_day)).checkpoint()
    first, last = new.agg(F.min("request_id"), F.max("request_id")).first()
    if first is None:
        return responses.where(F.lit(False))
    return responses.where(F.col("request_id").between(first, last)).join(new, "request_id", "left_semi")


def ingest_batch(
    spark: SparkSession,
    responses: DataFrame,
    quotes: DataFrame,
    store: FareStore,
    cap: int = ingest.OFFER_CAP,
) -> CollectionResult:
    """Process landed responses not yet in the fetch log into the stored tables.

    A fare's id and the ids of offer counts and log rows follow from the
    request, so a row is written only if its id is not stored yet: first the
    fares, then the offer counts, then the log. A run that stopped anywhere on this way, with any part
    of its files committed, is completed by the next run, also when that one
    sees other requests. The new requests are cut from their lineage with a
    reliable ``checkpoint()``, so nothing re-reads the tables it changes.

    A request's rows always fall on the same days, so only the stored days
    that the batch falls on are read.
    """
    shared_root(spark)
    store.init_tables(spark)
    landed = _unknown(responses, store.read_fetch_log(spark, with_layout=True))
    new = ingest.distinct_requests(landed, cap).checkpoint()
    batch_id = new.agg(F.min("request_id")).first()[0]
    if batch_id is None:
        empty = store.read_fares(spark, with_layout=True).where(F.lit(False))
        return CollectionResult(None, with_request_keys(empty), store.read_fetch_log(spark).where(F.lit(False)))
    days = _days(new, F.to_date("fetched_at"))
    fares = ingest.fare_rows(new, fx.fx_rates(quotes, new.select("run_date")))
    store.append_fares(_not_stored(fares, "id", store.read_fares(spark, with_layout=True), days), batch_id)
    offers = _offer_counts(new)
    store.append_offer_counts(_not_stored(offers, "id", store.read_offer_counts(spark), days), batch_id)
    counts = offers.agg(F.count("*").alias("requests"), *[F.sum(name).alias(name) for name in OFFER_COUNTS]).first().asDict()
    log.info("collection batch %s: %s", batch_id, counts)
    store.append_fetch_log(ingest.fetch_log_build(new), batch_id)
    ids = new.select("request_id")
    written = with_request_keys(store.read_fares(spark, with_layout=True).where(F.col("fetch_date").isin(days)))
    written_log = store.read_fetch_log(spark).join(ids.withColumnRenamed("request_id", "id"), "id", "left_semi")
    return CollectionResult(batch_id, written.join(ids, "request_id", "left_semi"), written_log, counts)


def _days(requests: DataFrame, day: Column) -> list:
    """The days that a batch falls on; the calendar bounds them."""
    return [r[0] for r in requests.select(day).distinct().collect()]


def _not_stored(rows: DataFrame, key: str, stored: DataFrame, days: list) -> DataFrame:
    """The rows whose ``key`` is not an id among the ``stored`` rows of these days."""
    known = stored.where(F.col("fetch_date").isin(days)).select(F.col("id").alias(key))
    return rows.join(known, key, "left_anti")


def with_request_keys(fares: DataFrame) -> DataFrame:
    """Stored fare rows with ``request_id`` and ``pos`` recovered from ``id``."""
    return fares.select(
        F.expr(f"id div {ingest.ID_STRIDE}").alias("request_id"),
        F.pmod(F.col("id"), F.lit(ingest.ID_STRIDE)).cast("int").alias("pos"),
        *[c for c in fares.columns if c not in ("fetch_date", "batch_id")],
    )


def run_collection(spark: SparkSession, data_dir: str, store: FareStore, cap: int = ingest.OFFER_CAP) -> CollectionResult:
    """The daily collection job over the landed tables in ``data_dir``."""
    responses = read_table(spark, data_dir, "search_responses")
    quotes = read_table(spark, data_dir, "fx_quotes")
    return ingest_batch(spark, responses, quotes, store, cap)


def daily_collection_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job into fresh tables and return the fare rows written."""
    store = FareStore(fresh_folder(spark, "collection"))
    result = run_collection(spark, data_dir, store)
    return with_request_keys(store.read_fares(spark, with_layout=True)) if result.batch_id is not None else result.fares
