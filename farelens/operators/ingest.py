"""From landed search responses to fare rows and fetch log rows.

Each landed row is one request. Work that depends only on the request -
capping the offer list, reading prices, choosing the search mode - is done
with array expressions inside the row, so it needs no shuffle. Copies of a
request (the same ``request_id`` landed twice) are identical, so they are
removed with one hash ``distinct`` after each row has been reduced to its
capped offers; the full flight lists are never shuffled.

Rules, in the collector's order:

* only the first ``cap`` flights of an attempt are considered, whatever their
  prices, so a bad offer still uses up a slot;
* an offer is ``ok`` with a readable price, ``missing`` without one,
  ``unparseable`` otherwise;
* the winner is the first attempt, in list order, without an error and with
  an ``ok`` offer among its capped flights; attempts are never merged;
* a fare row is written for every ``ok`` capped offer of the winner, at the
  run's rate rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.money import round_cents
from farelens.functions.prices import (
    OK,
    amount_digits,
    amount_from_digits,
    currency_from_token,
    currency_token,
    verdict_from_amount,
    whole_number,
)

# Offers kept per search attempt, in source order.
OFFER_CAP = 10
# Fare ids are request_id * ID_STRIDE + pos, so the cap must stay below it.
ID_STRIDE = 1000

REQUEST_KEYS = [
    "request_id",
    "run_date",
    "fetched_at",
    "completed_at",
    "origin",
    "destination",
    "departure_date",
    "days_ahead",
]

FLIGHT_FIELDS = ["name", "price", "departure", "arrival", "duration", "stops", "is_best"]


def _capped_attempt(attempt: Column, rank: Column, cap: int, fields: list[str]) -> Column:
    return F.struct(
        rank.alias("mode_rank"),
        attempt["mode"].alias("mode"),
        attempt["error"].alias("error"),
        F.coalesce(F.array_size(attempt["flights"]), F.lit(0)).alias("n_flights"),
        F.transform(
            F.slice(attempt["flights"], 1, cap), lambda f: F.struct(*[f[c].alias(c) for c in fields])
        ).alias("flights"),
    )


def _read_offer(flight: Column, pos: Column, fields: list[str]) -> Column:
    # The two regular expressions of each price, once.
    return F.struct(
        pos.alias("pos"),
        *[flight[c].alias(c) for c in fields],
        currency_token(flight["price"]).alias("token"),
        amount_digits(flight["price"]).alias("digits"),
    )


def _finish_offer(offer: Column, fields: list[str]) -> Column:
    amount = amount_from_digits(offer["digits"])
    return F.struct(
        offer["pos"].alias("pos"),
        *[offer[c].alias(c) for c in fields],
        currency_from_token(offer["price"], offer["token"]).alias("src_currency"),
        amount.alias("amount"),
        verdict_from_amount(offer["price"], amount).alias("verdict"),
    )


def _parsed_attempt(attempt: Column, fields: list[str]) -> Column:
    read = F.transform(attempt["flights"], lambda flight, pos: _read_offer(flight, pos, fields))
    offers = F.transform(read, lambda offer: _finish_offer(offer, fields))
    return F.struct(
        attempt["mode_rank"].alias("mode_rank"),
        attempt["mode"].alias("mode"),
        attempt["error"].alias("error"),
        attempt["n_flights"].alias("n_flights"),
        offers.alias("offers"),
    )


def distinct_requests(
    responses: DataFrame,
    cap: int = OFFER_CAP,
    keys: list[str] = REQUEST_KEYS,
    fields: list[str] = FLIGHT_FIELDS,
) -> DataFrame:
    """One row per distinct request with its attempts reduced to capped offers.

    Each attempt keeps ``mode_rank`` (0-based position), ``mode``, ``error``,
    ``n_flights`` (size of the full list) and ``offers``: the first ``cap``
    flights with ``pos``, their fields and the parsed price
    (``src_currency``, ``amount``, ``verdict``).

    Rows of one request are copies, so a job names only the ``keys`` and the
    offers' ``fields`` it needs (``price`` among them): nothing else is read
    or shuffled. Without ``fields`` there are no attempts.

    Copies are removed on the capped text fields (a hash ``distinct`` with
    no floating-point keys to normalise); prices are parsed afterwards, once
    per distinct request.
    """
    if cap > ID_STRIDE:
        raise ValueError(f"offer cap {cap} exceeds the id stride {ID_STRIDE}")
    if not fields:
        return responses.select(*keys).distinct()
    capped = F.transform("attempts", lambda a, r: _capped_attempt(a, r, cap, fields))
    unique = responses.select(*keys, capped.alias("attempts")).distinct()
    return unique.select(*keys, F.transform("attempts", lambda a: _parsed_attempt(a, fields)).alias("attempts"))


def _ok_offers(offers: Column) -> Column:
    return F.filter(offers, lambda o: o["verdict"] == OK)


def with_winner(requests: DataFrame) -> DataFrame:
    """Adds ``winner``: the first error-free attempt with an ``ok`` capped offer."""
    qualifies = F.filter(
        "attempts",
        lambda a: a["error"].isNull() & F.exists(a["offers"], lambda o: o["verdict"] == OK),
    )
    return requests.withColumn("winner", F.get(qualifies, 0))


def mode_fallback(requests: DataFrame) -> DataFrame:
    """Winning mode per request: ``mode``, ``mode_rank`` and ``n_records``."""
    decided = with_winner(requests)
    return decided.select(
        "request_id",
        F.col("winner.mode").alias("mode"),
        F.col("winner.mode_rank").cast("int").alias("mode_rank"),
        F.coalesce(F.array_size(_ok_offers(F.col("winner.offers"))), F.lit(0)).cast("int").alias("n_records"),
    )


def capped_offers(requests: DataFrame, error_free_only: bool = False) -> DataFrame:
    """One row per capped offer of every attempt, with the request's keys."""
    attempts = requests.select(*REQUEST_KEYS, F.explode("attempts").alias("a"))
    if error_free_only:
        attempts = attempts.where(F.col("a.error").isNull())
    return attempts.select(
        *REQUEST_KEYS,
        F.col("a.mode_rank").cast("int").alias("mode_rank"),
        F.col("a.mode").alias("mode"),
        F.explode("a.offers").alias("o"),
    )


def offer_cap(requests: DataFrame) -> DataFrame:
    """First ``cap`` flights of every attempt, fields copied unchanged."""
    return capped_offers(requests).select(
        "request_id",
        "mode_rank",
        "mode",
        F.col("o.pos").cast("int").alias("pos"),
        *[F.col(f"o.{c}").alias(c) for c in ("name", "price", "departure", "arrival", "duration", "stops", "is_best")],
    )


def currency_detect(requests: DataFrame) -> DataFrame:
    """Source currency of each capped offer's price text."""
    return capped_offers(requests).select(
        "request_id",
        "mode_rank",
        F.col("o.pos").cast("int").alias("pos"),
        F.col("o.price").alias("price_raw"),
        F.col("o.src_currency").alias("src_currency"),
    )


def amount_parse(requests: DataFrame) -> DataFrame:
    """Numeric amount of each capped offer's price text."""
    return capped_offers(requests).select(
        "request_id",
        "mode_rank",
        F.col("o.pos").cast("int").alias("pos"),
        F.col("o.price").alias("price_raw"),
        F.col("o.amount").alias("amount"),
    )


def offer_validate(requests: DataFrame) -> DataFrame:
    """Verdict of each capped offer of the attempts without an error."""
    return capped_offers(requests, error_free_only=True).select(
        "request_id",
        "mode_rank",
        F.col("o.pos").cast("int").alias("pos"),
        F.col("o.price").alias("price_raw"),
        F.col("o.verdict").alias("verdict"),
    )


def convert_to_usd(offers: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``rate``, ``rate_known`` and ``price_usd`` to offers with an amount.

    ``offers`` needs ``run_date``, ``src_currency`` and ``amount``. A currency
    without a rate converts at 1.0. ``rates`` holds at most a few rows per run
    date (one per converted currency plus USD), so it is broadcast.
    """
    rate_table = F.broadcast(
        rates.select("run_date", F.col("currency").alias("src_currency"), F.col("rate").alias("known_rate"))
    )
    joined = offers.join(rate_table, ["run_date", "src_currency"], "left")
    return joined.withColumns(
        {
            "rate": F.coalesce("known_rate", F.lit(1.0)),
            "rate_known": F.col("known_rate").isNotNull(),
        }
    ).withColumn("price_usd", round_cents(F.col("amount") * F.col("rate")))


def usd_convert(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Each capped offer with an amount converted to USD at its run's rate."""
    offers = capped_offers(requests).select(
        "request_id",
        "run_date",
        "mode_rank",
        F.col("o.pos").cast("int").alias("pos"),
        F.col("o.src_currency").alias("src_currency"),
        F.col("o.amount").alias("amount"),
    ).where(F.col("amount").isNotNull())
    return convert_to_usd(offers, rates).select(
        "request_id", "mode_rank", "pos", "src_currency", "amount", "rate", "rate_known", "price_usd"
    )


def winning_offers(requests: DataFrame, rates: DataFrame, fields: list[str] = FLIGHT_FIELDS) -> DataFrame:
    """The ``ok`` capped offers of each request's winner with their ``fields``, converted to USD."""
    # A request without a winner explodes to no rows; filtering on ``winner``
    # instead would let Catalyst evaluate the offer arrays twice.
    decided = with_winner(requests)
    offers = decided.select(*REQUEST_KEYS, F.explode(_ok_offers(F.col("winner.offers"))).alias("o")).select(
        *REQUEST_KEYS,
        F.col("o.pos").cast("int").alias("pos"),
        *[f"o.{field}" for field in fields],
        "o.src_currency",
        "o.amount",
    )
    return convert_to_usd(offers, rates)


def _fare_columns(offers: DataFrame) -> DataFrame:
    return offers.select(
        "request_id",
        "pos",
        "fetched_at",
        "origin",
        "destination",
        "departure_date",
        "days_ahead",
        F.coalesce("name", F.lit("")).alias("airline"),
        F.col("price_usd").alias("price_total"),
        F.col("price_usd").alias("price_base"),
        F.lit("USD").alias("currency"),
        F.coalesce(F.col("duration"), F.lit("")).alias("duration"),
        F.when(F.col("stops").isNull(), F.lit(0)).otherwise(whole_number(F.col("stops"))).alias("stops"),
        F.col("name").alias("_name"),
        F.col("price").alias("_price"),
        F.col("departure").alias("_departure"),
        F.col("arrival").alias("_arrival"),
        F.col("is_best").alias("_is_best"),
    )


def _raw_offer(fares: DataFrame) -> Column:
    audit = F.struct(
        F.coalesce("_name", F.lit("")).alias("name"),
        F.col("_price").alias("price_raw"),
        F.col("price_total").alias("price_usd"),
        F.coalesce("_departure", F.lit("")).alias("departure"),
        F.coalesce("_arrival", F.lit("")).alias("arrival"),
        F.col("duration").alias("duration"),
        F.col("stops").alias("stops"),
        F.coalesce("_is_best", F.lit(False)).alias("is_best"),
    )
    return F.to_json(audit, {"ignoreNullFields": "false"})


FARE_RECORD_COLUMNS = [
    "request_id",
    "pos",
    "fetched_at",
    "origin",
    "destination",
    "departure_date",
    "days_ahead",
    "airline",
    "price_total",
    "price_base",
    "currency",
    "duration",
    "stops",
]


def fare_rows(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Stored fare rows with ``request_id``, ``pos``, ``id`` and ``raw_offer``.

    ``id = request_id * 1000 + pos`` is unique and stable when a request is
    processed again.
    """
    fares = _fare_columns(winning_offers(requests, rates))
    return fares.select(
        "request_id",
        "pos",
        (F.col("request_id") * ID_STRIDE + F.col("pos")).alias("id"),
        *FARE_RECORD_COLUMNS[2:],
        _raw_offer(fares).alias("raw_offer"),
    )


def fare_records(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """One fare row per ``ok`` capped offer of each request's winner."""
    return fare_rows(requests, rates).select(*FARE_RECORD_COLUMNS)


def raw_offer_json(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """The JSON audit copy stored with each fare row."""
    return fare_rows(requests, rates).select("request_id", "pos", "raw_offer")


def _log_columns(decided: DataFrame) -> DataFrame:
    won = F.col("mode_rank").isNotNull()
    return decided.select(
        F.col("request_id").alias("id"),
        F.coalesce("completed_at", "fetched_at").alias("fetched_at"),
        F.concat_ws("-", "origin", "destination").alias("route"),
        "days_ahead",
        F.when(won, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(won, F.col("n_records")).otherwise(F.lit(0)).cast("int").alias("n_records"),
        F.when(won, F.concat(F.lit("mode="), F.coalesce("mode", F.lit(""))))
        .otherwise(F.lit("All modes failed"))
        .alias("message"),
    )


def _decided(requests: DataFrame) -> DataFrame:
    return with_winner(requests).select(
        "request_id",
        "fetched_at",
        "completed_at",
        "origin",
        "destination",
        "days_ahead",
        F.col("winner.mode").alias("mode"),
        F.col("winner.mode_rank").alias("mode_rank"),
        F.coalesce(F.array_size(_ok_offers(F.col("winner.offers"))), F.lit(0)).alias("n_records"),
        "run_date",
    )


def fetch_log_build(requests: DataFrame) -> DataFrame:
    """One log row per request: success with count and mode, or error.

    ``id`` is the request id, so the newest row is the one with the largest
    id; ``fetched_at`` is the completion time when recorded.
    """
    return _log_columns(_decided(requests))


def run_totals(requests: DataFrame) -> DataFrame:
    """Per run date: routes searched, requests made and offers saved."""
    return _decided(requests).groupBy("run_date").agg(
        F.count_distinct("origin", "destination").alias("n_routes"),
        F.count("*").alias("n_requests"),
        F.sum("n_records").cast("long").alias("total_saved"),
    )
