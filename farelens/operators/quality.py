"""Audits of collection health and data quality.

These answer "can the reports be trusted?": failing searches, fares and log
that disagree, double collections and saves, catalog problems, broken audit
copies, rejected offers and bad exchange-rate quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.audit_copy import is_object, number_field, parsed_copy, text_field
from farelens.functions.prices import MISSING, OK, UNPARSEABLE
from farelens.operators.enrich import fetch_date
from farelens.operators.ingest import capped_offers, with_winner
from farelens.sources.catalog import current_routes
from farelens.sources.landed import converted_tickers

# Width of the id ranges failure streaks are computed in (rows per window task
# are at most this many, whatever the route).
STREAK_CHUNK = 1 << 20


def fetch_health_daily(log: DataFrame) -> DataFrame:
    """Requests, successes, errors, offers saved and success rate per logging day."""
    daily = log.groupBy(fetch_date().alias("log_date")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == "success").alias("successful"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.sum(F.coalesce(F.col("n_records"), F.lit(0))).cast("long").alias("saved"),
    )
    return daily.withColumn("success_rate", F.col("successful") / F.col("total"))


def failure_streaks(log: DataFrame, chunk: int = STREAK_CHUNK) -> DataFrame:
    """Current and longest run of consecutive failed requests per route and horizon.

    Rows are ordered by ``id``. A single route may hold a large share of the
    log, so the rows are not sorted per route: they are cut into id ranges of
    ``chunk`` ids, each range of each route is summarised on its own (leading
    failures, trailing failures, longest inner run, last success), and the
    small summaries are then chained in id order per route with running
    windows.
    """
    keys = ["route", "days_ahead"]
    rows = log.select(
        *keys,
        "id",
        "fetched_at",
        F.coalesce(F.col("status") == "success", F.lit(False)).alias("ok"),
        F.floor(F.col("id") / chunk).alias("chunk"),
    )
    in_chunk = Window.partitionBy(*keys, "chunk").orderBy("id")
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Successes seen so far: failures sharing this count form one run.
    marked = rows.select(
        "*",
        F.sum(F.col("ok").cast("long")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"),
        F.sum(F.col("ok").cast("long")).over(whole_chunk).alias("chunk_ok"),
    )
    runs = marked.groupBy(*keys, "chunk", "seen").agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col("ok")).alias("fails"),
        F.first("chunk_ok").alias("chunk_ok"),
        F.max_by("fetched_at", F.when(F.col("ok"), F.col("id"))).alias("success_at"),
        F.max(F.when(F.col("ok"), F.col("id"))).alias("success_id"),
    )
    chunks = runs.groupBy(*keys, "chunk").agg(
        F.sum("rows").alias("rows"),
        F.max("chunk_ok").alias("chunk_ok"),
        F.sum(F.when(F.col("seen") == 0, F.col("fails")).otherwise(0)).alias("lead"),
        F.sum(F.when(F.col("seen") == F.col("chunk_ok"), F.col("fails")).otherwise(0)).alias("trail"),
        F.max(
            F.when((F.col("seen") > 0) & (F.col("seen") < F.col("chunk_ok")), F.col("fails")).otherwise(0)
        ).alias("inner"),
        F.max_by("success_at", "success_id").alias("success_at"),
        F.max("success_id").alias("success_id"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy("chunk")
    upto = by_chunk.rowsBetween(Window.unboundedPreceding, 0)
    has_ok = F.col("chunk_ok") > 0
    counted = chunks.withColumn("rows_upto", F.sum("rows").over(upto))
    chained = counted.select(
        "*",
        F.last(F.when(has_ok, F.col("trail")), ignorenulls=True).over(upto).alias("trail_at_last_ok"),
        F.last(F.when(has_ok, F.col("rows_upto")), ignorenulls=True).over(upto).alias("rows_at_last_ok"),
    )
    # Failures in a row at the end of this chunk, counted across chunks.
    tail = F.coalesce(F.col("trail_at_last_ok"), F.lit(0)) + F.col("rows_upto") - F.coalesce(F.col("rows_at_last_ok"), F.lit(0))
    with_tail = chained.withColumn("tail", tail)
    carried = with_tail.withColumn(
        "run_into_first_ok",
        F.when(has_ok, F.col("lead") + F.lag("tail", 1, 0).over(by_chunk)),
    )
    return carried.groupBy(*keys).agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.max_by("tail", "chunk").cast("long").alias("current_streak"),
        F.greatest(
            F.max("inner"), F.max("run_into_first_ok"), F.max_by("tail", "chunk")
        ).cast("long").alias("longest_streak"),
        F.max_by("success_at", "success_id").alias("last_success_at"),
    )


def fares_log_reconcile(fares: DataFrame, log: DataFrame) -> DataFrame:
    """(day, route, horizon) keys where saved fare rows differ from logged counts."""
    keys = ["day", "route", "days_ahead"]
    saved = fares.groupBy(
        fetch_date().alias("day"), F.concat_ws("-", "origin", "destination").alias("route"), "days_ahead"
    ).agg(F.count("*").alias("saved"))
    logged = (
        log.where(F.col("status") == "success")
        .groupBy(fetch_date().alias("day"), "route", "days_ahead")
        .agg(F.sum(F.coalesce(F.col("n_records"), F.lit(0))).cast("long").alias("logged"))
    )
    both = saved.join(logged, keys, "full_outer").select(
        *keys,
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved"),
        F.coalesce("logged", F.lit(0)).cast("long").alias("logged"),
    )
    return both.where(F.col("saved") != F.col("logged")).withColumn("diff", F.col("saved") - F.col("logged"))


def duplicate_collections(fares: DataFrame) -> DataFrame:
    """Route and horizon pairs collected more than once on the same day."""
    groups = fares.groupBy(fetch_date().alias("fetch_date"), "origin", "destination", "days_ahead").agg(
        F.count_distinct("fetched_at").alias("n_collections"),
        F.count("*").alias("n_rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return groups.where(F.col("n_collections") > 1)


def payload_hashes(fares: DataFrame) -> list[Column]:
    """``h1`` and ``h2``: two independent hashes of every column but ``id``, NULLs counting as equal."""
    payload = [c for c in fares.columns if c != "id"]
    present = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in payload])
    return [F.xxhash64(F.lit(seed), present, *payload).alias(f"h{seed}") for seed in (1, 2)]


def repeated_saves(fares: DataFrame) -> DataFrame:
    """Groups of fare rows identical in every column but ``id`` (NULLs equal).

    Rows are compared by two independent 64-bit hashes of all their columns,
    so the long JSON copies are never shuffled.
    """
    hashes = payload_hashes(fares)
    keys = ["fetched_at", "origin", "destination", "days_ahead"]
    groups = fares.select("id", *keys, *hashes).groupBy(*keys, "h1", "h2").agg(F.min("id").alias("min_id"), F.count("*").alias("n_copies"))
    return groups.where(F.col("n_copies") > 1).select(
        "min_id", "n_copies", "fetched_at", "origin", "destination", "days_ahead"
    )


def uncatalogued_routes(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes observed in fares that no catalog row lists."""
    observed = fares.groupBy("origin", "destination").agg(
        F.count("*").alias("n_rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    listed = routes.select("origin", "destination")
    return observed.join(listed, ["origin", "destination"], "left_anti")


def route_freshness(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Per current catalog route: fare rows, latest observation day and its lag."""
    per_route = fares.groupBy("origin", "destination").agg(
        F.count("*").alias("n_rows"), F.max(fetch_date()).alias("last_fetch_date")
    )
    newest = per_route.select(F.max("last_fetch_date")).scalar()
    catalog = current_routes(routes).select("origin", "destination", "region")
    joined = per_route.join(catalog, ["origin", "destination"], "right")
    return joined.select(
        "origin",
        "destination",
        "region",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "last_fetch_date",
        F.date_diff(newest, F.col("last_fetch_date")).cast("int").alias("days_stale"),
    )


def route_catalog_issues(routes: DataFrame) -> DataFrame:
    """Catalog rows that are superseded, lack a distance or have padded labels."""
    ranked = routes.withColumn("newest", F.max("route_order").over(Window.partitionBy("origin", "destination")))
    issues = F.array(
        F.when(F.col("newest") > F.col("route_order"), F.lit("superseded")),
        F.when(F.coalesce(F.col("distance_km") <= 0, F.lit(True)), F.lit("no_distance")),
        F.when(F.col("label").rlike(r"(?U)^\s|\s$"), F.lit("label_spaces")),
    )
    present = F.filter(issues, lambda x: x.isNotNull())
    flagged = ranked.select("route_order", "origin", "destination", F.explode(present).alias("issue"))
    return flagged.select("route_order", "issue", "origin", "destination")


def copy_issues(fares: DataFrame, *keep: str) -> tuple[DataFrame, Column]:
    """Each fare with the columns ``keep``, and the list of what is wrong with its JSON audit copy.

    Each copy is parsed once; the typed fields are read from it in a second
    projection, and the caller puts the list in a third, so the parse is never
    repeated. Neither filter on the list nor explode it once it is a column:
    Spark would push a filter down that copies the whole parse.
    """
    parsed = fares.select(*keep, *[F.col(c).alias(f"_{c}") for c in ("price_total", "airline", "raw_offer")],
                          parsed_copy(F.col("raw_offer"), "price_usd", "name").alias("_copy"))
    copy = F.col("_copy")
    typed = parsed.select(
        *keep,
        "_price_total",
        "_airline",
        F.col("_raw_offer").isNull().alias("_missing"),
        is_object(copy, F.col("_raw_offer")).alias("_object"),
        number_field(copy, "price_usd").alias("_price"),
        text_field(copy, "name").alias("_name"),
    )
    price, total = F.col("_price"), F.col("_price_total")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    price_mismatch = F.when(finite, total.isNull() | (price != total)).otherwise(total.isNotNull())
    name_mismatch = F.coalesce(F.col("_name") != F.coalesce(F.col("_airline"), F.lit("")), F.lit(True))
    issues = (
        F.when(F.col("_missing"), F.array(F.lit("missing")))
        .when(~F.col("_object"), F.array(F.lit("invalid")))
        .otherwise(
            F.filter(
                F.array(
                    F.when(price_mismatch, F.lit("price_mismatch")),
                    F.when(name_mismatch, F.lit("name_mismatch")),
                ),
                lambda x: x.isNotNull(),
            )
        )
    )
    return typed, issues


def raw_offer_audit(fares: DataFrame) -> DataFrame:
    """(id, issue) for fares whose JSON audit copy is missing, broken or disagrees."""
    typed, issues = copy_issues(fares, "id")
    return typed.select("id", F.explode(issues).alias("issue"))


def offer_quality_daily(requests: DataFrame) -> DataFrame:
    """Per run and mode: error-free attempts, offers returned, capped and by verdict."""
    attempts = requests.select("run_date", F.explode("attempts").alias("a")).where(F.col("a.error").isNull())

    def count_verdict(v: str) -> Column:
        return F.coalesce(F.array_size(F.filter("a.offers", lambda o: o["verdict"] == v)), F.lit(0))

    return attempts.groupBy("run_date", F.col("a.mode").alias("mode")).agg(
        F.count("*").alias("n_attempts"),
        F.sum("a.n_flights").cast("long").alias("n_offers"),
        F.sum(F.coalesce(F.array_size("a.offers"), F.lit(0))).cast("long").alias("n_capped"),
        F.sum(count_verdict(OK)).cast("long").alias("n_ok"),
        F.sum(count_verdict(MISSING)).cast("long").alias("n_missing"),
        F.sum(count_verdict(UNPARSEABLE)).cast("long").alias("n_unparseable"),
    )


def mode_outcomes_daily(requests: DataFrame) -> DataFrame:
    """Per run: requests won by the local mode, by the fallback mode, or failed."""
    mode = F.col("winner.mode")
    won = F.col("winner").isNotNull()
    return with_winner(requests).groupBy("run_date").agg(
        F.count_if(won & (mode == "local")).alias("won_local"),
        F.count_if(won & (mode == "fallback")).alias("won_fallback"),
        F.count_if(won & ~F.coalesce(mode.isin("local", "fallback"), F.lit(False))).alias("won_other"),
        F.count_if(~won).alias("failed"),
    ).select(
        "run_date",
        (F.col("won_local") + F.col("won_fallback") + F.col("won_other") + F.col("failed")).alias("n_requests"),
        "won_local",
        "won_fallback",
        "won_other",
        "failed",
    )


def price_currency_mix(requests: DataFrame) -> DataFrame:
    """Per route and source currency: priced offers, readable ones and their share."""
    offers = capped_offers(requests, error_free_only=True).where(F.col("o.price").isNotNull())
    mix = offers.groupBy("origin", "destination", F.col("o.src_currency").alias("src_currency")).agg(
        F.count("*").alias("n_offers"),
        F.count("o.amount").alias("n_parsed"),
    )
    per_route = Window.partitionBy("origin", "destination")
    return mix.withColumn("share", F.col("n_offers") / F.sum("n_offers").over(per_route))


def request_duration_stats(requests: DataFrame) -> DataFrame:
    """Per run: requests, incomplete ones, and mean, max and >1 h durations."""
    micros = F.expr("timestampdiff(MICROSECOND, fetched_at, completed_at)")
    timed = requests.select("run_date", micros.alias("micros"))
    stats = timed.groupBy("run_date").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("micros").isNull()).alias("n_incomplete"),
        F.sum("micros").alias("sum_micros"),
        F.count("micros").alias("n_timed"),
        F.max("micros").alias("max_micros"),
        F.count_if(F.col("micros") > 3_600_000_000).alias("n_over_hour"),
    )
    return stats.select(
        "run_date",
        "n_requests",
        "n_incomplete",
        F.try_divide(F.col("sum_micros").cast("double") / 1e6, F.col("n_timed")).alias("avg_seconds"),
        (F.col("max_micros") / 1e6).alias("max_seconds"),
        "n_over_hour",
    )


def fx_quote_quality(quotes: DataFrame) -> DataFrame:
    """Per run date and ticker: bad closes, repeated rows and the last quote's state."""
    close = F.col("close")
    valid = close.isNotNull() & ~F.isnan(close) & (close > 0)
    # Quote time in microseconds, doubled, plus 1 for a valid close: its
    # maximum tells both the latest time and whether a close then was valid.
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', quote_ts)")
    distinct_rows = quotes.groupBy("run_date", "ticker", "quote_ts", "close").agg(
        F.count("*").alias("copies"),
        F.max(micros * 2 + valid.cast("long")).alias("latest_key"),
    )
    copies = F.col("copies")
    per_ticker = distinct_rows.groupBy("run_date", "ticker").agg(
        F.sum(copies).alias("n_quotes"),
        F.sum(F.when(close.isNull(), copies).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.isnan(close), copies).otherwise(0)).alias("n_nan"),
        F.sum(F.when(close <= 0, copies).otherwise(0)).alias("n_nonpositive"),
        (F.sum(copies) - F.count("*")).alias("n_repeated"),
        F.max("quote_ts").alias("last_quote_ts"),
        (F.max("latest_key") % 2 == 1).alias("last_valid"),
    )
    return per_ticker.select(
        "run_date",
        "ticker",
        *[F.col(c).cast("long").alias(c) for c in ("n_quotes", "n_null", "n_nan", "n_nonpositive", "n_repeated")],
        F.col("ticker").isin(converted_tickers()).alias("used"),
        "last_quote_ts",
        F.coalesce("last_valid", F.lit(False)).alias("last_valid"),
    )
