"""Property tests: price reading against a plain-Python version of the rules,
and reports unchanged by how the input is partitioned."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.functions.prices import parsed_amount, source_currency, verdict
from farelens.operators import reports, trends, quality
from farelens.sources.tables import read_table

# Unicode white space as Java's (?U)\s sees it.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def python_currency(text):
    if text is None:
        return None
    rest = text.lstrip(_SPACE)
    if rest.startswith("$"):
        return "USD"
    if re.match(r"[A-Z]{3}", rest, re.ASCII):
        return rest[:3]
    return "USD"


def python_amount(text):
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch in "0123456789.")
    if kept.count(".") > 1 or not any(ch.isdigit() for ch in kept):
        return None
    return float(kept)


def python_verdict(text):
    if text is None:
        return "missing"
    return "unparseable" if python_amount(text) is None else "ok"


price_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,$€£- EURTYGBPJ\xa0 abc", max_size=14),
    st.from_regex(r"\A[ \xa0]?(\$|[A-Z]{3} |€)?[0-9]{1,3}(,[0-9]{3})*(\.[0-9]{1,2})?\Z"),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(price_texts, min_size=1, max_size=60))
def test_price_reading_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select(source_currency(F.col("p")), parsed_amount(F.col("p")), verdict(F.col("p"))).collect()
    for text, (currency, amount, v) in zip(texts, got):
        assert currency == python_currency(text), text
        assert amount == python_amount(text), text
        assert v == python_verdict(text), text


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark, mid_dir):
    fares = read_table(spark, mid_dir, "fares")
    routes = read_table(spark, mid_dir, "routes")
    log = read_table(spark, mid_dir, "fetch_log")
    shuffled = fares.repartition(13, "id").sortWithinPartitions(F.rand(3))
    for make in (
        lambda f: reports.route_summary(f, routes),
        lambda f: reports.regional_prices(f, routes),
        lambda f: reports.network_kpis(f),
        lambda f: trends.latest_route_board(f, routes),
        lambda f: trends.cheapest_offers(f),
        lambda f: quality.repeated_saves(f),
    ):
        assert _rows(make(fares)) == _rows(make(shuffled))
    assert _rows(quality.failure_streaks(log)) == _rows(quality.failure_streaks(log.repartition(11).sortWithinPartitions(F.rand(5))))
