"""Tell the stored fares that reports can trust from those to set aside, with the reason.

The first that applies is a fare's verdict:

* ``repeat``: a fare with a smaller id is equal in all other columns;
* ``unpriced``: it has no price;
* ``price_mismatch``: its JSON audit copy has another price;
* ``superseded``: the same search was collected again later, with a fare that
  none of these rules rejects;
* ``kept``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.quality import copy_issues, payload_hashes

SEARCH = ["origin", "destination", "departure_date", "days_ahead"]
KEPT = "kept"


def fare_verdicts(fares: DataFrame) -> DataFrame:
    """``id`` and ``verdict`` of every fare.

    Copies are compared by two hashes of their columns, and searches by their
    latest fetch, so the long JSON copies are never shuffled.
    """
    hashed = fares.select("*", *payload_hashes(fares))
    typed, issues = copy_issues(hashed, "id", *SEARCH, "fetched_at", "h1", "h2")
    fault = F.when(F.col("_price_total").isNull(), F.lit("unpriced")).when(F.array_contains(issues, "price_mismatch"), F.lit("price_mismatch"))
    rows = typed.select("id", *SEARCH, "fetched_at", "h1", "h2", fault.alias("fault"))
    copies = hashed.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("id") > F.col("first_id"), F.lit("repeat")).otherwise(F.col("fault"))
    judged = rows.join(copies, ["h1", "h2"], "left").select("id", *SEARCH, "fetched_at", fault.alias("fault"))
    latest = judged.groupBy(*SEARCH).agg(F.max(F.when(F.col("fault").isNull(), F.col("fetched_at"))).alias("latest"))
    verdict = F.coalesce("fault", F.when(F.col("latest") > F.col("fetched_at"), F.lit("superseded")), F.lit(KEPT))
    return judged.join(latest, SEARCH).select("id", verdict.alias("verdict"))
