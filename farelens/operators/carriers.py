"""One carrier for every airline text that lands with searches, misspellings included.

Texts are compared in upper case with single spaces. A rare text is a
misspelling of a far more frequent one if a single character was inserted,
deleted or replaced.

Such pairs are found without comparing all texts: each text is filed under
itself and under what is left when any one character is deleted, and two texts
one error apart share one of these keys. Only texts that differ in one place
share a key, so no key gathers many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.sources.workspace import shared_root

# Shorter texts are too alike to tell a misspelling from another carrier.
LEAST_CHARS = 5
# A text is taken for a misspelling only of one that occurs so many times as often.
DOMINANCE = 20


def _form(name: str) -> Column:
    return F.trim(F.regexp_replace(F.upper(name), r"(?U)\s+", " "))


def flights_by_name(responses: DataFrame) -> DataFrame:
    """``name``, its number of flights ``n_flights`` and its ``form``; blank names are left out and copies of a request count once."""
    names = F.flatten(F.transform("attempts", lambda a: F.coalesce(a["flights"]["name"], F.array().cast("array<string>"))))
    requests = responses.select("request_id", names.alias("names")).distinct()
    counts = requests.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n_flights"))
    return counts.withColumn("form", _form("name")).where("form <> ''")


def corrections(forms: DataFrame) -> DataFrame:
    """``form`` and the ``correct`` form it misspells, from forms with their ``weight``."""
    size = F.char_length("form")
    without = lambda i: F.xxhash64(F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, size)))
    keys = F.array_union(F.array(F.xxhash64("form")), F.transform(F.sequence(F.lit(1), size), without))
    filed = forms.where(size >= LEAST_CHARS).select("form", "weight", F.explode(keys).alias("key"))
    frequent = filed.where(F.col("weight") >= DOMINANCE).select("key", F.col("form").alias("correct"), F.col("weight").alias("more"))
    return (
        filed.join(frequent, "key")
        .where((F.col("more") >= DOMINANCE * F.col("weight")) & (F.levenshtein("form", "correct", 1) == 1))
        .groupBy("form")
        .agg(F.min(F.struct(-F.col("more"), "correct"))["correct"].alias("correct"))
    )


def followed(links: DataFrame) -> DataFrame:
    """``links`` with each ``correct`` form replaced by the last one reached from it.

    Each pass doubles the steps taken. A step leads to a far more frequent
    form, so even the longest chains take a few passes.
    """
    while True:
        links = links.checkpoint()
        onward = links.select(F.col("form").alias("correct"), F.col("correct").alias("next"))
        further = links.join(onward, "correct", "left")
        if further.where("next is not null").isEmpty():
            return links
        links = further.select("form", F.coalesce("next", "correct").alias("correct"))


def carrier_names(responses: DataFrame) -> DataFrame:
    """Each distinct airline text, its number of flights, and the commonest text of the carrier it stands for."""
    shared_root(responses.sparkSession)
    names = flights_by_name(responses).checkpoint()
    commonest = F.min(F.struct(-F.col("n_flights"), "name"))["name"]
    forms = names.groupBy("form").agg(F.sum("n_flights").alias("weight"), commonest.alias("carrier"))
    carriers = forms.select(F.col("form").alias("correct"), "carrier")
    return (
        names.join(followed(corrections(forms)), "form", "left")
        .withColumn("correct", F.coalesce("correct", "form"))
        .join(carriers, "correct")
        .select("name", "n_flights", "carrier")
    )
