"""Audit how far the sources of each language are apart in the words they use.

Copies of a text are collapsed first: each distinct text of a language is split
into terms once, with the number of copies that each source has. So a text
copied a million times costs as much as a single one, and every document still
counts in full. Only texts that occur more than once are brought together; a
filter of their hashes tells the others, which are counted where they lie.

A term is a run of letters (ASCII letters, in lower case, and all characters
beyond ASCII). Each language keeps the terms that occur in at least MIN_DOCS of
its documents. A term's smoothed share in a group, in billionths, is

    p = 1 + floor(10**9 * (count + 5) / (all counts + 5 * kept terms))

Two sources are compared by the sum of ``|p - q|`` over all kept terms. Most
terms are absent from most sources, and every absent term has the same share
there. Only terms that occur are looked at one by one; the rest follows from
the two shares of absent terms. All arithmetic is in whole numbers.

Null texts, languages and sources count as ''. A source without terms is still
compared. A language without kept terms has distance 0 between its sources.
Repeated rows count each time. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.tables import bit_filter, in_filter, map_batches, written

MIN_DOCS = 30
SMOOTHING = 5
TOP_TERMS = 50
# In UTF-8 every byte of a character beyond ASCII is 0x80 or more.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
# Counts kept in a task before they are handed on.
HELD_COUNTS = 500_000
# Largest size of the filter. It is full with many more texts than that; then all texts are brought together.
FILTER_BITS = 1 << 24

_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("n_docs", pa.int64())])


def _handed_on(found: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (counts, documents) in found.items():
        columns = [
            pa.array([lang] * len(counts), pa.string()),
            pa.array([source] * len(counts), pa.string()),
            pa.array(counts.keys(), pa.binary()).cast(pa.string()),
            pa.array(counts.values(), pa.int64()),
            pa.array([documents[term] for term in counts], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=_COUNTED)


def _counter(repeated: np.ndarray | None = None) -> Callable:
    """Occurrences and documents of each term and source, without the texts in the filter ``repeated``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            if repeated is not None:
                batch = batch.filter(pa.array(~in_filter(repeated, batch.column("key").to_numpy())))
            texts = batch.column("text").cast(pa.binary())
            for lang, owners, text in zip(batch.column("lang").to_pylist(), batch.column("owners").to_pylist(), texts, strict=True):
                terms = TERM.findall(text.as_py().lower())
                once = Counter(terms)
                for owner in owners:
                    counts, documents = found.setdefault((lang, owner["source"]), (Counter(), Counter()))
                    held -= len(counts)
                    if owner["copies"] == 1:
                        counts.update(terms)
                        documents.update(once.keys())
                    else:
                        counts.update({term: n * owner["copies"] for term, n in once.items()})
                        documents.update(dict.fromkeys(once, owner["copies"]))
                    held += len(counts)
                if held > HELD_COUNTS:
                    yield from _handed_on(found)
                    found, held = {}, 0
        yield from _handed_on(found)

    return count


def _picker(repeated: np.ndarray) -> Callable:
    """The rows whose texts are in the filter."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(repeated, batch.column("key").to_numpy()))).select(["lang", "source", "text"])

    return pick


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``n_docs`` documents per (``lang``, ``source``, ``term``)."""
    keyed = docs.withColumn("key", F.xxhash64("lang", "text"))
    again = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-texts")
    repeated = bit_filter(again, "key", min(FILTER_BITS, 1 << (32 * again.count() + 1024).bit_length()))
    copied = map_batches(keyed.select("lang", "source", "text", "key"), _picker(repeated), "lang string, source string, text string")
    collapsed = (
        copied.groupBy("lang", "text", "source").agg(F.count("*").alias("copies"))
        .groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("owners"))
    )
    schema = "lang string, source string, term string, n long, n_docs long"
    alone = keyed.select("lang", F.array(F.struct("source", F.lit(1).alias("copies"))).alias("owners"), "text", "key")
    counts = map_batches(alone, _counter(repeated), schema).unionByName(map_batches(collapsed, _counter(), schema))
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in billionths, in whole numbers of any size."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * kept).cast("decimal(20,0)")) + 1


def source_shares(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every group (``lang``, ``source``, ``kept`` terms, share ``absent``), and the shares ``p`` and ``q`` of the terms that occur.

    ``q`` is the term's share in the whole language.
    """
    counts = written(term_counts(docs), "term-counts")
    kept = (
        counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= MIN_DOCS).drop("n_docs")
    )
    kept = written(counts.drop("n_docs").join(kept, ["lang", "term"]), "kept-terms")
    langs = (
        kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n"))
        .groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "kept", "lang_total"])
        .withColumn("absent", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0))
    )
    groups = written(groups, "source-totals")
    terms = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "absent",
        share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("n_lang"), F.col("lang_total"), F.col("kept")).alias("q"),
    )
    return groups.select("lang", "source", "kept", "absent"), written(terms, "term-shares")


def source_distances(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``): the sum of ``|p - q|`` for every pair of sources of a language, both ways."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("absent2"))
    apart = F.abs(F.col("absent") - F.col("absent2"))
    all_absent = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", (F.col("kept") * apart).alias("value"))
    # What the terms of one source change if the other lacks them. Terms of equal share are taken together.
    levels = terms.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("n"))
    change = F.col("n") * (F.abs(F.col("p") - F.col("absent2")) - apart)
    one_sided = levels.join(others, "lang").where("source <> item").groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))
    # And what it changes that both have them.
    second = terms.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("absent2"), F.col("p").alias("p2"))
    both = F.abs(F.col("p") - F.col("p2")) - F.abs(F.col("p") - F.col("absent2")) - F.abs(F.col("absent") - F.col("p2")) + apart
    two_sided = (
        terms.join(second, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(both).alias("value"))
    )
    swapped = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = all_absent.unionByName(one_sided).unionByName(swapped(one_sided)).unionByName(two_sided).unionByName(swapped(two_sided))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` ranks the other sources of the language, the most distant
    first. Part ``term`` has the TOP_TERMS terms that the source uses more than
    the whole language does, by how much more.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups, terms = source_shares(plain)
    pairs = source_distances(groups, terms)
    more = terms.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").unionByName(ranked(more, "term").where(F.col("rank") <= TOP_TERMS))
