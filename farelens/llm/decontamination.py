"""Find benchmark passages inside documents by winnowing.

A passage is ten consecutive words of a benchmark item, or a whole item of
fewer. Each passage holds six 5-word grams; the smallest gram hash is its
fingerprint. A shared passage has the same fingerprint on both sides, so every
shared span of ten or more words is found. Document fingerprints are looked up
in a bit filter of fixed size built from the benchmark. Where one may occur,
the hit is extended to all ten-word windows around it, and a join with the
benchmark's windows confirms them.

Null and empty texts have no words and are never hit; neither are items
without words. Repeated items and repeated rows each keep their own result.
Items with a null id count as occurring, but add no id to the list. Empty
tables give no hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm import words
from farelens.llm.tables import bit_filter, in_filter, map_batches, written

WINDOW = 10
GRAM = 5

_PASSAGES = "item_id string, n_item_words int, hash long, fingerprint long"


def window_minima(grams: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive entries."""
    size = len(grams) - width + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    low = grams[:size].copy()
    for i in range(1, width):
        np.minimum(low, grams[i: i + size], out=low)
    return low


def inside(bounds: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of the first ``size`` positions start ``n`` words that lie in one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))[:size]
    return np.arange(size) + n <= ends


def _item_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, last, hashes, bounds in words.word_hashes(batch.column(1)):
            for row in range(first, last):
                own = hashes[bounds[row - first]: bounds[row - first + 1]]
                n = min(len(own), WINDOW)
                if not n:
                    continue
                found = words.ngrams(own, n)
                prints = window_minima(words.ngrams(own, GRAM), WINDOW - GRAM + 1) if n == WINDOW else found
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[row].as_py()] * len(found), pa.string()),
                        pa.array(np.full(len(found), n, np.int32)),
                        pa.array(found.view(np.int64)),
                        pa.array(prints.view(np.int64)),
                    ],
                    ["item_id", "n_item_words", "hash", "fingerprint"],
                )


def _finder(prints: np.ndarray, short: np.ndarray, lengths: list[int]) -> Callable:
    """Count each text's words and list windows that may be benchmark passages."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in words.word_hashes(batch.column(1)):
                found = []
                low = window_minima(words.ngrams(hashes, GRAM), WINDOW - GRAM + 1)
                # Neighbouring windows mostly share a fingerprint: each run of equal ones is looked up once.
                runs = np.flatnonzero(np.append(True, low[1:] != low[:-1])) if len(low) else np.zeros(0, np.int64)
                known = np.repeat(in_filter(prints, low[runs]), np.diff(np.append(runs, len(low))))
                at = np.flatnonzero(known & inside(bounds, WINDOW, len(low)))
                found.append((at, np.full(len(at), WINDOW), words.ngrams(hashes, WINDOW)[at]))
                for n in lengths:
                    grams = words.ngrams(hashes, n)
                    at = np.flatnonzero(in_filter(short, grams) & inside(bounds, n, len(grams)))
                    found.append((at, np.full(len(at), n), grams[at]))
                at, sizes, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                at, sizes, keys = at[order], sizes[order], keys[order]
                row = np.searchsorted(bounds, at, side="right") - 1
                offsets = pa.array(np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32))
                spots = pa.StructArray.from_arrays(
                    [
                        pa.array((at - bounds[row]).astype(np.int32)),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(keys.view(np.int64)),
                    ],
                    ["at", "n", "hash"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(offsets, spots),
                    ],
                    ["key", "n_words", "spots"],
                )

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """Benchmark words in each document: ``key``, n_words, n_hit, items.

    One row per row of ``docs``. ``n_hit`` counts the words inside any
    passage; ``items`` is the sorted array of the benchmark items found.
    """
    passages = written(
        map_batches(benchmark.select(F.col("item_id").cast("string"), "text"), _item_passages, _PASSAGES).distinct(),
        "benchmark-passages",
    )
    long_ones = F.col("n_item_words") == WINDOW
    lengths = [r[0] for r in passages.where(~long_ones).select("n_item_words").distinct().collect()]
    find = _finder(
        bit_filter(passages.where(long_ones), "fingerprint"), bit_filter(passages.where(~long_ones), "hash"), lengths
    )
    kind = docs.schema[key].dataType.simpleString()
    spotted = written(
        map_batches(
            docs.select(key, "text"), find, f"key {kind}, n_words long, spots array<struct<at int, n int, hash long>>"
        ).withColumn("_row", F.monotonically_increasing_id()),
        "benchmark-spots",
    )
    spots = spotted.where(F.size("spots") > 0).select("_row", F.inline("spots"))
    known = passages.select("hash", F.col("n_item_words").alias("n")).distinct()
    # Intervals in order of their start; words up to _end are counted already.
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("at", "n"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda had, x: F.struct(
            F.greatest(had["end"], x["at"] + x["n"]).alias("end"),
            (had["hit"] + F.greatest(F.lit(0), x["at"] + x["n"] - F.greatest(had["end"], x["at"]))).alias("hit"),
        ),
    )["hit"]
    hits = spots.join(known, ["hash", "n"]).groupBy("_row").agg(covered.cast("long").alias("n_hit"))
    owners = passages.select("hash", F.col("n_item_words").alias("n"), "item_id")
    items = (
        spots.select("_row", "hash", "n").distinct()
        .join(owners, ["hash", "n"])
        .groupBy("_row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return (
        spotted.drop("spots")
        .join(hits.join(items, "_row"), "_row", "left")
        .select(
            F.col("key").alias(key),
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def contamination_table(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    return find_passages(docs, benchmark, "doc_id").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage.

    Whether a text is hit depends on the text alone, so hit texts are removed
    by their hash. Null texts stay.
    """
    hashed = docs.withColumn("_text", F.struct(F.xxhash64("text"), F.hash("text")))
    found = find_passages(hashed, benchmark, "_text").where("n_hit > 0").select("_text").distinct()
    return hashed.join(written(found, "benchmark-hits"), "_text", "left_anti").drop("_text")
