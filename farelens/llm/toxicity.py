"""Score texts for toxicity with a sparse linear model.

The features of a text are the hashed words, word pairs and pairs that skip a
word which occur in it. FTRL-proximal logistic regression learns one weight
per feature with its own learning rate; its L1 term keeps most weights at
exactly zero, so the model is a short list that every task receives.

Null and empty texts have no features and get the score of the bias alone.
The model is learned from a bounded sample of labelled rows. Without labelled
rows every score is 0. Repeated labels or documents count as often as they
occur in the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm import words
from farelens.llm.tables import map_batches

FEATURE_BITS = 22
# Most labelled documents the model is learned from, chosen by a hash of their id.
TRAINING_ROWS = 12_000
REJECT_AT = 0.7


@dataclass
class Ftrl:
    """Per-coordinate FTRL-proximal updates for logistic loss over 0/1 features."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 30.0
    l2: float = 0.1
    epochs: int = 6
    # Toxic documents are rare: each counts this many times.
    rare_weight: float = 8.0

    def fit(self, found: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 1) -> np.ndarray:
        """Weights by feature; entry 0 is the bias, which every row has.

        Row i has the features ``found[starts[i]:starts[i + 1]]``.
        """
        z = np.zeros(1 << FEATURE_BITS, np.float32)
        n = np.zeros(1 << FEATURE_BITS, np.float32)
        order = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for i in order.permutation(len(labels)):
                at = found[starts[i]: starts[i + 1]]
                w = self._weights(z[at], n[at], at)
                gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
                gradient *= self.rare_weight if labels[i] else 1.0
                grown = n[at] + gradient**2
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / self.alpha * w
                n[at] = grown
        return self._weights(z, n, np.arange(len(z)))

    def _weights(self, z: np.ndarray, n: np.ndarray, at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == 0, 0.0, self.l1)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of rows: first row, end row, and the row and feature of every word, pair and skipping pair."""
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    for first, last, hashes, bounds in words.word_hashes(texts):
        row = words.rows_of(bounds)
        rows, found = [row], [hashes & mask]
        for gap in (1, 2):
            grams = words.ngrams(hashes, 2, gap)
            keep = row[: len(grams)] == row[gap:]
            rows.append(row[: len(grams)][keep])
            found.append(grams[keep] & mask)
        yield first, last, np.concatenate(rows), np.maximum(np.concatenate(found), np.uint64(1)).astype(np.int64)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features with a weight, and the weights, learned from all rows of one partition."""
    parts, sizes, labels = [], [], []
    for batch in batches:
        labels.append(batch.column("label").to_numpy(zero_copy_only=False).astype(float))
        for first, last, row, found in features(batch.column("text")):
            bias = np.arange(last - first) << FEATURE_BITS
            once = np.unique(np.concatenate((bias, row << FEATURE_BITS | found)))
            parts.append((once & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
            sizes.append(np.bincount(once >> FEATURE_BITS, minlength=last - first))
    if parts:
        starts = np.append(0, np.cumsum(np.concatenate(sizes)))
        weights = Ftrl().fit(np.concatenate(parts), starts, np.concatenate(labels))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept].astype(float))], ["feature", "weight"])


def learn(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and the weights, from rows of (``text``, ``label``).

    The bounded sample is one partition, so one task learns from it; only the
    weights reach the driver.
    """
    sample = (
        labelled.where("label in (0, 1)").orderBy(F.xxhash64("text", F.lit(5)), "label").limit(TRAINING_ROWS).coalesce(1)
    )
    model = map_batches(sample, _train, "feature long, weight double").toArrow()
    if not len(model):
        return np.array([0]), np.array([-np.inf])
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def _scorer(kept: np.ndarray, weights: np.ndarray) -> Callable:
    """Append each row's score to its columns."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[kept] = weights
        bias = float(dense[0])
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, last, row, found in features(batch.column("_text")):
                known = np.flatnonzero(dense[found])
                once = np.unique(row[known] << FEATURE_BITS | found[known])
                total = np.bincount(once >> FEATURE_BITS, dense[once & ((1 << FEATURE_BITS) - 1)], last - first)
                with np.errstate(over="ignore"):
                    scores[first:last] = 1 / (1 + np.exp(-(total + bias)))
            columns = batch.columns[:-1] + [pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "_score"])

    return score


def scored(docs: DataFrame, labelled: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` and the ``_score`` of its ``text``."""
    chosen = docs.select(*columns, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return map_batches(chosen, _scorer(*learn(labelled)), f"{schema}, _score double")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of a sample of the two thirds of documents that the model may learn from.

    The sample is drawn from the ids, before any text is read. It has at most
    TRAINING_ROWS labels, so it can be sent to every task.
    """
    usable = F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()
    known = labels.where(usable).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("label"))
    place = F.xxhash64("_id", F.lit(5))
    drawn = known.where(F.pmod(place, F.lit(max(known.count(), 1))) < TRAINING_ROWS)
    sample = F.broadcast(drawn.orderBy(place, "label").limit(TRAINING_ROWS))
    return docs.join(sample, F.col("doc_id") == F.col("_id")).select("text", "label")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of at least REJECT_AT) of every document."""
    return scored(docs, labelled_texts(docs, labels), "doc_id", held_out().alias("held_out")).select(
        "doc_id", "held_out", F.col("_score").alias("score"), (F.col("_score") >= REJECT_AT).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose score is below REJECT_AT.

    The texts that ``labels`` describes are in ``known``, or else in ``docs``.
    """
    return scored(docs, labelled_texts(docs if known is None else known, labels), *docs.columns).where(F.col("_score") < REJECT_AT).drop("_score")
