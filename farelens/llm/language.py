"""Identify the language of whole texts with a recurrent network over their bytes.

A gated recurrent network reads the UTF-8 bytes in both directions and labels
every position; a document's probabilities are the mean over its positions.
The network is trained in numpy by backpropagation through time, on a bounded
sample of labelled documents. To read texts quickly, their bytes are laid side
by side in rows of SPAN bytes that advance together. One task trains the network;
only its weights reach the driver.

Null texts and texts without a letter get ``und`` and score 0, and so does
every text if no labelled document exists. Repeated rows get equal results.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm import words
from farelens.llm.tables import map_batches

HIDDEN = 8
SPAN = 64
BLOCK = 1 << 18
# Different texts per language that the network is trained on at most, those with the smallest hashes.
TRAINING_ROWS = 400
# Characters of each of them that it reads at most: a stretch from a place that the text's hash decides.
STRETCH = 4096
STEPS = 300
BATCH = 256
UNKNOWN = "und"


class ByteTagger:
    """One gated recurrent layer per direction and a softmax over languages at every byte.

    Arrays hold one column per sequence. Gate rows are update, reset, candidate;
    the first two are stored at half scale, so that one tanh serves all three.
    """

    def __init__(self, n_labels: int, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {}
        for way in "fb":
            self.weights[f"x{way}"] = draw(3 * HIDDEN, 256)
            self.weights[f"h{way}"] = draw(3 * HIDDEN, HIDDEN)
            self.weights[f"o{way}"] = draw(n_labels, HIDDEN)
        self.weights["o"] = np.zeros((n_labels, 1), np.float32)

    def read(self, way: str, text: np.ndarray, fresh: np.ndarray | None, keep: list | None = None) -> Iterator:
        """States after each byte of ``text`` (time by sequence); ``fresh`` marks bytes before which the state is reset."""
        x, u = self.weights[f"x{way}"], self.weights[f"h{way}"]
        state = np.zeros((HIDDEN, text.shape[1]), np.float32)
        for t in range(len(text)):
            if fresh is not None and fresh[t].any():
                state = state * ~fresh[t]
            into = x.take(text[t], axis=1)
            back = u @ state
            gates = into[: 2 * HIDDEN]
            gates += back[: 2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = into[2 * HIDDEN:]
            candidate += gates[HIDDEN:] * back[2 * HIDDEN:]
            np.tanh(candidate, out=candidate)
            before = state
            state = candidate + gates[:HIDDEN] * (state - candidate)
            if keep is not None:
                keep.append((before, gates, candidate, back[2 * HIDDEN:], state))
            yield state

    def label(self, text: np.ndarray, fresh: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of each label at each byte: label by time by sequence."""
        scores = np.empty((len(self.weights["o"]), *text.shape), np.float32)
        for t, state in enumerate(self.read("f", text, fresh)):
            scores[:, t] = self.weights["of"] @ state + self.weights["o"]
        for t, state in enumerate(self.read("b", text[::-1], ends[::-1])):
            scores[:, len(text) - 1 - t] += self.weights["ob"] @ state
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores

    def gradients(self, text: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        kept = {"f": [], "b": []}
        ahead = np.stack(list(self.read("f", text, None, kept["f"])))
        behind = np.stack(list(self.read("b", text[::-1], None, kept["b"])))[::-1]
        scores = self.weights["of"] @ ahead + self.weights["ob"] @ behind + self.weights["o"]
        wrong = np.exp(scores - scores.max(1, keepdims=True))
        wrong /= wrong.sum(1, keepdims=True)
        wrong[:, labels, np.arange(len(labels))] -= 1
        wrong /= wrong.shape[0] * wrong.shape[2]
        out = {
            "of": np.einsum("tlb,thb->lh", wrong, ahead, optimize=True),
            "ob": np.einsum("tlb,thb->lh", wrong, behind, optimize=True),
            "o": wrong.sum((0, 2))[:, None],
        }
        for way, bytes_read, errors in (("f", text, wrong), ("b", text[::-1], wrong[::-1])):
            out |= self._through_time(way, bytes_read, self.weights[f"o{way}"].T @ errors, kept[way])
        return out

    def _through_time(self, way: str, text: np.ndarray, errors: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        u = self.weights[f"h{way}"]
        into, recurrent = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(u)
        later = np.zeros_like(errors[0])
        for t in range(len(text) - 1, -1, -1):
            before, gates, candidate, back, _ = kept[t]
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            later = later + errors[t]
            d_candidate = later * (1 - update) * (1 - candidate**2)
            # A gate is (1 + tanh(x)) / 2, so its slope in x is 2 g (1 - g).
            d_update = later * (before - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * back * 2 * reset * (1 - reset)
            d_into = np.concatenate((d_update, d_reset, d_candidate))
            d_back = np.concatenate((d_update, d_reset, d_candidate * reset))
            np.add.at(into, text[t], d_into.T)
            recurrent += d_back @ before.T
            later = later * update + u.T @ d_back
        return {f"x{way}": into.T, f"h{way}": recurrent}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 4) -> ByteTagger:
        """Adam over random spans, every label equally often."""
        random = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.weights["o"]))]
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = random.integers(0, len(by_label), BATCH)
            rows = [random.choice(by_label[k]) for k in chosen]
            starts = [random.integers(0, max(1, len(texts[r]) - SPAN + 1)) for r in rows]
            batch = np.stack([np.resize(texts[r][s: s + SPAN], SPAN) for r, s in zip(rows, starts, strict=True)], axis=1)
            for k, gradient in self.gradients(batch, chosen).items():
                mean, square = moments[k]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                scale = 0.03 * min(1.0, 2 - 2 * step / STEPS)
                self.weights[k] -= scale * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self


def document_probabilities(tagger: ByteTagger, texts: pa.Array) -> np.ndarray:
    """Mean probability of each label over all bytes of each text; zeros for empty texts."""
    where, data = words.buffers(texts)
    begin, end = where[0], where[-1]
    n_labels = len(tagger.weights["o"])
    totals = np.zeros((len(where) - 1, n_labels))
    for at in range(begin, end, BLOCK):
        block = data[at: min(at + BLOCK, end)]
        columns = -(-len(block) // SPAN)
        laid = np.zeros(columns * SPAN, np.uint8)
        laid[: len(block)] = block
        first = np.zeros(columns * SPAN + 1, bool)
        inner = where[(where >= at) & (where < at + len(block))] - at
        first[inner] = True
        first[len(block)] = True
        shape = lambda x: np.ascontiguousarray(x.reshape(columns, SPAN).T)
        found = tagger.label(shape(laid), shape(first[:-1]), shape(first[1:]))
        by_byte = found.transpose(0, 2, 1).reshape(n_labels, -1)[:, : len(block)]
        rows = np.flatnonzero((where[1:] > at) & (where[:-1] < at + len(block)) & (where[1:] > where[:-1]))
        if len(rows):
            totals[rows] += np.add.reduceat(by_byte, np.maximum(where[rows] - at, 0), axis=1).T
    return totals / np.maximum(np.diff(where), 1)[:, None]


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights of a network trained on all rows, one array each."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    sample = pa.Table.from_batches(rows).sort_by([("_hash", "ascending"), ("lang", "ascending")])
    labels = sample["lang"].to_pylist()
    langs = sorted(set(labels))
    texts = [np.frombuffer(text.encode(), np.uint8) for text in sample["text"].to_pylist()]
    tagger = ByteTagger(len(langs)).fit(texts, np.array([langs.index(x) for x in labels]))
    names, arrays = zip(*tagger.weights.items(), strict=True)
    columns = [
        pa.array([langs] * len(names), pa.list_(pa.string())),
        pa.array(names, pa.string()),
        pa.array([w.shape[1] for w in arrays], pa.int32()),
        pa.array([w.ravel().astype(np.float32) for w in arrays], pa.list_(pa.float32())),
    ]
    yield pa.RecordBatch.from_arrays(columns, ["langs", "name", "width", "weights"])


def learn(docs: DataFrame) -> tuple[list[str], ByteTagger | None]:
    """Languages and a trained network from rows of (``text``, ``lang``).

    Hashes are ranked in 64 parts of each language first, so the last ranking
    sees a bounded number of them.
    """
    usable = docs.where(F.col("lang").isNotNull() & has_letter()).withColumn("_hash", F.xxhash64("text", F.lit(9)))
    drawn = usable.select("lang", "_hash").distinct()
    for group in (["lang", F.pmod("_hash", F.lit(64))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("_hash"))
        drawn = drawn.withColumn("_rank", rank).where(F.col("_rank") <= TRAINING_ROWS).drop("_rank")
    start = F.pmod("_hash", F.greatest(F.char_length("text") - STRETCH, F.lit(0)) + 1).cast("int") + 1
    sample = (
        usable.join(F.broadcast(drawn), ["lang", "_hash"], "left_semi")
        .select("lang", "_hash", F.substring("text", start, F.lit(STRETCH)).alias("text"))
        .dropDuplicates(["lang", "_hash"])
    )
    model = map_batches(sample.repartition(1), _train, "langs array<string>, name string, width int, weights array<float>").collect()
    if not model:
        return [], None
    tagger = ByteTagger(len(model[0].langs))
    tagger.weights = {row.name: np.array(row.weights, np.float32).reshape(-1, row.width) for row in model}
    return list(model[0].langs), tagger


def _predictor(langs: list[str], tagger: ByteTagger | None) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, UNKNOWN], dtype=object)
        for batch in batches:
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (tagger is not None)
            best, score = np.full(len(known), len(langs)), np.zeros(len(known))
            if known.any():
                found = document_probabilities(tagger, batch.column("text"))
                best, score = np.where(known, found.argmax(1), len(langs)), np.where(known, found.max(1), 0)
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    return predict


def language_table(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document; held-out documents are not learned from."""
    langs, tagger = learn(docs.where(~held_out()).select("text", "lang"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", held_out().alias("held_out"), has_letter().alias("letters"), "text"),
        _predictor(langs, tagger),
        f"doc_id {kind}, held_out boolean, lang_pred string, score double",
    )
