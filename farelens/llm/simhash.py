"""Group documents whose SimHash fingerprints differ in at most RADIUS bits.

A text's fingerprint has the bits that are set in over half of the hashes of
its 3-word shingles. Near fingerprints are found by the generalised pigeonhole
principle. The 64 bits are divided into parts, and each part gets a threshold.
If the thresholds plus one add up to RADIUS + 1, any two near fingerprints are
within the threshold of at least one part. So each fingerprint is only compared
with those it meets there:

* bits that are correlated go to the same part, so that the others tell
  fingerprints apart;
* the thresholds are unequal where that helps: dynamic programming picks those
  that produce the fewest rows, estimated from counts over all fingerprints. A
  part may also be left out. A larger corpus gets fewer and longer parts;
* each meeting is checked on all 64 bits.

Fingerprints that crowd in one place of a part are not compared pair by pair.
Two of them are near (RADIUS is 2) exactly if one bit flipped in each, or in one
of them, makes them equal. They meet at these halfway points, at most 65 each.

Only A-Z are lower-cased, and words are separated by ASCII white space. A text
of fewer than three words is one shingle. Null texts and texts without words
have fingerprint zero and are linked like any other. Equal fingerprints are
compared once, however many rows have them. Rows with a null id get the
component of their fingerprint; it is null if no row in it has an id. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import components
from farelens.llm.tables import map_batches, written

WORDS = 3
SEED = 42
BITS = 64
RADIUS = 2
# Fingerprints with the same bits in a part from which they meet at halfway points instead.
CROWD = 256
# Hashes whose bits are counted together.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes) -> int:
    """The bits set in over half of the text's shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(WORDS)), strict=False) if len(words) >= WORDS else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[at: at + HASHES_AT_ONCE]
        counts += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _print_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        prints = np.array([fingerprint(text.as_py() or b"") for text in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "print"])


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        prints = batch.column("print").to_numpy()
        is_set = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
        both += (is_set.T @ is_set).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["cell", "n"])


def bit_counts(prints: DataFrame) -> np.ndarray:
    """For each two bits, in how many fingerprints both are set."""
    cells = map_batches(prints, _count_bits, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    both = np.zeros(BITS * BITS)
    both[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return both.reshape(BITS, BITS)


def divide_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of near-equal size, correlated bits together."""
    often = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.outer(often * (1 - often), often * (1 - often)))
    tied = np.abs(both / max(n, 1) - np.outer(often, often)) / np.maximum(spread, 1e-9)
    np.fill_diagonal(tied, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = []
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            to = group or sorted(left)
            group.append(max(sorted(left), key=lambda bit: tied[bit, to].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], radius: int = RADIUS) -> tuple[float, list[int]]:
    """Thresholds with the least total cost; ``costs[part][t + 1]`` is that of threshold t, from -1 (part left out) to the radius.

    The thresholds plus one add up to ``radius`` + 1.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        longer = {}
        for used, (total, chosen) in best.items():
            for units in range(radius + 2 - used):
                option = (total + cost[units], [*chosen, units - 1])
                longer[used + units] = min(longer.get(used + units, option), option)
        best = longer
    return best[radius + 1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits as a signed 64-bit number."""
    return int(np.array(sum(1 << bit for bit in bits), np.uint64).view(np.int64))


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks of up to ``most`` of the bits."""
    return [_mask(some) for k in range(most + 1) for some in combinations(bits, k)]


def _places(parts: list[list[int]]) -> Column:
    """A fingerprint's bits in each part."""
    place = lambda i, bits: F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(_mask(bits))).alias("place"))
    return F.inline(F.array(*[place(i, bits) for i, bits in enumerate(parts)]))


def choose_parts(prints: DataFrame) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, for a table of distinct fingerprints.

    A threshold costs one row for each flip that is looked up, and one for each
    two fingerprints that meet. Those with equal bits in a part are counted.
    How many more meet when some bits may differ follows from how often each
    bit differs.
    """
    n = prints.count()
    both = bit_counts(prints)
    differs = 2 * both.diagonal() / max(n, 1) * (1 - both.diagonal() / max(n, 1))
    odds = differs / np.maximum(1 - differs, 1e-9)
    divided = [divide_bits(both, n, k) for k in range(2, RADIUS + 2)]
    every = [part for parts in divided for part in parts]
    shared = prints.select(_places(every)).groupBy("part", "place").agg(F.count("*").alias("n"))
    meet = {r.part: r.pairs for r in shared.groupBy("part").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs")).collect()}
    options = []
    for parts in divided:
        costs = []
        for part in parts:
            cost, more, flips = [0.0], 0.0, 0
            for t in range(RADIUS + 1):
                some = list(combinations(part, t))
                more += sum(np.prod(odds[list(x)]) for x in some)
                flips += len(some)
                cost.append(n * flips + meet.get(every.index(part), 0) * more)
            costs.append(cost)
        total, thresholds = allocate(costs)
        options.append((total, [(part, t) for part, t in zip(parts, thresholds, strict=True) if t >= 0]))
    return min(options)[1]


def near_links(prints: DataFrame, parts: list[tuple[list[int], int]], crowd: int = CROWD) -> DataFrame:
    """Links (``u``, ``v``) that tie all fingerprints within RADIUS bits of each other, from a table of distinct ones."""
    homes = prints.select("print", _places([bits for bits, _ in parts]))
    flips = F.element_at(
        F.create_map(*[x for i, (bits, t) in enumerate(parts) for x in (F.lit(i), F.array(*map(F.lit, _flips(bits, t))))]), F.col("part")
    )
    visits = homes.select("print", "part", F.explode(F.transform(flips, lambda flip: F.col("place").bitwiseXOR(flip))).alias("place"))
    crowded = written(homes.groupBy("part", "place").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("part", "place"), "crowded")
    residents = homes.join(crowded, ["part", "place"], "left_anti").withColumnRenamed("print", "other")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= RADIUS
    v, r = visits.alias("v"), residents.alias("r")
    same_place = (F.col("v.part") == F.col("r.part")) & (F.col("v.place") == F.col("r.place"))
    met = v.join(r, same_place & (F.col("print") < F.col("other")) & near).select(F.col("other").alias("u"), F.col("print").alias("v"))
    # At most 65 fingerprints are within one bit of a halfway point.
    halfway = F.explode(F.array(*[F.col("print").bitwiseXOR(F.lit(flip)) for flip in _flips(list(range(BITS)), 1)]))
    meetings = (
        visits.join(crowded, ["part", "place"], "left_semi").select("print").distinct()
        .select("print", halfway.alias("halfway"))
        .groupBy("halfway").agg(F.sort_array(F.collect_list("print")).alias("prints"))
    )
    ties = meetings.select(F.explode(F.slice("prints", 2, BITS)).alias("u"), F.col("prints")[0].alias("v"))
    return met.unionByName(ties).distinct()


def simhash_components(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id that links lead to."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = written(map_batches(docs.select("doc_id", "text"), _print_all, f"doc_id {kind}, print long"), "simhashes")
    prints = written(digest.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-simhashes")
    only = prints.select("print")
    roots = components(written(near_links(only, choose_parts(only)), "simhash-links"))
    grouped = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    grouped = written(grouped, "simhash-roots")
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(first, "root").select("print", "component_id"), "simhash-components")
    return digest.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
