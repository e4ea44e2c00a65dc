"""Join documents whose sets of 5-word n-grams have a Jaccard similarity of 0.8 or more.

MinHash banding finds candidates. The number of bands follows from the rows
per band and the recall wanted at the threshold. Candidates are then verified
on their full n-gram sets. Documents with equal sets are joined once, as one.

Buckets of at most SMALL_BUCKET texts list all their pairs. In a larger
bucket each text is first compared with the bucket's most central text, the one
that shares the most buckets with others. That ties nearly all texts of a group
into one class. Texts of different classes are then joined on the n-grams by
which they differ from the centre, the rarest first: similar texts have to
share some of these. So each similar pair that shares a band ends up in one
class, while neither a large group of similar texts nor one of texts that
are not quite similar is compared pair by pair.

The links of a text are counted within its class, where all sets are compared
with each other. Blocks of a class meet in separate tasks, and each returns one
number per set instead of pairs.

Texts of fewer than five words have one n-gram, the whole text. Texts without
words are alike only if they are equal; a null text counts as an empty one.
Repeated rows share a class. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm import words
from farelens.llm.components import components
from farelens.llm.tables import bit_filter, in_filter, map_batches, written

GRAM = 5
THRESHOLD = 0.8
# Sets at the threshold differ in this share of their summed sizes.
DIFFERENCE = (1 - THRESHOLD) / (1 + THRESHOLD)
RECALL = 0.998
BAND_ROWS = 6
SMALL_BUCKET = 8
# A class is compared in blocks of about so many sets, or so many n-grams if those are fewer sets.
BLOCK_SETS = 256
BLOCK_GRAMS = 1 << 20
# N-grams looked at together when sets are compared.
GRAMS_AT_ONCE = 1 << 12
# The filter that finds texts whose sets are compared has at least so many bits for each, so at most
# one other text in 16 passes too. It never takes more than 32 MB; beyond that more texts pass.
FILTER_BITS_EACH = 16
MAX_FILTER_BITS = 1 << 28
# Bits of an n-gram's hash that are kept within its document's set.
GRAM_BITS = 44


def n_bands(threshold: float, recall: float, rows: int) -> int:
    """Fewest bands with which a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def gram_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of rows: first row, end row, distinct n-grams in order, first n-gram of each row plus the total."""
    for first, last, hashes, bounds in words.word_hashes(texts):
        grams = words.ngrams(hashes, GRAM)
        row = words.rows_of(bounds)
        keep = np.flatnonzero(row[: len(grams)] == row[GRAM - 1:])
        found, owner = [grams[keep]], [row[keep]]
        for short in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < GRAM)):
            own = hashes[bounds[short]: bounds[short + 1]]
            found.append(words.ngrams(own, len(own)))
            owner.append(np.array([short]))
        tagged = np.concatenate(owner).astype(np.uint64) << np.uint64(GRAM_BITS)
        tagged |= np.concatenate(found) >> np.uint64(64 - GRAM_BITS)
        tagged.sort()
        tagged = tagged[np.append(True, tagged[1:] != tagged[:-1])] if len(tagged) else tagged
        starts = np.searchsorted(tagged, np.arange(last - first + 1, dtype=np.uint64) << np.uint64(GRAM_BITS))
        yield first, last, tagged & np.uint64((1 << GRAM_BITS) - 1), starts


def set_hashes(texts: pa.Array, first: int, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each row's set; for texts without words, a hash of the text."""
    sums = np.append(np.uint64(0), np.cumsum(words.mix(grams)))
    hashes = words.mix(sums[starts[1:]] - sums[starts[:-1]])
    for row in np.flatnonzero(starts[1:] == starts[:-1]):
        hashes[row] = zlib.crc32((texts[first + int(row)].as_py() or "").encode())
    return hashes.view(np.int64)


def _signer(bands: int) -> Callable:
    """Hash each text's n-gram set and its MinHash bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = words.mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, last, grams, starts in gram_sets(batch.column("text")):
                full = np.flatnonzero(np.diff(starts))
                keys = np.zeros((len(full), bands), np.uint64)
                mixed = words.mix(grams)
                for i, factor in enumerate(odd):
                    if len(full):
                        low = np.minimum.reduceat(mixed * factor, starts[full])
                        keys[:, i // BAND_ROWS] = words.mix(keys[:, i // BAND_ROWS] + low + np.uint64(i))
                sizes = np.diff(starts)
                offsets = np.append(0, np.cumsum(np.where(sizes > 0, bands, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        batch.column("_key").slice(first, last - first),
                        batch.column("_text").slice(first, last - first),
                        pa.array(set_hashes(batch.column("text"), first, grams, starts)),
                        pa.array(sizes.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "_key", "_text", "set", "n", "bands"],
                )

    return sign


def _reader(wanted: np.ndarray) -> Callable:
    """The n-gram sets of the texts in the filter ``wanted``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            for first, last, grams, starts in gram_sets(batch.column("text")):
                hashes = set_hashes(batch.column("text"), first, grams, starts)
                rows = np.flatnonzero(in_filter(wanted, hashes ^ keys[first:last]))
                if len(rows):
                    lists = [grams[starts[r]: starts[r + 1]].view(np.int64) for r in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[rows]), pa.array(lists, pa.list_(pa.int64()))], ["set", "grams"]
                    )

    return read


def shared_buckets(sets: DataFrame, bands: int) -> DataFrame:
    """(``bucket``, ``set``, ``n``, ``size``) for buckets of two or more sets, from rows of (``set``, ``n``, ``bands``)."""
    members = sets.where("n > 0").select("set", "n", F.posexplode("bands").alias("i", "key"))
    members = members.select("set", "n", F.xxhash64("i", "key").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared, "bucket")


def _alike_in_size(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b``; sets whose sizes differ by more than the threshold allows cannot be that similar."""
    return (
        pairs.where(F.least("n", "n2") >= THRESHOLD * F.greatest("n", "n2"))
        .select(F.least("set", "set2").alias("a"), F.greatest("set", "set2").alias("b"))
        .distinct()
    )


def with_centre(large: DataFrame) -> DataFrame:
    """Each bucket's rows with its most central set and that one's size, as ``centre`` and ``n2``."""
    shares = large.groupBy("set").agg(F.sum("size").alias("shares"))
    centre = large.join(shares, "set").groupBy("bucket").agg(F.max(F.struct("shares", "set", "n")).alias("centre"))
    return large.join(centre.select("bucket", F.col("centre.set").alias("centre"), F.col("centre.n").alias("n2")), "bucket")


def first_pairs(small: DataFrame, large: DataFrame) -> DataFrame:
    """All pairs of each small bucket, and each set of a large one with the bucket's centre."""
    small = small.select("bucket", "set", "n")
    other = small.select("bucket", F.col("set").alias("set2"), F.col("n").alias("n2"))
    listed = small.join(other, "bucket").where("set < set2").select("set", "n", "set2", "n2")
    return _alike_in_size(
        listed.unionByName(large.where("set <> centre").select("set", "n", F.col("centre").alias("set2"), "n2"))
    )


def differences(large: DataFrame, roots: DataFrame, grams: DataFrame) -> DataFrame:
    """The rarest n-grams that only one of a set and its bucket's centre has, for buckets of more than one class.

    ``differ`` is the number of all such n-grams of the set, ``place`` the
    position of this one among them, the rarest first.
    """
    classes = roots.withColumnRenamed("node", "set")
    members = written(
        large.join(classes, "set", "left").select("bucket", "centre", "set", "n", F.coalesce("root", "set").alias("root")),
        "bucket-classes",
    )
    mixed = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = members.join(mixed, "bucket", "left_semi").select("centre", "set", "n", "root").distinct()
    own, middle = grams.select("set", F.col("grams").alias("own")), grams.select(F.col("set").alias("centre"), F.col("grams").alias("middle"))
    apart = F.array_union(F.array_except("own", "middle"), F.array_except("middle", "own"))
    lists = (
        members.join(own, "set").join(middle, "centre")
        .select("centre", "set", "n", "root", apart.alias("apart")).dropDuplicates(["centre", "set"])
    )
    entries = written(lists.select("centre", "set", "n", "root", F.explode("apart").alias("gram")), "differences")
    shared = entries.groupBy("centre", "gram").agg(F.count("*").alias("often")).where("often > 1")
    ranked = (
        entries.join(shared, ["centre", "gram"], "left")
        .groupBy("centre", "set", "n", "root")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(1)).alias("often"), "gram"))).alias("ranked"))
    )
    # No similar set is larger than n / THRESHOLD, so the first shared n-gram is never further back.
    reach = F.floor(DIFFERENCE * (1 + 1 / THRESHOLD) * F.col("n") + 1e-6).cast("int") + 1
    return (
        ranked.select("centre", "set", "n", "root", F.size("ranked").alias("differ"), F.posexplode(F.slice("ranked", 1, reach)).alias("place", "one"))
        .where("one.often > 1")
        .select("centre", "one.gram", "set", "n", "root", "differ", "place")
    )


def remaining_pairs(rare: DataFrame) -> DataFrame:
    """Pairs of sets around one centre that can be similar, but are in different classes so far.

    Two sets differ in the n-grams by which only one of them differs from the
    centre. Similar sets differ in at most DIFFERENCE of their summed sizes, so
    they have to share the rest of these n-grams: at least one, since no two
    sets similar to the centre are in different classes. The first they share
    has at least as many places behind it in both lists.
    """
    other = rare.select("centre", "gram", *[F.col(c).alias(f"{c}2") for c in ("set", "n", "root", "differ", "place")])
    shared = F.ceil((F.col("differ") + F.col("differ2") - DIFFERENCE * (F.col("n") + F.col("n2"))) / 2 - 1e-6)
    return _alike_in_size(
        rare.join(other, ["centre", "gram"])
        .where("set < set2 and root <> root2")
        .where(F.least(F.col("differ") - F.col("place"), F.col("differ2") - F.col("place2")) >= shared)
    )


def verified(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """The pairs whose full n-gram sets are similar, as links (``u``, ``v``)."""
    left, right = (grams.select(F.col("set").alias(x), F.col("grams").alias(f"g{x}")) for x in "ab")
    both = F.size(F.array_intersect("ga", "gb"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(both >= THRESHOLD * (F.size("ga") + F.size("gb") - both))
        .select(F.col("a").alias("u"), F.col("b").alias("v"))
        .distinct()
    )


def similar_sets(docs: DataFrame, digest: DataFrame, bands: int) -> tuple[DataFrame, DataFrame]:
    """The classes (``node``, ``root``) of similar n-gram sets, and the sets (``set``, ``grams``) that share buckets."""
    sets = written(digest.select("set", "n", "bands", "_key").dropDuplicates(["set"]), "gram-sets")
    buckets = written(shared_buckets(sets, bands), "buckets")
    wanted = buckets.select("set").distinct().join(sets, "set").select(F.col("set").bitwiseXOR(F.col("_key")).alias("one"))
    wanted = written(wanted, "wanted-sets")
    bits = min(MAX_FILTER_BITS, 1 << (FILTER_BITS_EACH * wanted.count() + 1024).bit_length())
    grams = written(
        map_batches(docs.select("_key", "text"), _reader(bit_filter(wanted, "one", bits)), "set long, grams array<long>"),
        "grams",
    )
    large = written(with_centre(buckets.where(F.col("size") > SMALL_BUCKET)), "large-buckets")
    pairs = written(first_pairs(buckets.where(F.col("size") <= SMALL_BUCKET), large), "gram-pairs")
    roots = components(written(verified(pairs, grams), "similar"))
    rare = written(differences(large, roots, grams), "rare-differences")
    more = written(verified(written(remaining_pairs(rare), "gram-pairs"), grams), "similar")
    return components(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(more)), grams


def shared_grams(grams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of n-grams that each set of ``left`` shares with each of ``right``; set i is ``grams[bounds[i]: bounds[i + 1]]``."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(grams, kind="stable")
    new = np.append(True, np.diff(grams[order]) != 0)
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number] > 1
    owner, number = owner[order][often], np.cumsum(new[often]) - 1
    both = np.zeros((len(left), len(right)))
    for first in range(0, number[-1] + 1 if len(number) else 0, GRAMS_AT_ONCE):
        low, high = np.searchsorted(number, (first, first + GRAMS_AT_ONCE))
        has = np.zeros((len(bounds) - 1, GRAMS_AT_ONCE), np.float32)
        has[owner[low:high], number[low:high] - first] = 1
        both += has[left] @ has[right].T
    return both


def _count_alike(table: pa.Table) -> pa.Table:
    """For each set of two blocks, or of one that meets itself, the number of similar texts in the other."""
    column = lambda name: table.column(name).to_numpy()
    lists = table.column("grams").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    bounds = lists.offsets.to_numpy()
    grams, bounds = lists.flatten().to_numpy(), bounds - bounds[0]
    sets, texts, block, sizes = column("set"), column("n_texts"), column("block"), np.diff(bounds)
    left, right = np.flatnonzero(block == column("low")[0]), np.flatnonzero(block == column("high")[0])
    if not len(left) or not len(right):
        return pa.table({"set": pa.array([], pa.int64()), "found": pa.array([], pa.int64())})
    both = shared_grams(grams, bounds, left, right)
    alike = both >= THRESHOLD * (sizes[left][:, None] + sizes[right] - both)
    if column("low")[0] == column("high")[0]:
        np.fill_diagonal(alike, False)
        return pa.table({"set": sets[left], "found": alike @ texts[right]})
    return pa.table(
        {"set": np.append(sets[left], sets[right]), "found": np.append(alike @ texts[right], texts[left] @ alike)}
    )


def link_counts(digest: DataFrame, classes: DataFrame, grams: DataFrame) -> DataFrame:
    """(``set``, ``n_links``): for each n-gram set, how many other texts are similar to a text that has it."""
    texts = written(digest.select("set", "_text").distinct().groupBy("set").agg(F.count("*").alias("n_texts")), "set-texts")
    nodes = classes.select(F.col("node").alias("set"), "root").unionByName(classes.select(F.col("root").alias("set"), "root").distinct())
    members = written(nodes.join(texts, "set").join(grams.dropDuplicates(["set"]), "set"), "class-sets")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("grams")) / BLOCK_GRAMS)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    met = (
        members.join(blocks, "root")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set", "n_texts", "grams")
    )
    found = met.groupBy("root", "low", "high").applyInArrow(_count_alike, "set long, found long")
    partners = found.groupBy("set").agg(F.sum("found").alias("found"))
    return texts.join(partners, "set", "left").select("set", (F.col("n_texts") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"))


def classed(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """doc_id, ``_key``, ``set`` and class_id for each row of (``_key``, ``doc_id``, ``text``), and what ``link_counts`` takes.

    ``class_id`` names the group of texts tied by verified links.
    """
    bands = n_bands(THRESHOLD, RECALL, BAND_ROWS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = written(
        map_batches(
            docs.select("_key", "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text")),
            _signer(bands),
            f"doc_id {kind}, _key long, _text long, set long, n int, bands array<long>",
        ),
        "signatures",
    )
    classes, grams = similar_sets(docs, digest, bands)
    rows = digest.select("doc_id", "_key", "set").join(classes.withColumnRenamed("node", "set"), "set", "left")
    return rows.select("doc_id", "_key", "set", F.coalesce("root", "set").alias("class_id")), digest, classes, grams


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    ``n_links`` counts the other different texts of the class that are similar
    to this one. Texts that differ, but have equal n-gram sets, are similar.
    """
    rows, *found = classed(_keyed(docs))
    return rows.join(written(link_counts(*found), "link-counts"), "set").select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the document with the smallest id stays.

    A null id counts as the largest. Rows that are equal in id and text are
    one document, of which one row stays.
    """
    keyed = _keyed(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key"))
    kept = classed(keyed)[0].groupBy("class_id").agg(first.alias("first")).select("first._key")
    return keyed.join(written(kept, "kept"), "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
