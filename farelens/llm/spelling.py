"""Group spelling variants: words that differ from a far more frequent one by a single letter.

The vocabulary comes from all texts. Words with one inserted, deleted or
replaced character are found by search schemes over FM-indexes. A word is cut
in half. A single error lies in one half, so the other half is matched exactly
and the search goes on from there into the half that may hold the error. The
index of the words reads them from the end; an index of the reversed words
reads them from the start, which gives the search its other direction.

The words that a search can find share the exact half. Those of one band of
lengths therefore share at least half as many characters as the band's shortest
word has. Words with equal characters there go to the same task, which builds an
index of at most about twice BLOCK_WORDS words. If more words share them, they
are divided into parts, and each part's index is searched for the words of each
part. A search goes from character to character and not from word to word, so it
takes about as long in a crowded index. A task returns one row per word, however
many near words it has.

A word is a run of letters (A to Z in lower case, and the characters U+00C0 to
U+00FF as they are). Only words of MIN_LENGTH characters or more that occur at
least twice are kept.

Null texts have no words. Repeated rows count each time. Among equally frequent
near words the first in code-point order is the form. An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import map_batches, written

MIN_LENGTH = 7
MIN_COUNT = 2
# A form occurs at least so many times as often as its variant.
DOMINANCE = 10
# Shortest words of the bands of lengths. Half of them is the part that near words share.
BANDS = (MIN_LENGTH, 10)
BLOCK_WORDS = 1 << 14
# A word of more characters counts as several when blocks are cut.
LONG_WORD = 16
BLOCK = ["from_start", "band", "bucket", "index", "queries"]
QUERIES_AT_ONCE = 1 << 11
MIN_TASKS = 24
HELD_WORDS = 500_000
_RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    handed_on = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            counts.update(_RUN.findall((text.as_py() or b"").lower().decode()))
            if len(counts) > HELD_WORDS:
                yield handed_on()
                counts.clear()
    yield handed_on()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` of occurrences over all texts."""
    counts = map_batches(docs.select("text"), _count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class WordIndex:
    """FM-index of distinct words, each ended by a delimiter.

    The suffixes of all words are ranked in order. Those that begin with the
    same characters have adjacent ranks, so the places where a pattern occurs
    are an interval of ranks. ``longer[c, i]`` is where rank i moves when
    character c is put in front of the pattern.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        size, ends = len(text), np.flatnonzero(text == 0)
        # Delimiters rank first and in order, so that no two suffixes are equal.
        rank = text.astype(np.int64) + len(words)
        rank[ends] = np.arange(len(words))
        step = 1
        while True:
            # A suffix that is already told apart keeps its place, whatever follows.
            later = np.append(rank[step:], np.zeros(min(step, size), np.int64))[:size]
            key = rank * (max(size, len(words) + 256) + 1) + later
            order = np.argsort(key, kind="stable")
            new = np.append(False, key[order][1:] != key[order][:-1])
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(new)
            if rank[order[-1]] == size - 1:
                break
            step *= 2
        before = text[order - 1]
        self.n_words = len(words)
        # The words in the order of their ranks.
        self.owner = np.searchsorted(ends, order[before == 0])
        chars, starts = np.unique(text, return_counts=True)
        starts = np.cumsum(starts) - starts
        # Characters are numbered from 1, the delimiter is 0; those that no word has share the last number, which leads nowhere.
        self.number = np.full(256, len(chars), np.uint8)
        self.number[chars] = np.arange(len(chars))
        self.longer = np.zeros((len(chars) + 1, size + 1), np.int32)
        for i, char in enumerate(chars):
            np.cumsum(before == char, out=self.longer[i, 1:])
            self.longer[i] += starts[i]

    def near(self, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``words``, indexed word) one error apart, the error in front of the last ``exact`` characters.

        A pair may be listed more than once.
        """
        text = self.number[np.frombuffer(b"\0".join([*words, b""]), np.uint8)]
        last = np.flatnonzero(text == 0)
        first = np.append(0, last[:-1] + 1)
        query, at = np.arange(len(words)), last.copy()
        low, high = np.zeros(len(words), np.int32), np.full(len(words), self.n_words, np.int32)
        found = []
        while len(query):
            free = last[query] - at >= exact[query]
            found.append(self._with_one_error(query[free], at[free], low[free], high[free], first, text))
            more = at > first[query]
            query, at, low, high = self._extend(query[more], at[more], low[more], high[more], text)
        query, at, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        pairs = []
        while len(query):
            over = at == first[query]
            # At most one word begins with the whole pattern.
            word, some = self.longer[0, low[over]], self.longer[0, high[over]]
            whole = some > word
            pairs.append((query[over][whole], self.owner[word[whole]]))
            query, at, low, high = self._extend(query[~over], at[~over], low[~over], high[~over], text)
        return tuple(np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2

    def _extend(self, query: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put the query's next character in front. Patterns that do not occur are dropped."""
        char = text[at - 1]
        low, high = self.longer[char, low], self.longer[char, high]
        some = high > low
        return query[some], at[some] - 1, low[some], high[some]

    def _with_one_error(self, query: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put an error in front of what is matched so far: a character too few, too many or another one."""
        open_end = at > first[query]
        lows, highs = self.longer[1:-1, low], self.longer[1:-1, high]
        # The query's own next character is no error.
        differs = (highs > lows) & ~(open_end & (np.arange(1, len(lows) + 1)[:, None] == text[at - 1]))
        char, i = np.nonzero(differs)
        lows, highs = lows[char, i], highs[char, i]
        replaced = open_end[i]
        return (
            np.concatenate((query[i], query[i][replaced], query[open_end])),
            np.concatenate((at[i], at[i][replaced] - 1, at[open_end] - 1)),
            np.concatenate((lows, lows[replaced], low[open_end])),
            np.concatenate((highs, highs[replaced], high[open_end])),
        )


def near_words(words: list[str], indexed: np.ndarray, from_start: bool, asked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions (word, near word), each once, of distinct words with the error in one half.

    ``from_start``: the first half is matched exactly and the error lies in the
    second; otherwise the other way round. An error on the border counts with
    the second half. Only words marked ``indexed`` are found, and only for
    words marked ``asked`` (all if not given).
    """
    known = np.flatnonzero(indexed)
    queries = np.arange(len(words)) if asked is None else np.flatnonzero(asked)
    texts = [word.encode("latin-1")[:: -1 if from_start else 1] for word in words]
    index = WordIndex([texts[i] for i in known])
    found = []
    for some in np.split(queries, range(QUERIES_AT_ONCE, len(queries), QUERIES_AT_ONCE)):
        lengths = np.array([len(texts[i]) for i in some])
        query, word = index.near([texts[i] for i in some], lengths // 2 if from_start else lengths - lengths // 2)
        found.append(np.unique(some[query] * len(words) + known[word]))
    query, word = np.divmod(np.concatenate(found), len(words))
    if from_start:
        return query, word
    # Found from the start already if the first half is equal too.
    new = np.array([not words[w].startswith(words[q][: len(words[q]) // 2]) for q, w in zip(query.tolist(), word.tolist(), strict=True)], bool)
    return query[new], word[new]


def _search(table: pa.Table) -> pa.Table:
    """For each word that a block asks for: how many near words the block's index has, and the most frequent of them."""
    table = table.sort_by("word")
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    indexed, asked = table["indexed"].to_numpy(), table["asked"].to_numpy()
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    if indexed.any() and asked.any():
        query, near = near_words(words, indexed, table["from_start"][0].as_py(), asked)
        n_near = np.bincount(query, minlength=len(words))
        order = np.lexsort((near, -n[near], query))
        firsts = order[np.append(True, query[order][1:] != query[order][:-1])] if len(order) else order
        best[query[firsts]] = near[firsts]
    has = best >= 0
    return pa.table(
        {
            "word": table["word"],
            "n": table["n"],
            "n_near": n_near,
            "best": pa.array([words[i] if i >= 0 else None for i in best], pa.string()),
            "best_n": pa.array(n[best], mask=~has),
        }
    ).filter(table["asked"])


def _places(length: Column) -> Column:
    """Where a word is asked for or found: from the start and from the end, in its own band of lengths and in one that begins or ends next to it."""
    places = []
    for shortest, next_band in zip(BANDS, [*BANDS[1:], None], strict=True):
        last = F.lit(True) if next_band is None else length <= next_band
        asked = (length >= shortest) & (F.lit(True) if next_band is None else length < next_band)
        for from_start, anchor in ((True, F.substring("word", 1, shortest // 2)), (False, F.substring("word", shortest // 2 - shortest, shortest))):
            place = F.struct(F.lit(from_start).alias("from_start"), F.lit(shortest).alias("band"), anchor.alias("anchor"), asked.alias("asked"))
            places.append(F.when((length >= shortest - 1) & last, place))
    return F.array_compact(F.array(*places))


def in_blocks(words: DataFrame, buckets: int, block_words: int) -> DataFrame:
    """The words of each block of BLOCK: those that it finds are ``indexed``, those that it searches for are ``asked``.

    In a bucket of several parts, each part is searched for the words of each.
    ``index`` and ``queries`` are the two parts that a block brings together.
    """
    key = ["from_start", "band", "bucket"]
    placed = words.select("word", "n", F.explode(_places(F.length("word"))).alias("place")).select(
        "word", "n", "place.from_start", "place.band", F.pmod(F.xxhash64("place.anchor"), F.lit(buckets)).alias("bucket"), "place.asked"
    )
    sizes = placed.groupBy(key).agg(F.ceil(F.sum(F.ceil(F.length("word") / LONG_WORD)) / (2 * block_words)).alias("parts"))
    # At step 0 a word meets its own part. Below, other parts' words are searched for in its index; above, it is searched for in theirs.
    step = F.col("step")
    return (
        placed.join(F.broadcast(sizes), key)
        .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
        .withColumn("step", F.explode(F.sequence(1 - F.col("parts"), F.when(F.col("asked"), F.col("parts") - 1).otherwise(F.lit(0)))))
        .withColumn("index", F.when(step > 0, F.pmod(F.col("part") + step, F.col("parts"))).otherwise(F.col("part")))
        .withColumn("queries", F.when(step < 0, F.pmod(F.col("part") - step, F.col("parts"))).otherwise(F.col("part")))
        .select(*BLOCK, "word", "n", (step <= 0).alias("indexed"), (F.col("asked") & (step >= 0)).alias("asked"))
    )


def with_near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``n``, ``n_near`` and the most frequent near word ``best`` with its number ``best_n``, from a written vocabulary."""
    buckets = max(1, -(-words.count() // block_words))
    # A number of partitions that Spark keeps: the rows are few bytes, but searching them takes long.
    dealt = in_blocks(words, buckets, block_words).repartition(max(MIN_TASKS, 2 * buckets), *BLOCK)
    found = dealt.groupBy(BLOCK).applyInArrow(_search, "word string, n long, n_near long, best string, best_n long")
    top = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), "best"))).alias("top")
    return (
        found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), top)
        .select("word", "n", "n_near", F.col("top.best").alias("best"), (-F.col("top.n")).alias("best_n"))
    )


def with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``: the last word that forms lead to, the word itself without a form.

    Each step doubles how far a word looks ahead. A form is DOMINANCE times as
    frequent as its variant, so few steps reach the end.
    """
    ahead = written(words.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ahead = joined.drop("moved")
        if not joined.where("moved").take(1):
            return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the vocabulary."""
    near = with_near_words(written(vocabulary(docs), "vocabulary"))
    dominant = F.col("best_n") >= DOMINANCE * F.col("n")
    formed = near.select(
        "word", F.when(dominant, F.col("best")).alias("form"), "n", "n_near", F.when(dominant, F.col("best_n")).alias("form_n")
    )
    return with_roots(written(formed, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
