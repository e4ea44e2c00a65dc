"""Spelling variants against comparing all words. All words are made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pytest

from farelens.llm import spelling


def _near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_each_near_pair_is_found_once():
    """Few letters, so that errors can be placed in several ways."""
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(7, 10))) for _ in range(400)} | {"a" * 40, "a" * 41})
    indexed = np.array([rng.random() < 0.7 for _ in words])
    expected = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if indexed[j] and abs(len(a) - len(b)) < 2 and _near(a, b)]
    found = [pair for way in (True, False) for pair in zip(*(x.tolist() for x in spelling.near_words(words, indexed, way)), strict=True)]
    assert sorted(found) == expected


def test_a_crowded_index_takes_little_memory():
    """All words share their first half."""
    words = ["and" + "".join(x) for x in product("abcdefghij", repeat=4)]
    tracemalloc.start()
    try:
        found, _ = spelling.near_words(words, np.ones(len(words), bool), True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == len(words) * 4 * 9
    assert peak < 60e6


def test_blocks_stay_small_when_words_share_their_ends(spark):
    """Each part of such a bucket still meets each other one once."""
    rows = [("and" + "".join(x) + "tion", 5) for x in product("abcdefgh", repeat=3)]
    blocks = spelling.in_blocks(spark.createDataFrame(rows, "word string, n long"), 1, 20).toPandas()
    assert blocks.groupby(spelling.BLOCK).size().max() < 200
    for _, way in blocks.groupby("from_start"):
        met = way[way["asked"]].merge(way[way["indexed"]], on=spelling.BLOCK)
        assert len(met) == len(rows) ** 2 == len(met[["word_x", "word_y"]].drop_duplicates())


@pytest.mark.parametrize("block_words", [1 << 16, 20])
def test_near_words_of_neighbouring_lengths(spark, block_words):
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(7, 13))) for _ in range(900)})
    near = {w: sum(abs(len(x) - len(w)) < 2 and x != w and _near(w, x) for x in words) for w in words}
    found = spelling.with_near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long"), block_words).collect()
    assert {r.word: r.n_near for r in found} == near and len(found) == len(words)


@pytest.mark.parametrize("block_words", [1 << 16, 20])
def test_variants_match_a_plain_reading(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling.with_near_words, "__defaults__", (block_words,))
    rng = random.Random(2)
    counts = Counter({"harbours": 2000, "harbour": 150, "harbouré": 10, "hxrbour": 3, "hxxbour": 2, "zarbour": 3, "Éarbour": 1, "lanterns": 30, "lantern": 3, "lantorn": 3, "short": 90})
    counts.update("".join(rng.choice("ab") for _ in range(8)) for _ in range(150))
    runs = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(runs)
    texts = ["1,".join(runs[i: i + 50]) for i in range(0, len(runs), 50)]
    rows = [(t.replace("lan", "LAN"), 1, "x") for t in texts] + [(None, 1, "x"), ("", None, None), (texts[0], 1, "x"), (texts[0], 1, "x")]
    docs = spark.createDataFrame(rows, "text string, n int, word string")

    all_runs = Counter(w for t, *_ in rows if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.replace("LAN", "lan")))
    n = {w: k for w, k in all_runs.items() if len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if x != w and abs(len(x) - len(w)) < 2 and _near(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert root("hxxbour") == "hxxbour" and root("hxrbour") == "harbours"


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
