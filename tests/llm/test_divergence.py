"""Word use of sources against a plain reading of the rule. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from farelens.llm import divergence

SCHEMA = "text string, lang string, source string, term string, n int, rank int"


def _expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    texts = [(r[1] or "", r[2] or "", re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r[0] or "").replace("Z", "z"))) for r in rows]
    found = set()
    for lang in {x[0] for x in texts}:
        docs = Counter(t for x, _, terms in texts if x == lang for t in set(terms))
        kept = {t for t, n in docs.items() if n >= min_docs}

        def shares(sources, lang=lang, kept=kept):
            n = Counter(t for x, s, terms in texts if x == lang and s in sources for t in terms if t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}, n

        sources = sorted({s for x, s, _ in texts if x == lang})
        whole, own = shares(sources)[0], {s: shares([s]) for s in sources}
        for s in sources:
            p, n = own[s]
            pairs = sorted((-sum(abs(p[t] - own[o][0][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((whole[t] - p[t], t) for t in kept if n[t] and p[t] > whole[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                found |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def test_matches_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MIN_DOCS", 4)
    monkeypatch.setattr(divergence, "TOP_TERMS", 6)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 20)
    monkeypatch.setattr(divergence, "FILTER_BITS", 1 << 11)
    rng = random.Random(1)
    words = [f"w{'abcdefghij'[i % 10]}{'éßñz'[i // 10]}" for i in range(40)]
    text = lambda k: " ".join(rng.choice(words[: 10 * k]) for _ in range(rng.randrange(30))) + " 12_Z!"
    rows = [(text(1 + i % 4), rng.choice(["en", "fr", None]), f"s{i % 5}" if i % 7 else None, "x", i, None) for i in range(200)]
    shared = text(4)
    rows += [(shared, "en", f"s{i % 3}", None, None, None) for i in range(50)] + [rows[0]] * 3
    rows += [(None, "en", "silent", None, 1, 1), ("", None, "silent", None, 1, 1), ("only one", "de", "a", None, 1, 1), ("two", "de", "b", None, 1, 1)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == _expected(rows, 4, 6) and len(found) == len(_expected(rows, 4, 6))


def test_counts_beyond_64_bits(spark):
    """A billion times a count of ten billion does not fit in a long."""
    counts = spark.createDataFrame([(10**10, 3 * 10**10, 7)], "n long, total long, kept long")
    assert counts.select(divergence.share(*[F.col(c) for c in counts.columns]).alias("p")).first().p == 1 + 10**9 * (10**10 + 5) // (3 * 10**10 + 35)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
