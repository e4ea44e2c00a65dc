"""SimHash groups against comparing all fingerprints. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
import xxhash

from farelens.llm import simhash


def _components(prints: list[int]) -> dict[int, int]:
    """The smallest fingerprint that links of two bits or fewer lead to."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for p in root:
        for q in root:
            if (p ^ q).bit_count() <= 2 and find(p) != find(q):
                low, high = sorted((find(p), find(q)))
                root[high] = low
    return {p: find(p) for p in root}


def test_fingerprint_counts_every_shingle():
    text = "The cat\tsaw THE  cat saw the cat saw É x"
    words = text.replace("\t", " ").replace("THE", "the").replace("The", "the").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42) and simhash.fingerprint(b" \n") == 0


def test_thresholds_are_the_cheapest_that_lose_no_pair():
    assert simhash.allocate([[0, 1, 50, 900], [0, 1, 50, 900], [0, 1, 50, 900]]) == (3, [0, 0, 0])
    assert simhash.allocate([[0, 500, 600, 900], [0, 1, 50, 900], [0, 1, 50, 900]]) == (51, [-1, 0, 1])


@pytest.mark.parametrize("crowd", [256, 0, 4])
@pytest.mark.parametrize("thresholds", [(21, 0, 42, 0, 64, 0), (30, 0, 64, 1), (64, 2)])
def test_links_tie_all_near_fingerprints(spark, thresholds, crowd):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(120):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3))
    ends = thresholds[::2]
    parts = [(list(range(a, b)), t) for a, b, t in zip((0, *ends), ends, thresholds[1::2], strict=False)]
    signed = lambda p: p - (p >> 63 << 64)
    table = spark.createDataFrame([(signed(p),) for p in set(prints)], "print long")
    links = [(r.u % (1 << 64), r.v % (1 << 64)) for r in simhash.near_links(table, parts, crowd).collect()]
    assert all(0 < (u ^ v).bit_count() <= 2 for u, v in links)
    root = {p: p for p in prints}
    for _ in prints:
        for u, v in links:
            root[u] = root[v] = min(root[u], root[v])
    assert root == _components(prints)


def test_components_of_documents(spark):
    """Copies, nulls, a null id, repeated rows, and columns whose names the operator uses."""
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join(words + ["end"]), None, "", "...", "..."]
    rows = [(10 - i, t, 5, "x") for i, t in enumerate(texts)] + [(10, texts[0], 5, "x"), (None, texts[0], 1, "y"), (None, "alone here", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, print int, root string")
    found = simhash.simhash_components(docs).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(r[0]) for r in rows)
    prints = {r[0]: simhash.fingerprint((r[1] or "").encode()) for r in rows if r[0]}
    assert {r.doc_id: r.fingerprint for r in found if r.doc_id} == {i: f"{p:016x}" for i, p in prints.items()}
    roots = _components(list(prints.values()))
    first = {i: min(j for j in prints if roots[prints[j]] == roots[prints[i]]) for i in prints}
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == first and first[10] == first[9]
    assert sorted(str(r.component_id) for r in found if not r.doc_id) == sorted([str(first[10]), "None"])
    assert simhash.simhash_components(docs.limit(0)).count() == 0
