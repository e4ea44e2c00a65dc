"""Corpus operators against brute force on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from farelens.llm import (
    components,
    decontamination,
    fingerprints,
    language,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    sharding,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone cloud amber violet quiet market harbour lantern copper".split()) + str(rng.randrange(50)) for _ in range(n))


def _rows() -> list[tuple]:
    """Nulls, empty texts, copies, a near copy, a long text, repeated rows, and columns whose names operators use."""
    base = _prose(1, 200)
    texts = [base, base, base.replace("river", "brook", 1), None, "", "two words", "!!! ???", _prose(2, 20_000), _prose(3, 60)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x", 1) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, _prose(4, 30), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_longest_first_takes_the_least_loaded_shard():
    assert sharding.longest_first([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_shards(docs, nothing):
    rows = sharding.shard_table(docs, 3).collect()
    assert len(rows) == len(_rows()) and sharding.shard_table(nothing, 3).count() == 0
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text_crc32, r.shard) == r.shard
    placed = sharding.shard_documents(docs, 3)
    assert placed.columns.count("shard") == 1 and placed.count() == len(rows)


def test_mix_targets_are_filled_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    assert got["a"] == 30 and got["b"] == 300 and got[None] == 0 and got["c"] == pytest.approx(780)


def test_mix(docs, nothing):
    rows = mixing.mix_table(docs).collect()
    assert len(rows) == len(_rows()) and mixing.mix_table(nothing).count() == 0
    assert all(r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size for r in rows)
    mixed = mixing.mix_documents(docs)
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert words == sum(r.taken for r in rows) and mixed.columns == docs.columns


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 90)], "u long, v long")
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 21)}, 100: 90}


def test_similar_documents(spark, docs, nothing):
    found = {(r.doc_id, r.class_id) for r in ngram_join.similar_documents(docs).collect()}
    classes = dict(found)
    assert classes[0] == classes[1] == classes[2] and len({classes[i] for i in range(9)}) == 6  # null and empty are alike
    kept = ngram_join.one_of_each(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, i) for i in (0, 3, 5, 6, 7, 8)] + [(True, 0)]
    assert ngram_join.similar_documents(nothing).count() == 0


def test_large_group_of_near_copies_stays_together(spark):
    words = _prose(5, 300).split()
    texts = [" ".join(words[:i] + ["edit"] + words[i + 1:]) for i in range(0, 300, 5)]
    near = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len({r.class_id for r in ngram_join.similar_documents(near).collect()}) == 1


def test_classes_match_brute_force_in_large_buckets(spark, monkeypatch):
    """Texts drift away from each other, so that no single one is similar to all."""
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", 3)
    words, rng, texts = _prose(6, 400).split(), random.Random(6), []
    for _ in range(80):
        words[rng.randrange(400)] = f"edit{len(texts)}"
        texts.append(" ".join(words))
    grams = [{tuple(t.split()[i: i + 5]) for i in range(396)} for t in texts]
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    expected = list(range(80))
    for i in range(80):
        for j in range(i):
            if similar(grams[i], grams[j]) and expected[i] != expected[j]:
                old, new = expected[i], expected[j]
                expected = [new if x == old else x for x in expected]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in ngram_join.similar_documents(rows).collect()}
    assert len({(found[i], expected[i]) for i in range(80)}) == len(set(found.values())) == len(set(expected))


def test_texts_that_are_not_quite_similar_are_hardly_compared(spark):
    """One bucket of 150 edited copies: most are 0.5 to 0.75 alike, some are a second copy of an edited one."""
    rng, base = random.Random(8), list(range(300))
    sets = []
    for i in range(150):
        source = sets[rng.randrange(len(sets))] if i % 10 == 9 else base
        gone = set(rng.sample(range(300), 12 if source is not base else rng.randrange(45, 90)))
        sets.append([1000 * (i + 1) + k if k in gone else gram for k, gram in enumerate(source)])
    grams = spark.createDataFrame(list(enumerate(sets)), "set long, grams array<long>")
    bucket = spark.createDataFrame([(1, i, 300, 150) for i in range(150)], "bucket long, set long, n int, size long")
    large = ngram_join.with_centre(bucket).cache()
    no_roots = spark.createDataFrame([], "node long, root long")
    centre = large.first().centre
    found = {(r.a, r.b) for r in ngram_join.remaining_pairs(ngram_join.differences(large, no_roots, grams)).collect()}
    alike = lambda a, b: len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
    expected = {(i, k) for k in range(150) for i in range(k) if centre not in (i, k) and alike(sets[i], sets[k])}
    assert expected and expected <= found and len(found) < 150


def test_links_match_brute_force_in_large_buckets(spark, monkeypatch):
    """Drifting texts, some of them also in capitals or twice; copies of a text are one text."""
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", 3)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 16, raising=False)
    words, rng, texts = _prose(7, 400).split(), random.Random(7), ["", None, "!!!", "two words", "Two words."]
    for i in range(60):
        words[rng.randrange(400)] = f"edit{i}"
        texts += [" ".join(words)] * (1 + (i % 9 == 0)) + [" ".join(words).upper()] * (i % 7 == 0)
    cut = lambda t: re.findall(r"\w+", t.lower())
    grams = {t: {tuple(cut(t)[i: i + 5]) for i in range(max(len(cut(t)) - 4, min(len(cut(t)), 1)))} for t in texts if t}
    expected = {t: sum(u != t and len(g & h) >= 0.8 * len(g | h) > 0 for u, h in grams.items()) for t, g in grams.items()}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in ngram_join.similar_documents(rows).collect()}
    assert found == {i: expected.get(t, 0) for i, t in enumerate(texts)}


def test_passages(spark, docs, nothing):
    long_item, copied = " ".join(_prose(3, 60).split()[20:35]), _prose(9, 40)
    items = [("a", long_item.upper()), ("b", "Two, words!"), ("c", copied), ("d", None), ("d", "..."), (None, "absent phrase")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hit = {r.doc_id: r for r in decontamination.contamination_table(docs, benchmark).collect()}
    assert (hit[8].n_words, hit[8].n_hit, hit[8].n_items) == (60, 15, 1)
    assert hit[8].items_sha256 == hashlib.sha256(b"a").hexdigest()
    assert (hit[5].n_hit, hit[3].n_words, hit[7].contaminated) == (2, 0, False)
    assert {r.doc_id for r in decontamination.without_passages(docs, benchmark).collect()} == {0, 1, 2, 3, 4, 6, 7, None}
    assert decontamination.contamination_table(docs, nothing.selectExpr("source item_id", "text")).where("contaminated").count() == 0


def test_toxicity_learns_held_out_words(spark, docs, nothing):
    rows = [(i, _prose(i, 40) + (" vile" if i % 4 == 0 else "")) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.toxicity_table(texts, labels).where("held_out").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in scored)
    assert toxicity.toxicity_table(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity.toxicity_table(nothing, labels).count() == 0


def test_byte_tagger_gradients():
    """Backpropagation through time against finite differences."""
    tagger = language.ByteTagger(3)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    text = np.random.default_rng(1).integers(0, 256, (5, 4)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])

    def loss():
        ahead = np.stack(list(tagger.read("f", text, None)))
        behind = np.stack(list(tagger.read("b", text[::-1], None)))[::-1]
        s = tagger.weights["of"] @ ahead + tagger.weights["ob"] @ behind + tagger.weights["o"]
        p = np.exp(s) / np.exp(s).sum(1, keepdims=True)
        return -np.log(p[:, labels, np.arange(4)]).mean()

    found = tagger.gradients(text, labels)
    for name in ("of", "o", "hf", "hb"):
        at = (language.HIDDEN * 2 + 1, 2) if name[0] == "h" else (1, 0)
        kept = tagger.weights[name][at]
        tagger.weights[name][at] = kept + 1e-3
        up = loss()
        tagger.weights[name][at] = kept - 1e-3
        slope = (up - loss()) / 2e-3
        tagger.weights[name][at] = kept
        assert found[name][at] == pytest.approx(slope, rel=0.05, abs=1e-5), name


def test_languages(spark, docs, nothing):
    alphabets = {"aa": "abcde", "zz": "vwxyz"}
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(alphabets[x] + " ") for _ in range(200)), x) for i in range(120) for x in [("aa", "zz")[i % 2]]]
    found = language.language_table(spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !", "zz")], "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in found.collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[500].lang_pred == got[501].lang_pred == "und"
    assert language.language_table(docs.where("lang is null")).where("lang_pred <> 'und'").count() == 0
    assert language.language_table(nothing).count() == 0


def test_languages_of_a_few_often_copied_texts_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 10)
    rows = [(_prose(i, 30), f"l{i}") for i in range(6) for _ in range(100)]
    langs, _ = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert langs == [f"l{i}" for i in range(6)]


def test_tokens_are_attributed_once():
    ends, sections = np.array([2, 5, 9, 10]), np.array([4, 6, 10])
    for rule, expected in (("most", [2, 0, 2]), ("first", [2, 1, 1]), ("last", [1, 1, 2])):
        assert token_counts.attribute(ends, sections, rule)[0].tolist() == expected
    assert token_counts.attribute(ends, sections, "most")[1] == 2


def test_fingerprints(spark, docs, nothing):
    """The table has one row twice and one without an id; a second text with id 8 is added."""
    extra = _prose(11, 25)
    found = fingerprints.fingerprint_table(docs.select("doc_id", "text").union(spark.createDataFrame([(8, extra)], "doc_id long, text string"))).collect()
    assert len(found) == 12 and fingerprints.fingerprint_table(nothing).count() == 0
    order = [(r[0], r[1] or "") for r in _rows()[:9]] + [(8, extra)]
    signed = lambda text: (xxhash.xxh64_intdigest(text.encode(), 42) + (1 << 63)) % (1 << 64)
    order = sorted(order, key=lambda r: (r[0], signed(r[1]))) + [(None, _rows()[-1][1])]
    expected = []
    for i, (doc_id, text) in enumerate(order):
        half = len(text) // 2
        edited = text[: len(text) - half] + order[(i + 1) % len(order)][1][:half]
        expected += [(doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest())] * (2 if doc_id == 0 else 1)
    assert collections.Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == collections.Counter(expected)
    rows = {r.doc_id: r for r in found}
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1.0 and rows[1].near_next > 0.8


def test_personal_data(spark, nothing):
    text = "é mail a.b@c.org_d@e.fr ip 10.0.0.1.9 and 300.1.1.1 card 4111 1111-1111 1111, tel +49 (30) 123-4567 then " + "7" * 30_000
    rows = {r.doc_id: r for r in personal_data.personal_data_table(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()}
    got = [(k, text[int(a): int(b)]) for k, a, b in (s.split(":") for s in rows[1].spans.split(","))]
    assert got == [("email", "a.b@c.org"), ("email", "_d@e.fr"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert rows[2].spans == rows[3].spans == "" and rows[1].n_email == 2
    assert personal_data.personal_data_table(nothing).count() == 0


def test_repeated_lines(spark, docs, nothing):
    passage = "".join(_prose(i, 9).capitalize() + ". " for i in range(20, 27))
    texts = {1: "First text here. " + passage + "Its end.", 2: "Other start. " + passage + "Other end.", 3: "Short. Other end.", 4: passage + passage}
    found = line_dedup.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: texts[1], 2: "Other start. Other end.", 3: texts[3], 4: ""}
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    assert cleaned[3] is None and cleaned[4] == "" and line_dedup.without_repeats(nothing).count() == 0


def _left_by_plain_reading(texts: dict[int, str]) -> dict[int, str]:
    """Every run of whole lines with 50 words or more that was seen before, deleted."""
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        lines, gone = re.split(r"(?<=\n)|(?<=[.!?] )", text), set()
        for low in range(len(lines)):
            for high in range(low, min(low + 50, len(lines))):
                run = tuple(x.strip() for x in lines[low: high + 1])
                if sum(x.count(" ") + 1 for x in run) >= 50:
                    if run in seen:
                        gone.update(range(low, high + 1))
                    seen.add(run)
        left[i] = "".join(x for at, x in enumerate(lines) if at not in gone)
    return left


def test_copies_of_a_passage_quoted_in_part_before(spark):
    """Short quotes come first, so that most lines of the later full copies have their first occurrence there."""
    texts = {}
    for group in range(30):
        lines = [_prose(1000 * group + i, 10).capitalize() + ". " for i in range(6)]
        quotes = [lines[0:3], lines[2:5], lines[3:6], lines, lines]
        texts |= {10 * group + i: f"Start {group} {i}. " + "".join(quote) + f"End {group} {i}." for i, quote in enumerate(quotes)}
    found = line_dedup.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: r.text for r in found.collect()}
    assert got == _left_by_plain_reading(texts)
    assert all(got[10 * group + 4] == f"Start {group} 4. End {group} 4." for group in range(30))


def test_one_short_line_repeated_hundreds_of_times(spark):
    rng = random.Random(8)
    mixed = "".join(rng.choice(["Yes. ", "No. ", "Well, maybe so. "]) for _ in range(400))
    texts = {1: "Start. " + "Again. " * 400, 2: "Again. " * 400, 3: mixed, 4: "Other. " + mixed, 5: "Again. " * 40}
    found = line_dedup.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: r.text for r in found.collect()}
    assert got == _left_by_plain_reading(texts)
    assert (got[1], got[2].strip(), got[4], got[5]) == ("Start. Again. ", "", "Other. ", texts[5])


def test_word_hashes_match_a_pattern():
    from farelens.llm import words

    texts = ["Ab, ab É9-x", None, "", "ab"]
    (_, _, hashes, bounds), = words.word_hashes(pa.array(texts))
    counts = [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for t in texts]
    assert np.diff(bounds).tolist() == counts and hashes[0] == hashes[1] == hashes[-1] != hashes[2]
