"""What the classifier adds to the strict patterns. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random

import pytest

from farelens.llm import personal_data

PRIVATE = (
    "contact {name} [at] {host} [dot] com", "mail: {name}(at){host}.org", "write to {name} @ {host}.de",
    "phone: 030 {d4} {d4}", "call ({d3}) {d3}-{d4}", "Telefon 0171-{d4}{d3}",
    "from host 192[.]168[.]{d2}[.]{d2}", "server 2001:db8:{d4}:1:2:3:4:{d4}", "credit card 4111.1111.1111.1111",
)
HARMLESS = (
    "we met {name} at noon", "order 900-{d3}-{d4}x", "look at {host}.x now", "part 0{d3} {d3} {d3}{d4}{d4}{d4}",
    "code 1234.5678.9012.3456", "built 12:30:45", "total 12 345 678", "section 4.3.2.1.9",
)
STRICT = ("mail {name}@{host}.com", "phone +49 30 {d4}{d4}", "server 10.0.{d2}.{d2}", "card 4111 1111 1111 1111")


def _labelled(rng):
    """A text and the start and end of each passage with personal data."""
    text, places = "", set()
    for _ in range(6):
        template = rng.choice(rng.choice((PRIVATE, HARMLESS, STRICT)))
        number = lambda n: str(rng.randrange(2 * 10 ** (n - 1), 9 * 10 ** (n - 1)))
        words = {"name": rng.choice("anna ben.k c_lee dora7".split()), "host": rng.choice("mossfield tarnhill quaybrook".split())}
        passage = template
        for key, value in words.items():
            passage = passage.replace("{" + key + "}", value)
        for n in (2, 3, 4):
            while f"{{d{n}}}" in passage:
                passage = passage.replace(f"{{d{n}}}", number(n), 1)
        text += rng.choice(("Then ", "She said: ", "Rivers run, ")) + passage + ". "
        if template not in HARMLESS:
            places.add((text.rindex(passage), len(text)))
    return text, places


def test_the_classifier_adds_right_spans(spark):
    rng = random.Random(5)
    texts = [_labelled(rng) for _ in range(400)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    right = wrong = missed = 0
    for row in personal_data.with_spans(docs).collect():
        text, places = texts[row.doc_id]
        base = {(s.start, s.end) for s in row.base}
        assert base <= {(s.start, s.end) for s in row.spans}
        found = [next((p for p in places if p[0] <= s.start < p[1]), None) for s in row.spans]
        right += len(set(found) - {None})
        wrong += sum(p is None and (s.start, s.end) not in base for s, p in zip(row.spans, found, strict=True))
        missed += len(places - set(found))
    assert right / (right + wrong) > 0.95 and right / (right + missed) > 0.95, (right, wrong, missed)


@pytest.mark.parametrize("n", [0, 1, 256, 257, 3000])
def test_places_of_many_spans(spark, n):
    """Spans are handled in blocks; places stay right at their borders."""
    text = "é" + "".join(f" u{i}@example.com, or v{i} [at] example [dot] com;" for i in range(n))
    row = personal_data.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start: s.end] for s in row.base] == [f"u{i}@example.com" for i in range(n)]
    assert [text[s.start: s.end] for s in row.proposed] == [f"v{i} [at] example [dot] com" for i in range(n)]


def test_a_proposed_span_never_overlaps_a_base_span(spark):
    text = "card 4111 1111 1111 1111, call +49 030 1234 5678 or (212) 555-1234"
    row = personal_data.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start: s.end] for s in row.proposed] == ["(212) 555-1234"]
