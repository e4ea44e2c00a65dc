"""The mixed corpus with clashing columns and documents without words. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

from farelens.llm import mixing


def test_no_document_is_taken_more_than_three_times(spark):
    rows = [(i, text, "small", 1, 2.0) for i, text in enumerate(["one two", "", None, "...", "three"])]
    rows += [(100 + i, "many words in this one " * 20, "large", None, None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, source_size int, target double")
    mixed = mixing.mix_documents(docs)
    taken = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and {taken[i] for i in range(5)} == {3} and max(taken.values()) == 3
