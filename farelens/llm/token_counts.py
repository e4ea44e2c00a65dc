"""Count tokens per section of a document, encoding each document once.

Tokens of the whole text are mapped back to the characters they cover, and
these spans are joined to the sections' spans. A token that crosses a section
boundary counts once, for the section that a rule names: ``most`` (the one
that holds most of its bytes, the earlier one in a tie), ``first`` or ``last``.
Sections are the text's lines, each with its line break, so their counts add up
to the document's.

Null and empty texts have no tokens and no sections. Repeated rows are each
counted. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.llm import words
from farelens.llm.tables import map_batches

# How the vocabulary's authors split text before they merge bytes into tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("most", "first", "last")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a boundary. Both arrays hold rising end offsets."""
    starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    crossing = np.flatnonzero(first != last)
    owner = last if rule == "last" else first
    if rule == "most":
        for i in crossing:
            cuts = np.concatenate(([starts[i]], section_ends[first[i]: last[i]], [token_ends[i]]))
            owner[i] = first[i] + int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(section_ends)), len(crossing)


def _counter(ranks, rule: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        lengths = np.zeros(max(ranks.value.values()) + 1, np.int64)
        lengths[list(ranks.value.values())] = [len(token) for token in ranks.value]
        for batch in batches:
            where, data = words.buffers(batch.column(1))
            for first, last in words.chunks(where):
                n_tokens, n_crossing, sizes, ends, counts = [], [], [], [], []
                for row in range(first, last):
                    text = data[where[row]: where[row + 1]]
                    if not len(text):
                        n_tokens.append(0), n_crossing.append(0), sizes.append(0)
                        continue
                    token_ends = np.cumsum(lengths[encoding.encode_ordinary(text.tobytes().decode())])
                    section_ends = np.flatnonzero(text == 10) + 1
                    if text[-1] != 10:
                        section_ends = np.append(section_ends, len(text))
                    per_section, crossing = attribute(token_ends, section_ends, rule)
                    n_tokens.append(len(token_ends))
                    n_crossing.append(crossing)
                    sizes.append(len(section_ends))
                    ends.append(np.cumsum((text & 0xC0) != 0x80)[section_ends - 1])
                    counts.append(per_section)
                flat = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (ends, counts)]
                sections = pa.StructArray.from_arrays([pa.array(x) for x in flat], ["end", "tokens"])
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(n_tokens, pa.int64()),
                        pa.array(n_crossing, pa.int64()),
                        pa.ListArray.from_arrays(offsets, sections),
                    ],
                    ["doc_id", "n_tokens", "n_crossing", "sections"],
                )

    return count


def token_counts(docs: DataFrame, ranks_path: str, rule: str = "most") -> DataFrame:
    """doc_id, n_tokens, n_crossing and sections (end in characters, tokens) of every document."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", "text"),
        _counter(ranks, rule),
        f"doc_id {kind}, n_tokens long, n_crossing long, sections array<struct<end long, tokens long>>",
    )
