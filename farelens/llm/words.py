"""Vectorised word hashes of Arrow text columns.

A word is a run of letters and digits: ASCII digits, ASCII letters in either
case, and every character beyond ASCII. In UTF-8 all bytes of the latter are
0x80 or more, so words can be found in the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Each byte's value within a word: letters in lower case, 0 outside of words.
LOWERED = np.zeros(256, dtype=np.uint8)
LOWERED[0x80:] = np.arange(0x80, 0x100)
LOWERED[ord("0"): ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
LOWERED[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LOWERED[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (two multiply-shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 at least, kept between calls for chunks of usual length."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * CHUNK_BYTES:
            _powers[int(base)] = known
    return known


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text and the UTF-8 bytes they point into; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return where, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def chunks(where: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about CHUNK_BYTES bytes, or one longer text."""
    first, rows = 0, len(where) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(where, where[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def hash_words(data: np.ndarray, starts_of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data``, and each text's first word (with the total as last entry)."""
    low = LOWERED[data]
    inside = low != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = starts_of_texts[starts_of_texts < len(data)]
    begins[cuts] = inside[cuts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts_of_texts) + 1, np.int64)
    sums = np.add.reduceat(low * _power(_BASE, len(data))[: len(data)], at)
    hashes = mix(sums * _power(_INVERSE, len(data))[at])
    return hashes, np.append(np.searchsorted(at, starts_of_texts), len(at)).astype(np.int64)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk of rows: first row, end row, word hashes, first word of each row plus the total."""
    where, data = buffers(texts)
    for first, last in chunks(where):
        begin, end = where[first], where[last]
        hashes, bounds = hash_words(data[begin:end], where[first:last] - begin)
        yield first, last, hashes, bounds


def ngrams(hashes: np.ndarray, n: int, gap: int = 1) -> np.ndarray:
    """Hash of the n words at each position, ``gap`` apart; n - 1 gaps fewer entries than words.

    Positions near the end of one text mix in words of the next: callers keep
    those that lie inside a text.
    """
    size = len(hashes) - (n - 1) * gap
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:size].copy()
    for i in range(1, n):
        total = total * _BASE + hashes[i * gap: i * gap + size]
    return mix(total + np.uint64(n * 31 + gap))


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """Row index of every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
