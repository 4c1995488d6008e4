"""Word shingles of whole texts as 64-bit hashes, many documents at a time in NumPy.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and carriage return, with the
letters A-Z lowered. A document's set holds its distinct five-word shingles; a document of one to four words has its
whole word sequence as the only member, and one without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 2_000_000  # texts hashed together; a longer text is hashed alone, whole
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}  # powers of the hash base, made once in each worker


def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _TABLES or len(_TABLES["up"]) < count:
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, count), _powers(_INVERSE, count)
    return _TABLES["up"], _TABLES["down"]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and for each text the place of its first word, with the end as last entry."""
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    blank = _BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, begins)


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, first = word_hashes(texts)
    count = max(len(words) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _STEP + words[k : k + count]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = whole * _STEP + word
            yield mix(np.array([whole]))
        else:
            yield np.empty(0, dtype=np.uint64)


def text_chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8 in chunks of bounded size; a null text counts as empty."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if chunk and size + len(data) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data)
    if chunk:
        yield chunk


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; a null text counts as empty."""
    with np.errstate(over="ignore"):
        for chunk in text_chunks(texts):
            yield from _chunk_sets(chunk)
