"""Finding secrets in whole texts, also under nested URL, Unicode, base64 and compressed encodings.

A worklist starts with the text itself. Each layer is scanned, then unwrapped in every way that fits; the results join
the worklist unless the same layer has been seen, which ends cycles. Every character of a layer keeps the span of the
original text that it comes from, so findings of all depths are reported as spans of the original.

Kinds: ``assign`` is a password, token or key assignment, ``access`` an access-key id, ``hex`` a long lower-case
hexadecimal string.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.sources.tables import read_table

KINDS = ("assign", "access", "hex")
PART_BYTES = 4_000_000  # of the content of compressed data that are scanned at once
OVERLAP = 1_000_000  # bytes that are scanned again with what follows them
MASK = "[SECRET]"
_WORDS = "".join(f"[{c}{c.upper()}]" for c in "password"), "".join(f"[{c}{c.upper()}]" for c in "passwd"), \
    "".join(f"[{c}{c.upper()}]" for c in "secret"), "".join(f"[{c}{c.upper()}]" for c in "token"), "[aA][pP][iI]_?[kK][eE][yY]"
_ASSIGN = re.compile(rf"""({"|".join(_WORDS)})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # a run that is long enough is matched from its first character
_ESCAPED_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPED_UNITS = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/]{16,}={0,2}|[A-Za-z0-9_-]{16,}={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_LAYER = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|[A-Za-z0-9+/_-]{16}")  # may be encoded
Piece = tuple[int, int, str, np.ndarray, np.ndarray]  # span in the layer, its text, and each character's span in it


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in plain sight, leftmost and not overlapping within a kind."""
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _url(text: str, seen: set[str]) -> Iterator[Piece]:
    for m in _ESCAPED_BYTES.finditer(text) if "%" in text else ():
        data = bytes.fromhex(m[0].replace("%", ""))
        try:
            plain = data.decode()
        except UnicodeDecodeError:
            plain = data.decode("latin-1")
            sizes = np.ones(len(plain), int)
        else:
            sizes = np.array([len(c.encode()) for c in plain])
        ends = m.start() + 3 * np.cumsum(sizes)
        yield m.start(), m.end(), plain, ends - 3 * sizes, ends


def _unicode(text: str, seen: set[str]) -> Iterator[Piece]:
    for m in _ESCAPED_UNITS.finditer(text) if "\\u" in text else ():
        plain = bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", "replace")
        ends = m.start() + 6 * np.cumsum([1 + (c > "\uffff") for c in plain])
        yield m.start(), m.end(), plain, np.concatenate([[m.start()], ends[:-1]]), ends


def _inflate(parts: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip or zlib stream with all its members, in parts of bounded size, as far as it is intact."""
    machine = zlib.decompressobj(47)
    for part in parts:
        while part:
            try:
                yield machine.decompress(part, PART_BYTES)
            except zlib.error:
                return
            part = machine.unconsumed_tail
            if machine.eof:
                part, machine = machine.unused_data, zlib.decompressobj(47)


def _inflated(data: bytes) -> Iterator[bytes] | None:
    """The content under all gzip and zlib layers of ``data``; None if it has none or repeats."""
    seen: set[bytes] = set()
    head, rest = data, iter(())
    while head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and int.from_bytes(head[:2]) % 31 == 0:
        if head in seen:
            return None
        seen.add(head)
        rest = _inflate(chain([head], rest))
        head = b""
        while len(head) < 2 and (part := next(rest, None)) is not None:
            head += part
    return chain([head], rest) if seen else None


def _decoded(data: bytes) -> tuple[str, int, int]:
    """``data`` as text, a byte or two for each character, and where it begins.

    All secrets are ASCII, which reads the same in UTF-8 and any 8-bit encoding. Data with a zero in half of all even or
    of all odd places are UTF-16.
    """
    for first in (0, 1):
        if len(data) > 1 and 2 * data[1 - first :: 2].count(0) >= len(data) // 2:
            return data[first::2].decode("latin-1"), 2, first
    return data.decode("latin-1"), 1, 0


def _condensed(parts: Iterator[bytes], seen: set[str]) -> str:
    """The secrets in the data that ``parts`` make up, at any depth, as they read without encodings."""
    secrets: dict[str, None] = {}
    data = b""
    for part in chain(parts, (None,)):
        if part is None or len(data) >= PART_BYTES:
            secrets |= dict.fromkeys(plain for _, plain in _search(_decoded(data)[0], seen).values())
            data = data[-OVERLAP:]
        data += part or b""
    return "\n".join(secrets)


def _unpacked(text: str, spans: list[tuple[int, int]], seen: set[str]) -> Piece | None:
    """What may hold secrets under the base64 run that the spans make up together, or under compressed data in it."""
    run = "".join(text[a:b] for a, b in spans).rstrip("=")
    if len(run) % 4 == 1:
        return None
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4), b"-_" if "-" in run or "_" in run else None)
    except binascii.Error:
        return None
    start, end = spans[0][0], spans[-1][1]
    whole = _inflated(data)
    if whole is not None:
        plain = _condensed(whole, seen)
        return (start, end, plain, np.full(len(plain), start), np.full(len(plain), end)) if plain else None
    plain, width, first = _decoded(data)
    if not _LAYER.search(plain) and next(matches(plain), None) is None:
        return None  # neither a secret nor another layer
    places = np.concatenate([np.arange(a, b) for a, b in spans])
    begins = first + width * np.arange(len(plain))
    ends = np.minimum(begins + width, len(data))
    return start, end, plain, places[begins * 4 // 3], places[(ends * 4 + 2) // 3 - 1] + 1


def _wrapped(text: str, seen: set[str]) -> Iterator[Piece]:
    """Base64 that is wrapped: lines of one length, and perhaps a shorter last one."""
    for m in _LINES.finditer(text):
        lines = [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer(r"[^\s]+", m[0])]
        sizes = [b - a for a, b in lines]
        k = 0
        while k < len(lines):
            full = k + 1
            while full < len(lines) and sizes[full] == sizes[k]:
                full += 1
            # A shorter line is the last one, unless it begins a block of its own length.
            short = full < len(lines) and sizes[full] < sizes[k] and sizes[full : full + 2] != [sizes[full]] * 2
            for end in (full + 1, full) if short else (full,):
                piece = _unpacked(text, lines[k:end], seen) if end > k + 1 else None
                if piece:
                    yield piece
                    full = end
                    break
            k = full


def _packed(text: str, seen: set[str]) -> Iterator[Piece]:
    """Base64 runs that hold secrets or another layer, also in compressed data."""
    at = 0
    for wrapped in (*_wrapped(text, seen), None):
        for m in _BASE64.finditer(text, at, wrapped[0] if wrapped else len(text)):
            spans = [m.span()]
            if "/" in m[0]:  # a path may lead to the encoded part
                spans += [(m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"[^/]{16,}", m[0])]
            piece = next(filter(None, (_unpacked(text, [span], seen) for span in spans)), None)
            if piece:
                yield piece
        if wrapped:
            yield wrapped
            at = wrapped[1]


def _unwrapped(text: str, pieces: Iterator[Piece]) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` with its encoded pieces replaced, and each character's span in ``text``; None if it has none."""
    parts, begins, ends, at = [], [], [], 0
    for start, end, plain, first, last in pieces:
        kept = np.arange(at, start)
        parts += [text[at:start], plain]
        begins += [kept, first]
        ends += [kept + 1, last]
        at = end
    if not parts:
        return None
    kept = np.arange(at, len(text))
    return "".join([*parts, text[at:]]), np.concatenate([*begins, kept]), np.concatenate([*ends, kept + 1])


def _search(text: str, seen: set[str]) -> dict[tuple[str, int, int], tuple[bool, str]]:
    """(kind, start, end) of all secrets, each with whether it shows only under an encoding and how it reads.

    Layers that were ``seen`` are not unwrapped again.
    """
    found = {m: (False, text[m[1] : m[2]]) for m in matches(text)}
    if text in seen:
        return found
    seen.add(text)
    work: list[tuple[str, np.ndarray | None, np.ndarray | None]] = [(text, None, None)]
    while work:
        layer, begins, ends = work.pop()
        for unwrap in (_url, _unicode, _packed):
            inner = _unwrapped(layer, unwrap(layer, seen))
            if inner is None or inner[0] in seen:
                continue
            plain, first, last = inner
            if begins is not None:
                first, last = begins[first], ends[last - 1]
            seen.add(plain)
            work.append((plain, first, last))
            for kind, a, b in matches(plain):
                found.setdefault((kind, int(first[a]), int(last[b - 1])), (True, plain[a:b]))
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, hidden) of all secrets by place, then kind; ``hidden`` ones show only under an encoding."""
    return sorted(((*m, hidden) for m, (hidden, _) in _search(text or "", set()).items()), key=lambda m: (m[1], KINDS.index(m[0]), m[2]))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, hidden) for a text column, in code points with exclusive ends; null counts as empty."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, hidden: boolean>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "hidden")
        return pd.Series([[dict(zip(names, m)) for m in find_secrets(t)] for t in texts], dtype=object)

    return scan(text.cast("string"))


def mask_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with each secret of the text column, at any depth, replaced by a mask; other text stays as it is."""

    def masked(value: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end, _ in find_secrets(value):
            if start >= at:
                parts += [value[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return documents.withColumn(text, mask(F.col(text).cast("string")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table: counts and digest of those in plain sight, spans of all."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda x: ~x["hidden"])

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
