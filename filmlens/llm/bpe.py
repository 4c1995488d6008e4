"""Byte-level BPE encoding and decoding with a pair occurrence index.

All distinct pieces of a batch lie in one symbol array. An index maps each mergeable pair to all its positions there;
the pair of the lowest active rank is merged everywhere at once, and the lists of the pairs that this makes are updated.
Ranks are taken in ascending order from a heap, which gives each piece the merges it would get alone.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.pretokens import PieceTable, splitter
from filmlens.sources.tables import read_table

TEXTS_BYTES = 8_000_000  # texts that are encoded together


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merge ranks from the text of a ``tokenizers`` JSON file of a byte-level BPE."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        tokens, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.of_byte = np.array([tokens[letters[b]] for b in range(256)], np.int32)
        back = {c: b for b, c in letters.items()}
        self.text = {i: bytes(back[c] for c in t) for t, i in tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right = (np.array([tokens[p[k]] for p in pairs], np.int64) for k in (0, 1))
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.left, self.right = left, right
        self.merged = np.array([tokens[a + b] for a, b in pairs], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 for none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and their number for each piece."""
        data = [b"\0" if p in self.special else p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(d) for d in data])
        symbols = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        count = len(symbols)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        last = np.cumsum(sizes) - 1
        after[last], before[last - sizes + 1] = -1, -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enter the pairs that begin at ``places`` into the index."""
            ranks = self.ranks(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, some in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(places, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(some)

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.left[rank], self.right[rank]
            places = places[(symbols[places] == left) & (after[places] >= 0)]
            places = places[symbols[after[places]] == right]
            if left == right and len(places) > 1:  # in a run like aaaa, every other pair counts
                heads = np.concatenate([[True], after[places[:-1]] != places[1:]])
                run = np.arange(len(places))
                places = places[(run - np.maximum.accumulate(np.where(heads, run, 0))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            symbols[places], symbols[gone] = self.merged[rank], -1
            after[places] = after[gone]
            follows = places[after[places] >= 0]
            before[after[follows]] = follows
            leads = before[places]
            add(np.unique(np.concatenate([leads[leads >= 0], follows])))
        kept = symbols >= 0
        ids, counts = symbols[kept], np.bincount(owner[kept], minlength=len(pieces))
        for k in (k for k, p in enumerate(pieces) if p in self.special):
            ids[counts[:k].sum()] = self.special[pieces[k]]
        return ids, counts

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, tuple[Vocabulary, PieceTable]] = {}  # one vocabulary in each worker


def _loaded(text: Broadcast) -> tuple[Vocabulary, PieceTable]:
    if text.value not in _LOADED:
        _LOADED.clear()
        vocabulary = Vocabulary(text.value)
        _LOADED[text.value] = vocabulary, PieceTable(vocabulary.encode_pieces)
    return _LOADED[text.value]


def text_groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in groups of about TEXTS_BYTES characters; null counts as empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(text or "")
        if size >= TEXTS_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def token_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's text; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is the text of the tokenizer's JSON file. Strings of special tokens in a text become those tokens.
    Null and empty texts give an empty list.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = _loaded(shared)
        split = splitter(list(vocabulary.special))
        for batch in batches:
            start = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                ids = table.encode_texts(texts, split)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), token_lists(ids)], ["doc_id", "ids"])
                start += len(texts)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
                    .mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids): the text that the ids stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _loaded(shared)
        for batch in batches:
            texts = [vocabulary.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document of the ``documents`` table."""
    tokenizer = tokenizer_text()
    decoded = decode_texts(encode_texts(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
