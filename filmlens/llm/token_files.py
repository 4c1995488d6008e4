"""Token ids as flat binary files with 64-bit document offsets, written and read by many tasks at once.

A set of files holds the documents in ascending doc_id order. Each partition writes ``<name>.ids``, all its token ids as
little-endian unsigned integers of 2 bytes, or of 4 where the vocabulary has more than 65,536 entries, and ``<name>.docs``,
three little-endian 64-bit integers for each document: doc_id, offset of its first id within the file, number of ids. A
manifest table lists the files with the bytes of an id and their base, the number of ids in all files before them, which
a prefix sum over the partitions gives.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from filmlens.llm.bpe import text_groups, tokenizer_text
from filmlens.llm.pretokens import PieceTable, splitter
from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table

END_OF_DOCUMENT = 0
RUN_WORDS = 2000
_LOADED: dict[str, tuple[PieceTable, list[str], int]] = {}  # one tokenizer in each worker


def _encode(model: Tokenizer, token_bytes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and their number for each piece.

    Words with a blank before them are encoded many in a row, which takes half the time, as the tokenizer cuts a text at
    blanks. No token crosses a cut, so the tokens' bytes tell where each word ends.
    """
    words = np.array([p[:1] == " " and p[1:].isalpha() for p in pieces])
    spaced = [p for p, word in zip(pieces, words) if word]
    rows = model.encode_batch_fast(["".join(spaced[k : k + RUN_WORDS]) for k in range(0, len(spaced), RUN_WORDS)], add_special_tokens=False)
    ids = np.fromiter(chain.from_iterable(r.ids for r in rows), np.int32)
    ends = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum([len(p.encode("utf-8", "replace")) for p in spaced])) + 1
    others = [r.ids for r in model.encode_batch_fast([p for p, word in zip(pieces, words) if not word], add_special_tokens=False)]
    sizes = np.empty(len(pieces), np.int64)
    sizes[words], sizes[~words] = np.diff(ends, prepend=0), list(map(len, others))
    out, of_word = np.empty(sizes.sum(), np.int32), np.repeat(words, sizes)
    out[of_word], out[~of_word] = ids, np.fromiter(chain.from_iterable(others), np.int32)
    return out, sizes


def _loaded(text: str) -> tuple[PieceTable, list[str], int]:
    """The table of a tokenizer's words, its special tokens and the bytes that an id takes."""
    if text not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(text)
        model.no_truncation()
        model.no_padding()

        tokens = model.get_vocab(with_added_tokens=True)
        top = max(END_OF_DOCUMENT, *tokens.values())
        sizes = np.zeros(top + 1, np.int64)
        sizes[list(tokens.values())] = list(map(len, tokens))  # a character stands for a byte
        _LOADED.clear()
        _LOADED[text] = PieceTable(lambda pieces: _encode(model, sizes, pieces)), [t.content for t in model.get_added_tokens_decoder().values()], 2 if top < 1 << 16 else 4
    return _LOADED[text]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into files in ``folder`` and return their manifest.

    The manifest has part, name, docs, tokens, width (bytes of an id) and base. ``folder`` is any URI that all executors reach. Names are new
    for each task attempt and only the attempts that Spark accepts are listed, so lost executors and repeated tasks
    leave no wrong data. A null text counts as empty and yields just the end id; rows without a doc_id are left out.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, special, width = _loaded(shared.value)
        split = splitter(special)
        store, home = fs.FileSystem.from_uri(folder)
        part, name, docs, tokens = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, 0
        store.create_dir(home, recursive=True)
        with store.open_output_stream(f"{home}/{name}.ids") as ids_file, store.open_output_stream(f"{home}/{name}.docs") as docs_file:
            for batch in batches:
                doc_ids, start = batch.column(0).to_numpy(zero_copy_only=False), 0
                for texts in text_groups(batch.column(1).to_pylist()):
                    ids, sizes = table.encode_together(texts, split)
                    ids_file.write(np.insert(ids, np.cumsum(sizes), END_OF_DOCUMENT).astype(f"<u{width}").tobytes())
                    sizes = sizes + 1
                    docs_file.write(np.column_stack([doc_ids[start : start + len(sizes)], tokens + np.cumsum(sizes) - sizes, sizes]).astype("<i8").tobytes())
                    docs, tokens, start = docs + len(sizes), tokens + int(sizes.sum()), start + len(sizes)
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "docs": [docs], "tokens": [tokens], "width": [width]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
                       .where("doc_id is not null").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    manifest = Scratch(spark, "token-files").keep(ordered.mapInArrow(run, "part long, name string, docs long, tokens long, width long"), "manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped where the file system is a mounted one, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files that ``manifest`` lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, home = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, base, width in zip(*(c.to_pylist() for c in batch.columns)):
                ids = _mapped(store, f"{home}/{name}.ids", f"<u{width}")
                docs = np.asarray(_mapped(store, f"{home}/{name}.docs", "<i8")).reshape(-1, 3)
                sums = [zlib.crc32(ids[a : a + n].astype("<u4")) for a, n in docs[:, 1:].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(docs[:, 0]), pa.array(docs[:, 1] + base), pa.array(docs[:, 2]), pa.array(sums, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("name", "base", "width").repartition(parts, "name") \
                   .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files under the shared folder and read back each document's place."""
    home = Scratch(spark, "token-files").uri()
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), home, tokenizer_text()), home)
