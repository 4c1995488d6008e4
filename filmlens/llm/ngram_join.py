"""Similarity join of whole texts on their word shingles: links of Jaccard similarity 0.8 or more, without loss.

Size-aware, with a heavy and a light side:

* Shingles have one global order, rare ones first. Two sets that link share at least 80 percent of either, so their
  first k common shingles lie in the first ``n - ceil(0.8 n) + k`` shingles of both.
* **Light** (small) sets enumerate all two-element subsets of that prefix (k = 2); **heavy** (large) sets enter the
  inverted list of each shingle in theirs (k = 1), and so do the light ones near the boundary, which may link with
  heavy ones. The boundary is the size up to which the subsets cost less than the lists.
* Documents that share a key form a family with the smallest of them. Bitmaps of about a bit for each shingle show which
  members can have a link in it at all: where two bitmaps differ, so do the sets. The rest of a family is compared by
  scanning inverted lists of its whole sets. A document leaves the lists once it has a link, so only the rest is compared further: the
  classes come out whole, though copies are never expanded into all pairs.

Equal sets are one set from the start. Large families are cut into blocks of bounded size and compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmlens.llm.components import component_labels
from filmlens.llm.shingles import mix, shingle_sets
from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table

FREQUENT_SHINGLES = 100_000  # how many of the most frequent shingles the global order puts last; any number is right
LOCAL_REPEATS = 8  # repeats within one batch from which a shingle is counted for that order
BLOCK_SHINGLES = 600_000  # shingles of a family that are compared in one block
OUT_BYTES = 8_000_000
_PAIR = np.uint64(0xA0761D6478BD642F)


def _needed(n: int) -> int:
    """The fewest shingles that a set of n shares with any set it links with."""
    return (4 * n + 4) // 5


def _column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that repeat within a batch, with their counts; the row without a shingle has all and distinct ones."""
    for batch in batches:
        sets = list(shingle_sets(_column(batch, "text")))
        values, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), np.empty(0, int))
        often = counts >= LOCAL_REPEATS
        yield pa.RecordBatch.from_pydict({
            "shingle": pa.array([None, *values[often].view(np.int64)], pa.int64()),
            "n": pa.array([int(counts.sum()), *counts[often]], pa.int64()),
            "kinds": pa.array([len(values), *[0] * int(often.sum())], pa.int64())})


def _light_limit(lists: float) -> int:
    """The largest set size at which subsets cost no more rows than lists, whose entries meet ``lists`` others each."""
    n = 5
    while (n + 1 - _needed(n + 1) + 2) / 2 <= 1 + lists:
        n += 1
    return n


def _keys(values: np.ndarray, frequent: np.ndarray, light: int) -> np.ndarray:
    """The join keys of one set; ``frequent`` is sorted by hash, column 1 has the places in the global order."""
    n = len(values)
    if n < 4:
        return np.empty(0, np.uint64)  # links with equal sets only
    need = n - _needed(n) + 2
    hot = np.zeros(n, bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent[:, 0], values), len(frequent) - 1)
        hot = frequent[at, 0] == values
    order = values[~hot][:need]
    if len(order) < need:
        order = np.concatenate([order, values[hot][np.argsort(frequent[at[hot], 1], kind="stable")]])[:need]
    keys = []
    if n <= light:
        a, b = np.triu_indices(len(order), 1)
        keys.append(mix(order[a] * _PAIR + order[b]))
    if 5 * n >= 4 * light:
        keys.append(order[:-1])
    return np.concatenate(keys)


def _bitmap(values: np.ndarray) -> bytes:
    """The set as one to two bits for each shingle, in whole 64-bit words."""
    words = max(1, 1 << (len(values) - 1 >> 6).bit_length()) if len(values) else 1
    places = np.unique(values & np.uint64(64 * words - 1))
    bits = np.zeros(64 * words, np.uint8)
    bits[places.astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def possible(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Which sets can link with another one: two that link differ in at most a ninth of their summed sizes.

    A bitmap twice as long as another is folded to its length, which only hides differences.
    """
    able = np.zeros(len(sizes), bool)
    lengths = np.array([len(b) for b in bitmaps])
    for length in np.unique(lengths):
        own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        bits = np.frombuffer(b"".join(bitmaps[k] for k in own), np.uint64).reshape(len(own), -1)
        if len(longer):
            halves = np.frombuffer(b"".join(bitmaps[k] for k in longer), np.uint64).reshape(len(longer), 2, -1)
            bits = np.concatenate([bits, halves[:, 0] | halves[:, 1]])
        every = np.concatenate([own, longer])
        for k in range(len(own)):
            summed = sizes[every[k + 1 :]] + sizes[every[k]]
            differ = np.bitwise_count(bits[k + 1 :] ^ bits[k]).sum(1)
            partners = every[k + 1 :][9 * differ.astype(np.int64) <= summed]
            if len(partners):
                able[partners] = able[every[k]] = True
    return able


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Each block with its rows, which follow one another, perhaps over several batches."""
    now, rows = None, []
    for batch in batches:
        keys = zip(*(_column(batch, c) for c in ("family", "low", "high")))
        for key, row in zip(keys, zip(*(batch.column(k).to_pylist() for k in range(3, batch.num_columns)))):
            if key != now:
                if rows:
                    yield now, rows
                now, rows = key, []
            rows.append(row)
    if rows:
        yield now, rows


def _able(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each block that can have a link in it."""
    names = ("family", "low", "high", "doc_id")
    out: list[tuple] = []
    for key, rows in _groups(batches):
        able = possible(np.array([r[1] for r in rows]), [r[2] for r in rows])
        out += [(*key, rows[k][0]) for k in np.flatnonzero(able)]
        if len(out) > 50_000:
            yield _rows(out, names)
            out = []
    if out:
        yield _rows(out, names)


def _profiles(known: Broadcast, light: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                sizes, digests, keys, bitmaps = [], [], [], []
                for values in shingle_sets(_column(batch, "text")):
                    sizes.append(len(values))
                    bitmaps.append(_bitmap(values))
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    keys.append(_keys(values, known.value, light).view(np.int64))
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(batch.schema.get_field_index("doc_id")), "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()), "bitmap": pa.array(bitmaps, pa.binary()),
                    "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})
    return run


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of each document, once for every block that it is compared in."""
    names = ("family", "low", "high", "doc_id", "members")
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for doc, blocks, values in zip(_column(batch, "doc_id"), _column(batch, "blocks"), shingle_sets(_column(batch, "text"))):
            data = values.tobytes()
            for x in blocks:
                rows.append((x["family"], x["low"], x["high"], doc, data))
                size += len(data)
                if size >= OUT_BYTES:
                    yield _rows(rows, names)
                    rows, size = [], 0
    if rows:
        yield _rows(rows, names)


def _rows(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = {"members": pa.binary(), "low": pa.int32(), "high": pa.int32()}
    return pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in zip(names, zip(*rows))})


def linked(ids: list[int], sets: list[np.ndarray]) -> Iterable[tuple[int, int]]:
    """Links that connect the same documents as all links among ``sets`` do."""
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        if 100 * common >= 80 * (sizes.sum() - common):
            yield ids[0], ids[1]
        return
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    free = np.ones(len(sets), bool)  # not reached yet; only these stay in the lists
    listed = len(sets)
    for seed in np.argsort(sizes, kind="stable"):
        reached = [seed] if free[seed] else []
        free[seed] = False
        while reached:
            doc = reached.pop()
            if 2 * free.sum() < listed:
                values, owner, listed = values[free[owner]], owner[free[owner]], int(free.sum())
            if not listed:
                return
            begin, end = np.searchsorted(values, sets[doc]), np.searchsorted(values, sets[doc], "right")
            spans = end - begin
            places = np.repeat(begin - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            common = np.bincount(owner[places], minlength=len(sets))
            for other in np.flatnonzero(free & (100 * common >= 80 * (sizes + sizes[doc] - common))):
                free[other] = False
                reached.append(other)
                yield ids[doc], ids[other]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block."""
    for _, rows in _groups(batches):
        found = list(linked([r[0] for r in rows], [np.frombuffer(r[1], np.uint64) for r in rows])) if len(rows) > 1 else []
        if found:
            yield _rows(found, ("a", "b"))


def _families(postings: DataFrame, distinct: DataFrame) -> DataFrame:
    """(family, low, high, doc_id) for each block that a document is compared in, from (key, doc_id, n_shingles).

    ``distinct`` has the first document of each set; the others are left out, and never come first in a list. The window
    that finds each key's smallest document streams over sorted rows and keeps one of them in memory.
    """
    first = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    met = postings.select("doc_id", "n_shingles", F.first(F.struct("doc_id", "n_shingles")).over(first).alias("head")) \
                  .where(F.col("head.doc_id") != F.col("doc_id"))
    pairs = met.select(F.col("head.doc_id").alias("family"), "doc_id", "n_shingles", F.col("head.n_shingles").alias("head_n")) \
               .distinct().join(distinct, "doc_id", "left_semi").select("family", "doc_id", "n_shingles", "head_n")
    heads = pairs.select("family", F.col("family").alias("doc_id"), F.col("head_n").alias("n_shingles")).distinct()
    members = pairs.drop("head_n").union(heads)
    by_size = Window.partitionBy("family").orderBy("n_shingles", "doc_id")
    n = F.col("n_shingles")
    fits = (5 * F.lag(n).over(by_size) >= 4 * n) | (5 * n >= 4 * F.lead(n).over(by_size))
    members = members.withColumn("fits", fits).where("fits").drop("fits")
    weight = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != own) | (F.col("parts") == 1))
    return members.join(weight, "family").select("doc_id", "family", F.explode(others).alias("j"), own.alias("own")) \
                  .select("family", F.least("own", "j").alias("low"), F.greatest("own", "j").alias("high"), "doc_id")


def ngram_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that links lead to, the document itself included. Null and empty texts, and
    texts of blanks, have no shingles and stand alone. Rows without a doc_id are left out; an empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "ngram-join")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    counted = docs.select("text").mapInArrow(_repeats, "shingle long, n long, kinds long") \
                  .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")) \
                  .orderBy(F.col("shingle").isNotNull(), F.desc("n"), "shingle").limit(FREQUENT_SHINGLES + 1).collect()
    light = _light_limit(counted[0].n / max(counted[0].kinds, 1) if counted else 0)
    frequent = np.array([(r.shingle & (1 << 64) - 1, -k % (1 << 32)) for k, r in enumerate(counted) if r.shingle is not None],
                        np.uint64).reshape(-1, 2)
    known = spark.sparkContext.broadcast(frequent[np.argsort(frequent[:, 0])])
    profiles = scratch.keep(docs.mapInArrow(_profiles(known, light), "doc_id long, n_shingles long, digest binary, bitmap binary, keys array<long>"), "profiles")
    same = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    postings = profiles.select(F.explode("keys").alias("key"), "doc_id", "n_shingles")
    members = scratch.keep(_families(postings, same.select(F.col("first_id").alias("doc_id"))), "members")
    block = ["family", "low", "high"]
    able = members.join(profiles.select("doc_id", "n_shingles", "bitmap"), "doc_id").select(*block, "doc_id", "n_shingles", "bitmap") \
                  .repartition(*block).sortWithinPartitions(*block, "doc_id").mapInArrow(_able, "family long, low int, high int, doc_id long")
    wanted = scratch.keep(able.groupBy("doc_id").agg(F.collect_list(F.struct(*block)).alias("blocks")), "wanted")
    # Hashing the wanted ids spares a sort of all texts; they have no size bound that would allow a broadcast.
    links = docs.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(_members, "family long, low int, high int, doc_id long, members binary") \
                .repartition(*block).sortWithinPartitions(*block, "doc_id").mapInArrow(_links, "a long, b long")
    labels = component_labels(scratch.keep(links, "links"))
    classes = same.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left") \
                  .select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left") \
                   .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return ngram_components(read_table(spark, folder, "documents"))
