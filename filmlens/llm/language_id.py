"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines, one for each pair of families and one for each pair of languages within a
family, on the frequencies of letter trigrams. A text gets the class that wins most of its pairs. The machines are
trained by Spark ML on a bounded sample of labelled documents; every text is read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.sources.tables import read_table

# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FEATURES = 4096
SAMPLE_PER_LANGUAGE = 1_000  # labelled documents of a language that the machines learn from, about
SAMPLE_PARTS = 16  # tasks that train at once
CHUNK_BYTES = 2_000_000
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [c if chr(c).isalpha() else 32 for c in range(128)]


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the trigrams of all texts in a row, and where each text begins; blanks alone count as 0."""
    data = [t.lower().encode("utf-8", "replace") + b"   " for t in texts]
    signs = _LETTERS[np.frombuffer(b"".join(data) + b"  ", np.uint8)]
    a, b, c = signs[:-2], signs[1:-1], signs[2:]
    hashed = ((a * np.uint32(0x01000193) + b) * np.uint32(0x9E3779B1) + c) * np.uint32(0x85EBCA6B) >> np.uint32(20)
    hashed = np.where((a == 32) & (b == 32), 0, np.maximum(hashed, 1))
    return hashed, np.cumsum([0, *map(len, data[:-1])])


def _chunks(texts: list[str | None]) -> Iterator[list[str]]:
    chunk: list[str] = []
    for text in texts:
        chunk.append(text or "")
        if sum(map(len, chunk[-64:])) > CHUNK_BYTES or len(chunk) == 512:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of each trigram feature in a text, times 100."""
    for batch in batches:
        start = 0
        for texts in _chunks(batch.column(1).to_pylist()):
            hashed, begins = _trigrams(texts)
            rows = [np.bincount(x, minlength=FEATURES).astype(float) for x in np.split(hashed, begins[1:])]
            for row in rows:
                row[0] = 0
                row *= 100 / max(row.sum(), 1)
            shares = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(rows)), FEATURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), shares], ["lang", "shares"])
            start += len(texts)


class Machines:
    """Linear machines for pairs of classes; each column of ``weights`` belongs to one pair."""

    def __init__(self, fitted: list[tuple[str, str, np.ndarray, float]]) -> None:
        self.pairs = [(a, b) for a, b, _, _ in fitted]
        self.weights = np.array([w for _, _, w, _ in fitted], np.float32).reshape(-1, FEATURES)
        self.offsets = np.array([o for *_, o in fitted])

    def margins(self, texts: list[str]) -> np.ndarray:
        """A row for each text: positive where the first class of a pair wins."""
        hashed, begins = _trigrams(texts)
        counts = np.maximum(np.add.reduceat((hashed > 0).astype(np.int64), begins), 1)
        sums = [np.add.reduceat(w[hashed].astype(np.float64), begins) * 100 / counts for w in self.weights]
        return np.array(sums).reshape(len(self.pairs), len(texts)).T + self.offsets


def winner(classes: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
    """The class that wins most pairs, by sum of margins if several do, and how sure that is, from 0 to 1."""
    if len(classes) == 1:
        return classes[0], 1.0
    own = {c: [m if a == c else -m for (a, b), m in margins.items() if c in (a, b)] for c in classes}
    best = max(classes, key=lambda c: (sum(m > 0 for m in own[c]), sum(own[c])))
    return best, float(1 / (1 + np.exp(-2 * np.clip(min(own[best]), -300, 300))))


def _fit(sample: DataFrame, label: Callable[[Column], Column], classes: list[str]) -> list[tuple[str, str, np.ndarray, float]]:
    out = []
    for a, b in combinations(classes, 2):
        rows = sample.select("features", F.when(label(F.col("lang")) == a, 1.0).when(label(F.col("lang")) == b, 0.0).alias("label")).where("label is not null")
        model = LinearSVC(maxIter=15, regParam=0.001, standardization=False, aggregationDepth=2).fit(rows)
        weights = np.array(model.coefficients.toArray())  # a copy: Spark's may be read-only
        weights[0] = 0
        out.append((a, b, weights, model.intercept))
    return out


def train(labelled: DataFrame) -> tuple[dict[str, list[str]], Machines]:
    """The languages of each family and the machines for all pairs, from ``labelled`` (text, lang)."""
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    # Counting texts without their copies leaves some of every language in the sample, however often it repeats itself.
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()
    families: dict[str, list[str]] = {}
    for language in sorted(r.lang for r in counts):
        families.setdefault(family(language), []).append(language)
    sizes = labelled.sparkSession.createDataFrame([(r.lang, SAMPLE_PER_LANGUAGE / r.n) for r in counts], "lang string, share double")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    # Copies of a chosen text count once: however many there are, the sample keeps its bound.
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text").distinct().repartition(SAMPLE_PARTS) \
                     .mapInArrow(_frequencies, "lang string, shares array<double>") \
                     .select("lang", array_to_vector("shares").alias("features")).persist()
    of_family = {x: name for name, members in families.items() for x in members}

    def named(lang: Column) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in of_family.items() for x in pair]), lang)

    fitted = _fit(sample, named, list(families))
    for members in families.values():
        fitted += _fit(sample, lambda lang: lang, members)
    sample.unpersist()
    return families, Machines(fitted)


def predict(documents: DataFrame, families: dict[str, list[str]], machines: Machines) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text).

    Null texts, texts without a letter, and all texts if no language was learned, get ``und`` and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast((families, machines))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families, machines = shared.value
        for batch in batches:
            found = []
            for texts in _chunks(batch.column(1).to_pylist()):
                for text, row in zip(texts, machines.margins(texts)):
                    if not families or not any(map(str.isalpha, text)):
                        found.append(("und", 0.0))
                        continue
                    margins = dict(zip(machines.pairs, row))
                    group, sure = winner(list(families), {p: m for p, m in margins.items() if p[0] in families and p[1] in families})
                    members = families[group]
                    language, surer = winner(members, {p: m for p, m in margins.items() if p[0] in members and p[1] in members})
                    found.append((language, sure * surer))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
                    .mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that training doesn't see."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table, learned from three quarters of its labels."""
    documents = read_table(spark, folder, "documents")
    found = predict(documents, *train(documents.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
