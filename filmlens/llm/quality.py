"""Document quality by hierarchical empirical Bayes.

A classifier of the text alone gives each document a probability of being good. Hosts and the sections below them (the
first path level) add what their other documents show: a section's rate is shrunk toward its host's, a host's toward the
global rate, and the more so the fewer documents there are. The strength of both priors is estimated from the spread of
the rates. A document is kept if the combined odds are at least even.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.shingles import text_chunks, word_hashes
from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table

KINDS = 8
_KIND = np.full(256, 6, np.int64)  # other signs
_KIND[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_KIND[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[ord(c) for c in "0123456789"]] = 2
_KIND[[ord(c) for c in " \t\r"]] = 3
_KIND[ord("\n")] = 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 5
_KIND[128:] = 7
CERTAIN = 1e-6  # probabilities stay this far from 0 and 1


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of all pairs of character kinds, of words that repeat the first or second before, and the log of length."""
    for batch in batches:
        rows = []
        for texts in text_chunks(batch.column(1).to_pylist()):
            kinds = _KIND[np.frombuffer(b"".join(t + b"\n" for t in texts) + b"\n", np.uint8)]
            sizes = np.array([len(t) + 1 for t in texts])
            owner = np.repeat(np.arange(len(texts)), sizes)
            pairs = np.bincount((owner * KINDS + kinds[:-1]) * KINDS + kinds[1:], minlength=len(texts) * KINDS * KINDS).reshape(len(texts), -1)
            with np.errstate(over="ignore"):
                words, first = word_hashes(texts)
            repeats = [[float((own[k:] == own[:-k]).mean()) if len(own) > k else 0.0 for k in (1, 2)]
                       for own in np.split(words, first[1:-1])]
            rows.append(np.column_stack([pairs / sizes[:, None], repeats, np.log(sizes) / 10]))
        flat = np.concatenate(rows).astype(np.float32) if rows else np.empty((0, 1), np.float32)
        ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
        shapes = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), shapes, *batch.columns[2:]], ["doc_id", "shape", "host", "section"])


def _odds(p: Column) -> Column:
    held = F.least(F.greatest(p, F.lit(CERTAIN)), F.lit(1 - CERTAIN))
    return F.log(held / (1 - held))


def _strength(groups: DataFrame, rate: Column, prior: Column) -> float:
    """How many documents the prior of a group's rate weighs, by the method of moments: the less spread, the more."""
    n, within = F.col("n"), prior * (1 - prior)
    row = groups.where("n > 1").agg(F.sum(n * (rate - prior) ** 2 - within).alias("between"), F.sum(n - 1).alias("weight"), F.sum(within * (n - 1)).alias("within")).first()
    if not row.weight or row.between is None or row.between <= 0:
        return 1e6  # the groups differ no more than chance explains
    return min(max(row.within / row.between - 1, 1.0), 1e6)


def score_quality(documents: DataFrame, labels: DataFrame, host: Column, section: Column) -> DataFrame:
    """(doc_id, text_score, site_score, score, keep) for every row of ``documents`` (doc_id, text and the site columns).

    ``labels`` has doc_id and quality, 1 for good; other values and nulls are not used. ``text_score`` is the text's
    probability of being good, ``site_score`` the rate of the document's section without itself, ``score`` both combined.
    Null hosts and sections are groups of their own. With labels of one kind or none, every document gets 1 and stays.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "quality")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(section.cast("string"), F.lit("")).alias("section"))
    shapes = scratch.keep(rows.mapInArrow(_shapes, "doc_id long, shape array<float>, host string, section string"), "shapes") \
                    .withColumn("features", array_to_vector(F.col("shape").cast("array<double>"))).drop("shape")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    taught = shapes.join(known, "doc_id").select("features", "label").persist()
    kinds = {r.label: r["count"] for r in taught.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return shapes.select("doc_id", *[F.lit(1.0).alias(c) for c in ("text_score", "site_score", "score")], F.lit(True).alias("keep"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(taught)
    taught.unpersist()
    scored = model.transform(shapes).select("doc_id", "host", "section", vector_to_array("probability")[1].alias("p"))

    sections = scored.groupBy("host", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    everywhere = F.lit(float(total))
    of_host = _strength(hosts, F.col("good") / F.col("n"), everywhere)
    hosts = hosts.select("host", ((F.col("good") + of_host * everywhere) / (F.col("n") + of_host)).alias("host_rate"))
    sections = sections.join(hosts, "host")
    of_section = _strength(sections, F.col("good") / F.col("n"), F.col("host_rate"))
    site = (F.col("good") - F.col("p") + of_section * F.col("host_rate")) / (F.col("n") - 1 + of_section)
    odds = _odds(F.col("p")) + _odds(F.col("site_score")) - _odds(everywhere)
    return scored.join(sections, ["host", "section"]).withColumn("site_score", site) \
                 .select("doc_id", F.col("p").alias("text_score"), "site_score", (1 / (1 + F.exp(-odds))).alias("score"), (odds >= 0).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table; its source is the host and its language the section."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), F.col("source"), F.col("lang"))
