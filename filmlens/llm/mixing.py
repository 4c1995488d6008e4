"""Mixing documents to target weights by iterative proportional fitting.

Tokens are counted in cells of source, language and topic. The cell weights are raked: scaled to the target share of each
source, then of each language, then of each topic, until all three hold at once. A document is then drawn with a
probability in proportion to its cell's weight for a token, so that the sample has the wanted size and mix on average.
Topics are clusters of the word frequencies of all documents, as far as these differ from the mean of their language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.shingles import text_chunks, word_hashes
from filmlens.llm.storage import Scratch
from filmlens.sources.tables import read_table

SIDES = ("source", "lang", "topic")
TOPICS = 8
TOPIC_ROWS = 50_000  # documents in one part of the table that topics are learned from, about
WORD_BINS = 64
TEMPERATURE = 0.5  # a target share is the natural share to this power, scaled to a sum of 1; 1 keeps the natural mix
KEPT_TOKENS = 0.5  # the sample's share of all tokens
TOLERANCE = 0.001  # distance of all sums to their targets, as a share of all weight
PATIENCE = 5  # rounds that may pass without coming closer


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and square roots of the shares of hashed words, which make frequent words weigh less."""
    for batch in batches:
        sizes, rows = [], []
        for texts in text_chunks(batch.column(3).to_pylist()):
            with np.errstate(over="ignore"):
                words, first = word_hashes(texts)
            counts = np.diff(first)
            bins = (words % np.uint64(WORD_BINS)).astype(np.int64) + np.repeat(np.arange(len(texts)), counts) * WORD_BINS
            rows.append(np.sqrt(np.bincount(bins, minlength=len(texts) * WORD_BINS) / np.repeat(np.maximum(counts, 1), WORD_BINS)))
            sizes.append(counts)
        flat = np.concatenate([np.empty(0), *rows]).astype(np.float32)
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * WORD_BINS
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate([np.empty(0, int), *sizes]), pa.int64()),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "source", "lang", "tokens", "words"])


def with_topics(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, source, lang, topic, tokens) for every row of ``documents``; tokens are words."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in SIDES[:2]],
                            F.col("text").cast("string").alias("text"))
    profiles = scratch.keep(rows.mapInArrow(_profiles, "doc_id long, source string, lang string, tokens long, words array<float>"), "profiles")
    filled = profiles.where("tokens > 0")
    count = filled.count()
    if not count:
        return profiles.select("doc_id", "source", "lang", F.lit(0).alias("topic"), "tokens")
    own = F.xxhash64("words")
    kinds = [r[0] for r in filled.groupBy(own.alias("kind")).count().select("kind").limit(TOPICS + 1).collect()]
    if len(kinds) <= TOPICS:  # each different profile is a topic; Spark's clustering needs more of them than clusters
        topic = F.when(F.col("tokens") > 0, F.array_position(F.array(*map(F.lit, sorted(kinds))), own) - 1).otherwise(0)
        return profiles.select("doc_id", "source", "lang", topic.cast("int").alias("topic"), "tokens")
    # Words tell the language first of all. What a document has more or less than the mean of its language tells the topic.
    usual = filled.groupBy("lang").agg(Summarizer.mean(array_to_vector(F.col("words").cast("array<double>"))).alias("mean"))
    usual = scratch.keep(usual.select("lang", vector_to_array("mean").alias("mean")), "usual")
    own = F.when(F.col("tokens") > 0, F.zip_with("words", "mean", lambda x, m: x - m)).otherwise(F.array_repeat(F.lit(0.0), WORD_BINS))
    profiles = profiles.join(usual, "lang", "left").withColumn("features", array_to_vector(own)).drop("words", "mean")
    # The first cluster centres depend on where rows lie, so these have a fixed order.
    ordered = profiles.where("tokens > 0").repartition(max(16, count // TOPIC_ROWS), "doc_id").sortWithinPartitions("doc_id", "tokens").select("features").persist()
    model = KMeans(k=TOPICS, seed=7, maxIter=10, predictionCol="topic").fit(ordered)
    ordered.unpersist()
    return model.transform(profiles).select("doc_id", "source", "lang", "topic", "tokens")


def target_shares(cells: DataFrame, side: str, temperature: float, given: Mapping[str | int, float] | None) -> DataFrame:
    """(side, target) for each value of one side: its share of all weight.

    Without ``given`` shares, they are the natural ones to the power of ``temperature``. Else values that are not given
    have what the given ones leave of 1, in natural proportion. All are scaled to a sum of 1.
    """
    natural = cells.groupBy(side).agg(F.sum("tokens").cast("double").alias("n"))
    if given is None:
        raised = natural.select(side, (F.col("n") ** temperature).alias("share"))
    else:
        listed = cells.sparkSession.createDataFrame([(v, float(share)) for v, share in given.items()], f"{side} {dict(cells.dtypes)[side]}, given double")
        natural = natural.join(listed, side, "left")
        others = natural.where("given is null").agg(F.sum("n")).first()[0] or 1.0
        raised = natural.select(side, F.coalesce("given", F.col("n") * max(0.0, 1 - sum(given.values())) / others).alias("share"))
    return raised.select(side, (F.col("share") / (raised.agg(F.sum("share")).first()[0] or 1.0)).alias("target"))


def rake(cells: DataFrame, temperature: float, shares: Mapping[str, Mapping[str | int, float]] | None = None) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with the ``rate``, the fitted weight of a token.

    ``shares`` may give target shares for any of the three sides; see :func:`target_shares`. Each round scales the weights
    to the targets of one side after the other, and is stored. Raking ends once all sums are within the tolerance of their
    targets. Where empty cells make the targets contradict each other, it ends with a compromise, when several rounds have
    brought the sums no closer.
    """
    scratch = Scratch(cells.sparkSession, "raking")
    cells = cells.where("tokens > 0")
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("rate", F.lit(0.0))
    targets = {side: scratch.keep(target_shares(cells, side, temperature, (shares or {}).get(side)), f"target-{side}") for side in SIDES}
    fitted = scratch.keep(cells.select(*SIDES, "tokens", F.lit(1 / total).alias("rate")), "round-0")
    errors: list[float] = []
    while True:
        fitted = fitted.withColumn("off", F.lit(0.0))
        for side in SIDES:
            weight = F.col("tokens") * F.col("rate")
            scale = fitted.groupBy(side).agg(F.sum(weight).alias("sum")).join(targets[side], side) \
                          .select(side, F.coalesce(F.try_divide("target", "sum"), F.lit(0.0)).alias("by"))
            fitted = fitted.join(scale, side).select(*SIDES, "tokens", (F.col("rate") * F.col("by")).alias("rate"),
                                                     (F.col("off") + weight * F.abs(F.col("by") - 1)).alias("off"))
        fitted = scratch.keep(fitted, f"round-{len(errors) + 1}")
        scratch.drop(f"round-{len(errors)}")
        errors.append(fitted.agg(F.sum("off")).first()[0])
        if errors[-1] <= TOLERANCE or len(errors) > PATIENCE and errors[-1 - PATIENCE] - errors[-1] <= TOLERANCE / 10:
            return fitted.drop("off")


def calibrate(rates: DataFrame, kept_tokens: float) -> DataFrame:
    """``rates`` with the probability of drawing a document of each cell.

    Probabilities follow the rates; where that asks for more than a cell has, the cell is taken whole and the others make
    up for it, so that the expected tokens are ``kept_tokens`` of all. The scale comes from a histogram of the rates.
    """
    bins = rates.where("rate > 0").groupBy(F.floor(F.log2("rate") * 256).alias("bin")) \
                .agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("rate")).alias("weight")).orderBy(F.desc("bin")).toPandas()
    tokens, weight = bins.tokens.to_numpy(float), bins.weight.to_numpy(float)
    wanted = kept_tokens * float(rates.agg(F.sum("tokens")).first()[0] or 0)
    scale = 0.0
    for whole in range(len(bins)):  # the bins of the highest rates are taken whole
        scale = (wanted - tokens[:whole].sum()) / weight[whole:].sum()
        if scale * weight[whole] <= tokens[whole]:
            break
    else:
        scale = float("inf") if len(bins) else 0.0  # even all cells that have a weight aren't enough
    chance = F.when(F.col("rate") > 0, F.least(F.lit(1.0), F.col("rate") * scale)).otherwise(0.0)
    return rates.withColumn("probability", chance)


def mix_documents(documents: DataFrame, temperature: float = TEMPERATURE, kept_tokens: float = KEPT_TOKENS,
                  shares: Mapping[str, Mapping[str | int, float]] | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, probability, sampled) for every row of ``documents``.

    The mix has the target ``shares`` where these are given, such as ``{"lang": {"en": 0.5, "de": 0.3}}``, and else the natural
    shares to the power of ``temperature``. ``kept_tokens`` is the sample's share of all tokens.
    Null sources and languages count as an empty name.
    Documents without words have no weight and aren't sampled. The draw depends on doc_id alone, so a repeated run takes
    the same documents.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    placed = scratch.keep(with_topics(documents, scratch), "placed")
    cells = placed.groupBy(*SIDES).agg(F.sum("tokens").alias("tokens"))
    rates = scratch.keep(rake(cells, temperature, shares), "rates")
    drawn = calibrate(rates, kept_tokens).select(*SIDES, "probability")
    probability = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return placed.join(drawn, list(SIDES), "left").withColumn("probability", probability) \
                 .select("doc_id", *SIDES, "tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw for every document of the ``documents`` table."""
    return mix_documents(read_table(spark, folder, "documents"))
