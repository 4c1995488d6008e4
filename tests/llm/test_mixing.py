"""Raking to targets, and mixes of many languages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlens.llm.mixing import mix_documents, rake


def test_raking_reaches_targets_of_sources_in_one_language(spark):
    rows = [(f"s{k}", lang, 0, n) for k in range(10) for lang, n in (("en", 9980), ("fr", 20))]
    rows += [("large", "en", 0, 200), ("large", "fr", 0, 99_800)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    sums = rake(cells, 0.5).groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("share")).collect()
    assert {r.lang: r.share for r in sums} == pytest.approx({"en": 0.5, "fr": 0.5}, abs=0.002)


def test_every_language_has_its_own_weight(spark):
    docs = spark.range(520).select(F.col("id").alias("doc_id"), F.lit("some words of text").alias("text"), F.lit("s").alias("source"),
                                   F.concat(F.lit("l"), F.col("id") % 260).alias("lang"))
    assert mix_documents(docs).select("lang").distinct().count() == 260


def _plain_rake(table: np.ndarray, targets: list[np.ndarray], rounds: int) -> np.ndarray:
    weights = table / table.sum()
    for _ in range(rounds):
        for axis, target in enumerate(targets):
            others = tuple(k for k in range(3) if k != axis)
            sums = weights.sum(others)
            weights = weights * np.expand_dims(np.divide(target, sums, out=np.zeros(len(sums)), where=sums > 0), others)
    return weights


def test_given_shares_are_met(spark):
    table = np.random.default_rng(6).integers(1, 5000, (4, 3, 5))
    rows = [(f"s{a}", f"l{b}", c, int(table[a, b, c])) for a, b, c in np.ndindex(table.shape)]
    shares = {"lang": {"l0": 0.7, "l1": 0.1}, "source": {"s1": 0.4, "s2": 0.0, "gone": 0.1}}
    found = rake(spark.createDataFrame(rows, "source string, lang string, topic int, tokens long"), 0.5, shares).collect()
    natural = table.sum((1, 2)) * [1, 0, 0, 1]
    source = natural / natural.sum() * 0.5 + [0, 0.4, 0, 0]
    topic = np.sqrt(table.sum((0, 1)))
    wanted = _plain_rake(table, [source / source.sum(), np.array([0.7, 0.1, 0.2]), topic / topic.sum()], 50)
    for r in found:
        assert r.rate * r.tokens == pytest.approx(wanted[int(r.source[1]), int(r.lang[1]), r.topic], abs=0.002)


def test_topics_cross_languages(spark, sf001):
    found = mix_documents(spark.read.parquet(f"{sf001}/documents.parquet")).where("tokens > 20").groupBy("lang", "topic").count().toPandas()
    largest = found.groupby("lang")["count"].max() / found.groupby("lang")["count"].sum()
    assert largest.max() < 0.9 and found.groupby("topic").lang.nunique().mean() > 2
