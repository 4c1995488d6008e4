"""Learned jobs meet their held-out quality bars; regression matches a direct least-squares fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from filmlens.operators import finance as fa
from filmlens.plans import catalog, models
from filmlens.sources.tables import read_table


def test_sentiment_accuracy(spark, sf001):
    raw = read_table(spark, sf001, "rt_reviews")
    scored = models.review_sentiment_model(spark, sf001)
    assert scored.count() == raw.count()
    held = scored.join(raw.select("id", F.col("reviewId").alias("review_id"), "scoreSentiment", "reviewText"),
                       ["id", "review_id"]).where(
        (F.col("review_id") % 5 == 0) & F.col("scoreSentiment").isin("POSITIVE", "NEGATIVE")
        & F.col("reviewText").isNotNull()).distinct()
    acc = held.agg(F.avg((F.col("predicted") == F.col("scoreSentiment")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_imputation_beats_mean(spark, sf001):
    out = models.review_score_imputation(spark, sf001)
    known = out.where(F.col("normalized_score").isNotNull())
    mean = known.where(F.col("review_id") % 5 != 0).agg(F.avg("normalized_score")).first()[0]
    ho = known.where(F.col("review_id") % 5 == 0)
    mae, base = ho.agg(F.avg(F.abs(F.col("imputed_score") - F.col("normalized_score"))),
                       F.avg(F.abs(F.lit(mean) - F.col("normalized_score")))).first()
    assert mae <= 0.85 * base
    assert out.where(F.col("imputed_score").isNull() | (F.col("imputed_score") < 0)
                     | (F.col("imputed_score") > 100)).count() == 0


def test_regression_matches_numpy(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in models.roi_drivers_regression(spark, sf001).collect()}
    f = fa.with_month(catalog.catalog(spark, sf001).financials).select("budget_tier", "month", "revenue", "budget").toPandas()
    terms = [t for t in got if t != "intercept"]
    x = np.column_stack([np.ones(len(f))] + [
        (f["budget_tier"] == t[5:]).astype(float) if t.startswith("tier_") else (f["month"] == int(t[6:])).astype(float)
        for t in terms])
    y = np.log10(f["revenue"] / f["budget"])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert abs(got["intercept"] - beta[0]) < 1e-6
    for t, b in zip(terms, beta[1:]):
        assert abs(got[t] - b) < 1e-6
