"""Approximate jobs stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from filmlens.functions.dates import review_timestamp
from filmlens.plans import catalog, reception, sources
from filmlens.sources.tables import read_table


def rank_ok(values: list[float], v: float, q: float) -> bool:
    """Some 1-based rank r of v among sorted values has |r - q n| <= max(1, 0.01 n)."""
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return any(abs(r - q * n) <= max(1.0, 0.01 * n) for r in ranks)


def test_roi_quantiles(spark, sf001):
    fin = catalog.catalog(spark, sf001).financials.select("budget_tier", "roi").toPandas()
    for r in reception_rows(catalog.approx_roi_median_by_tier(spark, sf001)):
        vals = fin[fin.budget_tier == r["budget_tier"]].roi.tolist()
        assert r["films"] == len(vals)
        assert rank_ok(vals, r["median_roi"], 0.5) and rank_ok(vals, r["p90_roi"], 0.9)


def test_score_quartiles(spark, sf001):
    routed = sources.reviews_with_genres(spark, sf001).where(F.col("normalized_score").isNotNull()) \
        .select("genre_name", "normalized_score").toPandas()
    for r in reception_rows(reception.approx_review_score_quantiles(spark, sf001)):
        vals = routed[routed.genre_name == r["genre_name"]].normalized_score.tolist()
        assert r["scored"] == len(vals)
        for q, c in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert rank_ok(vals, r[c], q)


def test_distinct_critics(spark, sf001):
    raw = read_table(spark, sf001, "rt_reviews")
    exact = raw.select(F.year(review_timestamp(F.col("creationDate"))).alias("year"), "criticName", "id") \
        .where(F.col("year").isNotNull()).groupBy("year").agg(
            F.count(F.lit(1)).alias("reviews"), F.count_distinct("criticName").alias("critics"),
            F.count_distinct("id").alias("movies"))
    want = {r["year"]: r for r in exact.collect()}
    got = reception_rows(reception.approx_distinct_critics(spark, sf001))
    assert len(got) == len(want)
    for r in got:
        w = want[r["year"]]
        assert r["reviews"] == w["reviews"]
        for c in ("critics", "movies"):
            tol = 1 if w[c] < 50 else 0.02 * w[c]
            assert math.fabs(r[c] - w[c]) <= tol


def reception_rows(df):
    return df.collect()
