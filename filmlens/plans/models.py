"""Learned jobs: review sentiment, score imputation, ROI drivers, genre-event correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.functions.finance import decade_of_year
from filmlens.functions.genres import GENRE_NAMES, HORROR, TV_MOVIE
from filmlens.functions.scores import normalize_score
from filmlens.operators import finance as fa
from filmlens.operators import models
from filmlens.operators.reception import pearson
from filmlens.plans.catalog import catalog
from filmlens.sources.tables import read_table


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a text-only sentiment classifier on labelled reviews and score every review row."""
    reviews = read_table(spark, folder, "rt_reviews")
    model = models.fit_sentiment(reviews)
    return models.score_sentiment(model, reviews)


def review_score_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict missing normalised scores from review text; keep known scores as they are."""
    reviews = read_table(spark, folder, "rt_reviews").where(F.col("reviewText").isNotNull())
    positive = F.when(F.col("scoreSentiment") == "POSITIVE", 1).when(F.col("scoreSentiment") == "NEGATIVE", 0)
    rows = reviews.select("id", F.col("reviewId").alias("review_id"), F.col("reviewText").alias("text"),
                          normalize_score(F.col("originalScore")).alias("normalized_score"), positive.alias("positive"))
    known = rows.where(F.col("normalized_score").isNotNull() & ~models.is_held_out(F.col("review_id"))) \
                .select("text", F.col("normalized_score").alias("score"), "positive")
    model = models.fit_score_model(known)
    return models.impute_scores(model, rows.drop("positive")).select("id", "review_id", "normalized_score",
                                                    "imputed_score", "filled_score")


TIER_TERMS = ("low", "mid", "wide")


def roi_drivers_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of log10(revenue / budget) on budget-tier and release-month indicators.

    Base levels are micro and January; levels without films are left out; the
    output is empty when a base level has no film.
    """
    f = fa.with_month(catalog(spark, folder).financials) \
        .withColumn("y", F.log10(F.col("revenue") / F.col("budget")))
    present = f.agg(F.collect_set("budget_tier").alias("tiers"), F.collect_set("month").alias("months"),
                    F.count(F.lit(1)).alias("n")).first()
    schema = "term string, coefficient double, films bigint"
    tiers, months, n = set(present["tiers"] or []), set(present["months"] or []), present["n"]
    if "micro" not in tiers or 1 not in months:
        return spark.createDataFrame([], schema)
    terms, exprs = [], []
    for t in TIER_TERMS:
        if t in tiers:
            terms.append(f"tier_{t}")
            exprs.append((F.col("budget_tier") == t).cast("double").alias(f"tier_{t}"))
    for m in range(2, 13):
        if m in months:
            terms.append(f"month_{m}")
            exprs.append((F.col("month") == m).cast("double").alias(f"month_{m}"))
    coefs = models.ols(f.select("y", *exprs), terms, "y")
    rows = [("intercept", coefs[0], n)] + [(t, c, n) for t, c in zip(terms, coefs[1:])]
    return spark.createDataFrame(rows, schema)


def subgenre_event_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per co-genre: how its share of each decade's films moves with that decade's timeline events.

    Over every decade holding clean films with a co-genre, a genre's share
    (0 where it has no film) is correlated with the number of events in the
    same decade and in the decade before (do events lead the cycle?).
    Columns: genre_name, decades, corr_same_decade, corr_previous_decade.
    """
    t = catalog(spark, folder)
    cycles = fa.subgenre_cycles(t.films, t.genres, read_table(spark, folder, "cultural_timeline"))
    events = read_table(spark, folder, "cultural_timeline").groupBy(
        decade_of_year(F.col("year")).alias("decade")).agg(F.count(F.lit(1)).alias("events"))
    names = [n for gid, n in GENRE_NAMES.items() if gid not in (HORROR, TV_MOVIE)]
    grid = cycles.select("decade").distinct().withColumn("genre_name", F.explode(F.array(*[F.lit(n) for n in names])))
    cells = grid.join(cycles.select("decade", "genre_name", "decade_share"), ["decade", "genre_name"], "left") \
                .withColumn("share", F.coalesce(F.col("decade_share"), F.lit(0.0)))
    ev_now = events.select("decade", F.col("events").alias("ev_now"))
    ev_prev = events.select((F.col("decade") + 10).alias("decade"), F.col("events").alias("ev_prev"))
    j = cells.join(ev_now, "decade", "left").join(ev_prev, "decade", "left") \
             .fillna({"ev_now": 0, "ev_prev": 0})
    return j.groupBy("genre_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("decades"),
        pearson(F.col("share"), F.col("ev_now").cast("double")).alias("corr_same_decade"),
        pearson(F.col("share"), F.col("ev_prev").cast("double")).alias("corr_previous_decade"))
