"""Learned jobs on review text and the ROI regression, with Spark ML.

Models train and score on executors (Spark ML pipelines); only fitted
coefficients, a bounded summary, ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_FEATURES = 1 << 14


def text_features() -> list:
    """Word and word-pair TF-IDF features of ``text``."""
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=TEXT_FEATURES),
        HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf1", outputCol="idf1", minDocFreq=2),
        IDF(inputCol="tf2", outputCol="idf2", minDocFreq=2),
        VectorAssembler(inputCols=["idf1", "idf2"], outputCol="features"),
    ]


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over the session's shuffle partitions, so that iterative training
    uses every core however few files the rows come from."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def is_held_out(review_id) -> F.Column:
    """Every fifth review id is held out from training, for an honest accuracy check."""
    return review_id % 5 == 0


def fit_text_classifier(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` (0 or 1) on ``text``."""
    return Pipeline(stages=text_features() + [LogisticRegression(maxIter=30, regParam=0.01, elasticNetParam=0.0)]).fit(spread(train))


def fit_sentiment(reviews: DataFrame) -> PipelineModel:
    """Logistic regression on review text, trained on labelled, non-held-out reviews."""
    labelled = reviews.where(F.col("scoreSentiment").isin("POSITIVE", "NEGATIVE") & F.col("reviewText").isNotNull()
                             & ~is_held_out(F.col("reviewId")))
    return fit_text_classifier(labelled.select(F.col("reviewText").alias("text"), (F.col("scoreSentiment") == "POSITIVE").cast("double").alias("label")))


def score_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """p_positive and the predicted label for every review row (NULL without text)."""
    has = spread(reviews.where(F.col("reviewText").isNotNull())).select(
        "id", F.col("reviewId").alias("review_id"), F.col("reviewText").alias("text"))
    scored = model.transform(has).select("id", "review_id", vector_to_array("probability")[1].alias("p_positive"))
    none = reviews.where(F.col("reviewText").isNull()).select(
        "id", F.col("reviewId").alias("review_id"), F.lit(None).cast("double").alias("p_positive"))
    out = scored.unionByName(none)
    return out.withColumn("predicted", F.when(F.col("p_positive") >= 0.5, "POSITIVE")
                          .when(F.col("p_positive").isNotNull(), "NEGATIVE"))


@dataclass
class ScoreModel:
    """Text classifier of positive reviews and the median score per decile of its probability."""
    pipeline: PipelineModel
    medians: list[float]


DECILES = 10


def _decile(p: F.Column) -> F.Column:
    return F.least(F.floor(p * DECILES), F.lit(DECILES - 1)).cast("int")


def fit_score_model(known: DataFrame) -> ScoreModel:
    """Text model of the normalised score, aimed at absolute error, from ``known`` rows (text, score, positive).

    The text is reduced to one number, the probability that the review is ``positive`` (0, 1 or NULL), which notations of
    the score don't blur. The rows are grouped by decile of that probability, and each decile imputes its median score, the
    value that minimises absolute error within it. Only ten decile medians come to the driver.
    """
    middle = known.approxQuantile("score", [0.5], 0.001)
    if not middle:
        raise ValueError("no review with a text and a score to learn from")
    pipeline = fit_text_classifier(known.where("positive is not null").select("text", F.col("positive").cast("double").alias("label")))
    fitted = pipeline.transform(known).withColumn("d", _decile(vector_to_array("probability")[1]))
    med = fitted.groupBy("d").agg(F.percentile_approx("score", 0.5, 10000).alias("m")).collect()
    by_d = {int(r["d"]): float(r["m"]) for r in med}
    return ScoreModel(pipeline, [by_d.get(k, middle[0]) for k in range(DECILES)])


def impute_scores(model: ScoreModel, rows: DataFrame) -> DataFrame:
    """Add imputed_score (0-100) and filled_score to rows with ``text`` and normalized_score."""
    pred = model.pipeline.transform(rows)
    meds = F.array(*[F.lit(m) for m in model.medians])
    value = F.element_at(meds, _decile(vector_to_array("probability")[1]) + 1)
    out = pred.withColumn("imputed_score", F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0)))
    return out.withColumn("filled_score", F.coalesce(F.col("normalized_score"), F.col("imputed_score")))


def ols(df: DataFrame, terms: list[str], response: str) -> list[float]:
    """Ordinary least squares with an intercept: [intercept] + one coefficient per term.

    Spark's normal-equation solver aggregates X'X and X'y on executors; only
    the (terms + 1)-sized solution comes back. Without terms the intercept is
    the mean response.
    """
    if not terms:
        return [float(df.agg(F.avg(response)).first()[0])]
    feats = VectorAssembler(inputCols=terms, outputCol="x").transform(df)
    lr = LinearRegression(featuresCol="x", labelCol=response, regParam=0.0, fitIntercept=True,
                          standardization=False, solver="normal")
    m = lr.fit(feats)
    return [float(m.intercept)] + [float(c) for c in m.coefficients]
