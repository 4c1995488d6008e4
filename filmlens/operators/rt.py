"""Rotten Tomatoes dumps: horror movies with typed fields, and their critic reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions.dates import RELEASE_DATE_FORMATS, release_year, review_timestamp
from filmlens.functions.genres import holds_genre, map_genre_labels
from filmlens.functions.numbers import money, plain_double
from filmlens.functions.scores import normalize_score
from filmlens.operators.conform import conform_schema
from filmlens.operators.dedupe import first_by_line

MOVIE_COLUMNS = ("rt_id", "title", "release_date", "release_date_year", "runtime", "rating",
                 "rating_contents", "original_language", "genre_ids", "audience_score", "tomatometer",
                 "director", "writer", "distributor", "revenue", "sound_mix")

REVIEW_COLUMNS = ("rt_id", "review_id", "creation_date", "critic_name", "is_top_critic", "original_score",
                  "normalized_score", "review_state", "publication_name", "review_text",
                  "score_sentiment", "review_url")

RAW_MOVIE_SCHEMA = {
    "line_no": "bigint", "id": "string", "title": "string", "audienceScore": "string",
    "tomatoMeter": "string", "rating": "string", "ratingContents": "string",
    "releaseDateTheaters": "string", "runtimeMinutes": "string", "genre": "string",
    "originalLanguage": "string", "director": "string", "writer": "string", "boxOffice": "string",
    "distributor": "string", "soundMix": "string",
}

RAW_REVIEW_SCHEMA = {
    "id": "string", "reviewId": "bigint", "creationDate": "string", "criticName": "string",
    "isTopCritic": "string", "originalScore": "string", "reviewState": "string",
    "publicationName": "string", "reviewText": "string", "scoreSentiment": "string", "reviewUrl": "string",
}
# The dump spells the outlet column 'publicatioName'.
REVIEW_RENAMES = {"publicatioName": "publicationName"}


def conform_movies(movies: DataFrame) -> DataFrame:
    out = conform_schema(movies, RAW_MOVIE_SCHEMA, required=("id", "title", "genre"), source="RT movies")
    if "line_no" not in movies.columns:
        out = out.withColumn("line_no", F.monotonically_increasing_id())
    return out


def split_movies(movies: DataFrame, genre_id: int = 27) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped) by whether the mapped genre list holds ``genre_id``; adds genre_ids."""
    m = conform_movies(movies).withColumn("genre_ids", map_genre_labels(F.col("genre")))
    flag = holds_genre(F.col("genre_ids"), genre_id)
    return m.where(flag), m.where(~flag)


def typed_movies(kept: DataFrame, formats=RELEASE_DATE_FORMATS) -> DataFrame:
    """Kept movies in the clean layout, plus line_no for deduplication."""
    return kept.select(
        "line_no", F.col("id").alias("rt_id"), "title",
        F.col("releaseDateTheaters").alias("release_date"),
        release_year(F.col("releaseDateTheaters"), formats).alias("release_date_year"),
        plain_double(F.col("runtimeMinutes")).alias("runtime"), "rating",
        F.col("ratingContents").alias("rating_contents"),
        F.col("originalLanguage").alias("original_language"), "genre_ids",
        plain_double(F.col("audienceScore")).alias("audience_score"),
        plain_double(F.col("tomatoMeter")).alias("tomatometer"),
        "director", "writer", "distributor", money(F.col("boxOffice")).alias("revenue"),
        F.col("soundMix").alias("sound_mix"))


def dedupe_title_year(typed: DataFrame) -> DataFrame:
    """One movie per (title, release_date_year), lowest line_no first; NULL titles are equal."""
    return first_by_line(typed, ["title", "release_date_year"], "line_no")


def allowlist(kept: DataFrame) -> DataFrame:
    """Distinct slugs of kept movies, taken before deduplication."""
    return kept.select(F.col("id").alias("rt_id")).distinct()


def clean_reviews(reviews: DataFrame, allowed: DataFrame) -> DataFrame:
    """Reviews of allowlisted movies, typed: flag, timestamp and one 0-100 score.

    The semi join shuffles reviews by movie; AQE turns it into a broadcast when
    the allowlist is small and splits the partition of a hot movie otherwise.
    """
    r = conform_schema(reviews, RAW_REVIEW_SCHEMA, renames=REVIEW_RENAMES,
                       required=("id", "reviewId"), source="RT reviews")
    kept = r.join(allowed, r["id"] == allowed["rt_id"], "left_semi")
    return type_reviews(kept)


def type_reviews(r: DataFrame) -> DataFrame:
    top = F.when(F.col("isTopCritic") == "True", True).when(F.col("isTopCritic") == "False", False)
    return r.select(
        F.col("id").alias("rt_id"), F.col("reviewId").alias("review_id"),
        review_timestamp(F.col("creationDate")).alias("creation_date"),
        F.col("criticName").alias("critic_name"), top.alias("is_top_critic"),
        F.col("originalScore").alias("original_score"),
        normalize_score(F.col("originalScore")).alias("normalized_score"),
        F.col("reviewState").alias("review_state"), F.col("publicationName").alias("publication_name"),
        F.col("reviewText").alias("review_text"), F.col("scoreSentiment").alias("score_sentiment"),
        F.col("reviewUrl").alias("review_url"))
