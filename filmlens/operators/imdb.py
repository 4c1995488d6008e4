"""IMDb dumps to rated horror titles: genre filter, exact join, fuzzy fallback, reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions.genres import holds_genre, map_genre_labels
from filmlens.functions.numbers import int_or_zero, plain_double
from filmlens.functions.text import token_sorted
from filmlens.operators.best_match import best_scores
from filmlens.operators.conform import require_columns
from filmlens.operators.dedupe import unmatched_keys, union_matches
from filmlens.session import shared_dir

BASICS_REQUIRED = ("tconst", "primaryTitle", "startYear", "genres")
RATINGS_REQUIRED = ("tconst", "averageRating", "numVotes")
FUZZY_THRESHOLD = 80

RATED_COLUMNS = ("imdb_id", "title", "release_date_year", "vote_average", "vote_count")
TITLE_TABLE_COLUMNS = {
    "imdb_id": "string", "title": "string", "release_date_year": "int",
    "genre_ids": "array<struct<id:int,name:string>>", "runtime": "double",
    "overview": "string", "original_language": "string", "popularity": "double",
    "production_companies": "string", "production_countries": "string",
    "spoken_languages": "string", "status": "string", "budget": "bigint", "revenue": "bigint",
}


def split_by_genre(basics: DataFrame, genre_id: int = 27) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): titles whose mapped genres hold ``genre_id``, and the rest.

    Adds ``genre_ids`` (the mapped ``{id, name}`` list) to both.
    """
    require_columns(basics, BASICS_REQUIRED, "IMDb title basics")
    t = basics.withColumn("genre_ids", map_genre_labels(F.col("genres")))
    flag = holds_genre(F.col("genre_ids"), genre_id)
    return t.where(flag), t.where(~flag)


def typed_titles(kept: DataFrame) -> DataFrame:
    runtime = plain_double(F.col("runtimeMinutes")) if "runtimeMinutes" in kept.columns else F.lit(None).cast("double")
    return kept.select(
        F.col("tconst").alias("imdb_id"), F.col("primaryTitle").alias("title"),
        F.coalesce(int_or_zero(F.col("startYear")).try_cast("int"), F.lit(0)).alias("release_date_year"),
        "genre_ids", runtime.alias("runtime"))


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """tconst, vote_average, vote_count, rating_title and the file order ``line_no``."""
    require_columns(ratings, RATINGS_REQUIRED, "IMDb ratings")
    order = F.col("line_no") if "line_no" in ratings.columns else F.monotonically_increasing_id()
    title = F.col("title") if "title" in ratings.columns else F.lit(None).cast("string")
    return ratings.select(
        order.cast("bigint").alias("line_no"), "tconst",
        plain_double(F.col("averageRating")).alias("vote_average"),
        int_or_zero(F.col("numVotes")).alias("vote_count"),
        title.alias("rating_title"))


@dataclass
class ImdbMerge:
    exact: DataFrame        # titles joined to ratings on tconst (with genre_ids, runtime)
    fuzzy: DataFrame        # accepted fuzzy matches, same columns
    rated: DataFrame        # exact + fuzzy
    unmatched: DataFrame    # kept titles with no rating after both passes
    review: DataFrame       # leftover titles whose best score is below the threshold
    left_over: DataFrame    # kept titles without an exact match
    right_over: DataFrame   # rating rows without an exact match


def merge_with_fuzzy_fallback(titles: DataFrame, ratings: DataFrame, has_rating_titles: bool,
                              threshold: int = FUZZY_THRESHOLD, with_review: bool = True) -> ImdbMerge:
    """Exact join on tconst, then fuzzy title matching between the leftovers of both sides.

    A leftover title (non-empty primaryTitle) takes the best-scoring leftover
    rating row when the score reaches ``threshold``; ties go to the lowest
    line_no. Titles whose best score is lower go to review with that best
    rating title ('' when every score is 0 or no rating is left). The fuzzy
    pass is skipped when ratings carry no titles.
    """
    r = ratings
    exact = titles.join(r, titles["imdb_id"] == r["tconst"]).drop("tconst", "rating_title", "line_no")
    shared_dir(titles.sparkSession)
    # Both leftovers are used many times below; stored, they cost one scan of either table.
    left_over, right_over = (side.checkpoint() for side in unmatched_keys(titles, r, "imdb_id", "tconst"))

    empty_review = titles.sparkSession.createDataFrame(
        [], "imdb_id string, title string, best_match string, score double")
    if not has_rating_titles:
        fuzzy = exact.limit(0)
        review = empty_review
    else:
        lt = left_over.where(F.col("title").isNotNull() & (F.col("title") != "")) \
                      .withColumn("s", token_sorted(F.col("title"))).withColumn("blk", F.lit(0))
        rt = right_over.withColumn("s", token_sorted(F.col("rating_title"))).withColumn("blk", F.lit(0))
        # Titles, unmatched ones and the review all need the matches; stored, they are searched once.
        best = best_scores(lt, rt, 0 if with_review else threshold).checkpoint()
        # Among rating rows of the tied best strings, the lowest line_no wins.
        best_rows = best.join(rt.withColumnRenamed("s", "rs").drop("blk"), "rs") \
            .groupBy("ls").agg(F.max("score").alias("score"),
                               F.min_by(F.struct("vote_average", "vote_count", "rating_title"),
                                        F.col("line_no")).alias("m"))
        matched = lt.join(best_rows, lt["s"] == best_rows["ls"], "left")
        fuzzy = matched.where(F.col("score") >= threshold).select(
            "imdb_id", "title", "release_date_year", "genre_ids", "runtime",
            F.col("m.vote_average").alias("vote_average"), F.col("m.vote_count").alias("vote_count"))
        if with_review:
            review = matched.where(F.col("score").isNull() | (F.col("score") < threshold)).select(
                "imdb_id", "title",
                F.coalesce(F.col("m.rating_title"), F.lit("")).alias("best_match"),
                F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))
        else:
            review = empty_review
    rated = union_matches(exact, fuzzy)
    unmatched = left_over.join(fuzzy.select("imdb_id"), "imdb_id", "left_anti")
    return ImdbMerge(exact, fuzzy, rated, unmatched, review, left_over, right_over)


def title_table(rated: DataFrame) -> DataFrame:
    """The clean title table: rated titles with genre list and runtime, catalogue-only columns NULL."""
    return rated.select(*[F.col(c).cast(t) if c in rated.columns else F.lit(None).cast(t).alias(c)
                          for c, t in TITLE_TABLE_COLUMNS.items()])
