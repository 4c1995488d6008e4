"""Source ingest jobs: IMDb and RT cleaning, the combined view and routed reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmlens.operators import finance, imdb, linking, quality, rt
from filmlens.plans.catalog import catalog
from filmlens.plans.common import job_store, run_home
from filmlens.sources.sinks import replace_table
from filmlens.sources.store import Change
from filmlens.sources.tables import read_table


@dataclass
class ImdbTables:
    kept: DataFrame
    dropped: DataFrame
    merge: imdb.ImdbMerge


def imdb_tables(spark: SparkSession, folder: str, with_review: bool = False) -> ImdbTables:
    basics = read_table(spark, folder, "imdb_basics")
    ratings = read_table(spark, folder, "imdb_ratings")
    kept, dropped = imdb.split_by_genre(basics)
    titles = imdb.typed_titles(kept)
    typed = imdb.typed_ratings(ratings)
    merge = imdb.merge_with_fuzzy_fallback(titles, typed, "title" in ratings.columns, with_review=with_review)
    return ImdbTables(kept, dropped, merge)


def imdb_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rated horror titles with genre list and runtime: exact tconst matches plus accepted fuzzy title matches.

    The link is run once and stored, so plans built on it read a small table.
    """
    return replace_table(imdb_tables(spark, folder).merge.rated, f"{run_home(spark, folder, 'imdb_link')}/rated")


def imdb_rated(spark: SparkSession, folder: str) -> DataFrame:
    return imdb_rated_titles(spark, folder).select(*imdb.RATED_COLUMNS)


def write_imdb_tables(run: Change, rated: DataFrame) -> DataFrame:
    """Store the clean title and rating tables of rated titles; returns the ratings."""
    rated = run.replace("rated", rated)
    run.replace("imdb_titles", imdb.title_table(rated))
    return run.replace("imdb_ratings", rated.select(*imdb.RATED_COLUMNS))


def imdb_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the IMDb dumps; store titles, ratings and the three reports; return the ratings table."""
    t = imdb_tables(spark, folder, with_review=True)
    with job_store(spark, folder, "imdb").change() as run:
        run.replace("genre_rejects", quality.genre_reject_report(t.dropped, "tconst", "primaryTitle"))
        run.replace("unmatched", quality.unmatched_report(t.merge.unmatched))
        run.replace("fuzzy_review", t.merge.review)
        return write_imdb_tables(run, t.merge.rated)


def imdb_titles_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean IMDb title table: rated horror titles with genre list and runtime."""
    with job_store(spark, folder, "imdb_titles").change() as run:
        return run.replace("imdb_titles", imdb.title_table(imdb_tables(spark, folder).merge.rated))


@dataclass
class RtTables:
    kept: DataFrame
    dropped: DataFrame
    typed: DataFrame      # kept movies, typed, before deduplication
    movies: DataFrame     # one movie per (title, year)
    allowlist: DataFrame


def rt_tables(spark: SparkSession, folder: str) -> RtTables:
    kept, dropped = rt.split_movies(read_table(spark, folder, "rt_movies"))
    typed = rt.typed_movies(kept)
    return RtTables(kept, dropped, typed, rt.dedupe_title_year(typed), rt.allowlist(kept))


def rt_movies_clean(spark: SparkSession, folder: str) -> DataFrame:
    return rt_tables(spark, folder).movies.select(*rt.MOVIE_COLUMNS)


def rt_reviews_clean(spark: SparkSession, folder: str) -> DataFrame:
    return rt.clean_reviews(read_table(spark, folder, "rt_reviews"), rt_tables(spark, folder).allowlist)


def rt_movies_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean RT movies; store the table, the allowlist and the genre-reject and missing-year reports."""
    t = rt_tables(spark, folder)
    with job_store(spark, folder, "rt_movies").change() as run:
        movies = run.replace("rt_movies", t.movies.select(*rt.MOVIE_COLUMNS))
        run.replace("allowlist", t.allowlist)
        run.replace("genre_rejects", quality.genre_reject_report(t.dropped, "id", "title"))
        run.replace("missing_year", quality.missing_year_report(movies))
    return movies


def rt_reviews_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the reviews of allowlisted horror movies and store them."""
    with job_store(spark, folder, "rt_reviews").change() as run:
        return run.replace("rt_reviews", rt_reviews_clean(spark, folder))


def combined(spark: SparkSession, folder: str) -> DataFrame:
    """Combined view: clean films with their IMDb and RT matches."""
    return linking.combined_view(catalog(spark, folder).films, imdb_rated(spark, folder),
                                 rt_movies_clean(spark, folder))


def films_with_rt(spark: SparkSession, folder: str) -> DataFrame:
    """The combined view for jobs that don't look at IMDb: its IMDb columns are NULL and the IMDb link isn't run."""
    no_ratings = spark.createDataFrame([], "imdb_id string, title string, release_date_year int, vote_average double, vote_count long")
    return linking.combined_view(catalog(spark, folder).films, no_ratings, rt_movies_clean(spark, folder))


def combined_view(spark: SparkSession, folder: str) -> DataFrame:
    return combined(spark, folder).select(*linking.COMBINED_COLUMNS)


def analysis_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return linking.analysis_cohort(combined(spark, folder))


def reviews_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    return linking.reviews_with_genres(rt_reviews_clean(spark, folder), films_with_rt(spark, folder),
                                       catalog(spark, folder).genres)


def maker_track_records(spark: SparkSession, folder: str) -> DataFrame:
    """Track record of each production company and director."""
    return finance.maker_track_records(catalog(spark, folder).financials, rt_movies_clean(spark, folder))
