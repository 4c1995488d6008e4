"""Cross-source linking: the combined reception view and reviews routed to genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens.functions import finance as fin
from filmlens.functions.dates import month_of_text, year_of_text
from filmlens.functions.text import compact_key
from filmlens.operators.catalog import FILM_COLUMNS

COMBINED_COLUMNS = tuple(c if c != "vote_count" else "tmdb_vote_count" for c in FILM_COLUMNS) + (
    "imdb_id", "imdb_vote_average", "imdb_vote_count", "rt_id", "tomatometer", "audience_score",
    "distributor", "release_year", "release_month", "roi", "critic_audience_delta")

RECEPTION_MIN_IMDB_VOTES = 25


def best_imdb_per_title_year(rated: DataFrame) -> DataFrame:
    """One IMDb row per (title, year > 0): most votes first, then lowest imdb_id.

    Pre-aggregating before the film join keeps the join one-to-one and
    combines a repeated title map-side instead of fanning it out.
    """
    r = rated.where(F.col("release_date_year") > 0)
    return r.groupBy(F.col("title").alias("i_title"), F.col("release_date_year").alias("i_year")).agg(
        F.min_by(F.struct("imdb_id", "vote_average", "vote_count"),
                 F.struct(-F.col("vote_count"), F.col("imdb_id"))).alias("i"))


def combined_view(films: DataFrame, imdb_rated: DataFrame, rt_movies: DataFrame) -> DataFrame:
    """One row per clean film with its IMDb and RT match on exact title and year (> 0)."""
    f = films.withColumn("release_year", year_of_text(F.col("release_date"))) \
             .withColumn("release_month", F.coalesce(month_of_text(F.col("release_date")), F.lit(0)))
    imdb = best_imdb_per_title_year(imdb_rated)
    rt = rt_movies.where(F.col("release_date_year") > 0).select(
        F.col("title").alias("r_title"), F.col("release_date_year").alias("r_year"),
        F.struct("rt_id", "tomatometer", "audience_score", "distributor").alias("r"))
    j = f.join(imdb, (f["title"] == imdb["i_title"]) & (f["release_year"] == imdb["i_year"]), "left") \
         .join(rt, (f["title"] == rt["r_title"]) & (f["release_year"] == rt["r_year"]), "left")
    cols = [F.col(c).alias("tmdb_vote_count") if c == "vote_count" else F.col(c) for c in FILM_COLUMNS]
    return j.select(
        *cols,
        F.col("i.imdb_id").alias("imdb_id"), F.col("i.vote_average").alias("imdb_vote_average"),
        F.col("i.vote_count").alias("imdb_vote_count"),
        F.col("r.rt_id").alias("rt_id"), F.col("r.tomatometer").alias("tomatometer"),
        F.col("r.audience_score").alias("audience_score"), F.col("r.distributor").alias("distributor"),
        F.col("release_year").cast("int"), F.col("release_month").cast("int"),
        fin.roi(F.col("budget"), F.col("revenue")).alias("roi"),
        (F.col("r.tomatometer") - F.col("r.audience_score")).alias("critic_audience_delta"))


def in_reception() -> Column:
    """Reception cohort rule: both RT scores present and more than 25 IMDb votes (NULL votes fail)."""
    return (F.col("tomatometer").isNotNull() & F.col("audience_score").isNotNull()
            & F.coalesce(F.col("imdb_vote_count") > RECEPTION_MIN_IMDB_VOTES, F.lit(False)))


def analysis_cohort(combined: DataFrame) -> DataFrame:
    """Which films enter reception analyses (both RT scores, > 25 IMDb votes) and trend analyses."""
    return combined.select("id", in_reception().alias("in_reception"),
                           (F.col("release_year") > 0).alias("in_trend"))


def reception_cohort(combined: DataFrame) -> DataFrame:
    return combined.where(in_reception())


def film_genre_links(combined: DataFrame, genres: DataFrame) -> DataFrame:
    """(rt_id, film_id, genre_id, genre_name) for films with an RT match."""
    linked = combined.where(F.col("rt_id").isNotNull()).select("rt_id", F.col("id").alias("film_id"))
    return linked.join(genres, "film_id").select("rt_id", "film_id", "genre_id", "genre_name")


def reviews_with_genres(reviews: DataFrame, combined: DataFrame, genres: DataFrame) -> DataFrame:
    """Each clean review once per linked film and genre row; unlinked reviews drop out."""
    links = film_genre_links(combined, genres)
    return reviews.join(links, "rt_id").select(*reviews.columns, "film_id", "genre_id", "genre_name")


def slug_keys(slug: Column) -> Column:
    """Matching keys of the titles that an RT slug may stand for.

    A slug is 'm_' and the title's words, perhaps followed by a scrape code, or
    by a code and the year; all three readings give a key.
    """
    words = F.filter(F.split(slug, "[-_]"), lambda w: w != "")
    words = F.when(F.get(words, F.lit(0)) == "m", F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))).otherwise(words)
    count = F.size(words)
    shorter = [F.slice(words, 1, F.greatest(count - k, F.lit(0))) for k in (1, 2)]
    ends_in_year = F.get(words, count - 1).rlike("^[0-9]{4}$")
    titles = F.array(words, shorter[0], F.when(ends_in_year, shorter[1]).otherwise(words))
    return F.array_distinct(F.filter(F.transform(titles, lambda t: compact_key(F.array_join(t, " "))), lambda k: k != ""))


def slug_title_links(films: DataFrame, movies: DataFrame) -> DataFrame:
    """RT movies that miss the exact title join, linked to films of their year by the title in their slug.

    ``films``: id, title, release_year; ``movies``: rt_id, title, release_date_year, one row per rt_id. A movie may
    match several films.
    """
    exact = (movies["title"] == films["title"]) & (movies["release_date_year"] == films["release_year"])
    missed = movies.where(F.col("release_date_year") > 0).join(films, exact, "left_anti")
    keyed = missed.select("rt_id", F.col("title").alias("rt_title"), F.col("release_date_year").alias("release_year"),
                          F.explode(slug_keys(F.col("rt_id"))).alias("key"))
    return keyed.join(films.withColumn("key", compact_key(F.col("title"))), ["key", "release_year"]) \
                .select("rt_id", "id", "rt_title", "title", F.col("release_year").cast("int").alias("release_year")).distinct()


def best_rt_links(films: DataFrame, slug: DataFrame, fuzzy: DataFrame, scores: DataFrame) -> DataFrame:
    """The best RT movie of each film: its exact match, else one by slug, else one by fuzzy title.

    ``films``: id, title, release_year and the exact match's rt_id and scores; ``slug`` and ``fuzzy``: id, rt_id;
    ``scores``: one row per rt_id. ``linked_films`` counts the films that share a movie, which points to wrong links.
    """
    lowest = [links.groupBy("id").agg(F.min("rt_id").alias(name)) for links, name in ((slug, "by_slug"), (fuzzy, "by_title"))]
    found = films.withColumnsRenamed({"tomatometer": "t", "audience_score": "a"}).join(lowest[0], "id", "left").join(lowest[1], "id", "left")
    exact = F.col("rt_id").isNotNull()
    method = F.when(exact, "exact").when(F.col("by_slug").isNotNull(), "slug").when(F.col("by_title").isNotNull(), "fuzzy").otherwise("none")
    found = found.select("id", "title", "release_year", method.alias("method"), F.coalesce("rt_id", "by_slug", "by_title").alias("rt_id"), "t", "a")
    shared = found.where("rt_id is not null").groupBy("rt_id").agg(F.count(F.lit(1)).alias("linked_films"))
    exact = F.col("method") == "exact"
    return found.join(scores, "rt_id", "left").join(shared, "rt_id", "left").select(
        "id", "title", "release_year", "method", "rt_id", F.when(exact, F.col("t")).otherwise(F.col("tomatometer")).alias("tomatometer"),
        F.when(exact, F.col("a")).otherwise(F.col("audience_score")).alias("audience_score"), "linked_films")


def genre_agreement(films: DataFrame, film_genres: DataFrame, imdb: DataFrame, rt: DataFrame) -> DataFrame:
    """How the genre lists of a film's sources agree, for films that IMDb or RT has under the same title and year.

    ``films``: id, title, release_year; ``imdb`` and ``rt``: title, release_year, their id and ``genres``, an array of
    distinct names, one row per title and year.
    """
    names = film_genres.groupBy(F.col("film_id").alias("id")).agg(F.sort_array(F.collect_set("genre_name")).alias("catalog_genres"))
    keys = ["title", "release_year"]
    j = films.where("release_year > 0").join(imdb.withColumnRenamed("genres", "imdb_genres"), keys, "left").join(rt.withColumnRenamed("genres", "rt_genres"), keys, "left") \
             .where("imdb_id is not null or rt_id is not null").join(names, "id", "left") \
             .withColumn("catalog_genres", F.coalesce("catalog_genres", F.array().cast("array<string>")))

    def alike(a: str, b: str) -> Column:
        return F.try_divide(F.size(F.array_intersect(a, b)).cast("double"), F.size(F.array_union(a, b)))

    return j.select("id", "title", "imdb_id", "rt_id", "catalog_genres", "imdb_genres", "rt_genres",
                    F.array_contains("imdb_genres", "Horror").alias("imdb_horror"), F.array_contains("rt_genres", "Horror").alias("rt_horror"),
                    *[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), alike(a, b)).alias(name) for name, a, b in (
                        ("catalog_imdb", "catalog_genres", "imdb_genres"), ("catalog_rt", "catalog_genres", "rt_genres"), ("imdb_rt", "imdb_genres", "rt_genres"))])
