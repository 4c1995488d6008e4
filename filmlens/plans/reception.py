"""Reception, review and quality jobs over the linked sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.functions.dates import release_year
from filmlens.operators import imdb, linking, quality, reception, rt
from filmlens.plans.catalog import catalog
from filmlens.plans.common import run_home
from filmlens.plans.sources import (combined, films_with_rt, imdb_tables, rt_reviews_clean, rt_tables,
                                    reviews_with_genres)
from filmlens.sources.delimited import export_csv
from filmlens.sources.sinks import replace_table
from filmlens.sources.tables import read_table


def _cohort(spark, folder) -> DataFrame:
    return linking.reception_cohort(combined(spark, folder))


def divergence_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reception.divergence_by_genre(_cohort(spark, folder), catalog(spark, folder).genres)


def divergence_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = catalog(spark, folder)
    return reception.divergence_vs_revenue(_cohort(spark, folder), t.financials, t.genres)


def extreme_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return reception.extreme_divergence(_cohort(spark, folder), catalog(spark, folder).genres)


def top_critic_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reception.top_critic_effect(rt_reviews_clean(spark, folder), films_with_rt(spark, folder),
                                       catalog(spark, folder).genres)


def distributor_tier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reception.distributor_tier_performance(catalog(spark, folder).financials, films_with_rt(spark, folder),
                                                  read_table(spark, folder, "distributor_tiers"))


def assumption_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The core assumptions on finance, reception and geography with their verdicts."""
    critics = top_critic_effect(spark, folder).where("genre_name = 'Horror'")
    return reception.assumption_verdicts(catalog(spark, folder).financials, combined(spark, folder), read_table(spark, folder, "distributor_tiers"), critics) \
                    .select("assumption", "claimed", "claimed_n", "other", "other_n", "holds")


def critic_consensus_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the critics' verdict on each horror movie moved over the years."""
    return reception.consensus_history(rt_reviews_clean(spark, folder))


def copied_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts that were posted under several review ids."""
    return quality.copied_reviews(read_table(spark, folder, "rt_reviews"))


def geography_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return reception.geography_divergence(combined(spark, folder))


def divergence_roi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reception.divergence_roi_correlation(_cohort(spark, folder), catalog(spark, folder).financials)


def rating_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return reception.rating_agreement(combined(spark, folder))


def cross_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reception.cross_source_coverage(combined(spark, folder))


def film_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reception.film_scorecard(films_with_rt(spark, folder), catalog(spark, folder).financials,
                                    rt_reviews_clean(spark, folder))


def critic_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return reception.critic_profiles(rt_reviews_clean(spark, folder))


def review_outlet_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient and harsh outlets: per publication, volume, mean score, fresh share and mean offset."""
    return reception.outlet_profiles(rt_reviews_clean(spark, folder))


def tomatometer_recompute(spark: SparkSession, folder: str) -> DataFrame:
    return reception.tomatometer_recompute(rt_tables(spark, folder).movies, rt_reviews_clean(spark, folder))


def approx_review_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reception.approx_score_quantiles(reviews_with_genres(spark, folder))


def approx_distinct_critics(spark: SparkSession, folder: str) -> DataFrame:
    return reception.approx_distinct_critics(read_table(spark, folder, "rt_reviews"))


def release_year_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return reception.release_year_mismatches(films_with_rt(spark, folder), rt_tables(spark, folder).movies)


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    kept = rt_tables(spark, folder).kept
    return quality.duplicate_audit(kept.withColumn("release_date_year", release_year(F.col("releaseDateTheaters"))))


def review_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.review_duplicate_audit(read_table(spark, folder, "rt_reviews"))


def score_notation_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.score_notation_audit(read_table(spark, folder, "rt_reviews"))


def release_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.release_date_formats(read_table(spark, folder, "rt_movies"))


def discovery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.discovery_coverage(read_table(spark, folder, "discovery_pages"))


def unmapped_genres(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmapped_genres("imdb", read_table(spark, folder, "imdb_basics"), "genres").unionByName(
        quality.unmapped_genres("rt", read_table(spark, folder, "rt_movies"), "genre"))


def quality_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All ingest reports as one tagged table (lazy)."""
    it = imdb_tables(spark, folder, with_review=True)
    movies = rt_tables(spark, folder)
    return (quality.tagged("imdb_genre_rejects", quality.genre_reject_report(it.dropped, "tconst", "primaryTitle"))
            .unionByName(quality.tagged("rt_genre_rejects", quality.genre_reject_report(movies.dropped, "id", "title")))
            .unionByName(quality.tagged("imdb_unmatched", quality.unmatched_report(it.merge.unmatched)))
            .unionByName(quality.tagged("imdb_fuzzy_review", it.merge.review.withColumnRenamed("imdb_id", "source_id")))
            .unionByName(quality.tagged("rt_missing_year", quality.missing_year_report(movies.movies))))


def quality_reports_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each ingest report as header CSV files (a header even when empty); return the tagged table."""
    home = run_home(spark, folder, "quality_reports")
    reports = replace_table(quality_reports(spark, folder), f"{home}/all")
    for name in ("imdb_genre_rejects", "rt_genre_rejects", "imdb_unmatched", "imdb_fuzzy_review", "rt_missing_year"):
        export_csv(reports.where(F.col("report") == name).drop("report"), f"{home}/csv/{name}")
    return reports


def retention_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Totals kept and dropped at each IMDb and RT cleaning stage.

    The rows of each source are read once: what linking needs of the kept titles, ratings and movies is stored, and reviews
    are counted by movie. Totals come from the files' footers.
    """
    home = run_home(spark, folder, "retention")
    basics, movies = read_table(spark, folder, "imdb_basics"), read_table(spark, folder, "rt_movies")
    titles = replace_table(imdb.typed_titles(imdb.split_by_genre(basics)[0]), f"{home}/titles")
    ratings = read_table(spark, folder, "imdb_ratings")
    merge = imdb.merge_with_fuzzy_fallback(titles, replace_table(imdb.typed_ratings(ratings), f"{home}/ratings"), "title" in ratings.columns, with_review=False)
    left_over, linked = merge.left_over.count(), merge.fuzzy.select("imdb_id").distinct().count()

    kept = replace_table(rt.typed_movies(rt.split_movies(movies)[0]).select("rt_id", "title", "release_date_year"), f"{home}/movies")
    ids = kept.select("rt_id").distinct()
    by_movie = read_table(spark, folder, "rt_reviews").groupBy(F.col("id").alias("rt_id")).agg(F.count(F.lit(1)).alias("n"))
    reviews = by_movie.join(ids.withColumn("allowed", F.lit(True)), "rt_id", "left") \
                      .agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("allowed"), F.col("n"))), F.lit(0)), F.count("allowed")).first()

    n_titles, n_kept = titles.count(), kept.count()
    return quality.retention_table(spark.createDataFrame([
        ("imdb_genre", basics.count(), n_titles),
        ("imdb_exact", n_titles, n_titles - left_over),
        ("imdb_fuzzy", left_over, linked),
        ("rt_genre", movies.count(), n_kept),
        ("rt_dedupe", n_kept, kept.select("title", "release_date_year").distinct().count()),
        ("rt_allowlist", ids.count(), reviews[2]),
        ("reviews", reviews[0], reviews[1]),
    ], "stage string, total bigint, kept bigint"))
