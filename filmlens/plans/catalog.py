"""Catalogue jobs: clean films, financials, genre bridge and the finance analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.operators import catalog as cat
from filmlens.operators import finance as fa
from filmlens.plans.common import job_store
from filmlens.sources.store import Change
from filmlens.sources.tables import read_table


@dataclass
class CatalogTables:
    raw: DataFrame
    films: DataFrame
    financials: DataFrame
    genres: DataFrame


def catalog(spark: SparkSession, folder: str, min_votes: int = cat.MIN_VOTES) -> CatalogTables:
    """Lazy films, financials and film_genres derived from ``catalog_raw``."""
    raw = read_table(spark, folder, "catalog_raw")
    films = cat.clean_films(raw, min_votes)
    return CatalogTables(raw, films, cat.financial_subset(films), cat.film_genres(films))


def write_catalog_tables(run: Change, raw: DataFrame) -> CatalogTables:
    """Store films, financials and film_genres, built from a raw catalogue; the returned frames read the stored tables."""
    films = run.replace("films", cat.clean_films(raw))
    return CatalogTables(raw, films, run.replace("financials", cat.financial_subset(films)), run.replace("film_genres", cat.film_genres(films)))


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Financial subset with ROI, decade and tier; films, genre bridge and filter funnel are stored beside it."""
    with job_store(spark, folder, "catalog").change() as run:
        tables = write_catalog_tables(run, read_table(spark, folder, "catalog_raw"))
        run.replace("filter_funnel", cat.filter_funnel(tables.raw))
    return tables.financials.select(*cat.FINANCE_COLUMNS)


def clean_films(spark: SparkSession, folder: str) -> DataFrame:
    """Clean film table: released, dated, titled, at least ten votes, one row per id."""
    with job_store(spark, folder, "clean_films").change() as run:
        return run.replace("films", catalog(spark, folder).films).select(*cat.FILM_COLUMNS)


def film_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean film and genre of its id list, TV Movie left out."""
    with job_store(spark, folder, "film_genre_bridge").change() as run:
        return run.replace("film_genres", catalog(spark, folder).genres)


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return cat.filter_funnel(read_table(spark, folder, "catalog_raw"))


def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cat.collection_summary(read_table(spark, folder, "catalog_raw"))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cat.profile_columns(read_table(spark, folder, "catalog_raw"))


def budget_without_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cat.budget_without_revenue(catalog(spark, folder).films)


def genre_tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = catalog(spark, folder)
    return cat.genre_tag_summary(t.films, t.genres)


def roi_by_budget_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: films and mean ROI per budget tier, raw and without unicorns."""
    return fa.roi_by_budget_tier(catalog(spark, folder).financials)


def roi_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return fa.roi_by_decade(catalog(spark, folder).financials)


def roi_by_tier_decade(spark: SparkSession, folder: str) -> DataFrame:
    return fa.roi_by_tier_decade(catalog(spark, folder).financials)


def roi_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fa.roi_risk_profile(catalog(spark, folder).financials)


def winners_vs_losers(spark: SparkSession, folder: str) -> DataFrame:
    return fa.winners_vs_losers(catalog(spark, folder).financials)


def release_month_performance(spark: SparkSession, folder: str) -> DataFrame:
    return fa.release_month_performance(catalog(spark, folder).financials)


def unicorn_films(spark: SparkSession, folder: str) -> DataFrame:
    t = catalog(spark, folder)
    return fa.unicorn_films(t.financials, t.genres)


def top_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return fa.top_by_revenue(catalog(spark, folder).financials)


def top_by_roi(spark: SparkSession, folder: str) -> DataFrame:
    return fa.top_by_roi(catalog(spark, folder).financials)


def top_roi_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return fa.top_roi_per_month(catalog(spark, folder).financials)


def roi_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return fa.roi_by_language(catalog(spark, folder).financials)


def roi_by_tier_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = catalog(spark, folder)
    return fa.roi_by_tier_genre(t.financials, t.genres)


def vote_threshold_sensitivity(spark: SparkSession, folder: str,
                               floors: tuple[int, ...] = (10, 25, 50, 100)) -> DataFrame:
    """Tier ranking of the unicorn-free mean ROI for several vote floors.

    The catalogue is deduplicated once; each floor is a filter on that one
    frame and all floors are aggregated in a single grouped pass.
    """
    raw = read_table(spark, folder, "catalog_raw")
    base = cat.dedupe_catalog(raw)
    for name, pred in cat.film_filters(0):
        if name != "vote_count":
            base = base.where(pred)
    fin = cat.financial_subset(base)
    floors_arr = F.array(*[F.lit(f) for f in floors])
    by_floor = fin.withColumn("floor", F.explode(F.filter(floors_arr, lambda f: F.col("vote_count") >= f)))
    return fa.tier_ranking(by_floor)


def approx_roi_median_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return fa.approx_roi_quantiles(catalog(spark, folder).financials)


def cogenre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return fa.cogenre_distribution(catalog(spark, folder).genres)


def cogenre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return fa.cogenre_pairs(catalog(spark, folder).genres)


def release_month_share(spark: SparkSession, folder: str) -> DataFrame:
    return fa.release_month_share(catalog(spark, folder).films)


def subgenre_cycles(spark: SparkSession, folder: str) -> DataFrame:
    t = catalog(spark, folder)
    return fa.subgenre_cycles(t.films, t.genres, read_table(spark, folder, "cultural_timeline"))


def finance_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for any choice of decade, budget tier, release month and genre."""
    t = catalog(spark, folder)
    return fa.finance_cube(t.financials, t.genres)
