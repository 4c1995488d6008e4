"""Every job with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from filmlens.plans import catalog, crawl, reception
from filmlens.plans.oracle import reference_sql
from tests.conftest import same_rows

JOBS = {
    "clean_films": catalog.clean_films, "catalog_tables": catalog.catalog_tables,
    "film_genre_bridge": catalog.film_genre_bridge, "filter_funnel": catalog.filter_funnel,
    "collection_summary": catalog.collection_summary, "budget_without_revenue": catalog.budget_without_revenue,
    "roi_by_budget_tier": catalog.roi_by_budget_tier, "roi_by_decade": catalog.roi_by_decade,
    "roi_by_tier_decade": catalog.roi_by_tier_decade, "roi_risk_profile": catalog.roi_risk_profile,
    "release_month_performance": catalog.release_month_performance, "top_by_revenue": catalog.top_by_revenue,
    "top_by_roi": catalog.top_by_roi, "top_roi_per_month": catalog.top_roi_per_month,
    "roi_by_language": catalog.roi_by_language, "roi_by_tier_genre": catalog.roi_by_tier_genre,
    "cogenre_distribution": catalog.cogenre_distribution, "cogenre_pairs": catalog.cogenre_pairs,
    "release_month_share": catalog.release_month_share, "winners_vs_losers": catalog.winners_vs_losers,
    "discovery_coverage": reception.discovery_coverage, "review_duplicate_audit": reception.review_duplicate_audit,
    "pending_detail_fetches": crawl.pending_detail_fetches,
    "profile_columns": catalog.profile_columns, "genre_tag_summary": catalog.genre_tag_summary,
    "subgenre_cycles": catalog.subgenre_cycles, "vote_threshold_sensitivity": catalog.vote_threshold_sensitivity,
    "unicorn_films": catalog.unicorn_films, "unmapped_genres": reception.unmapped_genres,
    "score_notation_audit": reception.score_notation_audit,
    "finance_cube": catalog.finance_cube, "copied_reviews": reception.copied_reviews,
}

TABLES = ("catalog_raw", "discovery_pages", "film_details", "rt_reviews", "cultural_timeline", "imdb_basics",
          "rt_movies")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    sql = reference_sql()[name]
    expected, cols = duck(folder, sql)
    df = JOBS[name](spark, folder)
    assert df.columns == cols
    same_rows([tuple(r) for r in df.collect()], expected)
