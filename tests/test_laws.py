"""Invariants the jobs must keep, on the small tables and the odd-rows copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlens.plans import catalog, crawl, reception, sources


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_subsets_and_tier_counts(spark, folder):
    t = catalog.catalog(spark, folder)
    assert t.financials.join(t.films, "id", "left_anti").count() == 0
    assert t.films.join(t.raw, "id", "left_anti").count() == 0
    assert t.films.count() == t.films.select("id").distinct().count()
    tiers = catalog.roi_by_budget_tier(spark, folder).agg(F.sum("films")).first()[0]
    assert tiers == t.financials.count()


def test_funnel_adds_up(spark, folder):
    rows = catalog.filter_funnel(spark, folder).orderBy("step_no").collect()
    assert sum(r["removed"] for r in rows) == rows[0]["kept"] - rows[-1]["kept"]


def test_combined_keeps_one_row_per_film(spark, folder):
    c = sources.combined_view(spark, folder)
    assert c.count() == c.select("id").distinct().count() == catalog.catalog(spark, folder).films.count()


def test_genre_split_is_complete(spark, folder):
    it = sources.imdb_tables(spark, folder)
    from filmlens.sources.tables import read_table
    assert it.kept.count() + it.dropped.count() == read_table(spark, folder, "imdb_basics").count()


def test_unicorns_never_exceed_winners(spark, folder):
    assert reception.rating_agreement(spark, folder) is not None
    rows = catalog.roi_risk_profile(spark, folder).collect()
    assert all(r["unicorns"] <= r["winners"] for r in rows)


def test_ingest_rerun_adds_nothing(spark, folder):
    first = crawl.ingest_catalog(spark, folder).count()
    second = crawl.ingest_catalog(spark, folder).count()
    assert first == second
    refreshed = crawl.catalog_incremental_refresh(spark, folder)
    again = crawl.catalog_incremental_refresh(spark, folder)
    assert refreshed.count() == again.count()
    # The merge equals a rebuild over the catalogue with the appended rows.
    from filmlens.operators import catalog as cat
    loaded = crawl.ingest_catalog(spark, folder)
    rebuilt = cat.financial_subset(cat.clean_films(loaded)).select(*cat.FINANCE_COLUMNS)
    assert rebuilt.exceptAll(refreshed).count() == 0 and refreshed.exceptAll(rebuilt).count() == 0


def test_outlet_profiles_match_pandas(spark, folder):
    out = {r["publication_name"]: r for r in reception.review_outlet_profiles(spark, folder).collect()}
    pdf = sources.rt_reviews_clean(spark, folder).toPandas()
    scored = pdf[pdf["normalized_score"].notna()]
    movie_mean = scored.groupby("rt_id")["normalized_score"].mean()
    for name, g in pdf[pdf["publication_name"].notna()].groupby("publication_name"):
        r = out[name]
        assert r["reviews"] == len(g) and r["movies"] == g["rt_id"].nunique()
        s = g[g["normalized_score"].notna()]
        assert r["scored_reviews"] == len(s)
        if len(s):
            off = (s["normalized_score"] - s["rt_id"].map(movie_mean)).mean()
            assert abs(r["mean_offset"] - off) < 1e-9 and abs(r["mean_score"] - s["normalized_score"].mean()) < 1e-9
        assert abs(r["fresh_share"] - (g["review_state"] == "fresh").mean()) < 1e-12
    assert len(out) == pdf["publication_name"].dropna().nunique()
