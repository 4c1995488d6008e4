"""Reception jobs recomputed in pandas from their inputs (combined view, genre bridge, clean reviews)."""

from __future__ import annotations

import math

import pytest

from filmlens.plans import catalog, reception, sources


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    combined = sources.combined_view(spark, sf001).toPandas()
    genres = catalog.film_genre_bridge(spark, sf001).toPandas()
    reviews = sources.rt_reviews_clean(spark, sf001).toPandas()
    return combined, genres, reviews


def close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def cohort(combined):
    c = combined
    return c[c.tomatometer.notna() & c.audience_score.notna() & (c.imdb_vote_count.fillna(0) > 25)]


def test_divergence_by_genre(spark, sf001, inputs):
    combined, genres, _ = inputs
    fg = genres[["film_id", "genre_name"]].drop_duplicates().rename(columns={"film_id": "id"})
    j = cohort(combined).merge(fg, on="id")
    got = {r["genre_name"]: r for r in reception.divergence_by_genre(spark, sf001).collect()}
    assert set(got) == set(j.genre_name)
    for g, grp in j.groupby("genre_name"):
        r = got[g]
        assert r["films"] == len(grp)
        assert close(r["mean_delta"], grp.critic_audience_delta.mean())
        assert close(r["mean_tomatometer"], grp.tomatometer.mean())


def test_top_critic_effect(spark, sf001, inputs):
    combined, genres, reviews = inputs
    links = combined[combined.rt_id.notna()][["rt_id", "id"]].merge(
        genres.rename(columns={"film_id": "id"}), on="id")
    r = reviews[reviews.normalized_score.notna() & reviews.is_top_critic.notna()].merge(links, on="rt_id")
    got = {x["genre_name"]: x for x in reception.top_critic_effect(spark, sf001).collect()}
    assert set(got) == set(r.genre_name)
    for g, grp in r.groupby("genre_name"):
        top = grp[grp.is_top_critic.astype(bool)]
        other = grp[~grp.is_top_critic.astype(bool)]
        x = got[g]
        assert x["top_reviews"] == len(top) and x["other_reviews"] == len(other)
        assert close(x["top_mean"], top.normalized_score.mean() if len(top) else None)
        assert close(x["other_mean"], other.normalized_score.mean() if len(other) else None)


def test_tomatometer_recompute(spark, sf001, inputs):
    _, _, reviews = inputs
    movies = sources.rt_tables(spark, sf001).movies.toPandas()
    stored = movies.sort_values("line_no").groupby("rt_id").tomatometer.first()
    judged = reviews[reviews.review_state.isin(["fresh", "rotten"])]
    judged = judged[judged.rt_id.isin(stored.index)]
    got = {x["rt_id"]: x for x in reception.tomatometer_recompute(spark, sf001).collect()}
    assert set(got) == set(judged.rt_id)
    for rid, grp in judged.groupby("rt_id"):
        x = got[rid]
        assert x["reviews"] == len(grp)
        assert close(x["fresh_pct"], 100.0 * (grp.review_state == "fresh").sum() / len(grp))


def test_cross_source_coverage(spark, sf001, inputs):
    combined, _, _ = inputs
    c = combined.assign(decade=combined.release_year - combined.release_year % 10)
    got = {x["decade"]: x for x in reception.cross_source_coverage(spark, sf001).collect()}
    assert set(got) == set(c.decade)
    rec_ids = set(cohort(combined).id)
    for d, grp in c.groupby("decade"):
        x = got[d]
        assert x["films"] == len(grp) and x["with_imdb"] == grp.imdb_id.notna().sum()
        assert x["with_rt"] == grp.rt_id.notna().sum() and x["reception"] == grp.id.isin(rec_ids).sum()


def test_film_scorecard(spark, sf001, inputs):
    combined, _, reviews = inputs
    got = {x["id"]: x for x in reception.film_scorecard(spark, sf001).collect()}
    linked = combined[combined.rt_id.notna()]
    assert set(got) == set(linked.id)
    for _, f in linked.iterrows():
        rv = reviews[reviews.rt_id == f.rt_id]
        x = got[f.id]
        assert x["reviews"] == len(rv) and x["scored_reviews"] == rv.normalized_score.notna().sum()
