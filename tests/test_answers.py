"""Links, verdicts and histories against values worked out by hand or in pandas. Small rows are made up for the test."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from filmlens.operators import finance, linking, reception
from filmlens.plans import reception as jobs
from filmlens.plans import sources
from filmlens.sources.tables import read_table
from tests.conftest import same_rows


def test_best_rt_link_of_each_film(spark):
    films = spark.createDataFrame([(1, "a", 2000, "m1", 10.0, None), (2, "b", 2000, None, None, None), (3, "c", 0, None, None, None), (4, "d", 1, None, None, None)],
                                  "id long, title string, release_year int, rt_id string, tomatometer double, audience_score double")
    slug = spark.createDataFrame([(1, "m9"), (2, "m3"), (2, "m1")], "id long, rt_id string")
    fuzzy = spark.createDataFrame([(2, "m0"), (3, "m3")], "id long, rt_id string")
    scores = spark.createDataFrame([("m1", 77.0, 7.0), ("m3", 3.0, 4.0)], "rt_id string, tomatometer double, audience_score double")
    found = linking.best_rt_links(films, slug, fuzzy, scores).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, "a", 2000, "exact", "m1", 10.0, None, 2), (2, "b", 2000, "slug", "m1", 77.0, 7.0, 2),
                                         (3, "c", 0, "fuzzy", "m3", 3.0, 4.0, 1), (4, "d", 1, "none", None, None, None, None)]


def test_genre_lists_agree(spark):
    films = spark.createDataFrame([(1, "a", 2000), (2, "b", 2000), (3, "a", 0)], "id long, title string, release_year int")
    genres = spark.createDataFrame([(1, "Horror"), (1, "Drama"), (1, "Horror")], "film_id long, genre_name string")
    imdb = spark.createDataFrame([("a", 2000, "tt1", ["Horror", "War"]), ("b", 2000, "tt2", [])], "title string, release_year int, imdb_id string, genres array<string>")
    rt = spark.createDataFrame([("a", 2000, "m1", ["Drama", "Horror"])], "title string, release_year int, rt_id string, genres array<string>")
    found = linking.genre_agreement(films, genres, imdb, rt).orderBy("id").collect()
    assert [tuple(r) for r in found] == [
        (1, "a", "tt1", "m1", ["Drama", "Horror"], ["Horror", "War"], ["Drama", "Horror"], True, True, 1 / 3, 1.0, 1 / 3),
        (2, "b", "tt2", None, [], [], None, False, None, None, None, None)]


def test_assumptions_compare_two_means(spark):
    columns = "id long, roi double, revenue long, budget_tier string, release_date string"
    money = spark.createDataFrame([(1, 50.0, 10, "micro", "2000-10-01"), (2, 20000.0, 30, "low", "2000-03-01"), (3, 70.0, 40, "wide", "2000-02-01"), (4, 90.0, 40, "mid", "")], columns)
    view = spark.createDataFrame([(1, "A24 ", 60.0, 80.0, 30, -20.0, "en"), (2, "big", 50.0, None, 99, None, "fr"), (3, "BIG", 90.0, 50.0, 26, 40.0, "de"), (4, None, None, None, None, None, "en")],
                                 "id long, distributor string, tomatometer double, audience_score double, imdb_vote_count long, critic_audience_delta double, original_language string")
    tiers = spark.createDataFrame([("Big", "major")], "distributor string, tier string")
    critics = spark.createDataFrame([(60.0, 3, None, 0)], "top_mean double, top_reviews long, other_mean double, other_reviews long")
    found = {r.assumption: tuple(r)[1:] for r in reception.assumption_verdicts(money, view, tiers, critics)
             .select("assumption", "claimed", "claimed_n", "other", "other_n", "holds").collect()}
    assert found == {
        "cheap_roi": (50.0, 1, 80.0, 2, False), "independent_roi": (50.0, 1, 70.0, 1, False), "studio_revenue": (35.0, 2, 10.0, 1, True),
        "audience_revenue": (10.0, 1, 40.0, 1, False), "october_revenue": (10.0, 1, 40.0, 1, False), "foreign_critics": (40.0, 1, -20.0, 1, True),
        "top_critics": (None, 0, 60.0, 3, None)}


def test_consensus_history_equals_pandas(spark, sf001):
    reviews = sources.rt_reviews_clean(spark, sf001)
    rows = reviews.select("rt_id", F.year("creation_date").alias("year"), "review_state").toPandas()
    rows = rows[rows.year.notna() & rows.review_state.isin(["fresh", "rotten"])]
    rows["fresh"] = (rows.review_state == "fresh").astype(int)
    years = rows.groupby(["rt_id", "year"]).fresh.agg(["size", "sum"]).reset_index()
    so_far = years.groupby("rt_id")[["size", "sum"]].cumsum()
    wanted = pd.DataFrame({"rt_id": years.rt_id, "year": years.year.astype(int), "n": years["size"], "pct": 100 * years["sum"] / years["size"],
                           "all": so_far["size"], "all_pct": 100 * so_far["sum"] / so_far["size"]})
    same_rows([tuple(r) for r in reception.consensus_history(reviews).collect()], list(wanted.itertuples(index=False, name=None)))


def test_makers_count_each_film_once(spark):
    money = spark.createDataFrame([(1, "a", "2001-01-01", " X|Y |X|", 10, 30, 200.0), (2, "b", "", "Y", 5, 0, -100.0), (3, "c", "1999-01-01", None, 1, 1000, 99900.0)],
                                  "id long, title string, release_date string, production_companies string, budget long, revenue long, roi double")
    movies = spark.createDataFrame([("a", 2001, "D, E"), ("b", 0, "E"), ("c", 1999, "E,,E")], "title string, release_date_year int, director string")
    assert sorted(map(tuple, finance.maker_track_records(money, movies).collect())) == [
        ("company", "X", 1, 0, 10, 30, 200.0, 200.0, 2001, 2001), ("company", "Y", 2, 1, 15, 30, 50.0, 50.0, 2001, 2001),
        ("director", "D", 1, 0, 10, 30, 200.0, 200.0, 2001, 2001), ("director", "E", 2, 0, 11, 1030, 50050.0, 200.0, 1999, 2001)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retention_equals_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    basics, ratings, movies, reviews = (read_table(spark, folder, t).toPandas() for t in ("imdb_basics", "imdb_ratings", "rt_movies", "rt_reviews"))

    def horror(labels: pd.Series) -> pd.Series:
        return labels.map(lambda t: t is not None and "horror" in [x.strip().strip('"').lower() for x in t.split(",")])

    titles, kept = basics[horror(basics.genres)], movies[horror(movies.genre)]
    exact, ids = titles.tconst.isin(ratings.tconst), set(kept.id)
    found = {r.stage: (r.total, r.kept) for r in jobs.retention_metrics(spark, folder).collect()}
    fuzzy = found.pop("imdb_fuzzy")
    clean = sources.rt_movies_clean(spark, folder).count()
    assert fuzzy[0] == (~exact).sum() and 0 <= fuzzy[1] <= fuzzy[0]
    assert found == {"imdb_genre": (len(basics), len(titles)), "imdb_exact": (len(titles), exact.sum()), "rt_genre": (len(movies), len(kept)), "rt_dedupe": (len(kept), clean),
                     "rt_allowlist": (len(ids), len(ids & set(reviews.id))), "reviews": (len(reviews), reviews.id.isin(ids).sum())}
