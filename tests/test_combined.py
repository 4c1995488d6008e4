"""The combined view: the IMDb link runs once, and jobs without IMDb columns do without it."""

from __future__ import annotations

import pandas as pd

from filmlens.plans import catalog, reception, sources


def test_combined_view_starts_from_the_stored_link(spark, sf0001):
    full, part = sources.combined(spark, sf0001), sources.films_with_rt(spark, sf0001)
    assert any("imdb_link" in f for f in full.inputFiles())
    assert not any("imdb_basics" in f or "imdb_ratings.parquet" in f for f in full.inputFiles())
    assert not any("imdb" in f for f in part.inputFiles())
    shared = [c for c in full.columns if not c.startswith("imdb_")]
    a, b = (df.select(shared).toPandas().sort_values("id").reset_index(drop=True) for df in (full, part))
    assert len(a)
    pd.testing.assert_frame_equal(a, b)


def test_release_year_mismatches_match_pandas(spark, sf0001):
    films = catalog.clean_films(spark, sf0001).select("id", "title", "release_date").toPandas()
    films["release_year"] = pd.to_numeric(films.release_date.astype("string").str[:4], errors="coerce").fillna(0).astype(int)
    films = films[films.release_year > 0]
    movies = sources.rt_movies_ingest(spark, sf0001).select("rt_id", "title", "release_date_year").toPandas()
    movies = movies[movies.release_date_year > 0].dropna(subset=["title"])
    pairs = films.merge(movies, on="title")
    joined = set(pairs[pairs.release_year == pairs.release_date_year].id)
    wanted = {(r.id, r.rt_id, r.release_date_year - r.release_year) for r in pairs.itertuples() if r.id not in joined}
    found = [(r.id, r.rt_id, r.year_gap) for r in reception.release_year_mismatches(spark, sf0001).collect()]
    assert found and len(found) == len(wanted) and set(found) == wanted
