"""Loads that stop half-way, and edge values of the column rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlens.functions.finance import roi
from filmlens.operators import catalog, imdb, linking
from filmlens.operators.models import ols
from filmlens.plans import crawl
from filmlens.sources.delimited import read_delimited
from filmlens.sources.tables import read_table


class Stopped(Exception):
    pass


def test_refresh_follows_a_changed_catalogue(spark, sf0001, tmp_path):
    raw, columns = read_table(spark, sf0001, "catalog_raw"), ["id", "budget", "roi", "budget_tier"]
    appended = raw.where("id % 3 = 0")
    for base in (raw.where("id % 3 = 1"), raw.where("id % 3 > 0"), raw.where("id % 3 > 0").withColumn("budget", F.col("budget") * 3)):
        found = crawl.refresh_catalog_tables(spark, str(tmp_path), base, appended).select(columns)
        wanted = catalog.financial_subset(catalog.clean_films(base.union(appended))).select(columns)
        assert found.count() > 0 and found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_roi_just_below_a_tie(spark):
    rows = spark.createDataFrame([(10_000_001, 10_000_501), (2_000_003, 2_666_704), (200, 201), (200, 199), (0, 5)], "b long, r long")
    assert [r[0] for r in rows.select(roi(F.col("b"), F.col("r"))).collect()] == [0.0, 33.33, 0.5, -0.5, None]


def test_oversized_year_counts_as_missing(spark):
    row = spark.createDataFrame([("tt1", "t", "99999999999", "90", [27])], "tconst string, primaryTitle string, startYear string, runtimeMinutes string, genre_ids array<int>")
    assert imdb.typed_titles(row).first().release_date_year == 0


def test_review_without_leftover_ratings(spark):
    titles = spark.createDataFrame([("tt1", "t", 2000, [27], None)], "imdb_id string, title string, release_date_year int, genre_ids array<int>, runtime double")
    ratings = spark.createDataFrame([], "line_no long, tconst string, vote_average double, vote_count long, rating_title string")
    assert [tuple(r) for r in imdb.merge_with_fuzzy_fallback(titles, ratings, True).review.collect()] == [("tt1", "t", "", 0.0)]


def test_regression_without_terms_is_the_mean(spark):
    assert ols(spark.createDataFrame([(1.0,), (4.0,)], "y double"), [], "y") == [2.5]


def test_delimited_files_below_a_folder_with_spaces(spark, tmp_path):
    folder = tmp_path / "two words %41"
    folder.mkdir()
    (folder / "a.csv").write_text("x,y\n1,é\n", encoding="utf-8")
    assert [tuple(r) for r in read_delimited(spark, [str(folder / "a.csv")], {"x": "int", "y": "string"}).collect()] == [(1, "é")]


def test_slug_links(spark):
    films = spark.createDataFrame([(1, "The Pale-Lantern", 2019), (2, "Exact", 2000), (3, "Night 1999", 1999)], "id long, title string, release_year int")
    movies = spark.createDataFrame([("m_the_pale_lantern_x7", None, 2019), ("pale-lantern_ab_2019", "pale", 2019), ("m_exact", "Exact", 2000),
                                    ("m_night_1999", "night", 1999), ("m", None, 2019), ("m_pale_lantern", None, 2018)], "rt_id string, title string, release_date_year int")
    found = {(r.rt_id, r.id) for r in linking.slug_title_links(films, movies).collect()}
    assert found == {("m_the_pale_lantern_x7", 1), ("pale-lantern_ab_2019", 1), ("m_night_1999", 3)}
