"""The whole dataset: its data dictionary, a repeated build and one that stops half-way."""

from __future__ import annotations

import pytest

from filmlens.operators import linking
from filmlens.plans import dataset, sources
from filmlens.plans.catalog import catalog
from filmlens.plans.common import job_store


def test_dataset_builds_replace_each_other_as_a_whole(spark, sf0001, monkeypatch):
    first = sorted(map(tuple, dataset.dataset_build(spark, sf0001).collect()))
    assert sorted(map(tuple, dataset.dataset_build(spark, sf0001).collect())) == first
    store = job_store(spark, sf0001, "dataset")
    assert store.record()["number"] == 2 and all(len(t["parts"]) == 1 for t in store.record()["tables"].values())
    rows = {t: n for t, _, _, n, _ in first}
    assert set(rows) == set(dataset.TABLES) and rows["combined"] == rows["films"] > catalog(spark, sf0001).films.count()
    assert rows["rt_reviews"] == sources.rt_reviews_clean(spark, sf0001).count()
    kinds = {(t, c): (kind, nulls) for t, c, kind, _, nulls in first}
    assert kinds["imdb_titles", "genre_ids"] == ("array<struct<id:int,name:string>>", 0)
    assert kinds["imdb_titles", "overview"] == ("string", rows["imdb_titles"]) and kinds["rt_reviews", "creation_date"][0] == "timestamp_ntz"

    def stopping(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(linking, "combined_view", stopping)  # the last table
    with pytest.raises(RuntimeError, match="stopped"):
        dataset.dataset_build(spark, sf0001)
    assert store.record()["number"] == 2 and store.read("combined").count() == rows["combined"]


def test_dictionary_of_an_empty_table(spark):
    found = dataset.data_dictionary("t", spark.createDataFrame([], "a int, b array<string>")).collect()
    assert [tuple(r) for r in found] == [("t", "a", "int", 0, 0), ("t", "b", "array<string>", 0, 0)]
