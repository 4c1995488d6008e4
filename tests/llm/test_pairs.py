"""Joins and searches against brute force on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlens.llm.components import component_labels
from filmlens.llm.neighbour_graph import SHARD_ROWS, entry_points, greedy_search, nearest_neighbours, neighbour_lists
from filmlens.llm.ngram_join import ngram_components, possible
from filmlens.llm.top_k import finite_vectors, top_products

DOCS = "doc_id long, text string, family string"  # the extra column clashes with a name used inside


def _set(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def _components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: _set(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and label[i] < label[j] and 100 * len(a & b) >= 80 * len(a | b):
                    label[j], changed = label[i], True
    return label


def test_ngram_join_finds_every_link(spark):
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "two words", 4: "TWO  words", 5: "É two words"}
    for size in (6, 9, 14, 40, 130, 900):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 20)):
                copy[rng.randrange(size)] = f"x{rng.randrange(1000)}"
            texts[len(texts)] = " ".join(copy + ["end"] * rng.randrange(2))
    found = ngram_components(spark.createDataFrame([(i, t, "f") for i, t in texts.items()], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(texts)
    assert all(r.n_shingles == len(_set(texts[r.doc_id])) for r in found)


def test_ngram_join_links_four_shingles_with_five(spark):
    words = "one two three four five six seven eight"
    texts = {1: words, 2: f"{words} nine", 3: "a b c d e f g h", 4: "z a b c d e f g h", 5: "p q r s t u v", 6: "p q r s t u v w"}
    found = ngram_components(spark.createDataFrame([(i, t, "f") for i, t in texts.items()], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}


def test_ngram_join_of_nothing(spark):
    assert ngram_components(spark.createDataFrame([], DOCS)).count() == 0
    assert ngram_components(spark.createDataFrame([(None, "a b c d e f", "")], DOCS)).count() == 0


def test_bitmaps_keep_all_that_can_link():
    near = [bytes([255] * 8), bytes([255] * 7 + [254]), bytes([0] * 8)]
    assert possible(np.array([60, 60, 60]), near).tolist() == [True, True, False]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    labels = component_labels(links.union(spark.createDataFrame([(1001, 1000)], "a long, b long")))
    assert {(r.component, r.n) for r in labels.groupBy("component").agg(F.count("*").alias("n")).collect()} == {(0, 301), (1000, 2)}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=8).tolist()) for k in range(300)]
    rows += [(300 + k, rows[20][1]) for k in range(30)]  # copies tie
    rows += [(400, None), (401, []), (402, [0.0] * 8), (403, [float("nan")] * 8), (404, [1.0, None] + [0.0] * 6)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _ranked(rows: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    return sorted((i for i in rows if i != query), key=lambda i: (-float(rows[i] @ rows[query]), i))[:k]


def test_top_products_are_exact(spark, vectors):
    rows = finite_vectors(vectors).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 4)).alias("weights"))
    held = {r.vec_id: np.array(r.weights) for r in rows.collect()}
    assert 402 in held and not {400, 401, 403, 404} & set(held)
    found = top_products(rows.where("vec_id % 20 = 0"), rows, 5).orderBy("query_id", "rank").collect()
    wanted = [i for q in sorted(held) if q % 20 == 0 for i in _ranked(held, q, 5)]
    assert [r.vec_id for r in found] == wanted
    assert top_products(rows, rows.limit(0), 5).count() == 0


def test_neighbours_reach_the_nearest(spark, vectors):
    held = {r.vec_id: np.array(r.embedding) for r in finite_vectors(vectors).collect() if any(r.embedding)}
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()
    queries = [q for q in held if q % 20 == 0]
    assert len(found) == 20 * len(queries)
    by_query = {q: [r.vec_id for r in found if r.query_id == q] for q in queries}
    hits = sum(len(set(by_query[q]) & set(_ranked(held, q, 20))) for q in queries)
    assert hits >= 0.9 * len(found)
    assert by_query[20] == _ranked(held, 20, 20)
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0), 20).count() == 0


def test_neighbours_in_tight_clusters(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(100, 64))
    rows = centres[np.arange(4000) % 100] + 0.5 * rng.normal(size=(4000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    held = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(held, held.where("vec_id % 21 = 0"), 20).collect()
    queries = range(0, 4000, 21)
    scores = rows @ rows[queries].T
    scores[queries, range(len(queries))] = -1
    wanted = {(q, int(i)) for q, column in zip(queries, np.argsort(-scores, axis=0)[:20].T) for i in column}
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(wanted)


def test_a_whole_shard_is_searched_at_once():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(SHARD_ROWS, 64)).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    queries = rng.normal(size=(100, 64)).astype(np.float32)
    near = neighbour_lists(rows)
    found, scores = greedy_search(rows, near, entry_points(near), queries, 20)
    wanted = np.argsort(-(queries @ rows.T), axis=1)[:, :20]
    assert SHARD_ROWS >= 10_000  # each query visits every shard, so small ones make large tables slow
    assert sum(len(set(a) & set(b)) for a, b in zip(found, wanted)) >= 0.9 * wanted.size
    assert np.allclose(scores, np.take_along_axis(queries @ rows.T, found, 1), atol=1e-5)
