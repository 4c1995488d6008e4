"""The similarity join finds exactly the pairs an all-pairs comparison finds."""

from __future__ import annotations

import itertools
import random

import pytest

from filmlens.operators import best_match
from filmlens.operators.best_match import TitleIndex, best_scores, letter_counts
from filmlens.operators.similarity import lcs_length_py, similar_pairs


def brute_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choice("abcde ") for _ in range(rng.randint(0, 80)))
        b = "".join(rng.choice("abcdx ") for _ in range(rng.randint(0, 80)))
        assert lcs_length_py(a, b) == brute_lcs(a, b)


def score(a: str, b: str) -> float:
    sa, sb = " ".join(sorted(a.split())), " ".join(sorted(b.split()))
    return 0.0 if not sa and not sb else 200.0 * brute_lcs(sa, sb) / (len(sa) + len(sb))


def test_known_scores():
    assert score("Dead Evil", "Evil Dead") == 100.0
    assert score("abcde", "abcdx") == 80.0
    assert round(score("abc", "abd"), 1) == 66.7
    assert score("alien", "ALIEN") == 0.0
    assert score("Scream 2", "Scream 3") == 87.5


def random_titles(rng, n):
    words = ["night", "dead", "evil", "house", "the", "of", "Lake", "Moth", "2", "Dark", "é", "Hive", "a"]
    out = []
    for _ in range(n):
        t = " ".join(rng.choice(words) for _ in range(rng.randint(1, 4)))
        if rng.random() < 0.3 and t:
            i = rng.randrange(len(t))
            t = t[:i] + rng.choice("xyzq ") + t[i + 1:]
        out.append(t)
    return out


@pytest.mark.parametrize("threshold", [90, 80, 60, 0])
def test_similar_pairs_equals_brute_force(spark, threshold):
    rng = random.Random(threshold)
    left = list(set(" ".join(sorted(t.split())) for t in random_titles(rng, 60)) - {""})
    right = list(set(" ".join(sorted(t.split())) for t in random_titles(rng, 60)) - {""})
    ldf = spark.createDataFrame([(s, 0) for s in left], "s string, blk int")
    rdf = spark.createDataFrame([(s, 0) for s in right], "s string, blk int")
    got = {(r["ls"], r["rs"]): r["score"] for r in similar_pairs(ldf, rdf, threshold).collect()}
    want = {}
    for a, b in itertools.product(left, right):
        s = 200.0 * brute_lcs(a, b) / (len(a) + len(b))
        if (threshold > 0 and s >= threshold - 1e-9) or (threshold == 0 and s > 0):
            want[(a, b)] = s
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


@pytest.mark.parametrize("least", [0, 80])
def test_best_scores_equal_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(best_match, "LEFT_BLOCK", 30)
    monkeypatch.setattr(best_match, "RIGHT_BLOCK", 40)
    rng = random.Random(3)
    left, right = ([(" ".join(sorted(t.split())), k % 3) for k, t in enumerate(random_titles(rng, n))] for n in (200, 300))
    left += [("zzzz", 0), ("night", 7), ("", 1), (None, 1)]
    frames = [spark.createDataFrame(side, "s string, blk int") for side in (left, right)]
    found = {}
    for r in best_scores(*frames, least).collect():
        found.setdefault((r.ls, r.blk, r.score), set()).add(r.rs)
    wanted = {}
    for a, blk in left:
        scores = {b: 200.0 * brute_lcs(a, b) / (len(a) + len(b)) for b, other in right if a and b and other == blk}
        best = max(scores.values(), default=0)
        if best > 0 and best >= least:
            wanted[a, blk, best] = {b for b, s in scores.items() if s == best}
    assert found == wanted


def test_few_pairs_are_scored():
    rng = random.Random(9)
    words = ["".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randrange(3, 9))) for _ in range(300)]
    titles = [" ".join(sorted(rng.choices(words, k=3))) for _ in range(3000)]
    index, asked = TitleIndex(titles[200:]), titles[:200]
    for title, counts in zip(asked, letter_counts(asked)):
        index.best(title, counts, 80)
    assert index.scored < 0.01 * 200 * 2800


def test_titles_of_any_length_are_matched_together():
    rng = random.Random(4)
    titles = ["".join(rng.choices("abcdé 𝄞", k=rng.choice((1, 5, 30, 63, 64, 65, 150)))) for _ in range(120)]
    asked, index = titles[:30], TitleIndex(titles[30:])
    top, lefts, rights = index.best_of_all(asked, letter_counts(asked), 0)
    for k, title in enumerate(asked):
        scores = {other: 200.0 * brute_lcs(title, other) / (len(title) + len(other)) for other in titles[30:]}
        assert top[k] == max(scores.values())
        assert {index.titles[j] for j in rights[lefts == k]} == {t for t, s in scores.items() if s == top[k] > 0}
