"""Column rules on small hand-made rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlens.functions.dates import release_year, review_timestamp
from filmlens.functions.finance import budget_tier, decade_label, roi
from filmlens.functions.genres import holds_genre, map_genre_labels
from filmlens.functions.numbers import money, plain_double
from filmlens.functions.scores import normalize_score
from filmlens.functions.text import slug_title, title_key, token_sorted


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_key(spark):
    got = one_col(spark, ["The Thing", "Attack the Block", "The", "The A Team", "An Omen", "Amélie",
                          "Re-Animator!", "リング", None, "  the\tshining  "], title_key)
    assert got == ["thing", "attack the block", "the", "a team", "an omen", "amlie", "re-animator", "", "", "shining"]


def test_slug_title(spark):
    assert one_col(spark, ["night-of_dread", "a--b", None], slug_title) == ["night of dread", "a  b", ""]


def test_token_sorted(spark):
    assert one_col(spark, ["Evil Dead", "  b  a ", None], token_sorted) == ["Dead Evil", "a b", ""]


def test_genre_mapping(spark):
    vals = ["HORROR, sci-fi", "Short,Horror", "Horror,Horror", "Science Fiction", "\\N", None, '"Horror"']
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(map_genre_labels(F.col("v")).alias("g"))
    rows = df.select(F.transform("g", lambda x: x["id"]).alias("ids"), holds_genre(F.col("g")).alias("h")).collect()
    assert [r["ids"] for r in rows] == [[27, 878], [27], [27, 27], [], [], [], [27]]
    assert [r["h"] for r in rows] == [True, True, True, False, False, False, True]


def test_money(spark):
    assert one_col(spark, ["$12,345,678", "$31.4M", "-$5", "1.2.3", "unknown", None], money) == \
        [12345678.0, 31.4, 5.0, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("A+", 100.0), ("B-", 82.0), ("F", 30.0), ("b+", None), ("E", None),
    ("3.5/5", 70.0), ("2/3", 66.7), ("1/16", 6.2), ("6/5", 120.0), ("5/0", None), ("1/2/3", None),
    ("3/5 stars", None), ("85", 85.0), ("7.5", 7.5), ("3 out of 4", 34.0), ("-1", 1.0), ("101", None),
    (" A ", 95.0), (None, None), ("", None)])
def test_normalize_score(spark, text, expected):
    assert one_col(spark, [text], normalize_score) == [expected]


def test_release_year(spark):
    vals = ["Oct 31, 1990", "1990-10-31", "October 31, 1990", "10/31/1990", "1990", "1990-1-2 10:00:00",
            None, "TBA", "", "0", "soon"]
    assert one_col(spark, vals, release_year) == [1990, 1990, 1990, 1990, 1990, 1990, 0, 0, 0, 0, 0]


def test_review_timestamp(spark):
    got = one_col(spark, ["2011-10-28", "2011-10-28 10:11:12", "10/28/2011", "0000-00-00", "unknown", "", None],
                  review_timestamp)
    assert [str(v) if v else None for v in got] == [
        "2011-10-28 00:00:00", "2011-10-28 10:11:12", "2011-10-28 00:00:00", None, None, None, None]


def test_plain_double(spark):
    assert one_col(spark, ["57.0", "89", "unknown", "\\N", "nan", "5d", "", None], plain_double) == \
        [57.0, 89.0, None, None, None, None, None, None]


def test_finance_columns(spark):
    df = spark.createDataFrame([(20000, 50000, "1999-07-14"), (30000, 20000, "2001-01-01"),
                                (999_999, 0, "x"), (1_000_000, 0, "x"), (10_000_000, 0, "x"),
                                (50_000_000, 0, "x"), (0, 5, "x")], "b long, r long, d string")
    rows = df.select(roi(F.col("b"), F.col("r")), decade_label(F.col("d")), budget_tier(F.col("b"))).collect()
    assert [r[0] for r in rows[:2]] == [150.0, -33.33]
    assert rows[0][1] == "1990s"
    assert [r[2] for r in rows[2:6]] == ["micro", "low", "mid", "wide"]
    assert rows[6][0] is None
