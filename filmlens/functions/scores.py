"""Critic score notations put on one 0 to 100 scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlens.functions.numbers import UNSIGNED_DECIMAL, PLAIN_DECIMAL
from filmlens.functions.text import strip_ws

# Letter grades and their scores, matched exactly and case-sensitively.
GRADE_SCORES: dict[str, float] = {
    "A+": 100.0, "A": 95.0, "A-": 92.0, "B+": 88.0, "B": 85.0, "B-": 82.0,
    "C+": 78.0, "C": 75.0, "C-": 72.0, "D+": 68.0, "D": 65.0, "D-": 62.0, "F": 30.0,
}


def _grade_map() -> Column:
    pairs = []
    for grade, value in GRADE_SCORES.items():
        pairs += [F.lit(grade), F.lit(value)]
    return F.create_map(*pairs)


def score_notation(c: Column) -> Column:
    """How a score is written: null, blank, grade, fraction, number or other."""
    s = strip_ws(c)
    return (F.when(c.isNull(), "null")
            .when(s == "", "blank")
            .when(s.isin(list(GRADE_SCORES)), "grade")
            .when(s.contains("/"), "fraction")
            .when(s.rlike(r"^[0-9]*\.?[0-9]*$"), "number")
            .otherwise("other"))


def normalize_score(c: Column) -> Column:
    """Score text to 0-100, first rule that applies after trimming.

    1. an exact letter grade;
    2. text holding '/': exactly two plain numbers, non-zero denominator,
       numerator / denominator x 100 rounded half-even to one place (not clamped);
    3. otherwise digits and dots only, kept when at most 100.
    Anything else, and NULL, gives NULL.
    """
    s = strip_ws(c)
    parts = F.split(s, "/")
    num = strip_ws(F.get(parts, 0))
    den = strip_ws(F.get(parts, 1))
    fraction_ok = ((F.size(parts) == 2) & num.rlike(PLAIN_DECIMAL) & den.rlike(PLAIN_DECIMAL)
                   & (den.cast("double") != 0))
    fraction = F.when(fraction_ok,
                      F.bround(num.cast("double") / den.cast("double") * 100, 1))
    digits = F.regexp_replace(s, r"[^0-9.]", "")
    plain = F.when(digits.rlike(UNSIGNED_DECIMAL) & (digits.cast("double") <= 100),
                   digits.cast("double"))
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(s.isin(list(GRADE_SCORES)), F.try_element_at(_grade_map(), s))
            .when(s.contains("/"), fraction)
            .otherwise(plain))
