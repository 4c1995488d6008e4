"""Personal data of known form against Python's patterns, and unknown forms by their context. All data are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from filmlens.llm.personal_data import personal_data


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Identifiers of known form, as the plain patterns find them."""
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (form, fits) in forms.items() for m in re.finditer(form, text or "") if fits(m[0])]


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a@b.c", "_d@e.f", "x@y", "@", ".", "-", "+1", "+", " ", "  ", "(", "é", "🙂", "\n", "word", "1.2.3.4", "255.256.1.1", "0001.02.3.0255", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "12", "7", "+1 (269) 555-3296", "+49 30 1234567 ", "%", "a.b-c", "00000000000000000000"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    texts += [None, "", " ", "1" * 12_000, "a" * 12_000, "a@" * 6_000, "1.1.1." * 2_000, "+1" + "(" * 12_000, "5 " * 6_000, "x-" * 6_000 + "1", *["a@b.cd"] * 5]
    rows = [(k, t, "k", 1) for k, t in enumerate(texts)]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string, row int")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.found if not s.learned] == plain_spans(texts[row.doc_id]), texts[row.doc_id][:200]


@pytest.fixture(scope="module")
def learned(spark):
    texts = [f"Please call me at +1 (555) 010-{k:04d}, thanks" for k in range(30)]
    texts += ["Please call me at 555-0199.", "please CALL  me at (555) 0188!", "Call me at noon", "Room 555-0199 is free", "of the 77-1234 lot"]
    texts += [f"one of the +1 555 0{k}00 100 lines" for k in range(3)] + [f"of the word{k} and" for k in range(40)]
    texts += [f"in rare words mail{k % 2}@example.com" for k in range(50)] + ["in rare words 9-9-9"]  # copies of two identifiers
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {texts[r.doc_id][s.start : s.end]: (texts[r.doc_id], s.kind) for r in found for s in r.found if s.learned}


def test_contexts_reveal_unknown_forms(learned):
    assert {k: kind for k, (_, kind) in learned.items()} == {"555-0199": "phone", "555) 0188": "phone"}
    assert learned["555-0199"][0].startswith("Please")


def test_nothing_to_find(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert [r.found for r in personal_data(spark.createDataFrame([(1, None), (1, None), (2, "plain words")], "doc_id long, text string")).collect()] == [[], [], []]
