"""The IMDb link and its reports against a plain comparison of all titles."""

from __future__ import annotations

import pytest

from filmlens.operators.similarity import lcs_length_py
from filmlens.plans import reception, sources
from filmlens.plans.common import job_store
from filmlens.sources.tables import read_table


def _number(text, kind):
    try:
        return kind(float(text))
    except (TypeError, ValueError):
        return None


def _score(a: str, b: str | None) -> float:
    a, b = (" ".join(sorted((t or "").split())) for t in (a, b))
    return 200.0 * lcs_length_py(a, b) / (len(a) + len(b)) if a or b else 0.0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def linked(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    basics, ratings = (read_table(spark, folder, t).collect() for t in ("imdb_basics", "imdb_ratings"))
    kept = [b for b in basics if "horror" in [g.strip().strip('"').lower() for g in (b.genres or "").split(",")]]
    ids, rated = {b.tconst for b in kept}, {r.tconst for r in ratings}
    rest = sorted((r for r in ratings if r.tconst not in ids), key=lambda r: r.line_no)
    rows, review, unmatched = [], [], []
    for b in kept:
        own = [r for r in ratings if r.tconst == b.tconst]
        if b.tconst not in rated:
            best = max(((_score(b.primaryTitle, r.title), -r.line_no, r) for r in rest), key=lambda s: s[:2], default=(0.0, 0, None)) if b.primaryTitle else None
            own = [best[2]] if best and best[0] >= 80 else []
            if best and best[0] < 80:
                review.append((b.tconst, (best[2].title or "") if best[0] else "", round(best[0], 6)))
            if not own:
                unmatched.append(b.tconst)
        rows += [(b.tconst, b.primaryTitle, _number(b.startYear, int) or 0, _number(r.averageRating, float), _number(r.numVotes, int) or 0) for r in own]
    return folder, rows, review, unmatched, len(basics) - len(kept)


def test_rated_titles_and_reports(spark, linked):
    folder, rows, review, unmatched, dropped = linked

    def order(x):
        return sorted(x, key=repr)

    assert order(map(tuple, sources.imdb_ingest(spark, folder).collect())) == order(rows)
    tables = job_store(spark, folder, "imdb").tables()
    assert order((r.imdb_id, r.best_match, round(r.score, 6)) for r in tables["fuzzy_review"].collect()) == order(review)
    assert order(r.source_id for r in tables["unmatched"].collect()) == order(unmatched)
    assert tables["genre_rejects"].count() == dropped
    assert order(r.imdb_id for r in tables["imdb_titles"].collect()) == order(r[0] for r in rows)


def test_exported_reports_hold_the_same(spark, linked):
    folder, _, review, unmatched, dropped = linked
    counts = {r.report: r["count"] for r in reception.quality_reports_export(spark, folder).groupBy("report").count().collect()}
    assert [counts.get(f"imdb_{k}", 0) for k in ("fuzzy_review", "unmatched", "genre_rejects")] == [len(review), len(unmatched), dropped]


def test_titles_are_searched_once(spark, sf0001):
    merge = sources.imdb_tables(spark, sf0001, with_review=True).merge
    for table in (merge.rated, merge.unmatched, merge.review):
        assert "CoGroups" not in table._jdf.queryExecution().sparkPlan().toString()
