"""Streaming jobs: input landing in several files, processed in two runs (a stop and a restart),
end equal to the batch jobs over the whole tables, with no row lost or counted twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from filmlens.operators import crawl
from filmlens.plans import reception, sources
from filmlens.sources.tables import read_table
from filmlens.streaming import jobs
from tests.conftest import same_rows

STATIC = ("catalog_raw", "imdb_basics", "imdb_ratings", "rt_movies", "distributor_tiers", "cultural_timeline")


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """A folder whose streamed tables arrive as several files, the first half landed so far."""
    root = tempfile.mkdtemp(prefix="filmlens-landing-")
    for t in STATIC:
        read_table(spark, sf0001, t).write.parquet(f"{root}/{t}.parquet")
    parts = {}
    for t in ("rt_reviews", "film_details", "discovery_pages"):
        df = read_table(spark, sf0001, t)
        # Late rows: the second half of the files holds older rows shuffled in.
        split = df.randomSplit([0.5, 0.5], seed=11)
        parts[t] = split
        split[0].repartition(2).write.parquet(f"{root}/{t}.parquet")
    return root, parts


def land_rest(landing_info):
    root, parts = landing_info
    for t, split in parts.items():
        split[1].repartition(3).write.mode("append").parquet(f"{root}/{t}.parquet")


def test_streams_resume_without_loss_or_repeat(spark, sf0001, landing):
    root, _ = landing
    homes = {n: tempfile.mkdtemp(prefix=f"filmlens-{n}-") for n in
             ("ingest", "genre", "daily", "detail", "disc")}
    runs = [
        lambda: jobs.review_stream_ingest(spark, root, max_files=1, home=homes["ingest"]),
        lambda: jobs.review_stream_genre_scores(spark, root, max_files=1, home=homes["genre"]),
        lambda: jobs.daily_review_volume(spark, root, max_files=1, home=homes["daily"]),
        lambda: jobs.detail_upserts(spark, root, max_files=1, home=homes["detail"]),
        lambda: jobs.discovery_stream_catalog(spark, root, max_files=1, home=homes["disc"]),
    ]
    for run in runs:
        run()
    land_rest(landing)
    ingest, genre, daily, detail, disc = [run() for run in runs]
    # A second restart with nothing new changes nothing.
    again = jobs.review_stream_ingest(spark, root, max_files=1, home=homes["ingest"])
    assert again.count() == ingest.count()

    same_rows([tuple(r) for r in ingest.collect()], [tuple(r) for r in sources.rt_reviews_ingest(spark, sf0001).collect()])
    same_rows([tuple(r) for r in genre.collect()], [tuple(r) for r in reception.top_critic_effect(spark, sf0001).collect()])
    raw = read_table(spark, sf0001, "rt_reviews")
    from filmlens.functions.dates import review_timestamp
    want_daily = raw.select(F.col("id").alias("movie_id"), F.to_date(review_timestamp(F.col("creationDate"))).alias("day")) \
        .where(F.col("day").isNotNull()).groupBy("movie_id", "day").count()
    same_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in want_daily.collect()])
    want_detail = crawl.latest_details(read_table(spark, sf0001, "film_details"))
    assert detail.exceptAll(want_detail).count() == 0 and want_detail.exceptAll(detail).count() == 0
    want_disc = crawl.winning_records(crawl.discovered_results(read_table(spark, sf0001, "discovery_pages")))
    assert disc.exceptAll(want_disc).count() == 0 and want_disc.exceptAll(disc).count() == 0
