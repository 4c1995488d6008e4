"""Streaming versions of the review, detail and discovery jobs.

Patterns used:
* stateless cleaning appended to a file sink (exactly once through the sink's log);
* a streaming aggregation whose state is bounded by the genre list, written
  whole after each batch;
* merge-on-read logs: each batch writes its partial result to a new
  ``batch=<id>/attempt=<uuid>`` folder; readers take one committed attempt
  per batch (a replayed batch cannot count twice, and nothing is ever
  overwritten) and combine the partials with an associative rule (sum,
  latest, precedence).
  No watermark drops late rows and no state grows with the key space.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.functions.dates import review_timestamp
from filmlens.operators import crawl, linking, reception
from filmlens.operators import rt as rt_ops
from filmlens.plans.catalog import catalog
from filmlens.plans.common import run_home, table_home
from filmlens.plans.sources import films_with_rt, rt_tables
from filmlens.sources.sinks import replace_table
from filmlens.sources.tables import stream_table


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    return q


def partial_log_writer(path: str, build: Callable[[DataFrame], DataFrame]):
    """foreachBatch function writing ``build(batch)`` to a new attempt folder of the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """One committed attempt folder per batch id (the first by name), listed on the driver.

    The listing holds one entry per batch and attempt, not per row.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for st in fs.globStatus(pattern) or []:
        attempt = st.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        name = attempt.toString()
        if batch not in found or name < found[batch]:
            found[batch] = name
    return found


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All committed partial results under ``path``; None (or an empty frame with ``schema``) if none."""
    attempts = sorted(committed_attempts(spark, path).values())
    if not attempts:
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*attempts)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The committed result of the highest batch id under ``path``."""
    attempts = committed_attempts(spark, path)
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(attempts[max(attempts)])


# --- review table -----------------------------------------------------------------

def stream_clean_reviews(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream of cleaned reviews of allowlisted movies (stream-static semi join)."""
    raw = stream_table(spark, folder, "rt_reviews", max_files)
    allowed = rt_tables(spark, folder).allowlist
    return rt_ops.clean_reviews(raw, allowed)


def review_stream_ingest(spark: SparkSession, folder: str, max_files: int | None = None,
                         home: str | None = None) -> DataFrame:
    """Append cleaned, allowlisted reviews to the review table as files land; returns the table."""
    home = home or table_home(spark, folder, "review_stream")
    stream = stream_clean_reviews(spark, folder, max_files)
    _run(stream.writeStream.format("parquet").option("path", f"{home}/table"), f"{home}/_checkpoint")
    return spark.read.parquet(f"{home}/table")


# --- genre score table --------------------------------------------------------------

def review_stream_genre_scores(spark: SparkSession, folder: str, max_files: int | None = None,
                               home: str | None = None) -> DataFrame:
    """Top versus other critic score means per genre, updated after each batch of reviews.

    Each batch is routed to genres through the fixed combined view (a
    stream-static join) and reduced to count and score sum per genre and
    flag; the streaming aggregation keeps those sums as state (at most two
    rows per genre) and the whole genre table is rewritten after each batch.
    """
    home = home or table_home(spark, folder, "review_genre_stream")
    links = linking.film_genre_links(films_with_rt(spark, folder), catalog(spark, folder).genres)
    links = replace_table(links, f"{run_home(spark, folder, 'review_genre_links')}/links")  # not planned anew for each batch
    reviews = stream_clean_reviews(spark, folder, max_files)
    scored = reviews.where(F.col("normalized_score").isNotNull() & F.col("is_top_critic").isNotNull())
    routed = scored.join(links, "rt_id").select("genre_name", "is_top_critic", "normalized_score")
    sums = routed.groupBy("genre_name", "is_top_critic").agg(
        F.count(F.lit(1)).alias("n"), F.sum("normalized_score").alias("s"))

    write = partial_log_writer(f"{home}/table", reception.top_critic_effect_from_sums)
    _run(sums.writeStream.outputMode("complete").foreachBatch(write), f"{home}/_checkpoint")
    schema = "genre_name string, top_reviews bigint, top_mean double, other_reviews bigint, other_mean double, gap double"
    return read_latest(spark, f"{home}/table", schema)


# --- daily review volume ------------------------------------------------------------

def daily_review_volume(spark: SparkSession, folder: str, max_files: int | None = None,
                        home: str | None = None) -> DataFrame:
    """Reviews per movie and day, counted batch by batch; late rows simply add to their day."""
    home = home or table_home(spark, folder, "daily_review_volume")
    raw = stream_table(spark, folder, "rt_reviews", max_files)
    days = raw.select(F.col("id").alias("movie_id"), F.to_date(review_timestamp(F.col("creationDate"))).alias("day")) \
              .where(F.col("day").isNotNull())

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("reviews"))

    _run(days.writeStream.foreachBatch(partial_log_writer(f"{home}/log", counts)), f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/log", "movie_id string, day date, reviews bigint")
    return log.groupBy("movie_id", "day").agg(F.sum("reviews").cast("bigint").alias("reviews"))


# --- detail upserts -------------------------------------------------------------------

DETAIL_SCHEMA = ("id bigint, fetched_at timestamp_ntz, budget bigint, revenue bigint, runtime double, "
                 "status string, production_companies array<struct<name:string>>, "
                 "production_countries array<struct<iso_3166_1:string>>, "
                 "spoken_languages array<struct<iso_639_1:string>>")


def detail_upserts(spark: SparkSession, folder: str, max_files: int | None = None,
                   home: str | None = None) -> DataFrame:
    """One current detail per film: each batch's latest responses merged by id, newest fetch winning.

    An older response arriving later never wins, and an identical repeat
    changes nothing, because the merge keeps the latest fetched_at per id.
    """
    home = home or table_home(spark, folder, "detail_upserts")
    stream = stream_table(spark, folder, "film_details", max_files)
    _run(stream.writeStream.foreachBatch(partial_log_writer(f"{home}/log", crawl.latest_details)),
         f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/log", DETAIL_SCHEMA)
    return crawl.latest_details(log)


# --- discovery catalogue --------------------------------------------------------------

def discovery_stream_catalog(spark: SparkSession, folder: str, max_files: int | None = None,
                             home: str | None = None) -> DataFrame:
    """Discovered-film table upserted from landing discovery pages under the crawl's precedence.

    Each batch keeps, per id, its best year-pass record and its first sweep
    record; reading merges those partials with the same rule, so the table
    after any batch holds the winning record among all pages seen so far.
    """
    home = home or table_home(spark, folder, "discovery_stream")
    stream = stream_table(spark, folder, "discovery_pages", max_files)

    def best(batch: DataFrame) -> DataFrame:
        r = crawl.discovered_results(batch)
        y = F.col("is_year")
        g = r.groupBy("id", "is_year").agg(
            F.max_by("rec", F.when(y, F.col("key"))).alias("y_rec"), F.max(F.when(y, F.col("key"))).alias("y_key"),
            F.min_by("rec", F.when(~y, F.col("key"))).alias("s_rec"), F.min(F.when(~y, F.col("key"))).alias("s_key"))
        return g.select("id", "is_year", F.coalesce("y_rec", "s_rec").alias("rec"),
                        F.coalesce("y_key", "s_key").alias("key"))

    _run(stream.writeStream.foreachBatch(partial_log_writer(f"{home}/log", best)), f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/log")
    if log is None:
        return spark.createDataFrame([], "id bigint, title string, release_date string, popularity double, "
                                         "vote_average double, vote_count bigint, original_language string, "
                                         "overview string, genre_ids array<int>")
    return crawl.winning_records(log)
