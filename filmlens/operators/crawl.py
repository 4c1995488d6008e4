"""Catalogue crawl: landed discovery pages and detail responses to new catalogue rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlens.operators.catalog import FILM_COLUMNS

FIRST_YEAR = 1880
LAST_YEAR = 2028
RECORD_FIELDS = ("id", "title", "release_date", "popularity", "vote_average", "vote_count",
                 "original_language", "overview", "genre_ids")


def usable_results(pages: DataFrame, genre_id: int = 27, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """(request_id, pass, year, page, fetched_at, pos, rec): the results of pages asking ``genre_id`` that hold it themselves.

    Pages count from the per-year pass, with years in range, and from the broad sweep; ``pos`` counts from 0.
    """
    p = pages.where((F.col("with_genres") == genre_id) & (
        ((F.col("pass") == "year") & F.col("year").between(first_year, last_year)) | (F.col("pass") == "sweep")))
    r = p.select("request_id", "pass", "year", "page", "fetched_at", F.posexplode("results").alias("pos", "rec"))
    return r.where(F.exists(F.col("rec.genre_ids"), lambda g: g == genre_id))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per usable result with its page and its position there, from 1; repeated films stay."""
    return usable_results(pages).select("request_id", "pass", "year", "page", "fetched_at", (F.col("pos") + 1).alias("position"), "rec.*")


def discovered_results(pages: DataFrame, genre_id: int = 27, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """One row per usable result, with ``is_year`` and its page order ``key``.

    Usable: pages asking ``genre_id``, from the per-year pass (years in range)
    or the broad sweep, and results whose genre ids hold ``genre_id``. ``key``
    is (year, page, fetched_at, request_id, position in results).
    """
    r = usable_results(pages, genre_id, first_year, last_year).withColumn("is_year", F.col("pass") == "year")
    key = F.struct(F.coalesce(F.col("year"), F.lit(0)).alias("yr"), "page", "fetched_at", "request_id", "pos")
    return r.select(F.col("rec.id").alias("id"), "is_year", "rec", key.alias("key"))


def winning_records(results: DataFrame) -> DataFrame:
    """One record per id under the crawl's precedence, in one map-side-combined aggregation.

    Any year-pass record beats any sweep record; among year pages the last in
    page order wins, among sweep pages the first.
    """
    y = F.col("is_year")
    w = results.groupBy("id").agg(
        F.max_by("rec", F.when(y, F.col("key"))).alias("y_rec"),
        F.min_by("rec", F.when(~y, F.col("key"))).alias("s_rec"),
        F.max(y.cast("int")).alias("has_year"))
    rec = F.when(F.col("has_year") == 1, F.col("y_rec")).otherwise(F.col("s_rec"))
    return w.select(*[rec[c].alias(c) for c in RECORD_FIELDS])


def latest_details(details: DataFrame) -> DataFrame:
    """One detail response per id: the latest fetched_at (equal fetches are identical copies)."""
    cols = [c for c in details.columns if c != "id"]
    w = details.groupBy("id").agg(F.max_by(F.struct(*cols), "fetched_at").alias("d"))
    return w.select("id", *[F.col("d")[c].alias(c) for c in cols])


def detail_lists() -> dict[str, Column]:
    """The lists of a detail response as pipe text: company names, country codes and non-empty language codes."""
    languages = F.filter(F.col("spoken_languages.iso_639_1"), lambda v: v != "")
    lists = {"production_companies": F.col("production_companies.name"), "production_countries": F.col("production_countries.iso_3166_1"), "spoken_languages": languages}
    return {name: F.coalesce(F.array_join(values, "|"), F.lit("")) for name, values in lists.items()}


def flatten_details(records: DataFrame, details: DataFrame) -> DataFrame:
    """Catalogue rows of discovered records with their detail attached (left join by id).

    Lists become pipe text (company names, country codes, non-empty language
    codes); absent budget and revenue give 0, absent runtime NULL, absent
    status ''; without a detail the lists are ''.
    """
    j = records.join(latest_details(details), "id", "left")
    has = F.col("fetched_at").isNotNull()
    lists = [F.when(has, text).otherwise(F.lit("")).alias(name) for name, text in detail_lists().items()]
    return j.select(
        "id", "title", "release_date", "popularity", "vote_average", "vote_count", "original_language",
        "overview", F.coalesce(F.array_join(F.col("genre_ids").cast("array<string>"), "|"), F.lit("")).alias("genre_ids"),
        F.coalesce(F.col("budget"), F.lit(0)).cast("bigint").alias("budget"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.col("runtime").cast("double").alias("runtime"),
        *lists,
        F.when(has, F.coalesce(F.col("status"), F.lit(""))).otherwise(F.lit("")).alias("status"))


def refresh_details(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """``catalog`` with the latest landed detail of each film, and whether that ``changed`` the row.

    Status and lists are taken as given. Of budget, revenue and runtime, 0 means unknown and replaces only NULL, and NULL
    replaces nothing. Rows without a response stay as they are, and films that only ``details`` has add none.
    """
    latest = latest_details(details).select("id", F.struct("status", "budget", "revenue", "runtime", *[text.alias(c) for c, text in detail_lists().items()]).alias("new"))

    def known(name: str) -> Column:
        new, old = F.col("new")[name], F.col(name)
        return F.when(new != 0, new).when(new == 0, F.coalesce(old, new)).otherwise(old)

    texts = ("status", *detail_lists())
    fresh = {c: F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)) for c in texts} | {c: known(c) for c in ("budget", "revenue", "runtime")}
    changed = F.lit(False)
    for name, value in fresh.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    return catalog.join(latest, "id", "left").select(*[fresh[c].alias(c) if c in fresh else F.col(c) for c in catalog.columns], changed.alias("changed"))


def pending_films(discovered: DataFrame, loaded: DataFrame) -> DataFrame:
    """Discovered records whose id the loaded catalogue lacks."""
    return discovered.join(loaded.select("id").distinct(), "id", "left_anti")


def dense_index(df: DataFrame, order: str, start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` and add ``start``, without a single-task sort.

    Rows are range-partitioned by ``order``; per-partition counts (one row per
    partition) give each partition its offset, and rows are numbered inside
    their partition. The partitioned frame is checkpointed so both passes see
    the same partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a cumulative sum over a few hundred rows.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    numbered = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(order)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(offsets, "_pid").withColumn("_idx", F.col("_off") + F.col("_r") - 1 + start_col)
    return out.drop("_pid", "_r", "_off")


def new_catalog_rows(pages: DataFrame, details: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows to append: pending discovered films with details, numbered after the loaded lines in id order."""
    pending = pending_films(winning_records(discovered_results(pages)), loaded)
    rows = flatten_details(pending, details)
    top = loaded.agg(F.max("line_no")).first()[0] or 0
    numbered = dense_index(rows, "id", start=top + 1)
    return numbered.select(F.col("_idx").cast("bigint").alias("line_no"), *FILM_COLUMNS)
