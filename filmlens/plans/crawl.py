"""Catalogue crawl jobs: resume the load, list pending fetches, refresh derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.operators import catalog as cat
from filmlens.operators import crawl
from filmlens.operators.dedupe import first_by_line
from filmlens.plans.catalog import write_catalog_tables
from filmlens.plans.common import job_store, table_home
from filmlens.sources.landing import DISCOVERY_PAGE, FILM_DETAIL, parsed_pages
from filmlens.sources.store import TableStore
from filmlens.sources.tables import read_table, table_path
from filmlens.sources.typed_text import read_typed

CATALOG_TYPES = dict.fromkeys(cat.FILM_COLUMNS, "string") | dict.fromkeys(("id", "vote_count", "budget", "revenue"), "bigint") \
    | dict.fromkeys(("popularity", "vote_average", "runtime"), "double")


def resume_catalog_load(spark: SparkSession, pages: DataFrame, details: DataFrame, raw: DataFrame, home: str) -> DataFrame:
    """The catalogue with all discovered films: ``raw`` as it is now and the rows appended under ``home``.

    Films that neither holds yet are appended first. Only appended rows are
    stored, in committed steps, so a rerun, or a restart after a stop at any
    point, appends nothing twice and loses nothing. An appended film that
    ``raw`` has received since is taken from ``raw``.
    """
    store = TableStore(spark, home)

    def loaded() -> DataFrame:
        more = store.read("catalog")
        return raw if more is None else raw.unionByName(more.join(raw.select("id"), "id", "left_anti"))

    new = crawl.new_catalog_rows(pages, details, loaded()).select(raw.columns)
    if not new.isEmpty():
        with store.change(keep=True) as run:
            run.append("catalog", new)
    return loaded()


def landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Landed discovery pages and film details, read with their declared nested schemas."""
    return (spark.read.schema(DISCOVERY_PAGE).parquet(table_path(folder, "discovery_pages")),
            spark.read.schema(FILM_DETAIL).parquet(table_path(folder, "film_details")))


def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the catalogue load from landed pages and details; returns the loaded catalogue.

    The collection summary of the loaded catalogue is stored beside it.
    """
    out = resume_catalog_load(spark, *landed(spark, folder), read_table(spark, folder, "catalog_raw"),
                              table_home(spark, folder, "ingest_catalog"))
    with job_store(spark, folder, "catalog_summary").change() as run:
        run.replace("collection_summary", cat.collection_summary(out))
    return out.select("line_no", *cat.FILM_COLUMNS)


def pending_detail_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered films not in the catalogue, with how many detail responses have landed."""
    pages = read_table(spark, folder, "discovery_pages")
    details = read_table(spark, folder, "film_details")
    pending = crawl.pending_films(crawl.winning_records(crawl.discovered_results(pages)),
                                  read_table(spark, folder, "catalog_raw"))
    fetches = details.groupBy("id").agg(F.count(F.lit(1)).alias("fetches"))
    j = pending.select("id", "title", "release_date").join(fetches, "id", "left")
    n = F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint")
    return j.select("id", "title", "release_date", n.alias("fetches"), (n > 0).alias("detail_landed"))


def content_digest(table: DataFrame) -> str:
    """A digest of all rows that doesn't depend on their order, from one scan."""
    row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def refresh_catalog_tables(spark: SparkSession, home: str, raw: DataFrame, appended: DataFrame) -> DataFrame:
    """Merge appended catalogue rows into stored films, financials and film_genres; returns the financials.

    The stored tables are built from ``raw`` on first use, and again once its rows have changed. Appended films that
    pass the cleaning filters and aren't stored yet go into all three tables in one step, so a stop leaves them as
    they were and a rerun changes nothing.
    """
    store, source = TableStore(spark, home), content_digest(raw)
    if store.record()["notes"].get("source") != source:
        with store.change(notes={"source": source}) as run:
            write_catalog_tables(run, raw)
    fresh = cat.clean_films(appended).join(store.read("films").select("id"), "id", "left_anti").checkpoint()
    if not fresh.isEmpty():
        with store.change(keep=True) as run:
            run.append("films", fresh)
            run.append("financials", cat.financial_subset(fresh))
            run.append("film_genres", cat.film_genres(fresh))
    return store.read("financials")


def catalog_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Financials after merging the rows a resumed load appends, without rebuilding the tables."""
    home = table_home(spark, folder, "incremental_refresh")
    raw = read_table(spark, folder, "catalog_raw")
    loaded = resume_catalog_load(spark, *landed(spark, folder), raw, f"{home}/catalog")
    appended = loaded.join(raw.select("id"), "id", "left_anti")
    return refresh_catalog_tables(spark, f"{home}/tables", raw, appended).select(*cat.FINANCE_COLUMNS)


def load_catalog_text(spark: SparkSession, paths: Sequence[str], store: TableStore) -> DataFrame:
    """Load the catalogue from header CSV text and store it in place of the old one, one row per film.

    Empty fields are NULL, but 0 for budget and revenue. A malformed number fails the load, and the old table stays.
    """
    text = read_typed(spark, paths, {"line_no": "bigint"} | CATALOG_TYPES, {"budget": 0, "revenue": 0})
    with store.change() as run:
        return run.replace("catalog", first_by_line(text, ["id"]).select(*CATALOG_TYPES))


def catalog_detail_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue brought up to date with landed detail responses, and which rows that changed."""
    rows = read_table(spark, folder, "catalog_raw").select("line_no", *cat.FILM_COLUMNS)
    with job_store(spark, folder, "catalog_details").change() as run:
        return run.replace("catalog", crawl.refresh_details(rows, landed(spark, folder)[1]))


def load_discovery_text(spark: SparkSession, paths: Sequence[str], store: TableStore) -> DataFrame:
    """Load landed discovery pages from JSON lines into film records, one row for each usable result.

    A line that isn't one complete JSON object of the page schema never stops the load; it is kept as it is in the table
    ``broken_lines``. The table ``lines`` has the numbers of loaded and broken lines.
    """
    parsed = parsed_pages(spark.read.text(list(paths))).withColumn("line", F.when(F.col("page").isNull(), F.col("line")))
    with store.change() as run:
        pages = run.replace("pages", parsed)
        run.replace("broken_lines", pages.where("page is null").select("line"))
        run.replace("lines", pages.agg(F.count("page").alias("loaded"), F.count("line").alias("broken")))
        return run.replace("films", crawl.page_records(pages.where("page is not null").select("page.*")))
