"""The whole processed dataset, built in one run from everything that has landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.operators import linking, rt
from filmlens.plans.catalog import write_catalog_tables
from filmlens.plans.common import job_store, table_home
from filmlens.plans.crawl import landed, resume_catalog_load
from filmlens.plans.sources import imdb_tables, rt_reviews_clean, rt_tables, write_imdb_tables
from filmlens.sources.store import TableStore
from filmlens.sources.tables import read_table

TABLES = ("films", "financials", "film_genres", "imdb_titles", "imdb_ratings", "rt_movies", "rt_reviews", "combined")


def data_dictionary(name: str, table: DataFrame) -> DataFrame:
    """One row for each column of a table: its type, the table's rows and how many of them are NULL there, from one scan."""
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{k}") for k, c in enumerate(table.columns)])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"), F.col(f"n{k}").alias("nulls"))
                        for k, (c, kind) in enumerate(table.dtypes)])
    return counts.select("rows", F.inline(columns)).select(F.lit(name).alias("table_name"), "column_name", "column_type", "rows", "nulls")


def build_dataset(spark: SparkSession, folder: str, store: TableStore) -> None:
    """Build all tables from the landed data. They replace those of the run before together, once all are complete."""
    catalogue = resume_catalog_load(spark, *landed(spark, folder), read_table(spark, folder, "catalog_raw"), table_home(spark, folder, "ingest_catalog"))
    movies = rt_tables(spark, folder).movies.select(*rt.MOVIE_COLUMNS)
    with store.change() as run:
        films = write_catalog_tables(run, catalogue).films
        ratings = write_imdb_tables(run, imdb_tables(spark, folder).merge.rated)
        movies = run.replace("rt_movies", movies)
        run.replace("rt_reviews", rt_reviews_clean(spark, folder))
        run.replace("combined", linking.combined_view(films, ratings, movies).select(*linking.COMBINED_COLUMNS))


def dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the processed dataset and return its data dictionary."""
    store = job_store(spark, folder, "dataset")
    build_dataset(spark, folder, store)
    tables = store.tables()
    return reduce(DataFrame.unionByName, [data_dictionary(name, tables[name]) for name in TABLES])
