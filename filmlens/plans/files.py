"""File jobs: IMDb dump to header CSV and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.functions.genres import genres_text
from filmlens.operators import imdb
from filmlens.plans.common import run_home
from filmlens.plans.sources import imdb_rated_titles, rt_movies_clean, rt_reviews_clean
from filmlens.sources.delimited import export_csv, read_delimited
from filmlens.sources.tables import read_table

IMDB_BASICS_COLUMNS = ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                       "endYear", "runtimeMinutes", "genres")


def convert_to_csv(df: DataFrame, path: str) -> None:
    """Write a text table as header CSV, keeping tokens such as '\\N' as plain text."""
    export_csv(df, path)


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read header CSV files back as text, with no null tokens beyond the empty field."""
    return read_delimited(spark, [path], {c: "string" for c in columns}, null_tokens=())


def imdb_dump_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the IMDb title dump to header CSV files and read them back as text."""
    home = run_home(spark, folder, "imdb_csv")
    basics = read_table(spark, folder, "imdb_basics").select(*IMDB_BASICS_COLUMNS)
    convert_to_csv(basics, f"{home}/imdb_basics")
    return read_csv_text(spark, f"{home}/imdb_basics", IMDB_BASICS_COLUMNS)


def flat(table: DataFrame) -> DataFrame:
    """A table in columns that CSV can hold: genre lists as text, times as databases write them."""
    def column(name: str, kind: str):
        if kind == "timestamp_ntz":
            return F.date_format(name, "yyyy-MM-dd HH:mm:ss").alias(name)
        return genres_text(F.col(name)).alias(name) if kind.startswith("array") else F.col(name)
    return table.select(*[column(name, kind) for name, kind in table.dtypes])


def export_tables(tables: dict[str, DataFrame], home: str) -> None:
    """Write each table as header CSV files to a new folder of its name under ``home``, ready for a database import."""
    for name, table in tables.items():
        export_csv(flat(table), f"{home}/{name}")


def clean_tables_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean IMDb and RT tables as CSV, and read the two title tables back from the files."""
    home, rated = run_home(spark, folder, "clean_tables_csv"), imdb_rated_titles(spark, folder)
    tables = {"imdb_titles": imdb.title_table(rated), "imdb_ratings": rated.select(*imdb.RATED_COLUMNS),
              "rt_movies": rt_movies_clean(spark, folder), "rt_reviews": rt_reviews_clean(spark, folder)}
    export_tables(tables, home)
    back = []
    for name, key in (("imdb_titles", "imdb_id"), ("rt_movies", "rt_id")):
        rows = read_csv_text(spark, f"{home}/{name}", tables[name].columns)
        back.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("source_id"), "title", F.col("release_date_year").cast("int"), "genre_ids"))
    return back[0].unionByName(back[1])
