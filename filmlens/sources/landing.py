"""Landed API responses (JSON lines) read with declared nested schemas.

Declared schemas keep reads cheap and stable: no inference pass over the
files, and a field the API stops sending reads as NULL instead of changing
the table's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

RESULT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()), T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()), T.StructField("vote_count", T.LongType()),
    T.StructField("original_language", T.StringType()), T.StructField("overview", T.StringType()),
    T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
])

DISCOVERY_PAGE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("pass", T.StringType()),
    T.StructField("with_genres", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("page", T.IntegerType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("total_pages", T.IntegerType()), T.StructField("total_results", T.IntegerType()),
    T.StructField("results", T.ArrayType(RESULT)),
])

FILM_DETAIL = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("budget", T.LongType()), T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("production_companies", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("production_countries", T.ArrayType(T.StructType([T.StructField("iso_3166_1", T.StringType())]))),
    T.StructField("spoken_languages", T.ArrayType(T.StructType([T.StructField("iso_639_1", T.StringType())]))),
])


def read_discovery_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed discovery pages, one JSON object per line, in the page schema."""
    return spark.read.schema(DISCOVERY_PAGE).option("timestampNTZFormat", TIME_FORMAT).json(path)


def read_film_details(spark: SparkSession, path: str) -> DataFrame:
    """Landed film-detail responses, one JSON object per line, in the detail schema."""
    return spark.read.schema(FILM_DETAIL).option("timestampNTZFormat", TIME_FORMAT).json(path)


def parsed_pages(lines: DataFrame) -> DataFrame:
    """(line, page) for each line of text (column ``value``); ``page`` is NULL where it isn't one complete page object."""
    schema = T.StructType([*DISCOVERY_PAGE.fields, T.StructField("_broken", T.StringType())])
    page = F.from_json("value", schema, {"timestampNTZFormat": TIME_FORMAT, "columnNameOfCorruptRecord": "_broken"})
    parsed = lines.select(F.col("value").alias("line"), page.alias("page"))
    # Parsers stop at the end of an object. Within brackets, whatever follows it breaks the array or is a second entry.
    entries = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    single = entries.isNotNull() & F.try_variant_get(entries, "$[1]", "variant").isNull()
    whole = F.col("page._broken").isNull() & F.col("line").rlike(r"^\s*\{") & single
    return parsed.select("line", F.when(whole, F.col("page").dropFields("_broken")).alias("page"))
