"""Data-quality reports and audits of the ingest steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlens.functions.dates import RELEASE_DATE_FORMATS, matched_format, release_year
from filmlens.functions.genres import label_is_known, label_tokens
from filmlens.functions.scores import normalize_score, score_notation
from filmlens.functions.text import WS

REPORT_COLUMNS = ("report", "source_id", "title", "error_type", "details", "best_match", "score")


def genre_reject_report(dropped: DataFrame, id_col: str, title_col: str) -> DataFrame:
    """Id, original title and the reason for titles the genre filter removed."""
    return dropped.select(F.col(id_col).alias("source_id"), F.col(title_col).alias("original_title"),
                          F.lit("Genre Filter").alias("error_type"),
                          F.lit("Missing Horror Genre").alias("details"))


def unmatched_report(unmatched: DataFrame) -> DataFrame:
    return unmatched.select(F.col("imdb_id").alias("source_id"), "title",
                            F.lit("Unmatched Record").alias("error_type"),
                            F.lit("No rating entry found after exact + fuzzy join").alias("details"))


def missing_year_report(movies: DataFrame) -> DataFrame:
    """Clean RT movies whose release year is unknown (0 or NULL): they cannot join on title and year."""
    m = movies.where(F.coalesce(F.col("release_date_year"), F.lit(0)) == 0)
    return m.select(F.col("rt_id").alias("source_id"), "title",
                    F.lit("Missing Release Year").alias("error_type"),
                    F.lit("release_date unparseable or null - join on title+year will fail").alias("details"))


def tagged(report: str, df: DataFrame) -> DataFrame:
    """A report in the common tagged layout (columns it lacks are NULL)."""
    d = df.withColumnRenamed("original_title", "title") if "original_title" in df.columns else df
    return d.select(F.lit(report).alias("report"),
                    *[F.col(c).cast("double" if c == "score" else "string") if c in d.columns
                      else F.lit(None).cast("double" if c == "score" else "string").alias(c)
                      for c in REPORT_COLUMNS[1:]])


def retention_table(counts: DataFrame) -> DataFrame:
    """Add dropped and percent kept to (stage, total, kept) rows."""
    return counts.select("stage", "total", "kept", (F.col("total") - F.col("kept")).alias("dropped"),
                         F.try_divide(F.col("kept") * 100.0, F.col("total")).alias("pct_kept"))


def unmapped_genres(source: str, df: DataFrame, col: str) -> DataFrame:
    """Genre tokens the mapping does not know, as written after trimming, with occurrence counts."""
    toks = df.select(F.explode(label_tokens(F.col(col))).alias("token"))
    toks = toks.where((F.col("token") != "") & (F.col("token") != "\\N") & ~label_is_known(F.col("token")))
    return toks.groupBy("token").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")) \
               .select(F.lit(source).alias("source"), "token", "occurrences")


def row_digest(columns: list[str]) -> Column:
    """128 bits that are equal for equal rows, NULLs included, and differ for others but for odds beyond concern.

    Comparing digests shuffles a few bytes of each row instead of all its text.
    """
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *reversed(values)).alias("b"))


def duplicate_audit(kept: DataFrame) -> DataFrame:
    """Repeated (title, year) groups of genre-kept RT rows: rows, slugs, exact copies and kind.

    ``kept`` holds the raw movie columns and ``release_date_year``. Exact copies
    compare every raw column but line_no, NULLs equal.
    """
    content = [c for c in kept.columns if c not in ("line_no", "release_date_year", "genre_ids")]
    g = kept.groupBy("title", "release_date_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("slugs"),
        F.count_distinct(row_digest(content)).alias("distinct_rows"))
    g = g.where(F.col("rows") > 1)
    return g.select("title", F.col("release_date_year").cast("int"), "rows", "slugs",
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
                    F.when(F.col("release_date_year") == 0, "unknown_year").otherwise("duplicate").alias("kind"))


def review_duplicate_audit(raw_reviews: DataFrame) -> DataFrame:
    """Review ids present more than once: rows, distinct rows (all columns, NULLs equal), movies."""
    g = raw_reviews.groupBy("reviewId").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(row_digest(raw_reviews.columns)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("id").cast("bigint").alias("movies"))
    return g.where(F.col("rows") > 1).select(
        F.col("reviewId").alias("review_id"), "rows", "distinct_rows", "movies",
        (F.col("distinct_rows") > 1).alias("edited"))


def copied_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Review texts under several review ids: reviews, critics, outlets and movies of each.

    Texts are equal without regard to case and white space. Digests find the texts with more than one review id first, so
    only those are shuffled as text.
    """
    text = F.trim(F.regexp_replace(F.lower("reviewText"), f"{WS}+", " "))
    rows = raw_reviews.select(text.alias("text"), "reviewId", "criticName", F.col("publicatioName").alias("outlet"), F.col("id").alias("movie")).where("text != ''")
    rows = rows.withColumn("digest", row_digest(["text"]))
    copied = rows.groupBy("digest").agg(F.min("reviewId").alias("a"), F.max("reviewId").alias("b")).where("a < b").select("digest")
    names = {"reviews": "reviewId", "critics": "criticName", "outlets": "outlet", "movies": "movie"}
    return rows.join(copied, "digest", "left_semi").groupBy("text").agg(*[F.count_distinct(c).alias(name) for name, c in names.items()])


def score_notation_audit(raw_reviews: DataFrame) -> DataFrame:
    s = raw_reviews.select(score_notation(F.col("originalScore")).alias("notation"),
                           normalize_score(F.col("originalScore")).alias("v"))
    return s.groupBy("notation").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                     F.count("v").cast("bigint").alias("scored"),
                                     F.avg("v").alias("mean_score"))


def release_date_formats(raw_movies: DataFrame, formats=RELEASE_DATE_FORMATS) -> DataFrame:
    c = F.col("releaseDateTheaters")
    fmt = (F.when(c.isNull(), "null").when(c == "", "blank")
           .otherwise(F.coalesce(matched_format(c, formats), F.lit("unparsed"))))
    s = raw_movies.select(fmt.alias("format"), c.alias("v"), release_year(c, formats).alias("y"))
    return s.groupBy("format").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                   F.count_if(F.col("y") > 0).cast("bigint").alias("years_found"),
                                   F.min("v").alias("sample"))


def discovery_coverage(pages: DataFrame, genre_id: int = 27, page_cap: int = 500) -> DataFrame:
    """Per asked year: landed pages, results received, results reported and whether the cap was hit."""
    p = pages.where((F.col("pass") == "year") & (F.col("with_genres") == genre_id))
    g = p.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum(F.coalesce(F.size("results"), F.lit(0))).cast("bigint").alias("received"),
        F.max("total_results").cast("bigint").alias("reported"),
        F.max(F.col("total_pages") >= page_cap).alias("capped"))
    return g.select(F.col("year").cast("int"), "pages", "received", "reported",
                    F.try_divide(F.col("received").cast("double"), F.col("reported")).alias("coverage"),
                    "capped")
