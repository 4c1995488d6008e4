"""The catalogue: clean films, the financial subset and the genre bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions import finance as fin
from filmlens.functions.genres import genre_name_of_token, id_tokens, TV_MOVIE
from filmlens.operators.dedupe import first_by_line

FILM_COLUMNS = (
    "id", "title", "release_date", "popularity", "vote_average", "vote_count",
    "original_language", "overview", "genre_ids", "budget", "revenue", "runtime",
    "production_companies", "production_countries", "spoken_languages", "status",
)
FINANCE_COLUMNS = FILM_COLUMNS + ("roi", "decade", "budget_tier")

MIN_VOTES = 10
MONEY_FLOOR = 10000


def dedupe_catalog(raw: DataFrame) -> DataFrame:
    """One row per id, the lowest line_no winning; NULL budget and revenue read as 0."""
    one = first_by_line(raw, ["id"], "line_no")
    return one.select(
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in ("budget", "revenue")
          else F.col(c) for c in FILM_COLUMNS])


def film_filters(min_votes: int = MIN_VOTES):
    """The cleaning predicates in order: (step name, predicate)."""
    return [
        ("status", F.col("status") == "Released"),
        ("release_date", F.col("release_date").isNotNull() & (F.col("release_date") != "")),
        ("title", F.col("title").isNotNull()),
        ("vote_count", F.coalesce(F.col("vote_count") >= min_votes, F.lit(False))),
    ]


def money_filters(floor: int = MONEY_FLOOR):
    return [
        ("budget", F.coalesce(F.col("budget"), F.lit(0)) > floor),
        ("revenue", F.coalesce(F.col("revenue"), F.lit(0)) > floor),
    ]


def clean_films(raw: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Released, dated, titled films with at least ``min_votes`` votes, one row per id."""
    films = dedupe_catalog(raw)
    for _, pred in film_filters(min_votes):
        films = films.where(pred)
    return films


def financial_subset(films: DataFrame, floor: int = MONEY_FLOOR) -> DataFrame:
    """Films with budget and revenue both above ``floor``, with ROI, decade and tier."""
    out = films
    for _, pred in money_filters(floor):
        out = out.where(pred)
    return add_finance_columns(out)


def add_finance_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("roi", fin.roi(F.col("budget"), F.col("revenue")))
              .withColumn("decade", fin.decade_label(F.col("release_date")))
              .withColumn("budget_tier", fin.budget_tier(F.col("budget"))))


def film_genres(films: DataFrame, exclude: tuple[int, ...] = (TV_MOVIE,)) -> DataFrame:
    """One row per film and known genre-id token of its pipe list (repeats kept).

    Unknown, empty and excluded tokens give no row; the film keeps its others.
    The id-to-name lookup is a literal map inside the expression, so this is
    a narrow step with no join.
    """
    tok = films.select(F.col("id").alias("film_id"), F.explode(id_tokens(F.col("genre_ids"))).alias("tok"))
    named = tok.withColumn("genre_name", genre_name_of_token(F.col("tok"), exclude))
    return (named.where(F.col("genre_name").isNotNull())
                 .select("film_id", F.col("tok").cast("int").alias("genre_id"), "genre_name"))


def filter_funnel(raw: DataFrame, min_votes: int = MIN_VOTES, floor: int = MONEY_FLOOR) -> DataFrame:
    """Rows kept and removed by each cumulative filter, from one pass over the deduplicated catalogue."""
    films = dedupe_catalog(raw)
    steps = [("loaded", F.lit(True))] + film_filters(min_votes) + money_filters(floor)
    aggs, cum = [], F.lit(True)
    for i, (name, pred) in enumerate(steps):
        cum = cum & pred
        aggs.append(F.count_if(cum).alias(f"k{i}"))
    counts = films.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{name}', k{i}" for i, (name, _) in enumerate(steps))
    kept = counts.selectExpr(f"stack({len(steps)}, {stack}) AS (step_no, step, kept)")
    return kept.select(
        F.col("step_no").cast("int"), "step", F.col("kept").cast("bigint"),
        F.coalesce(F.lag("kept").over(_step_window()) - F.col("kept"), F.lit(0)).cast("bigint").alias("removed"))


def _step_window():
    from pyspark.sql import Window
    # The funnel has a fixed handful of rows; ordering them in one partition is free.
    return Window.orderBy("step_no")


def collection_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct ids, date range (binary text order, blanks ignored), budget and revenue counts."""
    date = F.when(F.col("release_date") != "", F.col("release_date"))
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min(date).alias("earliest_date"),
        F.max(date).alias("latest_date"),
        F.count_if(F.coalesce(F.col("budget"), F.lit(0)) != 0).alias("with_budget"),
        F.count_if(F.coalesce(F.col("revenue"), F.lit(0)) != 0).alias("with_revenue"),
    ).select(*[F.col(c).cast("bigint") if c not in ("earliest_date", "latest_date") else F.col(c)
               for c in ("rows", "distinct_ids", "earliest_date", "latest_date", "with_budget", "with_revenue")])


def single_row(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct columns side by side, without a join."""
    cols = [c for f in frames for c in f.columns]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in cols])


PROFILE_NUMERIC = ("popularity", "vote_average", "vote_count", "budget", "revenue", "runtime")
PROFILE_TEXT = {"title": "", "release_date": "", "original_language": "xx", "overview": ""}


def profile_columns(raw: DataFrame) -> DataFrame:
    """Value or length range, NULL count and unknown-marker count per column, in one aggregation."""
    aggs, rows = [], []
    for i, c in enumerate(PROFILE_NUMERIC):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"nu{i}"), F.count_if(v == 0).alias(f"se{i}")]
        rows.append(f"'{c}', mn{i}, mx{i}, CAST(NULL AS INT), CAST(NULL AS INT), nu{i}, se{i}")
    for j, (c, marker) in enumerate(PROFILE_TEXT.items()):
        n = F.length(F.col(c))
        aggs += [F.min(n).alias(f"ln{j}"), F.max(n).alias(f"lx{j}"),
                 F.count_if(F.col(c).isNull()).alias(f"tn{j}"), F.count_if(F.col(c) == marker).alias(f"ts{j}")]
        rows.append(f"'{c}', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), ln{j}, lx{j}, tn{j}, ts{j}")
    stacked = raw.agg(*aggs).selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, min_value, max_value, min_length, max_length, nulls, sentinels)")
    return stacked.select(
        "column_name", F.col("min_value").cast("double"), F.col("max_value").cast("double"),
        F.col("min_length").cast("int"), F.col("max_length").cast("int"),
        F.col("nulls").cast("bigint"), F.col("sentinels").cast("bigint"))


def budget_without_revenue(films: DataFrame) -> DataFrame:
    """Films with a known budget and zero revenue."""
    b = F.coalesce(F.col("budget"), F.lit(0))
    r = F.coalesce(F.col("revenue"), F.lit(0))
    return films.where((b > 0) & (r == 0)).select("id", "title", "release_date", "budget", "status", "vote_count")


def genre_tag_summary(films: DataFrame, genres: DataFrame) -> DataFrame:
    """One row: tags, films, tags per film with and without Horror, TV Movie films, top-four share."""
    from pyspark.sql import Window
    n_films = films.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.exists(id_tokens(F.col("genre_ids")), lambda t: t == str(TV_MOVIE))).alias("tv_movie_films"))
    per_genre = genres.groupBy("genre_name").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per known genre (19), so a global window here is tiny.
    ranked = per_genre.withColumn(
        "r", F.row_number().over(Window.orderBy(F.when(F.col("genre_name") == "Horror", 1).otherwise(0),
                                                F.desc("n"), "genre_name")))
    tags = ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_tags"),
        F.coalesce(F.sum(F.when(F.col("genre_name") != "Horror", F.col("n"))), F.lit(0)).alias("cogenre_tags"),
        F.coalesce(F.sum(F.when((F.col("genre_name") != "Horror") & (F.col("r") <= 4), F.col("n"))), F.lit(0)).alias("top4"))
    j = single_row(n_films, tags)
    return j.select(
        F.col("total_tags").cast("bigint"), F.col("films").cast("bigint"),
        F.try_divide(F.col("total_tags").cast("double"), F.col("films")).alias("tags_per_film"),
        F.col("cogenre_tags").cast("bigint"),
        F.try_divide(F.col("cogenre_tags").cast("double"), F.col("films")).alias("cogenres_per_film"),
        F.col("tv_movie_films").cast("bigint"),
        F.try_divide(F.col("top4").cast("double"), F.col("cogenre_tags")).alias("top4_share"))
