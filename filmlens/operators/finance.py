"""Finance analyses over the financial subset (one row per film with F.col("roi"), decade, tier)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlens.functions import finance as fin
from filmlens.functions.dates import month_of_text, year_of_text
from filmlens.functions.text import strip_ws


def _roi_measures():
    return [F.count(F.lit(1)).cast("bigint").alias("films"),
            fin.mean_roi(F.col("roi")).alias("mean_roi"),
            fin.mean_roi_adjusted(F.col("roi")).alias("mean_roi_adjusted")]


def roi_by_budget_tier(financials: DataFrame) -> DataFrame:
    """Films, mean F.col("roi") raw and without unicorns, and unicorn, loser and winner counts per tier."""
    return financials.groupBy("budget_tier").agg(
        *_roi_measures(),
        F.count_if(F.col("roi") > fin.UNICORN_ROI).cast("bigint").alias("unicorns"),
        F.count_if(F.col("roi") < 0).cast("bigint").alias("losers"),
        F.count_if(F.col("roi") > fin.WINNER_ROI).cast("bigint").alias("winners"))


def roi_by_decade(financials: DataFrame) -> DataFrame:
    """Decades ranked by mean F.col("roi") (ties by decade), with counts and the unicorn-free mean."""
    agg = financials.groupBy("decade").agg(*_roi_measures())
    # One row per decade: a handful of rows, so one window partition is fine.
    w = Window.orderBy(F.desc("mean_roi"), "decade")
    return agg.withColumn("roi_rank", F.row_number().over(w).cast("int"))


def roi_by_tier_decade(financials: DataFrame, min_films: int = 10) -> DataFrame:
    """Count and mean F.col("roi") per tier and decade; small cells are flagged."""
    agg = financials.groupBy("budget_tier", "decade").agg(*_roi_measures())
    return agg.withColumn("small_sample", F.col("films") < min_films)


def roi_risk_profile(financials: DataFrame) -> DataFrame:
    """Number and share of losers, winners and unicorns per tier."""
    agg = financials.groupBy("budget_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.count_if(F.col("roi") < 0).cast("bigint").alias("losers"),
        F.count_if(F.col("roi") > fin.WINNER_ROI).cast("bigint").alias("winners"),
        F.count_if(F.col("roi") > fin.UNICORN_ROI).cast("bigint").alias("unicorns"))
    def share(c):
        return F.try_divide(F.col(c).cast("double"), F.col("films"))

    return agg.select("budget_tier", "films", "losers", share("losers").alias("loser_share"),
                      "winners", share("winners").alias("winner_share"),
                      "unicorns", share("unicorns").alias("unicorn_share"))


def winners_vs_losers(financials: DataFrame, tier: str = "micro",
                      metrics: Sequence[str] = ("vote_average", "vote_count", "runtime")) -> DataFrame:
    """Mean rating, votes and runtime of a tier's winners (F.col("roi") > 1000) and losers (F.col("roi") < 0)."""
    t = financials.where(F.col("budget_tier") == tier)
    win, lose = F.col("roi") > fin.WINNER_ROI, F.col("roi") < 0
    aggs = [F.count_if(win).alias("wn"), F.count_if(lose).alias("ln")]
    for i, m in enumerate(metrics):
        v = F.col(m).cast("double")
        aggs += [F.avg(F.when(win, v)).alias(f"w{i}"), F.avg(F.when(lose, v)).alias(f"l{i}")]
    stack = ", ".join(f"'{m}', w{i}, l{i}" for i, m in enumerate(metrics))
    out = t.agg(*aggs).selectExpr("wn", "ln", f"stack({len(metrics)}, {stack}) AS (metric, wm, lm)")
    return out.select("metric", F.col("wn").cast("bigint").alias("winners_films"),
                      F.col("ln").cast("bigint").alias("losers_films"),
                      F.col("wm").alias("winners_mean"), F.col("lm").alias("losers_mean"),
                      (F.col("wm") - F.col("lm")).alias("gap"))


def with_month(df: DataFrame, name: str = "month") -> DataFrame:
    """Add the release month (characters 6-7 of release_date) and keep months 1 to 12."""
    m = month_of_text(F.col("release_date"))
    return df.withColumn(name, m).where(F.col(name).between(1, 12))


def release_month_performance(financials: DataFrame) -> DataFrame:
    """Count, mean revenue and mean F.col("roi") per month, raw and without unicorns."""
    m = with_month(financials)
    variants = m.withColumn("variant", F.explode(
        F.when(F.col("roi") <= fin.UNICORN_ROI, F.array(F.lit("raw"), F.lit("adjusted"))).otherwise(F.array(F.lit("raw")))))
    return variants.groupBy("variant", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        fin.mean_roi(F.col("roi")).alias("mean_roi"))


def unicorn_films(financials: DataFrame, genres: DataFrame) -> DataFrame:
    """Unicorn films with release month and sorted genre names (repeats kept)."""
    u = financials.where(F.col("roi") > fin.UNICORN_ROI)
    g = (genres.join(u.select(F.col("id").alias("film_id")), "film_id", "left_semi")
               .groupBy("film_id").agg(F.sort_array(F.collect_list("genre_name")).alias("genres")))
    out = u.join(g, u["id"] == g["film_id"], "left")
    return out.select("id", "title", "release_date",
                      month_of_text(F.col("release_date")).alias("release_month"),
                      "budget", "revenue", "roi",
                      F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"))


TOP_COLUMNS = ("id", "title", "release_date", "budget", "revenue", "roi", "decade", "budget_tier")


def top_k(df: DataFrame, k: int, order, columns: Sequence[str]) -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a map-side top-k (TakeOrderedAndProject);
    the rank is then numbered over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_by_revenue(financials: DataFrame, k: int = 3) -> DataFrame:
    return top_k(financials, k, [F.desc("revenue"), F.asc("id")], TOP_COLUMNS)


def top_by_roi(financials: DataFrame, k: int = 20) -> DataFrame:
    return top_k(financials, k, [F.desc("roi"), F.asc("id")], TOP_COLUMNS)


def top_roi_per_month(financials: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k films with the highest F.col("roi") (ties by id).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each month moves at most k rows per input partition.
    """
    m = with_month(financials)
    w = Window.partitionBy("month").orderBy(F.desc("roi"), F.asc("id"))
    ranked = m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("month").cast("int"), F.col("rank").cast("int"),
                         "id", "title", "roi", "revenue", "budget")


def roi_by_language(financials: DataFrame) -> DataFrame:
    return financials.groupBy("original_language").agg(
        *_roi_measures(),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.count_if(F.col("roi") < 0).cast("bigint").alias("losers"))


def roi_by_tier_genre(financials: DataFrame, genres: DataFrame) -> DataFrame:
    """Count and mean F.col("roi") per tier and genre; a film counts once per genre."""
    fg = genres.select(F.col("film_id").alias("id"), "genre_name").distinct()
    j = financials.select("id", "budget_tier", "roi").join(fg, "id")
    return j.groupBy("budget_tier", "genre_name").agg(*_roi_measures())


def tier_ranking(financials_by_floor: DataFrame) -> DataFrame:
    """Per floor and tier: counts, means and the rank of the unicorn-free mean (NULLs last)."""
    agg = financials_by_floor.groupBy("floor", "budget_tier").agg(*_roi_measures())
    w = Window.partitionBy("floor").orderBy(F.desc_nulls_last("mean_roi_adjusted"), "budget_tier")
    return agg.withColumn("tier_rank", F.row_number().over(w).cast("int")) \
              .select(F.col("floor").cast("int"), "budget_tier", "films", "mean_roi",
                      "mean_roi_adjusted", "tier_rank")


def approx_roi_quantiles(financials: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact film count and approximate median and 90th percentile F.col("roi") per tier.

    ``percentile_approx`` keeps a bounded sketch per tier and merges sketches
    map-side, so a tier holding most films costs no more than a small one.
    """
    return financials.groupBy("budget_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.percentile_approx(F.col("roi"), [0.5, 0.9], accuracy).alias("q")
    ).select("budget_tier", "films", F.col("q")[0].alias("median_roi"), F.col("q")[1].alias("p90_roi"))


def cogenre_distribution(genres: DataFrame) -> DataFrame:
    """Count and share of each co-genre tag (Horror left out)."""
    co = genres.where(F.col("genre_name") != "Horror")
    agg = co.groupBy("genre_name").agg(F.count(F.lit(1)).cast("bigint").alias("tags"))
    # One row per genre name (at most 18): the total over them is a tiny window.
    return agg.withColumn("share", F.col("tags") / F.sum("tags").over(Window.partitionBy()))


def cogenre_pairs(genres: DataFrame) -> DataFrame:
    """Films per unordered pair of co-genres, and the pair's share of genre_a's films.

    Pairs are formed per film; a film holds at most the 18 known co-genres, so
    the per-film pair count is bounded by the genre list, not by the data.
    """
    fg = genres.where(F.col("genre_name") != "Horror").select("film_id", "genre_name").distinct()
    a, b = fg.alias("a"), fg.alias("b")
    pairs = a.join(b, (F.col("a.film_id") == F.col("b.film_id")) & (F.col("a.genre_name") < F.col("b.genre_name")))
    counts = pairs.groupBy(F.col("a.genre_name").alias("genre_a"), F.col("b.genre_name").alias("genre_b")) \
                  .agg(F.count(F.lit(1)).cast("bigint").alias("films"))
    per_genre = fg.groupBy(F.col("genre_name").alias("genre_a")).agg(F.count(F.lit(1)).alias("na"))
    return counts.join(per_genre, "genre_a").select(
        "genre_a", "genre_b", "films", (F.col("films") / F.col("na")).alias("share_of_a"))


def release_month_share(films: DataFrame) -> DataFrame:
    """Films per decade and month, their share of the decade, and the peak month(s)."""
    y = year_of_text(F.col("release_date"))
    m = month_of_text(F.col("release_date"))
    f = films.select(fin.decade_of_year(y).alias("decade"), m.alias("month"), y.alias("y")) \
             .where((F.col("y") > 0) & F.col("month").between(1, 12))
    agg = f.groupBy("decade", "month").agg(F.count(F.lit(1)).cast("bigint").alias("films"))
    w = Window.partitionBy("decade")
    return agg.select("decade", F.col("month").cast("int"), "films",
                      (F.col("films") / F.sum("films").over(w)).alias("share"),
                      (F.col("films") == F.max("films").over(w)).alias("is_peak"))


def subgenre_cycles(films: DataFrame, genres: DataFrame, timeline: DataFrame) -> DataFrame:
    """Films per decade and co-genre, share of the decade, and timeline events in the decade."""
    y = year_of_text(F.col("release_date"))
    fy = films.select("id", y.alias("y")).where(F.col("y") > 0) \
              .select("id", fin.decade_of_year(F.col("y")).alias("decade"))
    fg = genres.where(F.col("genre_name") != "Horror").select(F.col("film_id").alias("id"), "genre_name").distinct()
    j = fy.join(fg, "id")
    cells = j.groupBy("decade", "genre_name").agg(F.count(F.lit(1)).cast("bigint").alias("films"))
    decade_films = j.select("id", "decade").distinct().groupBy("decade").agg(F.count(F.lit(1)).alias("dn"))
    events = timeline.groupBy(fin.decade_of_year(F.col("year")).alias("decade")) \
                     .agg(F.count(F.lit(1)).cast("bigint").alias("decade_events"))
    out = cells.join(decade_films, "decade").join(events, "decade", "left")
    return out.select(F.col("decade").cast("int"), "genre_name", "films",
                      (F.col("films") / F.col("dn")).alias("decade_share"),
                      F.coalesce(F.col("decade_events"), F.lit(0)).cast("bigint").alias("decade_events"))


def money_columns() -> list[Column]:
    """Films, money and mean ROI of a group, the latter also without unicorns."""
    return [F.count(F.lit(1)).alias("films"), F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue"),
            fin.mean_roi(F.col("roi")).alias("mean_roi"), fin.mean_roi_adjusted(F.col("roi")).alias("mean_roi_adjusted")]


def finance_cube(financials: DataFrame, genres: DataFrame) -> DataFrame:
    """Films and money at every level of decade, budget tier, release month and genre; levels that are not chosen are NULL.

    With a genre, a film counts once under each of its genres; without, every film counts once.
    """
    month = F.coalesce(month_of_text(F.col("release_date")), F.lit(0)).cast("int")
    films = financials.select("id", "decade", "budget_tier", month.alias("release_month"), "budget", "revenue", "roi")
    tagged = films.join(genres.select(F.col("film_id").alias("id"), "genre_name").distinct(), "id")
    levels = ["decade", "budget_tier", "release_month"]
    every = films.cube(*levels).agg(*money_columns()).where("films > 0").withColumn("genre_name", F.lit(None).cast("string"))
    by_genre = tagged.cube(*levels, "genre_name").agg(*money_columns(), F.grouping("genre_name").alias("without")).where("without = 0").drop("without")
    return every.unionByName(by_genre).select(*levels, "genre_name", "films", "total_budget", "total_revenue", "mean_roi", "mean_roi_adjusted")


def maker_track_records(financials: DataFrame, movies: DataFrame) -> DataFrame:
    """Films, losers, money, ROI and active years of every production company and director.

    Directors come from the RT movie (title, release_date_year, director) of the film's title and year. A film counts in
    full for each of its makers, once each.
    """
    films = financials.withColumn("year", year_of_text(F.col("release_date")))
    directed = movies.where("release_date_year > 0").select("title", F.col("release_date_year").alias("year"), "director")
    films = films.join(directed, ["title", "year"], "left")

    def names(kind: str, text: str, mark: str) -> Column:
        parts = F.transform(F.split(F.coalesce(text, F.lit("")), mark), strip_ws)
        return F.transform(F.array_distinct(F.filter(parts, lambda n: n != "")), lambda n: F.struct(F.lit(kind).alias("dimension"), n.alias("name")))

    makers = F.concat(names("company", "production_companies", "[|]"), names("director", "director", ","))
    year = F.when(F.col("year") > 0, F.col("year")).cast("int")
    return films.select("budget", "revenue", "roi", year.alias("year"), F.inline(makers)).groupBy("dimension", "name").agg(
        *money_columns(), F.count_if(F.col("roi") < 0).alias("losers"), F.min("year").alias("first_year"), F.max("year").alias("last_year")) \
        .select("dimension", "name", "films", "losers", "total_budget", "total_revenue", "mean_roi", "mean_roi_adjusted", "first_year", "last_year")
