"""Reception analyses: critic versus audience, review scores, critics and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlens.functions import finance as fin
from filmlens.functions.dates import month_of_text, review_timestamp
from filmlens.operators.linking import film_genre_links, in_reception



def _film_genre_set(genres: DataFrame) -> DataFrame:
    """(id, genre_name) with a film counted once per genre."""
    return genres.select(F.col("film_id").alias("id"), "genre_name").distinct()


def divergence_by_genre(cohort: DataFrame, genres: DataFrame) -> DataFrame:
    j = cohort.select("id", "tomatometer", "audience_score", "critic_audience_delta").join(_film_genre_set(genres), "id")
    return j.groupBy("genre_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.avg("tomatometer").alias("mean_tomatometer"), F.avg("audience_score").alias("mean_audience_score"),
        F.avg(F.col("critic_audience_delta")).alias("mean_delta"))


def divergence_vs_revenue(cohort: DataFrame, financials: DataFrame, genres: DataFrame) -> DataFrame:
    f = cohort.select("id", "critic_audience_delta", "revenue") \
              .join(financials.select("id", "roi"), "id") \
              .join(_film_genre_set(genres).where(F.col("genre_name") != "Horror"), "id")
    return f.groupBy("genre_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"), F.avg(F.col("critic_audience_delta")).alias("mean_delta"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        fin.mean_roi(F.col("roi")).alias("mean_roi"))


def extreme_divergence(cohort: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """Per genre, the k films with the largest |delta| (ties by id), sign kept."""
    j = cohort.select("id", "title", "tomatometer", "audience_score", "critic_audience_delta") \
              .join(_film_genre_set(genres), "id")
    w = Window.partitionBy("genre_name").orderBy(F.desc(F.abs(F.col("critic_audience_delta"))), F.asc("id"))
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre_name", F.col("rank").cast("int"), "id", "title", "tomatometer",
                         "audience_score", "critic_audience_delta")


def review_score_sums(reviews: DataFrame) -> DataFrame:
    """Per movie and top-critic flag: scored review count and score sum (NULL scores and flags left out).

    Reducing reviews to at most two rows per movie before the genre join keeps
    a movie with a large share of all reviews from landing in one task.
    """
    r = reviews.where(F.col("normalized_score").isNotNull() & F.col("is_top_critic").isNotNull())
    return r.groupBy("rt_id", "is_top_critic").agg(
        F.count(F.lit(1)).alias("n"), F.sum("normalized_score").alias("s"))


def top_critic_effect_from_sums(sums: DataFrame) -> DataFrame:
    """Genre table from per-(genre, flag) partial sums: columns genre_name, is_top_critic, n, s."""
    g = sums.groupBy("genre_name").agg(
        F.sum(F.when(F.col("is_top_critic"), F.col("n")).otherwise(0)).cast("bigint").alias("top_reviews"),
        F.sum(F.when(F.col("is_top_critic"), F.col("s"))).alias("top_sum"),
        F.sum(F.when(~F.col("is_top_critic"), F.col("n")).otherwise(0)).cast("bigint").alias("other_reviews"),
        F.sum(F.when(~F.col("is_top_critic"), F.col("s"))).alias("other_sum"))
    top_mean = F.try_divide(F.col("top_sum"), F.col("top_reviews"))
    other_mean = F.try_divide(F.col("other_sum"), F.col("other_reviews"))
    return g.select("genre_name", "top_reviews", top_mean.alias("top_mean"), "other_reviews",
                    other_mean.alias("other_mean"), (top_mean - other_mean).alias("gap"))


def genre_score_sums(reviews: DataFrame, combined: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and flag: review count and score sum, as if summed over reviews_with_genres rows."""
    links = film_genre_links(combined, genres)
    j = review_score_sums(reviews).join(links, "rt_id")
    return j.groupBy("genre_name", "is_top_critic").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))


def top_critic_effect(reviews: DataFrame, combined: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean normalised score of top and other critics per genre, and the gap."""
    return top_critic_effect_from_sums(genre_score_sums(reviews, combined, genres))


def distributor_tier(distributor: DataFrame, tiers: DataFrame) -> DataFrame:
    """``distributor`` (id, distributor) with the tier of each; unlisted distributors are independent, blank ones left out."""
    def key(c):
        return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    t = tiers.select(key(F.col("distributor")).alias("dkey"), "tier").groupBy("dkey").agg(F.min("tier").alias("tier"))
    named = distributor.select("id", key(F.col("distributor")).alias("dkey")).where("dkey != ''")
    return named.join(t, "dkey", "left").select("id", F.coalesce("tier", F.lit("independent")).alias("tier"))


def distributor_tier_performance(financials: DataFrame, combined: DataFrame, tiers: DataFrame) -> DataFrame:
    """Mean ROI and revenue by distributor tier and decade; unlisted distributors are independent."""
    j = financials.select("id", "roi", "revenue", "decade").join(distributor_tier(combined, tiers), "id")
    return j.groupBy("tier", "decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"), fin.mean_roi(F.col("roi")).alias("mean_roi"),
        fin.mean_roi_adjusted(F.col("roi")).alias("mean_roi_adjusted"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"))


def assumption_verdicts(financials: DataFrame, combined: DataFrame, tiers: DataFrame, critics: DataFrame) -> DataFrame:
    """The project's assumptions, each as a comparison of two means: does the claimed group do better than the other?

    ``critics`` has top_mean, top_reviews, other_mean and other_reviews of horror reviews. Means of ROI leave unicorns out.
    """
    view = combined.select("id", in_reception().alias("rated"), F.col("critic_audience_delta").alias("delta"), "original_language")
    month = F.coalesce(month_of_text(F.col("release_date")), F.lit(0))
    films = financials.select("id", "budget_tier", month.alias("month"), F.when(F.col("roi") <= fin.UNICORN_ROI, F.col("roi")).alias("roi"),
                              F.col("revenue").cast("double").alias("revenue")).join(view, "id", "left").join(distributor_tier(combined, tiers), "id", "left")
    tier, rated, delta = F.col("tier"), F.col("rated"), F.col("delta")

    def compared(name: str, value: str, claimed: Column, other: Column) -> Column:
        sides = [F.when(side, F.col(value)) for side in (claimed, other)]
        return F.struct(F.lit(name).alias("assumption"), F.avg(sides[0]).alias("claimed"), F.count(sides[0]).alias("claimed_n"),
                        F.avg(sides[1]).alias("other"), F.count(sides[1]).alias("other_n"))

    money = films.agg(F.array(
        compared("cheap_roi", "roi", F.col("budget_tier").isin("micro", "low"), F.col("budget_tier").isin("mid", "wide")),
        compared("independent_roi", "roi", tier == "independent", tier == "major"),
        compared("studio_revenue", "revenue", tier == "major", tier == "independent"),
        compared("audience_revenue", "revenue", rated & (delta < 0), rated & (delta > 0))).alias("rows")).select(F.inline("rows"))
    months = films.where("month between 1 and 12").groupBy("month").agg(F.avg("revenue").alias("mean"), F.count(F.lit(1)).alias("n"))
    october, rival = F.col("month") == 10, F.when(F.col("month") != 10, F.struct("mean", -F.col("month")))
    release = months.agg(F.max(F.when(october, F.col("mean"))).alias("claimed"), F.coalesce(F.max(F.when(october, F.col("n"))), F.lit(0)).alias("claimed_n"),
                         F.max_by("mean", rival).alias("other"), F.coalesce(F.max_by("n", rival), F.lit(0)).alias("other_n"))
    foreign = F.col("original_language") != "en"
    abroad = view.where("rated").agg(F.array(compared("foreign_critics", "delta", foreign, ~foreign)).alias("rows")).select(F.inline("rows"))
    said = critics.agg(F.max("other_mean").alias("claimed"), F.coalesce(F.max("other_reviews"), F.lit(0)).alias("claimed_n"),
                       F.max("top_mean").alias("other"), F.coalesce(F.max("top_reviews"), F.lit(0)).alias("other_n"))
    rows = money.unionByName(release.withColumn("assumption", F.lit("october_revenue"))).unionByName(abroad).unionByName(said.withColumn("assumption", F.lit("top_critics")))
    return rows.select("*", (F.col("claimed") > F.col("other")).alias("holds"))


def consensus_history(reviews: DataFrame) -> DataFrame:
    """Per movie and year of review: reviews and the share of fresh ones, in that year and up to its end."""
    fresh = F.count_if(F.col("review_state") == "fresh")
    years = reviews.where("creation_date is not null and review_state in ('fresh', 'rotten')") \
                   .groupBy("rt_id", F.year("creation_date").alias("year")).agg(F.count(F.lit(1)).alias("reviews"), fresh.alias("fresh"))
    so_far = Window.partitionBy("rt_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)  # a row a year
    total = F.sum("reviews").over(so_far)
    return years.select("rt_id", "year", "reviews", (F.col("fresh") * 100.0 / F.col("reviews")).alias("fresh_pct"), total.alias("reviews_to_date"),
                        (F.sum("fresh").over(so_far) * 100.0 / total).alias("fresh_pct_to_date"))


def geography_divergence(combined: DataFrame) -> DataFrame:
    """Films, reception films and mean divergence by decade per language and per production country."""
    c = combined.where(F.col("release_year") > 0).select(
        "id", fin.decade_of_year(F.col("release_year")).alias("decade"), "original_language",
        "production_countries", in_reception().alias("rec"), "critic_audience_delta", "tomatometer",
        "audience_score")
    countries = F.array_distinct(F.filter(F.split(F.coalesce(F.col("production_countries"), F.lit("")), "[|]"),
                                          lambda t: t != ""))
    dims = F.array(
        F.struct(F.lit("language").alias("dimension"), F.col("original_language").alias("value")).alias("d"))
    exploded = c.select("*", F.explode(F.concat(
        dims, F.transform(countries, lambda v: F.struct(F.lit("country").alias("dimension"), v.alias("value"))))).alias("dv"))
    rec = F.col("rec")
    return exploded.groupBy(F.col("dv.dimension").alias("dimension"), F.col("dv.value").alias("value"), "decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.count_if(rec).cast("bigint").alias("reception_films"),
        F.avg(F.when(rec, F.col("critic_audience_delta"))).alias("mean_delta"),
        F.avg(F.when(rec, F.col("tomatometer"))).alias("mean_tomatometer"),
        F.avg(F.when(rec, F.col("audience_score"))).alias("mean_audience_score"))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL for fewer than 3 pairs or a zero variance."""
    n = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((n >= 3) & (sx > 0) & (sy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def divergence_roi_correlation(cohort: DataFrame, financials: DataFrame) -> DataFrame:
    """Correlation of critic-audience delta with ROI, with n and t, raw and without unicorns."""
    p = cohort.select("id", "critic_audience_delta").join(financials.select("id", "roi"), "id")
    variants = p.withColumn("variant", F.explode(
        F.when(F.col("roi") <= fin.UNICORN_ROI, F.array(F.lit("raw"), F.lit("adjusted"))).otherwise(F.array(F.lit("raw")))))
    agg = variants.groupBy("variant").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                          pearson(F.col("critic_audience_delta"), F.col("roi")).alias("r"))
    t = F.when(F.col("r").isNotNull() & (F.abs(F.col("r")) < 1),
               F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    # Both variants always appear, even when no film qualifies.
    spark = cohort.sparkSession
    names = spark.createDataFrame([("raw",), ("adjusted",)], "variant string")
    out = names.join(agg, "variant", "left")
    return out.select("variant", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r", t.alias("t"))


def rating_agreement(combined: DataFrame) -> DataFrame:
    c = combined.where((F.col("release_year") > 0) & F.col("vote_average").isNotNull()
                       & F.col("imdb_vote_average").isNotNull() & F.col("audience_score").isNotNull())
    return c.groupBy(fin.decade_of_year(F.col("release_year")).alias("decade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.avg("vote_average").alias("mean_tmdb"), F.avg("imdb_vote_average").alias("mean_imdb"),
        F.avg("audience_score").alias("mean_audience"),
        pearson(F.col("vote_average"), F.col("imdb_vote_average")).alias("corr_tmdb_imdb"),
        pearson(F.col("imdb_vote_average"), F.col("audience_score")).alias("corr_imdb_audience"))


def cross_source_coverage(combined: DataFrame) -> DataFrame:
    y = F.col("release_year")
    return combined.groupBy(fin.decade_of_year(y).alias("decade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.count_if(F.col("imdb_id").isNotNull()).cast("bigint").alias("with_imdb"),
        F.count_if(F.col("rt_id").isNotNull()).cast("bigint").alias("with_rt"),
        F.count_if(F.col("imdb_id").isNotNull() & F.col("rt_id").isNotNull()).cast("bigint").alias("with_both"),
        F.count_if(in_reception()).cast("bigint").alias("reception"))


def review_stats_per_movie(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("rt_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("normalized_score").cast("bigint").alias("scored_reviews"),
        F.avg("normalized_score").alias("mean_score"),
        F.try_divide(F.count_if(F.col("is_top_critic")).cast("double"),
                     F.count("is_top_critic")).alias("top_share"))


def film_scorecard(combined: DataFrame, financials: DataFrame, reviews: DataFrame) -> DataFrame:
    c = combined.where(F.col("rt_id").isNotNull()).select("id", "title", "roi", "critic_audience_delta", "rt_id")
    j = c.join(financials.select("id", "budget_tier"), "id", "left") \
         .join(review_stats_per_movie(reviews), "rt_id", "left")
    return j.select("id", "title", "roi", "budget_tier", "critic_audience_delta",
                    F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce(F.col("scored_reviews"), F.lit(0)).cast("bigint").alias("scored_reviews"),
                    "mean_score", "top_share")


def reviewer_profiles(reviews: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (a critic or an outlet): volume, movies, mean score, fresh share and harshness.

    mean_offset is the mean, over the reviewer's scored rows, of the score minus
    the mean score of all scored rows of the same movie. The per-movie means are
    one row per movie; the join back to reviews is an equi-join AQE can split
    when one movie holds a large share of the reviews.
    """
    movie_mean = reviews.where(F.col("normalized_score").isNotNull()) \
                        .groupBy("rt_id").agg(F.avg("normalized_score").alias("movie_mean"))
    r = reviews.where(F.col(by).isNotNull()).join(movie_mean, "rt_id", "left")
    offset = F.when(F.col("normalized_score").isNotNull(), F.col("normalized_score") - F.col("movie_mean"))
    return r.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_distinct("rt_id").cast("bigint").alias("movies"),
        F.count("normalized_score").cast("bigint").alias("scored_reviews"),
        F.avg("normalized_score").alias("mean_score"),
        (F.count_if(F.col("review_state") == "fresh") / F.count(F.lit(1))).alias("fresh_share"),
        F.avg(offset).alias("mean_offset"))


def critic_profiles(reviews: DataFrame) -> DataFrame:
    """Per critic name (compared exactly): volume, movies, mean score, fresh share, harshness."""
    return reviewer_profiles(reviews, "critic_name")


def outlet_profiles(reviews: DataFrame) -> DataFrame:
    """Per publication: volume, movies, mean score, fresh share, harshness against other outlets' reviews."""
    return reviewer_profiles(reviews, "publication_name")


def tomatometer_recompute(movies_typed_deduped: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fresh percentage recomputed from reviews beside the stored tomatometer."""
    stored = movies_typed_deduped.groupBy("rt_id").agg(F.min_by("tomatometer", "line_no").alias("tomatometer"))
    judged = reviews.where(F.col("review_state").isin("fresh", "rotten")).groupBy("rt_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if(F.col("review_state") == "fresh").alias("fresh"))
    j = stored.join(judged, "rt_id")
    pct = F.col("fresh") * 100.0 / F.col("reviews")
    return j.select("rt_id", "reviews", pct.alias("fresh_pct"), "tomatometer",
                    (F.col("tomatometer") - pct).alias("gap"))


def approx_score_quantiles(routed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact scored count and approximate quartiles of normalised scores per genre."""
    s = routed.where(F.col("normalized_score").isNotNull())
    return s.groupBy("genre_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.percentile_approx("normalized_score", [0.25, 0.5, 0.75], accuracy).alias("q")
    ).select("genre_name", "scored", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"))


def approx_distinct_critics(raw_reviews: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Per review year: exact review count, approximate distinct critics and movies (HyperLogLog++)."""
    ts = review_timestamp(F.col("creationDate"))
    r = raw_reviews.select(F.year(ts).alias("year"), "criticName", "id").where(F.col("year").isNotNull())
    return r.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.approx_count_distinct("criticName", rsd).cast("bigint").alias("critics"),
        F.approx_count_distinct("id", rsd).cast("bigint").alias("movies"))


def release_year_mismatches(combined: DataFrame, rt_movies: DataFrame) -> DataFrame:
    """Films missing the RT join whose exact title RT holds under another year."""
    f = combined.where((F.col("release_year") > 0) & F.col("rt_id").isNull()).select("id", "title", "release_year")
    r = rt_movies.where(F.col("release_date_year") > 0).select(
        F.col("title").alias("rt_title"), "rt_id", F.col("release_date_year").alias("rt_year"))
    j = f.join(r, (f["title"] == r["rt_title"]) & (f["release_year"] != r["rt_year"]))
    return j.select("id", "title", F.col("release_year").cast("int"), "rt_id", F.col("rt_year").cast("int"),
                    (F.col("rt_year") - F.col("release_year")).cast("int").alias("year_gap"))
